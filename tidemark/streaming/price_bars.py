"""Landed bars, streamed into the stored bar table with upsert semantics.

The table is merge-on-read: every micro-batch appends its latest landing per
``(ticker, trade_date)`` as one slice of a log partitioned by batch id, and the
current table is the latest landing per key over all slices. A batch replayed
after a failure appends the same rows again, which the merge cannot tell from
one application, so nothing is ever deleted; a bar landing weeks late simply
carries a later ``fetched_at`` and wins. ``compact`` folds the log into a
snapshot when reads get slow; older slices are then no longer read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark import session
from tidemark.schemas import PRICES
from tidemark.sources.prices import PRICE_FIELDS
from tidemark.functions.numeric import nan_to_null
from tidemark.streaming.common import first_slice, read_log, read_stream, run_available

BAR_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "volume", "fetched_at"]
LOG_SCHEMA = T.StructType([f for f in PRICES.fields if f.name in BAR_COLUMNS] + [T.StructField("batch_id", T.LongType())])
SNAPSHOT_SCHEMA = T.StructType([f for f in PRICES.fields if f.name in BAR_COLUMNS] + [T.StructField("upto", T.LongType())])


def _latest(landed: DataFrame) -> DataFrame:
    out = landed.groupBy("ticker", "trade_date").agg(
        *[F.max_by(f, "fetched_at").alias(f) for f in PRICE_FIELDS], F.max("fetched_at").alias("fetched_at")
    )
    return out.select(
        "ticker", "trade_date", *[nan_to_null(f).alias(f) for f in ("open", "high", "low", "close")],
        "volume", "fetched_at",
    )


def apply_batch(batch: DataFrame, batch_id: int, log_path: str) -> None:
    """Append this batch's latest landing per key as its log slice."""
    (_latest(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("append")
     .partitionBy("batch_id").parquet(log_path))


def _landings(spark: SparkSession, log_path: str) -> DataFrame:
    """Every logged landing: the newest compacted snapshot, if any, plus the
    slices of later batches (pruned on the ``batch_id`` partition)."""
    slices = read_log(spark, log_path, LOG_SCHEMA)
    snapshots = read_log(spark, f"{log_path}_compacted", SNAPSHOT_SCHEMA)
    upto = snapshots.agg(F.max("upto").alias("u")).collect()[0]["u"]
    if upto is None:
        return slices.drop("batch_id")
    base = snapshots.where(F.col("upto") == upto).drop("upto")
    return base.unionByName(slices.where(F.col("batch_id") > upto).drop("batch_id"))


def current_bars(spark: SparkSession, log_path: str, tickers: DataFrame | None = None) -> DataFrame:
    """The bar table as of now: per key, the landing with the latest ``fetched_at``.

    With ``tickers`` only theirs, chosen before anything is grouped.
    """
    landed = _landings(spark, log_path)
    if tickers is not None:
        landed = landed.join(tickers, "ticker", "left_semi")
    return _latest(landed).select(*BAR_COLUMNS)


def compact(spark: SparkSession, log_path: str) -> None:
    """Fold the log into one snapshot of the current bars, tagged with the last
    batch it covers; later reads take the snapshot plus newer slices only."""
    upto = read_log(spark, log_path, LOG_SCHEMA).agg(F.max("batch_id").alias("u")).collect()[0]["u"]
    if upto is None:
        return
    (current_bars(spark, log_path).withColumn("upto", F.lit(upto).cast("long"))
     .write.mode("append").partitionBy("upto").parquet(f"{log_path}_compacted"))


def ingest(spark: SparkSession, prices_path: str, log_path: str, checkpoint: str,
           files_per_batch: int | None = None, every: str | None = None) -> StreamingQuery:
    """Stream landed bar files into the bar log, resumable from ``checkpoint``;
    with ``every`` the query keeps running on that schedule (``run_available``)."""
    stream = read_stream(spark, prices_path, PRICES, files_per_batch)
    first = first_slice(spark, log_path, checkpoint)
    return run_available(stream, lambda batch, bid: apply_batch(batch, first + bid, log_path), checkpoint, every)


def stream_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed bars into a new bar table and return its current state."""
    session.prepare(spark)
    folder = session.new_output_dir(spark, "bar-stream")
    ingest(spark, f"{data_dir}/prices.parquet", f"{folder}/log", f"{folder}/_checkpoint")
    return current_bars(spark, f"{folder}/log")
