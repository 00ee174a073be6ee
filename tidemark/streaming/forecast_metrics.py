"""Forecast error metrics kept current while realised bars stream in.

Stored forecasts are static. Each micro-batch of landed bars is applied to the
merge-on-read bar log (as in ``price_bars``); then, for every ticker the batch
touches, returns are recomputed over that ticker's whole current series (a
late or restated bar changes its own return and the next one), the ticker's
forecasts are paired with them, and the metrics of every (run, ticker) of those
tickers are written as the batch's slice. A (run, ticker) left without pairs
gets an empty row, so an older slice cannot resurface. The current table is
the newest slice per (run, ticker), and equals the batch metrics over the final
bars however the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark import session
from tidemark.operators import bars as B
from tidemark.operators import evaluation as E
from tidemark.schemas import FORECASTS, PRICES
from tidemark.streaming import price_bars
from tidemark.streaming.common import first_slice, read_log, read_stream, run_available

METRIC_COLUMNS = ["n", "mae", "mse", "rmse", "r2", "directional_accuracy"]
METRICS_LOG = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("ticker", T.StringType()), T.StructField("n", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in METRIC_COLUMNS[1:]]
    + [T.StructField("batch_id", T.LongType())]
)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str, forecasts: DataFrame) -> None:
    price_bars.apply_batch(batch, batch_id, f"{folder}/bars")
    touched = batch.select("ticker").distinct()
    bars = price_bars.current_bars(spark, f"{folder}/bars", touched)
    returns = B.price_returns(bars.select("ticker", F.col("trade_date").alias("date"), "close"))
    mine = forecasts.join(touched, "ticker", "left_semi")
    metrics = E.run_ticker_metrics(E.forecast_pairs(mine, returns))
    keys = mine.select("run_id", "ticker").distinct()
    (keys.join(metrics, ["run_id", "ticker"], "left")
     .withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("append")
     .partitionBy("batch_id").parquet(f"{folder}/metrics"))


def current_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and ticker, the metrics from the newest slice that computed them."""
    log = read_log(spark, f"{folder}/metrics", METRICS_LOG)
    newest = log.groupBy("run_id", "ticker").agg(F.max_by(F.struct(*METRIC_COLUMNS), "batch_id").alias("m"))
    return newest.where(F.col("m.n").isNotNull()).select(
        "run_id", "ticker", *[F.col(f"m.{c}").alias(c) for c in METRIC_COLUMNS]
    )


def ingest(spark: SparkSession, prices_path: str, forecasts: DataFrame, folder: str, checkpoint: str,
           files_per_batch: int | None = None, every: str | None = None) -> StreamingQuery:
    """Stream landed bar files and keep the metrics log current, resumable from ``checkpoint``;
    with ``every`` the query keeps running on that schedule (``run_available``)."""
    stream = read_stream(spark, prices_path, PRICES, files_per_batch)
    fixed = session.checkpointed(forecasts)
    first = first_slice(spark, f"{folder}/metrics", checkpoint)
    return run_available(stream, lambda batch, bid: apply_batch(spark, batch, first + bid, folder, fixed), checkpoint, every)


def stream_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed bars and return the current metrics of every forecast run."""
    session.prepare(spark)
    folder = session.new_output_dir(spark, "forecast-metrics-stream")
    forecasts = spark.read.schema(FORECASTS).parquet(f"{data_dir}/forecasts.parquet")
    ingest(spark, f"{data_dir}/prices.parquet", forecasts, folder, f"{folder}/_checkpoint")
    return current_metrics(spark, folder)
