"""Stored-bar jobs: scanning a window, upserting landings and freshness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import session
from tidemark.operators.bars import price_returns
from tidemark.sources import prices as P
from tidemark.sources.tables import read_partitioned, read_table, write_partitioned

WINDOW_START = dt.date(2024, 1, 1)
WINDOW_END = dt.date(2025, 7, 1)
FRESHNESS_AS_OF = dt.date(2025, 7, 1)

BAR_TABLE = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("restated", T.IntegerType()),
    ]
)


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "prices")


def scan_prices(spark: SparkSession, data_dir: str, start: dt.date = WINDOW_START,
                end: dt.date = WINDOW_END) -> DataFrame:
    """Clean bars for session days in ``[start, end)``, all tickers."""
    return P.scan_prices(_prices(spark, data_dir), start, end)


def merge_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every landed bar into a new bar table, stored by ticker."""
    merged = P.upsert_bars(None, _prices(spark, data_dir))
    path = session.new_output_dir(spark, "bars")
    write_partitioned(merged, path)
    return read_partitioned(spark, path, BAR_TABLE, [f.name for f in BAR_TABLE.fields])


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranges of sessions to download again, per ticker."""
    return P.missing_sessions(_prices(spark, data_dir))


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, "archive_bars")


def load_archive_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived bars with typed fields, one per ticker and day.

    Bars and the lines without a readable date are stored side by side, in folders
    ``bars`` and ``undated``.
    """
    path = session.new_output_dir(spark, "archive")
    lines = _archive(spark, data_dir)
    P.undated_lines(lines).write.parquet(f"{path}/undated")
    bars = P.parse_archive(lines)
    bars.write.parquet(f"{path}/bars")
    return spark.read.schema(bars.schema).parquet(f"{path}/bars")


def adjust_archive_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived bars adjusted for later splits and dividends, with their returns."""
    bars = session.checkpointed(P.parse_archive(_archive(spark, data_dir)).drop("unreadable"))
    adjusted = P.adjust_bars(bars, P.price_adjustments(bars, read_table(spark, data_dir, "corporate_actions")))
    return price_returns(adjusted).drop("price_change_abs")


def price_freshness(spark: SparkSession, data_dir: str, as_of: dt.date = FRESHNESS_AS_OF) -> DataFrame:
    """Per ticker, the last stored session day and whether it is fresh.

    Fresh means dated the day before ``as_of`` or later, in calendar days.
    """
    last = _prices(spark, data_dir).groupBy("ticker").agg(F.max("trade_date").alias("last_date"))
    return last.select(
        "ticker", "last_date", (F.col("last_date") >= F.lit(as_of - dt.timedelta(days=1))).alias("fresh")
    )
