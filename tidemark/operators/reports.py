"""Dashboard data: summaries, the latest quote and recent windows per ticker.

"Last k rows" is a row limit per ticker over a descending window, which Spark
plans as a group limit before the sort; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import round_half_even
from tidemark.schemas import FEATURE_COLUMNS, MODEL_INPUTS


def dataset_summary(features: DataFrame) -> DataFrame:
    """Per ticker: rows, first and last date, NULL cells and model inputs."""
    nulls = sum(F.when(F.col(c).isNull(), 1).otherwise(0) for c in FEATURE_COLUMNS)
    return features.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum(nulls).cast("bigint").alias("null_cells"),
        F.lit(len(MODEL_INPUTS)).cast("int").alias("features"),
    )


def latest_quote(features: DataFrame) -> DataFrame:
    """Per ticker, the last close, its change from the prior close in money
    and percent (0 for a single row) and the last return (0 when NULL)."""
    w = Window.partitionBy("ticker").orderBy("date")
    rows = features.select("ticker", "date", "close", "returns", F.lag("close").over(w).alias("prev_close"))
    last = rows.groupBy("ticker").agg(
        F.max_by(F.struct("date", "close", "returns", "prev_close"), "date").alias("q"),
        F.count(F.lit(1)).alias("__n"),
    )
    change = F.col("q.close") - F.col("q.prev_close")
    single = F.col("__n") == 1
    return last.select(
        "ticker", F.col("q.date").alias("date"), F.col("q.close").alias("close"),
        F.when(single, F.lit(0.0)).otherwise(change).alias("change"),
        F.when(single, F.lit(0.0)).otherwise(F.try_divide(change, F.col("q.prev_close")) * F.lit(100.0)).alias("change_pct"),
        F.coalesce(F.col("q.returns"), F.lit(0.0)).alias("last_return"),
    )


def tail_rows(df: DataFrame, k: int, keys: tuple[str, ...] = ("ticker",)) -> DataFrame:
    """Each series' last ``k`` rows by date."""
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k).drop("__rn")


def recent_data(features: DataFrame, k: int = 10) -> DataFrame:
    """The last ``k`` days with close to 2 and return to 6 decimals, ties to even."""
    last = tail_rows(features.select("ticker", "date", "close", "returns", "volume"), k)
    return last.select(
        "ticker", "date", round_half_even("close", 2).alias("close"),
        round_half_even("returns", 6).alias("returns"), "volume",
    )


def direction(returns: str = "returns") -> F.Column:
    """'down' below zero, 'up' otherwise (zero is up), NULL without a return."""
    r = F.col(returns)
    return F.when(r.isNull(), F.lit(None).cast("string")).when(r < 0, F.lit("down")).otherwise(F.lit("up"))


def price_chart_window(features: DataFrame, k: int = 90) -> DataFrame:
    """The last ``k`` days with close, return and up/down colouring."""
    last = tail_rows(features.select("ticker", "date", "close", "returns"), k)
    return last.select("ticker", "date", "close", "returns", direction().alias("direction"))


def return_direction(returns: DataFrame) -> DataFrame:
    """Every day with a known return, labelled up or down."""
    known = returns.where(F.col("returns").isNotNull())
    return known.select("ticker", "date", "returns", direction().alias("direction"))
