"""Input scalers as of any month, from a small summary of each month.

A month's summary holds, per ticker and input, how many values it had, a quantile
sketch of them and the last known value, which fills gaps at the start of the next
month. Summaries merge, so a scaler over years reads no old rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.bars import series_window
from tidemark.operators.samples import QUANTILES
from tidemark.schemas import MODEL_INPUTS

#: Values that a sketch keeps at its widest level; ranks are then right to about 0.2 percent.
SKETCH_SIZE = 2000


def monthly_summaries(features: DataFrame, earlier: DataFrame | None = None,
                      inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """One row per ticker, month and input: ``n``, ``sketch`` and ``last``.

    With ``earlier`` summaries, ``features`` needs to hold only later months; their
    leading gaps take the last known value from there.
    """
    upto = series_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = features.select("ticker", "date", F.trunc("date", "month").alias("month"), *[F.col(c).cast("double") for c in inputs])
    if earlier is None:
        rows = rows.withColumn("known", F.create_map().cast("map<string,double>"))
    else:
        newest = earlier.groupBy("ticker", "feature").agg(F.max_by("last", "month").alias("last"))
        known = newest.groupBy("ticker").agg(F.map_from_entries(F.collect_list(F.struct("feature", "last"))).alias("known"))
        rows = rows.join(known, "ticker", "left")
    filled = rows.select("ticker", "date", "month", *[
        F.coalesce(F.last(c, ignorenulls=True).over(upto), F.try_element_at("known", F.lit(c))).alias(c) for c in inputs])
    wide = filled.groupBy("ticker", "month").agg(*[
        F.struct(F.lit(c).alias("feature"), F.count(c).alias("n"), F.kll_sketch_agg_double(c, SKETCH_SIZE).alias("sketch"),
                 F.max_by(c, "date").alias("last")).alias(c)
        for c in inputs])
    return wide.select("ticker", "month", F.inline(F.array(*inputs)))


def scalers_by_month(summaries: DataFrame) -> DataFrame:
    """Per ticker, month and input, the scaler over all values up to the month's end.

    Quantiles are values of the series; their ranks are approximate once there are more
    values than a sketch keeps. Without any value they are NULL. A zero range scales by 1.
    """
    upto = Window.partitionBy("ticker", "feature").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = summaries.select(
        "ticker", "month", "feature", F.sum("n").over(upto).alias("n"),
        F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("sketch"))).over(upto).alias("all"))
    low, middle, high = (F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("all", F.lit(p))) for p in QUANTILES)
    found = merged.select("ticker", "month", "feature", "n", low.alias("q25"), middle.alias("center"), high.alias("q75"))
    spread = F.col("q75") - F.col("q25")
    return found.withColumn("scale", F.when(spread == 0, 1.0).otherwise(spread))
