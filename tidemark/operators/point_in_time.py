"""Features as they were known on the day they describe.

A day's forecaster runs at six in the morning (UTC) of the next calendar day and
sees what had landed by then. Most bars land in time and are never restated, so a
ticker's history falls into few *periods*, each starting on the day on which a late
or restated bar is first seen. Within a period the known past doesn't change, and the
usual window features apply to it.

A period needs only as much of the past as its windows reach, so the rows stay close
to one per bar, however long the history and however many bars land late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import nan_to_null
from tidemark.functions.time import utc_day
from tidemark.operators import bars as B
from tidemark.operators.sentiment import daily_sentiment, merge_sentiment_prices
from tidemark.schemas import FEATURE_COLUMNS
from tidemark.session import checkpointed
from tidemark.sources.prices import PRICE_FIELDS, latest_bars

TARGETS = ("target_next_day_change", "target_next_day_up")
ALWAYS = "0001-01-01"


def first_seen(landed: Column) -> Column:
    """The first day whose forecaster sees what landed at this instant."""
    return utc_day(landed - F.expr("INTERVAL 6 HOURS"))


def bar_versions(prices: DataFrame) -> DataFrame:
    """Each bar as every forecaster saw it: one row per ticker, day and day ``seen`` of a new version."""
    seen = F.greatest("trade_date", first_seen(F.col("fetched_at")))
    newest = prices.groupBy("ticker", F.col("trade_date").alias("date"), seen.alias("seen")).agg(
        *[F.max_by(f, "fetched_at").alias(f) for f in PRICE_FIELDS])
    return newest.select("ticker", "date", "seen", *[nan_to_null(f).alias(f) for f in PRICE_FIELDS[:4]], "volume")


def periods(versions: DataFrame, rows: int = max(B.MA_WINDOWS) + 1) -> DataFrame:
    """Per ticker, the spans of days ``[since, until)`` in which no late version turns up.

    Features from ``since`` on need the bars from ``reach`` on, all bars if it is NULL,
    and those up to ``head``, which fix where the ticker's history starts. Both are
    counted in bars that were in time and complete in every version: these bound the
    windows and the gaps to bridge, whatever else lands.
    """
    complete = F.col("close").isNotNull() & F.col("volume").isNotNull()
    solid = versions.groupBy("ticker", "date").agg(
        F.min("seen").alias("first"), F.bool_and(complete).alias("complete")
    ).where((F.col("first") == F.col("date")) & F.col("complete"))
    by_day = Window.partitionBy("ticker").orderBy("date")
    solid = solid.select("ticker", "date", F.lag("date", rows - 1).over(by_day).alias("back"),
                         F.when(F.row_number().over(by_day) == 2, F.col("date")).alias("second"))
    late = F.when(F.col("seen") > F.col("date"), F.col("seen")).otherwise(F.lit(ALWAYS).cast("date"))
    starts = versions.select("ticker", late.alias("date")).distinct().withColumn("start", F.lit(True))
    # A period's first day comes before the bar of that day, so that only earlier bars count.
    so_far = Window.partitionBy("ticker").orderBy("date", F.col("start").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    marked = starts.unionByName(solid, allowMissingColumns=True).select(
        "ticker", "date", "start", F.max("back").over(so_far).alias("reach"), F.max("second").over(so_far).alias("head"))
    return marked.where("start").select(
        "ticker", F.col("date").alias("since"), F.lead("date").over(by_day).alias("until"), "reach", "head")


def bars_by_period(versions: DataFrame) -> DataFrame:
    """For every period, the bars that its features need, as known in it."""
    spans = periods(versions)
    needed = (
        (F.col("until").isNull() | (F.col("seen") < F.col("until")))
        & (F.col("reach").isNull() | (F.col("date") >= F.col("reach")) | (F.col("date") <= F.col("head")))
    )
    known = versions.join(spans, "ticker").where(needed)
    return known.groupBy("ticker", "since", "date").agg(*[F.max_by(f, "seen").alias(f) for f in PRICE_FIELDS])


def scores_in_time(articles: DataFrame, scores: DataFrame) -> DataFrame:
    """The scores that were there when the forecaster of their article's day ran."""
    days = articles.select("ingest_seq", utc_day(F.col("published_at")).alias("__day"))
    return scores.join(days, "ingest_seq").where(first_seen(F.col("scored_at")) <= F.col("__day")).select(*scores.columns)


def point_in_time_features(prices: DataFrame, articles: DataFrame, scores: DataFrame) -> DataFrame:
    """The feature table in which every row holds what was known on its day.

    A day whose bar came too late has no row, but the bar counts in the windows of days
    from its landing on. Only the targets come from all bars.
    """
    daily = daily_sentiment(articles, scores_in_time(articles, scores))
    bars = bars_by_period(checkpointed(bar_versions(prices)))
    known = B.add_ml_features(merge_sentiment_prices(bars, daily), ("ticker", "since")).where(
        F.col("date") >= F.col("since")).drop("since", *TARGETS)
    targets = B.next_day_targets(B.drop_first_bar(B.price_returns(latest_bars(prices, ("close",)))))
    return known.join(targets.select("ticker", "date", *TARGETS), ["ticker", "date"]).select(*FEATURE_COLUMNS)
