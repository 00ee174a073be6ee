"""News as a trading signal: how daily sentiment lines up with the next
session's return, and how much news each session absorbs, including news
published while the market was closed (which the daily join drops)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import utc_day
from tidemark.operators.articles import filter_english, first_arrivals


def sentiment_return_signal(features: DataFrame) -> DataFrame:
    """Per ticker, over days with sentiment and a known next-day return:
    the Pearson correlation of net sentiment (positive - negative) and of
    positive sentiment with the next return, the mean next return after
    net-positive and net-negative days, and how often their signs agree
    (zero counting as not up on both sides)."""
    net = F.col("positive") - F.col("negative")
    nxt = F.col("target_next_day_change")
    rows = features.where(net.isNotNull() & nxt.isNotNull()).select(
        "ticker", net.alias("net"), F.col("positive"), nxt.alias("nxt")
    )
    return rows.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("days"),
        F.corr("net", "nxt").alias("net_corr"),
        F.corr("positive", "nxt").alias("positive_corr"),
        F.avg(F.when(F.col("net") > 0, F.col("nxt"))).alias("next_return_after_positive"),
        F.avg(F.when(F.col("net") < 0, F.col("nxt"))).alias("next_return_after_negative"),
        (F.avg(((F.col("net") > 0) == (F.col("nxt") > 0)).cast("double")) * F.lit(100.0)).alias("sign_agreement"),
    )


def news_session_volume(bars: DataFrame, articles: DataFrame) -> DataFrame:
    """Per ticker and session day: English articles (deduplicated) published
    that UTC day, and those published after the previous session day but
    before this one, which a same-day join never sees.

    News days and session days form one timeline per ticker; each news day is
    assigned the next session on or after it by a running ``last`` over the
    timeline in descending date order, so the cost is linear in the timeline
    and no range join is needed. News after a ticker's last session is not
    counted.
    """
    english = filter_english(articles).where(F.col("published_at").isNotNull())
    kept = english.join(first_arrivals(articles), "ingest_seq", "left_semi")
    per_day = kept.groupBy("ticker", utc_day(F.col("published_at")).alias("date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    sessions = bars.select("ticker", "date").distinct()
    timeline = sessions.select("ticker", "date", F.lit(True).alias("is_session"), F.lit(0).cast("bigint").alias("n")).unionByName(
        per_day.select("ticker", "date", F.lit(False).alias("is_session"), "n")
    )
    back = Window.partitionBy("ticker").orderBy(F.col("date").desc(), F.col("is_session").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    assigned = timeline.select(
        "ticker", "date", "is_session", "n",
        F.last(F.when(F.col("is_session"), F.col("date")), ignorenulls=True).over(back).alias("session"),
        F.min(F.when(F.col("is_session"), F.col("date"))).over(Window.partitionBy("ticker")).alias("first"),
    ).where(F.col("session").isNotNull() & (F.col("date") >= F.col("first")))  # the first session has none before it
    counted = assigned.groupBy("ticker", "session").agg(
        F.sum(F.when(~F.col("is_session") & (F.col("date") == F.col("session")), F.col("n")).otherwise(0)).alias("same_day"),
        F.sum(F.when(~F.col("is_session") & (F.col("date") < F.col("session")), F.col("n")).otherwise(0)).alias("carried"),
    )
    return counted.select(
        "ticker", F.col("session").alias("date"),
        F.col("same_day").cast("bigint").alias("articles"),
        F.col("carried").cast("bigint").alias("carried_articles"),
        (F.col("same_day") + F.col("carried")).cast("bigint").alias("total_articles"),
    )
