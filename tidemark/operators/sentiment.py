"""Sentiment scores: the latest complete score per article, the articles the
scorer must still see, coverage checks and the daily aggregate joined to bars.

Scores are keyed by ``ingest_seq``; collapsing them to the latest complete row
per article is a grouped ``max_by`` with map-side partial aggregation, done
before any join so the join sees one row per article.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scores import SENTIMENT_LABELS, score_columns
from tidemark.functions.text import combine_text, has_visible_text
from tidemark.functions.time import utc_day
from tidemark.operators.articles import filter_english, first_arrivals


def scores_to_columns(scores: DataFrame) -> DataFrame:
    """One row per ``(ingest_seq, scored_at)`` with the three probabilities.

    Labels match after lower-casing, in any entry order; values pass
    unchanged, without renormalising.
    """
    distinct = scores.groupBy("ingest_seq", "scored_at").agg(
        F.first("model").alias("model"), F.first("scores").alias("scores")
    )
    return distinct.select("ingest_seq", "scored_at", "model", *score_columns(F.col("scores")))


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per article, the three probabilities of its latest row with scores.

    The label lists are spread into doubles first, so the selection is three
    ``max_by`` over fixed-width values: a hash aggregate with a map-side
    partial step. Rows equal in ``(ingest_seq, scored_at)`` are equal, so each
    column comes from the same latest row.
    """
    spread = scores.where(F.col("scores").isNotNull()).select(
        "ingest_seq", "scored_at", *score_columns(F.col("scores"))
    )
    return spread.groupBy("ingest_seq").agg(*[F.max_by(c, "scored_at").alias(c) for c in SENTIMENT_LABELS])


def apply_latest_scores(articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Every article row with its UTC publication day and latest scores."""
    joined = articles.join(latest_scores(scores), "ingest_seq", "left")
    return joined.select(
        *articles.columns, utc_day(F.col("published_at")).alias("published_date"), *SENTIMENT_LABELS
    )


def articles_to_score(articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Articles without a complete score whose combined text is not blank."""
    scored = apply_latest_scores(articles, scores)
    incomplete = F.col("positive").isNull() | F.col("neutral").isNull() | F.col("negative").isNull()
    with_text = scored.where(incomplete).select("ingest_seq", "ticker", combine_text().alias("text"))
    return with_text.where(has_visible_text(F.col("text")))


def blank_text_articles(articles: DataFrame) -> DataFrame:
    """Articles whose combined text holds nothing but white space."""
    return articles.where(~has_visible_text(combine_text())).select("ingest_seq", "ticker")


def daily_sentiment(articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Mean probabilities per ticker and UTC publication day.

    Articles are deduplicated first (lowest ``ingest_seq``), then only
    English ones count: the English rows are semi-joined to the winning
    ``ingest_seq`` of every key, whatever its language. A day whose articles are all unscored still gives a
    row, with NULLs. The group key includes the day, so a ticker drawing much
    of the news still spreads over many reducers.
    """
    english = filter_english(articles).where(F.col("published_at").isNotNull())
    keyed = english.select("ingest_seq", "ticker", utc_day(F.col("published_at")).alias("date"))
    kept = keyed.join(first_arrivals(articles), "ingest_seq", "left_semi")
    joined = kept.join(latest_scores(scores), "ingest_seq", "left")
    return joined.groupBy("ticker", "date").agg(*[F.avg(c).alias(c) for c in SENTIMENT_LABELS])


def merge_sentiment_prices(bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Bars left-joined to daily sentiment by ticker and day.

    Days without news get NULLs and news on non-trading days is dropped; the
    row count equals the bar count.
    """
    return bars.join(daily, ["ticker", "date"], "left")


def score_coverage(articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Per ticker: articles, how many have a complete score row, and both
    coverage tests (by count of scored keys, and exactly).

    ``ingest_seq`` is unique among articles, so counting joined rows counts
    distinct keys.
    """
    per_article = scores.groupBy("ingest_seq").agg(
        F.max(F.col("scores").isNotNull()).alias("has_scores")
    )
    joined = articles.select("ingest_seq", "ticker").join(per_article, "ingest_seq", "left")
    counts = joined.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.coalesce(F.col("has_scores"), F.lit(False))).alias("scored"),
        F.count_if(F.col("has_scores").isNotNull()).alias("keys_in_scores"),
    )
    return counts.select(
        "ticker", "articles", "scored",
        (F.col("articles") - F.col("scored")).alias("unscored"),
        (F.col("keys_in_scores") >= F.col("articles")).alias("covered_by_count"),
        (F.col("articles") == F.col("scored")).alias("fully_covered"),
    )


def missing_score_counts(articles: DataFrame, scores: DataFrame) -> DataFrame:
    """Per ticker, rows still missing each probability (unscored rows count)."""
    scored = apply_latest_scores(articles, scores)
    return scored.groupBy("ticker").agg(
        *[F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in SENTIMENT_LABELS]
    )
