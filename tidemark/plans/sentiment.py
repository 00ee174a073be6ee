"""Sentiment jobs over the stored articles and the scorer's raw output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import session
from tidemark.functions.text import combine_text
from tidemark.operators import mentions
from tidemark.operators import sentiment as S
from tidemark.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    session.prepare(spark)
    return [read_table(spark, data_dir, n) for n in names]


def scores_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorer's label list spread into three probability columns."""
    (scores,) = _tables(spark, data_dir, "sentiment_scores")
    return S.scores_to_columns(scores)


def apply_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored article with its most recent complete scores."""
    articles, scores = _tables(spark, data_dir, "articles", "sentiment_scores")
    return S.apply_latest_scores(articles, scores)


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean news sentiment per ticker and UTC calendar day."""
    articles, scores = _tables(spark, data_dir, "articles", "sentiment_scores")
    return S.daily_sentiment(articles, scores).select("ticker", "date", "positive", "neutral", "negative")


def articles_to_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored articles the scorer must still see."""
    articles, scores = _tables(spark, data_dir, "articles", "sentiment_scores")
    return S.articles_to_score(articles, scores)


def blank_text_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored articles whose combined text is blank."""
    (articles,) = _tables(spark, data_dir, "articles")
    return S.blank_text_articles(articles)


def combine_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text the scorer reads for each stored article."""
    (articles,) = _tables(spark, data_dir, "articles")
    return articles.select("ingest_seq", combine_text().alias("text"))


def score_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, whether stored scores cover the stored articles."""
    articles, scores = _tables(spark, data_dir, "articles", "sentiment_scores")
    return S.score_coverage(articles, scores)


def missing_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, stored articles still missing each probability."""
    articles, scores = _tables(spark, data_dir, "articles", "sentiment_scores")
    return S.missing_score_counts(articles, scores)


def shared_news_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment in which an article counts for every company that its text names."""
    return mentions.shared_news_sentiment(*_tables(spark, data_dir, "articles", "companies", "sentiment_scores"))
