"""Dashboard report jobs over the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import reports as R
from tidemark.plans.evaluation import realised_returns
from tidemark.plans.features import feature_frame


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, date range, missing cells and model inputs per ticker."""
    return R.dataset_summary(feature_frame(spark, data_dir))


def latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest close, change in money and percent, and latest return."""
    return R.latest_quote(feature_frame(spark, data_dir))


def recent_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last ten trading days with rounded close and return."""
    return R.recent_data(feature_frame(spark, data_dir))


def price_chart_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 90 trading days with close, return and direction."""
    return R.price_chart_window(feature_frame(spark, data_dir))


def return_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar with a known return labelled up or down."""
    return R.return_direction(realised_returns(spark, data_dir))


def sentiment_return_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, how daily net sentiment lines up with the next session's return."""
    from tidemark.operators.signals import sentiment_return_signal as signal

    return signal(feature_frame(spark, data_dir))


def news_session_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and session day, same-day news and news from closed-market days."""
    from tidemark import session
    from tidemark.operators.signals import news_session_volume as volume
    from tidemark.sources.prices import latest_bars
    from tidemark.sources.tables import read_table

    session.prepare(spark)
    bars = latest_bars(read_table(spark, data_dir, "prices"), ("close",))
    return volume(bars, read_table(spark, data_dir, "articles"))
