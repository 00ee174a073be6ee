"""The daily feature table and the bar-level queries it is built from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.operators import bars as B
from tidemark.operators import point_in_time
from tidemark.operators.refresh import feature_changes
from tidemark.operators.sentiment import daily_sentiment, merge_sentiment_prices
from tidemark.schemas import FEATURE_COLUMNS
from tidemark.sources import feature_table
from tidemark.sources.prices import latest_bars
from tidemark.sources.tables import read_partitioned, read_table, write_partitioned

REFRESH_SINCE = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)


def _bars(spark: SparkSession, data_dir: str, fields: tuple[str, ...] = ("open", "high", "low", "close", "volume")) -> DataFrame:
    session.prepare(spark)
    return latest_bars(read_table(spark, data_dir, "prices"), fields)


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table as a lazy plan: clean bars, daily sentiment, left
    join, then every derived column."""
    session.prepare(spark)
    bars = _bars(spark, data_dir)
    daily = daily_sentiment(read_table(spark, data_dir, "articles"), read_table(spark, data_dir, "sentiment_scores"))
    return B.add_ml_features(merge_sentiment_prices(bars, daily))


def materialized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table computed once and checkpointed to the shared folder,
    for jobs that read it several times. The checkpoint keeps the ticker
    partitioning and date ordering, so later per-ticker windows do not
    shuffle again."""
    return session.checkpointed(feature_frame(spark, data_dir))


def store_features(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Write the feature table partitioned by ticker; return it read back."""
    path = session.new_output_dir(spark, "features")
    schema = features.schema
    write_partitioned(features, path)
    return read_partitioned(spark, path, schema, FEATURE_COLUMNS)


def daily_market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every ticker and trading day: return, trend, volatility, news
    sentiment and whether the price rose the next day. Stored by ticker."""
    return store_features(spark, feature_frame(spark, data_dir))


def features_before(spark: SparkSession, data_dir: str, moment: dt.datetime) -> DataFrame:
    """The feature table as it stood at ``moment``: later bars and scores left out."""
    session.prepare(spark)
    prices = read_table(spark, data_dir, "prices").where(F.col("fetched_at") < F.lit(moment))
    scores = read_table(spark, data_dir, "sentiment_scores").where(F.col("scored_at") < F.lit(moment))
    daily = daily_sentiment(read_table(spark, data_dir, "articles"), scores)
    return B.add_ml_features(merge_sentiment_prices(latest_bars(prices), daily))


def update_features(spark: SparkSession, path: str, data_dir: str, since: dt.datetime) -> DataFrame:
    """Merge what landed from ``since`` on into the feature table at ``path``; return the changed rows."""
    schema = feature_frame(spark, data_dir).schema
    stored = feature_table.current(spark, path, schema)
    changes = session.checkpointed(feature_changes(
        stored, read_table(spark, data_dir, "prices"), read_table(spark, data_dir, "articles"),
        read_table(spark, data_dir, "sentiment_scores"), since))
    feature_table.merge(changes.drop("change"), path)
    return changes


def refresh_feature_table(spark: SparkSession, data_dir: str, since: dt.datetime = REFRESH_SINCE) -> DataFrame:
    """Store the feature table as of ``since``, bring it up to date, and report every row that changed."""
    path = session.new_output_dir(spark, "feature-table")
    feature_table.create(features_before(spark, data_dir, since), path)
    return update_features(spark, path, data_dir, since)


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table as each day's forecaster saw it: only the targets know later bars."""
    session.prepare(spark)
    tables = [read_table(spark, data_dir, name) for name in ("prices", "articles", "sentiment_scores")]
    return store_features(spark, point_in_time.point_in_time_features(*tables))


def merge_sentiment_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars with that day's mean news sentiment (NULL without news)."""
    bars = _bars(spark, data_dir)
    daily = daily_sentiment(read_table(spark, data_dir, "articles"), read_table(spark, data_dir, "sentiment_scores"))
    return merge_sentiment_prices(bars, daily).select(
        "ticker", "date", "open", "high", "low", "close", "volume", "positive", "neutral", "negative"
    )


def price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily relative close change per bar, gaps bridged by the last close."""
    return B.price_returns(_bars(spark, data_dir, ("close",))).select(
        "ticker", "date", "close", "returns", "price_change_abs"
    )


def volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily relative change in traded volume per bar."""
    return B.volume_change(_bars(spark, data_dir, ("volume",))).select("ticker", "date", "volume", "volume_change")


def drop_first_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars without each ticker's first, with returns computed beforehand."""
    df = B.price_returns(_bars(spark, data_dir, ("close",)))
    return B.drop_first_bar(df, position="pos").select("ticker", "date", "returns", "pos")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 5, 10 and 20 bar means of close and the close's ratio to each."""
    df = B.drop_first_bar(_bars(spark, data_dir, ("close",)))
    return B.moving_averages(df).select(
        "ticker", "date", "ma_5", "ma_10", "ma_20", "price_to_ma_5", "price_to_ma_10", "price_to_ma_20"
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 5 and 10 bar sample standard deviation of close."""
    df = B.drop_first_bar(_bars(spark, data_dir, ("close",)))
    return B.rolling_volatility(df).select("ticker", "date", "volatility_5", "volatility_10")


def next_day_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bar's next-bar return and up label, the forecasting target."""
    df = B.drop_first_bar(B.price_returns(_bars(spark, data_dir, ("close",))))
    return B.next_day_targets(df).select(
        "ticker", "date", "returns", "target_next_day_change", "target_next_day_up"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the first kept bar and the weekday, per bar."""
    df = B.drop_first_bar(_bars(spark, data_dir, ("close",)))
    return B.calendar_features(df).select("ticker", "date", "days_since_start", "day_of_week")


def hl_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intraday range of each bar relative to its close."""
    return B.hl_spread(_bars(spark, data_dir, ("high", "low", "close"))).select("ticker", "date", "hl_spread")


