"""Sample-preparation jobs over the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import session
from tidemark.operators import samples as S
from tidemark.operators.scalers import monthly_summaries, scalers_by_month
from tidemark.plans.features import feature_frame, materialized_features

SERVING_LENGTH = 90
CV_LENGTH = 30
HORIZON = 1


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22 model inputs of each row as one vector, unfilled."""
    return S.feature_matrix(feature_frame(spark, data_dir))


def fill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled model inputs and target per row."""
    return S.fill_features(feature_frame(spark, data_dir))


def fit_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and interquartile range per ticker and model input."""
    return S.fit_robust_scaler(feature_frame(spark, data_dir))


def approx_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """The robust scaler from approximate quantiles, for very long histories."""
    out = S.fit_robust_scaler(feature_frame(spark, data_dir), approximate=True)
    return out.select("ticker", "feature", "q25", "center", "q75", "scale")


def monthly_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The robust scaler as of every month's end, from stored monthly summaries alone."""
    summaries = monthly_summaries(feature_frame(spark, data_dir))
    path = session.new_output_dir(spark, "monthly-summaries")
    summaries.write.partitionBy("month").parquet(path)
    return scalers_by_month(spark.read.schema(summaries.schema).parquet(path))


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled input vectors scaled by each ticker's robust scaler."""
    return S.robust_scale(feature_frame(spark, data_dir))


def make_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding 30-day windows of filled inputs with the next return."""
    return S.make_sequences(feature_frame(spark, data_dir), CV_LENGTH, HORIZON)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation or test for each 90-day sample, in time order."""
    return S.chronological_split(feature_frame(spark, data_dir), SERVING_LENGTH)


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, how many 90-day samples fall in each split."""
    return S.split_sizes(feature_frame(spark, data_dir), SERVING_LENGTH)


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding time-series folds per ticker with their sample counts."""
    return S.expanding_folds(feature_frame(spark, data_dir), 5, CV_LENGTH)


def latest_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest scaled 90-day window per ticker, ending on its last bar."""
    return S.latest_sequence(feature_frame(spark, data_dir), SERVING_LENGTH)


def prepare_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled 90-day windows with next-return targets, split 70/10/20 by time.

    Stores, next to each other in a new folder, the fitted scaler (feature
    order, centers, scales, window length and horizon) and the split sizes,
    then returns the samples.
    """
    features = materialized_features(spark, data_dir)
    folder = session.new_output_dir(spark, "samples")
    scaler = S.scaler_bundle(S.fit_robust_scaler(features), SERVING_LENGTH, HORIZON)
    scaler.write.mode("errorifexists").parquet(f"{folder}/scaler")
    S.split_sizes(features, SERVING_LENGTH).write.mode("errorifexists").parquet(f"{folder}/split_sizes")
    return S.prepare_samples(features, SERVING_LENGTH, HORIZON)
