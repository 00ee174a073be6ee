"""Forecast evaluation jobs over stored forecasts and realised returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import session
from tidemark.operators import bars as B
from tidemark.operators import evaluation as E
from tidemark.sources.prices import latest_bars
from tidemark.sources.tables import read_table


def realised_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and session day: close and its bridged return."""
    session.prepare(spark)
    return B.price_returns(latest_bars(read_table(spark, data_dir, "prices"), ("close",)))


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.forecast_pairs(read_table(spark, data_dir, "forecasts"), realised_returns(spark, data_dir))


def forecast_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast with the realised return of its day and the error."""
    return E.forecast_residuals(_pairs(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, RMSE and R squared per run and ticker."""
    return E.regression_metrics(_pairs(spark, data_dir))


def directional_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of correct sign calls per run and ticker."""
    return E.directional_accuracy(_pairs(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's residuals in 50 equal-width bins."""
    return E.residual_histogram(_pairs(spark, data_dir))


def mean_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the unweighted mean of its per-ticker metrics."""
    return E.mean_run_metrics(_pairs(spark, data_dir))


def recent_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE of the ten latest forecasts per run and ticker."""
    return E.recent_mae(_pairs(spark, data_dir))


def downsample_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's actual-versus-forecast series thinned to 200 points."""
    return E.downsample(_pairs(spark, data_dir))


def select_best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the run with the least Huber loss on realised returns."""
    return E.select_best_run(_pairs(spark, data_dir))


def historical_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 90 bars per ticker with the latest run's fitted returns."""
    return E.historical_fit(realised_returns(spark, data_dir), read_table(spark, data_dir, "forecasts"))


def forecast_strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and day, the return of holding what it forecast to rise, and its growth."""
    return E.strategy_returns(_pairs(spark, data_dir))
