"""Evaluation and report jobs against their reference SQL."""

import pytest

from tests.helpers import assert_same_rows, data_dir, run_sql
from tidemark.plans import evaluation, evaluation_sql, reports, reports_sql

CASES = [
    ("forecast_residuals", evaluation.forecast_residuals, evaluation_sql.FORECAST_RESIDUALS_SQL, ["run_id", "ticker", "target_date"]),
    ("regression_metrics", evaluation.regression_metrics, evaluation_sql.REGRESSION_METRICS_SQL, ["run_id", "ticker"]),
    ("directional_accuracy", evaluation.directional_accuracy, evaluation_sql.DIRECTIONAL_ACCURACY_SQL, ["run_id", "ticker"]),
    ("residual_histogram", evaluation.residual_histogram, evaluation_sql.RESIDUAL_HISTOGRAM_SQL, ["run_id", "bin"]),
    ("mean_run_metrics", evaluation.mean_run_metrics, evaluation_sql.MEAN_RUN_METRICS_SQL, ["run_id"]),
    ("recent_mae", evaluation.recent_mae, evaluation_sql.RECENT_MAE_SQL, ["run_id", "ticker"]),
    ("downsample_forecasts", evaluation.downsample_forecasts, evaluation_sql.DOWNSAMPLE_FORECASTS_SQL, ["run_id", "ticker", "target_date"]),
    ("select_best_run", evaluation.select_best_run, evaluation_sql.SELECT_BEST_RUN_SQL, ["ticker"]),
    ("historical_fit", evaluation.historical_fit, evaluation_sql.HISTORICAL_FIT_SQL, ["ticker", "date"]),
    ("dataset_summary", reports.dataset_summary, reports_sql.DATASET_SUMMARY_SQL, ["ticker"]),
    ("latest_quote", reports.latest_quote, reports_sql.LATEST_QUOTE_SQL, ["ticker"]),
    ("recent_data", reports.recent_data, reports_sql.RECENT_DATA_SQL, ["ticker", "date"]),
    ("price_chart_window", reports.price_chart_window, reports_sql.PRICE_CHART_WINDOW_SQL, ["ticker", "date"]),
    ("return_direction", reports.return_direction, reports_sql.RETURN_DIRECTION_SQL, ["ticker", "date"]),
    ("sentiment_return_signal", reports.sentiment_return_signal, reports_sql.SENTIMENT_RETURN_SIGNAL_SQL, ["ticker"]),
    ("news_session_volume", reports.news_session_volume, reports_sql.NEWS_SESSION_VOLUME_SQL, ["ticker", "date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql, key):
    folder = data_dir(scale)
    actual = job(spark, folder).toPandas()
    expected = run_sql(sql, folder)
    assert_same_rows(actual, expected, key=key)
