"""Reference SQL (DuckDB dialect) for what the streaming jobs converge to."""

from __future__ import annotations

from tidemark.plans.evaluation_sql import METRICS_CTE
from tidemark.plans.features_sql import SENTIMENT_CTE
from tidemark.plans.news_sql import REFRESH_ARTICLES_SQL
from tidemark.plans.prices_sql import MERGE_PRICE_BARS_SQL

# Streaming pages in landing order numbers new articles as a one-shot refresh does.
STREAM_ARTICLE_INGEST_SQL = REFRESH_ARTICLES_SQL

STREAM_PRICE_BARS_SQL = (
    "SELECT ticker, trade_date, open, high, low, close, volume, fetched_at FROM (" + MERGE_PRICE_BARS_SQL + ")"
)

STREAM_DAILY_SENTIMENT_SQL = "WITH " + SENTIMENT_CTE + "\nSELECT ticker, date, positive, neutral, negative FROM daily"

STREAM_FORECAST_METRICS_SQL = METRICS_CTE + """
SELECT run_id, ticker, n, mae, mse, rmse, r2, directional_accuracy FROM metrics
"""
