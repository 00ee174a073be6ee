"""Reference SQL (DuckDB dialect) for the stored-bar queries."""

from __future__ import annotations

from tidemark.plans.features_sql import BARS_CTE

SCAN_PRICES_SQL = "WITH " + BARS_CTE.replace(
    "FROM prices GROUP BY", "FROM prices WHERE trade_date >= DATE '2024-01-01' AND trade_date < DATE '2025-07-01' GROUP BY"
) + "\nSELECT ticker, date, open, high, low, close, volume FROM bars"

MERGE_PRICE_BARS_SQL = """
SELECT ticker, trade_date,
       CASE WHEN isnan(arg_max_null(open, fetched_at)) THEN NULL ELSE arg_max_null(open, fetched_at) END AS open,
       CASE WHEN isnan(arg_max_null(high, fetched_at)) THEN NULL ELSE arg_max_null(high, fetched_at) END AS high,
       CASE WHEN isnan(arg_max_null(low, fetched_at)) THEN NULL ELSE arg_max_null(low, fetched_at) END AS low,
       CASE WHEN isnan(arg_max_null(close, fetched_at)) THEN NULL ELSE arg_max_null(close, fetched_at) END AS close,
       arg_max_null(volume, fetched_at) AS volume,
       max(fetched_at) AS fetched_at,
       CAST(count(DISTINCT fetched_at) - 1 AS INTEGER) AS restated
FROM prices GROUP BY ticker, trade_date
"""

PRICE_FRESHNESS_SQL = """
SELECT ticker, max(trade_date) AS last_date, max(trade_date) >= DATE '2025-06-30' AS fresh
FROM prices GROUP BY ticker
"""
