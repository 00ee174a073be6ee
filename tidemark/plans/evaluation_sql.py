"""Reference SQL (DuckDB dialect) for the forecast evaluation queries."""

from __future__ import annotations

from tidemark.plans.features_sql import BAR_CHANGES_CTE

PAIRS_CTE = "WITH " + BAR_CHANGES_CTE + """,
fc AS (
  SELECT DISTINCT ON (run_id, ticker, target_date) run_id, ticker, target_date, prediction
  FROM forecasts WHERE prediction IS NOT NULL
),
pairs AS (
  SELECT f.run_id, f.ticker, f.target_date, c.returns AS y, f.prediction
  FROM fc f JOIN changes c ON c.ticker = f.ticker AND c.date = f.target_date
  WHERE c.returns IS NOT NULL
)"""

METRICS_CTE = PAIRS_CTE + """,
base AS (
  SELECT run_id, ticker, count(*) AS n,
         avg(abs(y - prediction)) AS mae,
         avg((y - prediction) * (y - prediction)) AS mse,
         sum((y - prediction) * (y - prediction)) AS sse,
         min(y) AS ymin, max(y) AS ymax, avg(y) AS ybar,
         100.0::DOUBLE * avg(CASE WHEN (y > 0) = (prediction > 0) THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)
           AS directional_accuracy
  FROM pairs GROUP BY run_id, ticker
),
sst AS (
  SELECT p.run_id, p.ticker, sum((p.y - b.ybar) * (p.y - b.ybar)) AS sst
  FROM pairs p JOIN base b ON p.run_id = b.run_id AND p.ticker = b.ticker
  GROUP BY p.run_id, p.ticker
),
metrics AS (
  SELECT b.run_id, b.ticker, b.n, b.mae, b.mse, sqrt(b.mse) AS rmse,
         CASE WHEN b.n < 2 THEN NULL
              WHEN b.ymin = b.ymax THEN CASE WHEN b.sse = 0 THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END
              ELSE 1.0::DOUBLE - b.sse / s.sst END AS r2,
         b.directional_accuracy
  FROM base b JOIN sst s ON b.run_id = s.run_id AND b.ticker = s.ticker
)"""

FORECAST_RESIDUALS_SQL = PAIRS_CTE + """
SELECT run_id, ticker, target_date, y, prediction, y - prediction AS residual FROM pairs
"""

REGRESSION_METRICS_SQL = METRICS_CTE + "\nSELECT run_id, ticker, n, mae, mse, rmse, r2 FROM metrics"

DIRECTIONAL_ACCURACY_SQL = METRICS_CTE + "\nSELECT run_id, ticker, n, directional_accuracy FROM metrics"

MEAN_RUN_METRICS_SQL = METRICS_CTE + """
SELECT run_id, count(*) AS tickers, avg(mae) AS mae, avg(mse) AS mse, avg(rmse) AS rmse, avg(r2) AS r2,
       avg(directional_accuracy) AS directional_accuracy
FROM metrics GROUP BY run_id
"""

RESIDUAL_HISTOGRAM_SQL = PAIRS_CTE + """,
res AS (SELECT run_id, y - prediction AS r FROM pairs),
st AS (
  SELECT run_id,
         CASE WHEN min(r) = max(r) THEN min(r) - 0.5::DOUBLE ELSE min(r) END AS lo,
         CASE WHEN min(r) = max(r) THEN max(r) + 0.5::DOUBLE ELSE max(r) END AS hi
  FROM res GROUP BY run_id
),
edges AS (SELECT run_id, lo, (hi - lo) / 50.0::DOUBLE AS w FROM st),
binned AS (
  SELECT r.run_id, least(CAST(floor((r.r - e.lo) / e.w) AS BIGINT), 49) AS bin
  FROM res r JOIN edges e ON r.run_id = e.run_id
),
cnt AS (SELECT run_id, bin, count(*) AS c FROM binned GROUP BY run_id, bin)
SELECT e.run_id, CAST(b.bin AS INTEGER) AS bin, e.lo + b.bin * e.w AS lower, e.lo + (b.bin + 1) * e.w AS upper,
       coalesce(c.c, 0) AS count
FROM edges e CROSS JOIN range(50) b(bin)
LEFT JOIN cnt c ON c.run_id = e.run_id AND c.bin = b.bin
"""

RECENT_MAE_SQL = PAIRS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, ticker ORDER BY target_date DESC) AS rn,
         count(*) OVER (PARTITION BY run_id, ticker) AS n
  FROM pairs
)
SELECT run_id, ticker, min(target_date) AS from_date, avg(abs(y - prediction)) AS recent_mae
FROM ranked WHERE n > 10 AND rn <= 10 GROUP BY run_id, ticker
"""

DOWNSAMPLE_FORECASTS_SQL = PAIRS_CTE + """,
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, ticker ORDER BY target_date) - 1 AS pos,
         count(*) OVER (PARTITION BY run_id, ticker) AS n
  FROM pairs
),
long_groups AS (SELECT DISTINCT run_id, ticker, n FROM numbered WHERE n > 200),
picks AS (
  SELECT run_id, ticker, CAST(floor(i * ((n - 1) / 199.0::DOUBLE)) AS BIGINT) AS pos
  FROM long_groups, range(199) t(i)
  UNION
  SELECT run_id, ticker, n - 1 FROM long_groups
)
SELECT x.run_id, x.ticker, x.target_date, CAST(x.pos AS INTEGER) AS pos, x.y, x.prediction
FROM numbered x
WHERE x.n <= 200 OR EXISTS (SELECT 1 FROM picks p WHERE p.run_id = x.run_id AND p.ticker = x.ticker AND p.pos = x.pos)
"""

SELECT_BEST_RUN_SQL = PAIRS_CTE + """,
losses AS (
  SELECT run_id, ticker,
         avg(CASE WHEN abs(y - prediction) <= 1 THEN (y - prediction) * (y - prediction) / 2.0::DOUBLE
                  ELSE abs(y - prediction) - 0.5::DOUBLE END) AS loss,
         count(*) AS n
  FROM pairs GROUP BY run_id, ticker
)
SELECT ticker, run_id, loss, n FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY loss, run_id) AS rn FROM losses) WHERE rn = 1
"""

HISTORICAL_FIT_SQL = "WITH " + BAR_CHANGES_CTE + """,
last90 AS (
  SELECT ticker, date, close, returns FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rk FROM changes) WHERE rk <= 90
),
chosen AS (
  SELECT ticker, run_id FROM (
    SELECT ticker, run_id, row_number() OVER (PARTITION BY ticker ORDER BY made_at DESC, run_id DESC) AS rk
    FROM forecasts) WHERE rk = 1
),
fc AS (SELECT DISTINCT ON (run_id, ticker, target_date) run_id, ticker, target_date, prediction FROM forecasts)
SELECT l.ticker, l.date, l.close, l.returns, f.prediction AS fitted
FROM last90 l LEFT JOIN chosen c ON c.ticker = l.ticker
LEFT JOIN fc f ON f.run_id = c.run_id AND f.ticker = l.ticker AND f.target_date = l.date
"""

FORECAST_STRATEGY_RETURNS_SQL = PAIRS_CTE + """,
days AS (
  SELECT run_id, target_date, count(*) AS tickers, count(*) FILTER (prediction > 0) AS held,
         coalesce(avg(y) FILTER (prediction > 0), 0) AS strategy_return, avg(y) AS market_return
  FROM pairs GROUP BY run_id, target_date
)
SELECT *, product(1 + strategy_return) OVER upto - 1 AS strategy_growth, product(1 + market_return) OVER upto - 1 AS market_growth
FROM days WINDOW upto AS (PARTITION BY run_id ORDER BY target_date)
"""
