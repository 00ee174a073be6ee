"""Reference SQL (DuckDB dialect) for the dashboard report queries."""

from __future__ import annotations

from tidemark.plans.features_sql import BAR_CHANGES_CTE, FEATURE_ROWS_CTE
from tidemark.schemas import FEATURE_COLUMNS, MODEL_INPUTS

_SPLITTER = "134217729.0::DOUBLE"


def round_half_even_sql(x: str, digits: int) -> str:
    """Exact ties-to-even rounding of a double, as ``round_half_even`` does it."""
    scale = float(10 ** digits)
    c = 134217729.0 * scale
    s_hi = c - (c - scale)
    s_lo = scale - s_hi
    a = f"abs({x})"
    p = f"({a} * {scale!r}::DOUBLE)"
    cc = f"({a} * {_SPLITTER})"
    a_hi = f"({cc} - ({cc} - {a}))"
    a_lo = f"({a} - {a_hi})"
    err = (f"((({a_hi} * {s_hi!r}::DOUBLE - {p}) + {a_hi} * {s_lo!r}::DOUBLE + {a_lo} * {s_hi!r}::DOUBLE)"
           f" + {a_lo} * {s_lo!r}::DOUBLE)")
    whole = f"floor({p})"
    frac = f"({p} - {whole})"
    up = (f"({frac} > 0.5::DOUBLE OR ({frac} = 0.5::DOUBLE AND ({err} > 0.0::DOUBLE OR "
          f"({err} = 0.0::DOUBLE AND CAST({whole} AS BIGINT) % 2 = 1))))")
    r = f"(({whole} + CASE WHEN {up} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) / {scale!r}::DOUBLE)"
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) OR {p} >= 4503599627370496.0::DOUBLE THEN {x} "
            f"WHEN {x} < 0 THEN -{r} ELSE {r} END")


_NULL_CELLS = " + ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in FEATURE_COLUMNS)

DATASET_SUMMARY_SQL = FEATURE_ROWS_CTE + f"""
SELECT ticker, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       CAST(sum({_NULL_CELLS}) AS BIGINT) AS null_cells, CAST({len(MODEL_INPUTS)} AS INTEGER) AS features
FROM features GROUP BY ticker
"""

LATEST_QUOTE_SQL = FEATURE_ROWS_CTE + """,
q AS (
  SELECT ticker, date, close, returns,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close,
         row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rk,
         count(*) OVER (PARTITION BY ticker) AS n
  FROM features
)
SELECT ticker, date, close,
       CASE WHEN n = 1 THEN 0.0::DOUBLE ELSE close - prev_close END AS change,
       CASE WHEN n = 1 THEN 0.0::DOUBLE WHEN prev_close = 0 THEN NULL
            ELSE (close - prev_close) / prev_close * 100.0::DOUBLE END AS change_pct,
       coalesce(returns, 0.0::DOUBLE) AS last_return
FROM q WHERE rk = 1
"""

RECENT_DATA_SQL = FEATURE_ROWS_CTE + f""",
last10 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rk FROM features)
  WHERE rk <= 10
)
SELECT ticker, date, {round_half_even_sql('close', 2)} AS close, {round_half_even_sql('returns', 6)} AS returns, volume
FROM last10
"""

PRICE_CHART_WINDOW_SQL = FEATURE_ROWS_CTE + """,
last90 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rk FROM features)
  WHERE rk <= 90
)
SELECT ticker, date, close, returns,
       CASE WHEN returns IS NULL THEN NULL WHEN returns < 0 THEN 'down' ELSE 'up' END AS direction
FROM last90
"""

RETURN_DIRECTION_SQL = "WITH " + BAR_CHANGES_CTE + """
SELECT ticker, date, returns, CASE WHEN returns < 0 THEN 'down' ELSE 'up' END AS direction
FROM changes WHERE returns IS NOT NULL
"""

SENTIMENT_RETURN_SIGNAL_SQL = FEATURE_ROWS_CTE + """,
rows AS (
  SELECT ticker, positive - negative AS net, positive, target_next_day_change AS nxt FROM features
  WHERE positive - negative IS NOT NULL AND target_next_day_change IS NOT NULL
)
SELECT ticker, count(*) AS days, corr(net, nxt) AS net_corr, corr(positive, nxt) AS positive_corr,
       avg(CASE WHEN net > 0 THEN nxt END) AS next_return_after_positive,
       avg(CASE WHEN net < 0 THEN nxt END) AS next_return_after_negative,
       100.0::DOUBLE * avg(CASE WHEN (net > 0) = (nxt > 0) THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS sign_agreement
FROM rows GROUP BY ticker
"""

NEWS_SESSION_VOLUME_SQL = "WITH " + BAR_CHANGES_CTE + """,
dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, title, published_at ORDER BY ingest_seq) AS rn
    FROM articles) WHERE rn = 1
),
news_days AS (
  SELECT ticker, CAST(timezone('UTC', published_at) AS DATE) AS day, count(*) AS n
  FROM dedup WHERE language = 'en' AND published_at IS NOT NULL GROUP BY 1, 2
),
assigned AS (
  SELECT d.ticker, d.day, d.n,
         (SELECT min(c.date) FROM changes c WHERE c.ticker = d.ticker AND c.date >= d.day) AS session
  FROM news_days d
),
sessions AS (SELECT DISTINCT ticker, date FROM changes)
SELECT s.ticker, s.date,
       CAST(coalesce(sum(CASE WHEN a.day = s.date THEN a.n END), 0) AS BIGINT) AS articles,
       CAST(coalesce(sum(CASE WHEN a.day < s.date THEN a.n END), 0) AS BIGINT) AS carried_articles,
       CAST(coalesce(sum(a.n), 0) AS BIGINT) AS total_articles
FROM sessions s LEFT JOIN assigned a ON a.ticker = s.ticker AND a.session = s.date
  AND a.day >= (SELECT min(date) FROM sessions f WHERE f.ticker = s.ticker)
GROUP BY s.ticker, s.date
"""
