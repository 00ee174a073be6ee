"""Reference SQL (DuckDB dialect) stating what the feature queries return.

Each constant is a full query over tables registered under their own names;
the tests run it and compare its rows with the Spark job's. The shared
pieces below are common table expressions the constants are built from.
"""

from __future__ import annotations

from tidemark.schemas import FEATURE_COLUMNS

# Clean bars: the latest landing per ticker and day; NaN becomes NULL.
BARS_CTE = """
raw_bars AS (
  SELECT ticker, trade_date,
         arg_max_null(open, fetched_at) AS open, arg_max_null(high, fetched_at) AS high,
         arg_max_null(low, fetched_at) AS low, arg_max_null(close, fetched_at) AS close,
         arg_max_null(volume, fetched_at) AS volume
  FROM prices GROUP BY ticker, trade_date
),
bars AS (
  SELECT ticker, trade_date AS date,
         CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
         CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
         CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
         CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
         volume
  FROM raw_bars
)"""

# Bars with bridged returns and volume changes, numbered per ticker.
BAR_CHANGES_CTE = BARS_CTE + """,
bridged AS (
  SELECT *,
    last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close_ff,
    last_value(CAST(volume AS DOUBLE) IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS volume_ff
  FROM bars
),
changes AS (
  SELECT *,
    CASE WHEN lag(close_ff) OVER (PARTITION BY ticker ORDER BY date) = 0 THEN NULL
         ELSE close_ff / lag(close_ff) OVER (PARTITION BY ticker ORDER BY date) - 1 END AS returns,
    CASE WHEN lag(volume_ff) OVER (PARTITION BY ticker ORDER BY date) = 0 THEN NULL
         ELSE volume_ff / lag(volume_ff) OVER (PARTITION BY ticker ORDER BY date) - 1 END AS volume_change,
    row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn
  FROM bridged
)"""

# Articles deduplicated (lowest ingest_seq), the latest complete scores, and
# their mean per ticker and UTC day over English articles.
SENTIMENT_CTE = """
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, title, published_at ORDER BY ingest_seq) AS rn
    FROM articles) WHERE rn = 1
),
latest_raw AS (
  SELECT ingest_seq, arg_max(scores, scored_at) AS scores
  FROM sentiment_scores WHERE scores IS NOT NULL GROUP BY ingest_seq
),
latest AS (
  SELECT ingest_seq,
    list_filter(scores, lambda e: lower(e.label) = 'positive')[1].score AS positive,
    list_filter(scores, lambda e: lower(e.label) = 'neutral')[1].score AS neutral,
    list_filter(scores, lambda e: lower(e.label) = 'negative')[1].score AS negative
  FROM latest_raw
),
daily AS (
  SELECT d.ticker, CAST(timezone('UTC', d.published_at) AS DATE) AS date,
         avg(l.positive) AS positive, avg(l.neutral) AS neutral, avg(l.negative) AS negative
  FROM dedup d LEFT JOIN latest l USING (ingest_seq)
  WHERE d.language = 'en' AND d.published_at IS NOT NULL
  GROUP BY 1, 2
)"""


def _trailing(fn: str, k: int) -> str:
    frame = f"OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count(close) {frame} = {k} THEN {fn}(close) {frame} END"


# Every feature column after the first bar of each ticker is dropped.
FEATURE_ROWS_CTE = "WITH " + BAR_CHANGES_CTE + "," + SENTIMENT_CTE + """,
kept AS (
  SELECT c.*, s.positive, s.neutral, s.negative
  FROM changes c LEFT JOIN daily s ON c.ticker = s.ticker AND c.date = s.date
  WHERE c.rn > 1
),
rolled AS (
  SELECT *,
    """ + _trailing("avg", 5) + """ AS ma_5,
    """ + _trailing("avg", 10) + """ AS ma_10,
    """ + _trailing("avg", 20) + """ AS ma_20,
    """ + _trailing("stddev_samp", 5) + """ AS volatility_5,
    """ + _trailing("stddev_samp", 10) + """ AS volatility_10,
    lead(returns) OVER (PARTITION BY ticker ORDER BY date) AS target_next_day_change,
    min(date) OVER (PARTITION BY ticker) AS first_date
  FROM kept
),
features AS (
  SELECT ticker, date, close, high, low, open, volume, positive, neutral, negative,
    returns AS price_change, abs(returns) AS price_change_abs, volume_change, returns,
    ma_5, ma_10, ma_20,
    CASE WHEN ma_5 = 0 THEN NULL ELSE close / ma_5 END AS price_to_ma_5,
    CASE WHEN ma_10 = 0 THEN NULL ELSE close / ma_10 END AS price_to_ma_10,
    CASE WHEN ma_20 = 0 THEN NULL ELSE close / ma_20 END AS price_to_ma_20,
    volatility_5, volatility_10, target_next_day_change,
    CAST(CASE WHEN target_next_day_change > 0 THEN 1 ELSE 0 END AS INTEGER) AS target_next_day_up,
    CASE WHEN close = 0 THEN NULL ELSE (high - low) / close END AS hl_spread,
    CAST(date - first_date AS INTEGER) AS days_since_start,
    CAST(isodow(date) - 1 AS INTEGER) AS day_of_week
  FROM rolled
)
"""

DAILY_MARKET_FEATURES_SQL = FEATURE_ROWS_CTE + "SELECT * FROM features"

MERGE_SENTIMENT_PRICES_SQL = "WITH " + BARS_CTE + "," + SENTIMENT_CTE + """
SELECT b.ticker, b.date, b.open, b.high, b.low, b.close, b.volume, s.positive, s.neutral, s.negative
FROM bars b LEFT JOIN daily s ON b.ticker = s.ticker AND b.date = s.date
"""

PRICE_RETURNS_SQL = "WITH " + BAR_CHANGES_CTE + """
SELECT ticker, date, close, returns, abs(returns) AS price_change_abs FROM changes
"""

VOLUME_CHANGE_SQL = "WITH " + BAR_CHANGES_CTE + """
SELECT ticker, date, volume, volume_change FROM changes
"""

DROP_FIRST_BAR_SQL = "WITH " + BAR_CHANGES_CTE + """
SELECT ticker, date, returns, CAST(rn - 2 AS INTEGER) AS pos FROM changes WHERE rn > 1
"""

MOVING_AVERAGES_SQL = FEATURE_ROWS_CTE + """
SELECT ticker, date, ma_5, ma_10, ma_20, price_to_ma_5, price_to_ma_10, price_to_ma_20 FROM features
"""

ROLLING_VOLATILITY_SQL = FEATURE_ROWS_CTE + "SELECT ticker, date, volatility_5, volatility_10 FROM features"

NEXT_DAY_TARGETS_SQL = FEATURE_ROWS_CTE + """
SELECT ticker, date, returns, target_next_day_change, target_next_day_up FROM features
"""

CALENDAR_FEATURES_SQL = FEATURE_ROWS_CTE + "SELECT ticker, date, days_since_start, day_of_week FROM features"

HL_SPREAD_SQL = "WITH " + BARS_CTE + """
SELECT ticker, date, CASE WHEN close = 0 THEN NULL ELSE (high - low) / close END AS hl_spread FROM bars
"""

# Two builds of the feature table, from what had landed by a moment and from everything,
# and the rows in which they differ. The inner names stand for the tables cut at that moment.
_SAME = " AND ".join(
    f"coalesce(n.{c} IS NOT DISTINCT FROM o.{c}"
    f" OR abs(n.{c} - o.{c}) <= 1e-9 * greatest(1, abs(n.{c}), abs(o.{c})), false)"
    for c in FEATURE_COLUMNS if c not in ("ticker", "date")
)
REFRESH_FEATURE_TABLE_SQL = f"""
WITH stored AS (
  WITH prices AS (SELECT * FROM main.prices WHERE fetched_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'),
  sentiment_scores AS (SELECT * FROM main.sentiment_scores WHERE scored_at < TIMESTAMPTZ '2025-05-01 00:00:00+00'),
  {DAILY_MARKET_FEATURES_SQL.removeprefix("WITH ")}
),
now AS ({DAILY_MARKET_FEATURES_SQL})
SELECT n.*, CASE WHEN o.ticker IS NULL THEN 'insert' ELSE 'update' END AS change
FROM now n LEFT JOIN stored o ON n.ticker = o.ticker AND n.date = o.date
WHERE o.ticker IS NULL OR NOT ({_SAME})
"""

# The whole feature table built anew for every ticker and day, from what had landed by
# six in the morning (UTC) of the next day. Series are named "<ticker>@<day>"; only the
# row of that day is kept, with the targets of the table built from everything.
_MOMENT = "timezone('UTC', {day} + INTERVAL 30 HOUR)"
POINT_IN_TIME_FEATURES_SQL = f"""
WITH known AS (
  WITH prices AS (
    SELECT p.* REPLACE (p.ticker || '@' || d.day AS ticker)
    FROM main.prices p JOIN (SELECT DISTINCT ticker, trade_date AS day FROM main.prices) d
      ON p.ticker = d.ticker AND p.trade_date <= d.day AND p.fetched_at < {_MOMENT.format(day="d.day")}
  ),
  articles AS (
    SELECT * REPLACE (ticker || '@' || CAST(timezone('UTC', published_at) AS DATE) AS ticker) FROM main.articles
  ),
  sentiment_scores AS (
    SELECT s.* FROM main.sentiment_scores s JOIN main.articles a ON s.ingest_seq = a.ingest_seq
    WHERE s.scored_at < {_MOMENT.format(day="CAST(timezone('UTC', a.published_at) AS DATE)")}
  ),
  {DAILY_MARKET_FEATURES_SQL.removeprefix("WITH ")}
),
whole AS ({DAILY_MARKET_FEATURES_SQL})
SELECT k.* REPLACE (w.ticker AS ticker, w.target_next_day_change AS target_next_day_change,
                    w.target_next_day_up AS target_next_day_up)
FROM known k JOIN whole w ON k.ticker = w.ticker || '@' || w.date AND k.date = w.date
"""
