"""Reference SQL (DuckDB dialect) for the sample-preparation queries."""

from __future__ import annotations

from tidemark.plans.features_sql import FEATURE_ROWS_CTE
from tidemark.schemas import MODEL_INPUTS

_W = "PARTITION BY ticker ORDER BY date"
_UPTO = f"OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_ALL = f"OVER ({_W} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"


def _fill(c: str) -> str:
    v = f"CAST({c} AS DOUBLE)"
    return f"coalesce(last_value({v} IGNORE NULLS) {_UPTO}, first_value({v} IGNORE NULLS) {_ALL}) AS f_{c}"


FILLED_CTE = FEATURE_ROWS_CTE + """,
filled AS (
  SELECT ticker, date, CAST(row_number() OVER (""" + _W + """) - 1 AS INTEGER) AS pos,
         count(*) OVER (PARTITION BY ticker) AS n,
         """ + ",\n         ".join(_fill(c) for c in [*MODEL_INPUTS, "returns"]) + """
  FROM features
),
quant AS (
  SELECT ticker, """ + ", ".join(f"quantile_cont(f_{c}, [0.25, 0.5, 0.75]) AS q_{c}" for c in MODEL_INPUTS) + """
  FROM filled GROUP BY ticker
),
scaled AS (
  SELECT f.ticker, f.date, f.pos, f.n, f.f_returns AS y, [""" + ", ".join(
    f"coalesce((f.f_{c} - q.q_{c}[2]) / CASE WHEN q.q_{c}[3] - q.q_{c}[1] = 0 THEN 1.0::DOUBLE "
    f"ELSE q.q_{c}[3] - q.q_{c}[1] END, 0.0::DOUBLE)" for c in MODEL_INPUTS) + """] AS x
  FROM filled f JOIN quant q ON f.ticker = q.ticker
)"""

_RAW_VECTOR = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in MODEL_INPUTS) + "]"
_FILLED_VECTOR = "[" + ", ".join(f"f_{c}" for c in MODEL_INPUTS) + "]"

FEATURE_MATRIX_SQL = FEATURE_ROWS_CTE + f"""
SELECT ticker, date, CAST(row_number() OVER ({_W}) - 1 AS INTEGER) AS pos, {_RAW_VECTOR} AS x, returns AS y
FROM features
"""

FILL_FEATURES_SQL = FILLED_CTE + f"\nSELECT ticker, date, {_FILLED_VECTOR} AS x, f_returns AS y FROM filled"

_LONG = "\n  UNION ALL ".join(
    f"SELECT ticker, '{c}' AS feature, {i} AS feature_index, f_{c} AS v FROM filled"
    for i, c in enumerate(MODEL_INPUTS)
)

FIT_ROBUST_SCALER_SQL = FILLED_CTE + f""",
long AS (
  {_LONG}
),
q AS (SELECT ticker, feature, feature_index, quantile_cont(v, [0.25, 0.5, 0.75]) AS q FROM long
      GROUP BY ticker, feature, feature_index)
SELECT ticker, feature, CAST(feature_index AS INTEGER) AS feature_index, q[1] AS q25, q[2] AS center, q[3] AS q75,
       CASE WHEN q[3] - q[1] = 0 THEN 1.0::DOUBLE ELSE q[3] - q[1] END AS scale
FROM q
"""

ROBUST_SCALE_SQL = FILLED_CTE + "\nSELECT ticker, date, x FROM scaled"

MAKE_SEQUENCES_SQL = FILLED_CTE + f""",
seq AS (
  SELECT ticker, pos, date, f_returns AS y,
         list({_FILLED_VECTOR}) OVER ({_W} ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS xs
  FROM filled
)
SELECT ticker, CAST(pos - 30 AS INTEGER) AS sample_pos, date AS target_date, xs AS x, y FROM seq WHERE pos >= 30
"""


def _split(pos: str, total: str) -> str:
    return (f"CASE WHEN {pos} < floor({total} * 0.7000000000000001::DOUBLE) THEN 'train' "
            f"WHEN {pos} < floor({total} * 0.8::DOUBLE) THEN 'validation' ELSE 'test' END")


PREPARE_SAMPLES_SQL = FILLED_CTE + f""",
seq AS (
  SELECT ticker, pos, n, date, y, list(x) OVER ({_W} ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS xs
  FROM scaled
)
SELECT ticker, CAST(pos - 90 AS INTEGER) AS sample_pos, date AS target_date, xs AS x, y,
       {_split('pos - 90', 'CAST(greatest(n - 90, 0) AS DOUBLE)')} AS split
FROM seq WHERE pos >= 90
"""

CHRONOLOGICAL_SPLIT_SQL = FEATURE_ROWS_CTE + f""",
numbered AS (
  SELECT ticker, date, row_number() OVER ({_W}) - 1 AS pos, count(*) OVER (PARTITION BY ticker) AS n FROM features
)
SELECT ticker, CAST(pos - 90 AS INTEGER) AS sample_pos, date AS target_date,
       {_split('pos - 90', 'CAST(greatest(n - 90, 0) AS DOUBLE)')} AS split
FROM numbered WHERE pos >= 90
"""

SPLIT_SIZES_SQL = FEATURE_ROWS_CTE + f""",
counts AS (SELECT ticker, CAST(greatest(count(*) - 90, 0) AS DOUBLE) AS s FROM features GROUP BY ticker)
SELECT ticker, CAST(s AS INTEGER) AS samples,
       CAST(floor(s * 0.7000000000000001::DOUBLE) AS INTEGER) AS train,
       CAST(floor(s * 0.8::DOUBLE) - floor(s * 0.7000000000000001::DOUBLE) AS INTEGER) AS validation,
       CAST(s - floor(s * 0.8::DOUBLE) AS INTEGER) AS test,
       CAST({len(MODEL_INPUTS)} AS INTEGER) AS features
FROM counts
"""

EXPANDING_FOLDS_SQL = FEATURE_ROWS_CTE + """,
counts AS (SELECT ticker, count(*) AS n FROM features GROUP BY ticker HAVING count(*) >= 6),
folds AS (
  SELECT ticker, n, j AS fold, n // 6 AS t, n - (4 - j) * (n // 6) AS e FROM counts, range(5) r(j)
),
sized AS (SELECT *, greatest(e - 30, 0) AS samples FROM folds)
SELECT ticker, CAST(fold AS INTEGER) AS fold, CAST(e - t AS INTEGER) AS train_end, CAST(e AS INTEGER) AS "end",
       CAST(samples AS INTEGER) AS samples,
       CAST(floor(samples * (1.0::DOUBLE - CAST(t AS DOUBLE) / CAST(e AS DOUBLE))) AS INTEGER) AS train_samples,
       CAST(samples - floor(samples * (1.0::DOUBLE - CAST(t AS DOUBLE) / CAST(e AS DOUBLE))) AS INTEGER)
         AS held_out_samples
FROM sized
"""

LATEST_SEQUENCE_SQL = FILLED_CTE + """
SELECT ticker, max(date) AS last_date, list(x ORDER BY date) AS x
FROM scaled WHERE n >= 90 AND pos >= n - 90
GROUP BY ticker
"""
