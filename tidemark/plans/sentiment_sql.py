"""Reference SQL (DuckDB dialect) for the sentiment-score queries."""

from __future__ import annotations

from tidemark.functions.text import WHITE_SPACE_CLASS
from tidemark.plans.features_sql import SENTIMENT_CTE

_TEXT = "concat_ws(' ', nullif(title, ''), nullif(description, ''), nullif(snippet, ''))"
_VISIBLE = f"regexp_matches({_TEXT}, '[^{WHITE_SPACE_CLASS}]')"

_LABELS = """
    list_filter(scores, lambda e: lower(e.label) = 'positive')[1].score AS positive,
    list_filter(scores, lambda e: lower(e.label) = 'neutral')[1].score AS neutral,
    list_filter(scores, lambda e: lower(e.label) = 'negative')[1].score AS negative"""

SCORES_TO_COLUMNS_SQL = f"""
SELECT DISTINCT ON (ingest_seq, scored_at) ingest_seq, scored_at, model, {_LABELS}
FROM sentiment_scores
"""

APPLIED_CTE = "WITH " + SENTIMENT_CTE + """,
applied AS (
  SELECT a.*, CAST(timezone('UTC', a.published_at) AS DATE) AS published_date,
         l.positive, l.neutral, l.negative
  FROM articles a LEFT JOIN latest l USING (ingest_seq)
)
"""

APPLY_LATEST_SCORES_SQL = APPLIED_CTE + """
SELECT ingest_seq, ticker, published_at, title, description, snippet, source, url, language,
       published_date, positive, neutral, negative FROM applied
"""

DAILY_SENTIMENT_SQL = "WITH " + SENTIMENT_CTE + "\nSELECT ticker, date, positive, neutral, negative FROM daily"

ARTICLES_TO_SCORE_SQL = APPLIED_CTE + f"""
SELECT ingest_seq, ticker, {_TEXT} AS text FROM applied
WHERE (positive IS NULL OR neutral IS NULL OR negative IS NULL) AND {_VISIBLE}
"""

BLANK_TEXT_ARTICLES_SQL = f"SELECT ingest_seq, ticker FROM articles WHERE NOT {_VISIBLE}"

COMBINE_ARTICLE_TEXT_SQL = f"SELECT ingest_seq, {_TEXT} AS text FROM articles"

SCORE_COVERAGE_SQL = """
WITH per_key AS (
  SELECT ingest_seq, bool_or(scores IS NOT NULL) AS has_scores FROM sentiment_scores GROUP BY ingest_seq
),
counts AS (
  SELECT a.ticker, count(*) AS articles,
         count(*) FILTER (WHERE coalesce(p.has_scores, false)) AS scored,
         count(*) FILTER (WHERE p.has_scores IS NOT NULL) AS keys_in_scores
  FROM articles a LEFT JOIN per_key p USING (ingest_seq) GROUP BY a.ticker
)
SELECT ticker, articles, scored, articles - scored AS unscored,
       keys_in_scores >= articles AS covered_by_count, articles = scored AS fully_covered
FROM counts
"""

MISSING_SCORE_COUNTS_SQL = APPLIED_CTE + """
SELECT ticker, count(*) FILTER (WHERE positive IS NULL) AS missing_positive,
       count(*) FILTER (WHERE neutral IS NULL) AS missing_neutral,
       count(*) FILTER (WHERE negative IS NULL) AS missing_negative
FROM applied GROUP BY ticker
"""
