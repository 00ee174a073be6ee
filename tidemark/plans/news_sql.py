"""Reference SQL (DuckDB dialect) for the news-page and article queries."""

from __future__ import annotations

from tidemark.functions.text import WHITE_SPACE_CLASS
from tidemark.plans.features_sql import SENTIMENT_CTE

# The three feed spellings of a publication time, parsed only when the text
# has exactly that shape; anything else is NULL.
def feed_time_sql(expr: str) -> str:
    return f"""timezone('UTC', CASE
      WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{6}}Z')
        THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%S.%fZ')
      WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}\\+00:00')
        THEN try_strptime({expr}, '%Y-%m-%d %H:%M:%S+00:00')
      WHEN regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
        THEN try_strptime({expr}, '%Y-%m-%dT%H:%M:%SZ')
    END)"""


# Every element of every usable page's data array, with its position.
INCOMING_CTE = """
pages_ok AS (
  SELECT DISTINCT ON (batch, page) batch, page, ticker, fetched_at, body
  FROM news_pages
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.data') = 'ARRAY'
),
elements AS (
  SELECT batch, page, ticker, fetched_at, from_json(json_extract(body, '$.data'), '["JSON"]') AS arr
  FROM pages_ok
),
items AS (
  SELECT batch, page, ticker, fetched_at,
         CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position, unnest(arr) AS a
  FROM elements
),
incoming AS (
  SELECT batch, page, position, fetched_at,
         a->>'$.published_at' AS published_at_text, ticker,
         """ + feed_time_sql("a->>'$.published_at'") + """ AS published_at,
         a->>'$.title' AS title, a->>'$.description' AS description, a->>'$.snippet' AS snippet,
         a->>'$.source' AS source, a->>'$.url' AS url, a->>'$.language' AS language
  FROM items
)"""

ARTICLE_COLS = "ingest_seq, ticker, published_at, title, description, snippet, source, url, language"

PARSE_NEWS_PAGES_SQL = "WITH " + INCOMING_CTE + "\nSELECT * FROM incoming"

PARSE_PUBLISH_TIMES_SQL = "WITH " + INCOMING_CTE + """
SELECT DISTINCT published_at_text, published_at,
       CAST(timezone('UTC', published_at) AS DATE) AS published_date
FROM incoming WHERE published_at_text IS NOT NULL
"""

DEDUP_ARTICLES_SQL = f"""
SELECT {ARTICLE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, title, published_at ORDER BY ingest_seq) AS rn
  FROM articles) WHERE rn = 1
"""

FILTER_ENGLISH_SQL = f"SELECT {ARTICLE_COLS} FROM articles WHERE language = 'en'"

FILTER_PUBLISHED_WINDOW_SQL = f"""
SELECT {ARTICLE_COLS} FROM articles
WHERE published_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND published_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
"""

LAST_PUBLISHED_SQL = """
SELECT ticker, max(published_at) AS mark, count(*) AS articles FROM articles GROUP BY ticker
"""

_TEXT = "concat_ws(' ', nullif(a.title, ''), nullif(a.description, ''), nullif(a.snippet, ''))"
_WORD = r"[^\p{L}\p{N}]"


def _mentions(term: str) -> str:
    return (f"regexp_matches(lower({_TEXT}), '(^|{_WORD})' || regexp_escape(lower({term})) || '({_WORD}|$)')")


SEARCH_COMPANY_ARTICLES_SQL = f"""
WITH named AS (
  SELECT ticker, regexp_replace(company_name, '^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$', '', 'g') AS name
  FROM companies
)
SELECT a.ingest_seq, a.ticker, a.published_at, a.title, a.description, a.snippet, a.source, a.url, a.language
FROM articles a JOIN named n ON a.ticker = n.ticker
WHERE {_mentions('a.ticker')} OR (length(n.name) > 0 AND {_mentions('n.name')})
"""

ARTICLES_SINCE_MARK_SQL = "WITH " + INCOMING_CTE + """,
marks AS (SELECT ticker, max(published_at) AS mark FROM articles GROUP BY ticker)
SELECT i.batch, i.page, i.position, i.ticker, i.published_at, i.title, i.description, i.snippet,
       i.source, i.url, i.language
FROM incoming i LEFT JOIN marks m ON i.ticker = m.ticker
WHERE i.language = 'en'
  AND i.published_at >= coalesce(m.mark + INTERVAL 1 SECOND, TIMESTAMPTZ '2024-01-01 00:00:00+00')
"""

UNION_ARTICLES_SQL = "WITH " + INCOMING_CTE + """
SELECT 'stored' AS origin, ingest_seq, CAST(NULL AS BIGINT) AS batch, CAST(NULL AS INTEGER) AS page,
       CAST(NULL AS INTEGER) AS position, ticker, published_at, title, description, snippet, source, url, language
FROM articles
UNION ALL
SELECT 'incoming', CAST(NULL AS BIGINT), batch, page, position, ticker, published_at, title, description,
       snippet, source, url, language
FROM incoming WHERE language = 'en'
"""

REFRESH_ARTICLES_SQL = "WITH " + INCOMING_CTE + f""",
stored AS ({DEDUP_ARTICLES_SQL}),
fresh AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, title, published_at
                                 ORDER BY fetched_at, batch, page, position) AS rn
    FROM incoming WHERE language = 'en') WHERE rn = 1
),
new_rows AS (
  SELECT f.* FROM fresh f
  WHERE NOT EXISTS (SELECT 1 FROM articles s WHERE s.ticker IS NOT DISTINCT FROM f.ticker
                      AND s.title IS NOT DISTINCT FROM f.title
                      AND s.published_at IS NOT DISTINCT FROM f.published_at)
)
SELECT {ARTICLE_COLS} FROM stored
UNION ALL
SELECT (SELECT coalesce(max(ingest_seq), 0) FROM articles)
         + row_number() OVER (ORDER BY fetched_at, batch, page, position) AS ingest_seq,
       ticker, published_at, title, description, snippet, source, url, language
FROM new_rows
"""

# CSV writes NULL and the empty string alike, so empty text reads back as NULL.
ARTICLE_CSV_ROUNDTRIP_SQL = """
SELECT nullif(ticker, '') AS ticker, published_at, nullif(title, '') AS title,
       nullif(description, '') AS description, nullif(snippet, '') AS snippet,
       nullif(source, '') AS source, nullif(url, '') AS url
FROM articles
"""

AUDIT_NEWS_REQUESTS_SQL = "WITH " + INCOMING_CTE + f""",
asked AS (
  SELECT *, list_filter(
    [regexp_replace(lower(part), '^["{WHITE_SPACE_CLASS}]+|["{WHITE_SPACE_CLASS}]+$', '', 'g')
     FOR part IN string_split(coalesce(search, ''), '|')], lambda term: term <> '') AS terms
  FROM news_requests
),
texts AS (
  SELECT batch, published_at, language,
         lower(concat_ws(' ', nullif(title, ''), nullif(description, ''), nullif(snippet, ''))) AS text
  FROM incoming
),
judged AS (
  SELECT t.batch,
    t.published_at IS NULL OR coalesce(t.published_at < r.published_after, false)
      OR coalesce(t.published_at > r.published_before, false) AS outside,
    r.language IS NOT NULL AND t.language IS DISTINCT FROM r.language AS other,
    len(r.terms) > 0 AND NOT list_bool_or([
      regexp_matches(t.text, '(^|{_WORD})' || regexp_escape(term) || '({_WORD}|$)') FOR term IN r.terms]) AS off_topic
  FROM texts t JOIN asked r ON t.batch = r.batch
)
SELECT r.batch, r.ticker, count(j.batch) AS delivered, count(*) FILTER (outside) AS outside_window,
       count(*) FILTER (other) AS off_language, count(*) FILTER (off_topic) AS off_topic
FROM news_requests r LEFT JOIN judged j ON r.batch = j.batch GROUP BY r.batch, r.ticker
"""

# Every English story compared with every company's ticker and name.
_TRIMMED = f"regexp_replace(name, '^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$', '', 'g')"
SHARED_NEWS_SENTIMENT_SQL = f"""
WITH {SENTIMENT_CTE},
stories AS (
  SELECT min(ingest_seq) AS ingest_seq, list(DISTINCT ticker) AS fetched_for
  FROM articles GROUP BY title, published_at
),
terms AS (
  SELECT company, {_TRIMMED} AS term
  FROM (SELECT ticker AS company, unnest([ticker, company_name]) AS name FROM companies)
),
named AS (
  SELECT DISTINCT t.company, a.ingest_seq, CAST(timezone('UTC', a.published_at) AS DATE) AS date,
         NOT list_contains(s.fetched_for, t.company) AS borrowed
  FROM stories s JOIN articles a USING (ingest_seq)
    JOIN terms t ON length(t.term) > 0 AND contains(lower({_TEXT}), lower(t.term))
  WHERE a.language = 'en' AND a.published_at IS NOT NULL
    AND CASE WHEN contains(lower({_TEXT}), lower(t.term)) THEN {_mentions("t.term")} END
)
SELECT n.company AS ticker, n.date, count(*) AS articles, count(*) FILTER (WHERE n.borrowed) AS borrowed,
       avg(l.positive) AS positive, avg(l.neutral) AS neutral, avg(l.negative) AS negative
FROM named n LEFT JOIN latest l USING (ingest_seq) GROUP BY n.company, n.date
"""
