"""News jobs: landed pages to article rows, the stored article cache and the
filters the news search applies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession

from tidemark import session
from tidemark.operators import articles as A
from tidemark.schemas import ARTICLE_COLUMNS, ARTICLES
from tidemark.sources import article_csv
from tidemark.sources import news as N
from tidemark.sources.tables import read_table

HISTORY_START = dt.date(2024, 1, 1)
HISTORY_END = dt.date(2025, 6, 30)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, data_dir, name)


def parse_news_pages_observed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Observation]:
    """Article rows of the landed pages, and an observation that holds the
    counts of distinct, error and unparsable pages once the rows are computed."""
    observation = Observation("news_pages")
    rows = N.parse_news_pages(_table(spark, data_dir, "news_pages"), observation)
    return rows.select(*N.INCOMING_COLUMNS), observation


def parse_news_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One article row per element of each usable page's data array.

    Error pages and unparsable bodies give no rows; they are counted in the
    same pass as observed metrics (see ``parse_news_pages_observed``).
    """
    rows, _ = parse_news_pages_observed(spark, data_dir)
    return rows


def news_page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker: pages, repeated landings, error, unparsable and empty pages."""
    return N.page_health(_table(spark, data_dir, "news_pages"))


def parse_publish_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct publication-time spelling with its UTC instant and day."""
    return N.parse_publish_times(_table(spark, data_dir, "news_pages"))


def dedup_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored row per article, the earliest arrival winning."""
    return A.dedup_articles(_table(spark, data_dir, "articles"))


def filter_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored articles the English sentiment scorer can read."""
    return A.filter_english(_table(spark, data_dir, "articles"))


def filter_published_window(spark: SparkSession, data_dir: str, start: dt.date = HISTORY_START,
                            end: dt.date = HISTORY_END) -> DataFrame:
    """Stored articles published from ``start`` through the whole of ``end``."""
    return A.filter_published(_table(spark, data_dir, "articles"), start, end)


def search_company_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored articles naming their company or ticker as a whole word."""
    return A.search_company_articles(_table(spark, data_dir, "articles"), _table(spark, data_dir, "companies"))


def audit_news_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch run, how many articles fell outside the terms, dates or language asked for."""
    return A.audit_requests(_table(spark, data_dir, "news_requests"), N.parse_news_pages(_table(spark, data_dir, "news_pages")))


def last_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the latest stored publication instant and the row count."""
    return A.last_published(_table(spark, data_dir, "articles"))


def articles_since_mark(spark: SparkSession, data_dir: str, start: dt.date = HISTORY_START) -> DataFrame:
    """Incoming English articles newer than the ticker's stored mark."""
    incoming = A.filter_english(N.parse_news_pages(_table(spark, data_dir, "news_pages")))
    kept = A.articles_since_mark(incoming, _table(spark, data_dir, "articles"), start)
    return kept.select("batch", "page", "position", "ticker", "published_at", "title", "description",
                       "snippet", "source", "url", "language")


def union_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and newly parsed English articles stacked, before deduplication."""
    incoming = A.filter_english(N.parse_news_pages(_table(spark, data_dir, "news_pages")))
    incoming = incoming.select("batch", "page", "position", "ticker", "published_at", "title", "description",
                               "snippet", "source", "url", "language")
    return A.union_articles(_table(spark, data_dir, "articles"), incoming)


def refresh_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly landed English articles into the article table.

    Writes a new snapshot instead of overwriting the table being read, and
    returns the snapshot.
    """
    stored = _table(spark, data_dir, "articles")
    incoming = N.parse_news_pages(_table(spark, data_dir, "news_pages"))
    merged = A.refresh_articles(stored, incoming)
    path = session.new_output_dir(spark, "articles")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.schema(ARTICLES).parquet(path).select(*ARTICLE_COLUMNS)


def article_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the article cache as headed multi-line CSV and read it back."""
    path = session.new_output_dir(spark, "article-csv")
    article_csv.write_article_csv(_table(spark, data_dir, "articles"), path)
    return article_csv.read_article_csv(spark, path)
