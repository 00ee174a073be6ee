"""Landed news pages, streamed into the stored article table, insert-only.

The table starts as the deduplicated stored articles. Each micro-batch parses
its pages, keeps English articles, takes the earliest arrival per article key
and appends only keys the table does not hold yet, numbered after the table's
largest ``ingest_seq``. Batches arrive in landing order, so earlier pages win
exactly as in a one-shot refresh; a replayed batch finds its keys present and
appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import session
from tidemark.operators import articles as A
from tidemark.schemas import ARTICLE_COLUMNS, ARTICLES, NEWS_PAGES
from tidemark.sources import news as N
from tidemark.streaming.common import read_stream, run_available


def start_table(articles: DataFrame, table_path: str) -> None:
    """Write the starting table: one row per article key, lowest ``ingest_seq``."""
    A.dedup_articles(articles).select(*ARTICLE_COLUMNS).write.mode("errorifexists").parquet(table_path)


def apply_pages(spark: SparkSession, pages: DataFrame, table_path: str, language: str = "en") -> int:
    """Append the articles of ``pages`` whose keys the table lacks; returns the count."""
    stored = spark.read.schema(ARTICLES).parquet(table_path)
    fresh = session.checkpointed(A.first_incoming(A.filter_english(N.parse_news_pages(pages), language)))
    # Only articles published in the batch's time span can hold its keys; the scan skips older files.
    first, last = fresh.agg(F.unix_micros(F.min("published_at")), F.unix_micros(F.max("published_at"))).first()
    near = F.col("published_at").isNull()
    if first is not None:
        near = near | F.col("published_at").between(*[F.timestamp_micros(F.lit(t)) for t in (first, last)])
    new = A.without_known(fresh, stored.where(near))
    top = stored.agg(F.max("ingest_seq").alias("m")).collect()[0]["m"]
    numbered = A.number_in_order(new, ["fetched_at", "batch", "page", "position"], (top or 0) + 1)
    rows = numbered.select(*ARTICLE_COLUMNS)
    count = rows.count()
    if count:
        rows.write.mode("append").parquet(table_path)
    return count


def ingest(spark: SparkSession, pages_path: str, table_path: str, checkpoint: str,
           files_per_batch: int | None = None, every: str | None = None) -> StreamingQuery:
    """Stream every landed page file into the table, resumable from ``checkpoint``;
    with ``every`` the query keeps running on that schedule (``run_available``)."""
    stream = read_stream(spark, pages_path, NEWS_PAGES, files_per_batch)
    return run_available(stream, lambda batch, _id: apply_pages(spark, batch, table_path), checkpoint, every)


def stream_article_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a table from the stored articles and stream the landed pages into it."""
    session.prepare(spark)
    folder = session.new_output_dir(spark, "article-stream")
    table = f"{folder}/articles"
    start_table(spark.read.schema(ARTICLES).parquet(f"{data_dir}/articles.parquet"), table)
    ingest(spark, f"{data_dir}/news_pages.parquet", table, f"{folder}/_checkpoint")
    return spark.read.schema(ARTICLES).parquet(table).select(*ARTICLE_COLUMNS)
