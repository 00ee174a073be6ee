"""The article cache as headed, multi-line CSV in the cache's own layout.

The layout is ``ticker,publishedAt,title,description,snippet,source,url`` with
``publishedAt`` spelled like ``2025-01-15T09:57:56.000000Z``. Fields holding
the delimiter, quotes or line breaks are quoted, and quotes are doubled.
Multi-line CSV cannot be split inside a file, so jobs convert it to Parquet
once and work from that.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import CSV_TIME_FORMAT, parse_feed_time
from tidemark.sources.tables import CSV_OPTIONS

CSV_LAYOUT = ["ticker", "publishedAt", "title", "description", "snippet", "source", "url"]
CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CSV_LAYOUT])
ARTICLE_CSV_COLUMNS = ["ticker", "published_at", "title", "description", "snippet", "source", "url"]


def write_article_csv(articles: DataFrame, path: str) -> None:
    """Write articles in arrival (``ingest_seq``) order as headed CSV part files.

    The sort is a distributed range sort, so part files follow each other in
    ``ingest_seq`` order and no task sees the whole table.
    """
    out = articles.orderBy("ingest_seq").select(
        "ticker",
        F.date_format("published_at", CSV_TIME_FORMAT).alias("publishedAt"),
        "title", "description", "snippet", "source", "url",
    )
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def empty_articles_csv(spark: SparkSession) -> DataFrame:
    schema = T.StructType(
        [T.StructField(c, T.TimestampType() if c == "published_at" else T.StringType()) for c in ARTICLE_CSV_COLUMNS]
    )
    return spark.createDataFrame([], schema)


def read_article_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the cache back with an explicit schema, in file and line order.

    Columns are taken by position, as the header spells ``publishedAt`` in
    camel case. A missing cache means "no data yet" and reads as an empty
    table rather than failing.
    """
    try:
        raw = spark.read.schema(CSV_SCHEMA).options(**CSV_OPTIONS).csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return empty_articles_csv(spark)
        raise
    ordered = raw.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.monotonically_increasing_id().alias("_line"),
    )
    return ordered.orderBy("_file", "_line").select(
        "ticker",
        parse_feed_time(F.col("publishedAt")).alias("published_at"),
        "title", "description", "snippet", "source", "url",
    )
