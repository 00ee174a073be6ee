"""What the text jobs share: reading the tables and storing intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_output_dir, ship_code


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A stored table; the package is made importable on the executors first."""
    ship_code(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Cuts the lineage, so that a lost executor recomputes nothing before this
    point, and keeps the table columnar for the reads that follow.
    """
    path = new_output_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Ids up to this number travel to every task; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def restricted(docs: DataFrame, ids: DataFrame, keep: bool = True, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in the stored table ``ids``; with ``keep`` false, the others."""
    small = ids.count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if small else ids, key, "left_semi" if keep else "left_anti")


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id`` and ``text``; rows without an id all stay.

    Only the rows whose id stands more than once are shuffled.
    """
    ids = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.count("*").alias("times"))
    twice = stored(ids.where("times > 1").select("doc_id"), "repeated-ids")
    if twice.isEmpty():
        return docs
    return restricted(docs, twice, keep=False).unionByName(restricted(docs, twice).dropDuplicates(["doc_id", "text"]))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a worker holds few texts and results at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def fold(doc_id: Column, parts: int) -> Column:
    """The fold of a document: crc32 of its id's decimal text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string")) % parts
