"""The stored feature table, kept current by adding what changed.

The folder holds the first build as revision 0 and every later set of changes as
a revision of its own, so an update writes the rows that changed and nothing else.
Readers take each row's newest revision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = ["ticker", "date"]


def _append(features: DataFrame, path: str, revision: int) -> None:
    (features.withColumn("revision", F.lit(revision)).repartition("ticker")
     .write.mode("append").partitionBy("revision", "ticker").parquet(path))


def _revisions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(T.StructType([*schema, T.StructField("revision", T.IntegerType())])).parquet(path)


def create(features: DataFrame, path: str) -> None:
    """Store a full build in a new folder."""
    _append(features, path, 0)


def current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table as of its newest revision, one row per ticker and day.

    Only the keys of changed rows are grouped; the first build is read once.
    """
    rows = _revisions(spark, path, schema)
    newest = rows.where("revision > 0").groupBy(*KEY).agg(F.max("revision").alias("newest"))
    kept = rows.join(newest, KEY, "left").where(F.col("revision") == F.coalesce("newest", F.lit(0)))
    return kept.select(*schema.fieldNames())


def merge(features: DataFrame, path: str) -> None:
    """Add new and changed rows as the next revision; no rows, no revision.

    ``features`` must not be computed from the table at ``path`` any more when it
    is merged (checkpoint it first).
    """
    if features.isEmpty():
        return
    last = _revisions(features.sparkSession, path, features.schema).agg(F.max("revision")).first()[0]
    _append(features, path, (last or 0) + 1)
