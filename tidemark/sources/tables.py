"""Stored tables, read with their explicit schemas and written as snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base, name))


def write_partitioned(df: DataFrame, path: str, partition_by: str = "ticker",
                      fmt: str = "parquet") -> None:
    """Write a table partitioned by ``partition_by``.

    Rows are clustered by the partition column first, so each task writes a
    few ticker folders rather than one small file into every folder.
    """
    (df.repartition(partition_by)
       .write.mode("errorifexists")
       .format(fmt)
       .partitionBy(partition_by)
       .save(path))


def read_partitioned(spark: SparkSession, path: str, schema: StructType, columns: list[str]) -> DataFrame:
    """Read a table written by ``write_partitioned`` back in its own column order.

    The schema types the partition column too, so a ticker like ``"1234"``
    stays a string.
    """
    return spark.read.schema(schema).parquet(path).select(*columns)


# Options that keep text intact in CSV: quotes doubled, no trimming, records
# allowed to span lines.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None) -> None:
    """Write a new table (never over an existing one) as Parquet or headed CSV."""
    writer = (df.repartition(partition_by) if partition_by else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        writer.format(fmt).save(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV table with an explicit schema, columns by position.

    A missing path means "no data yet": it reads as an empty table.
    """
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
