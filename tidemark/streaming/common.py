"""Stream sources and run helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file
    or as a folder: a glob matching exactly that name."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source_path(path))


def run_available(stream: DataFrame, batch_fn, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Run ``batch_fn`` on each micro-batch, resumable from ``checkpoint``.

    By default everything landed so far is processed and the call returns when
    done. With ``every`` (e.g. ``"5 minutes"``) the query keeps running on
    that schedule and is returned at once, for the caller to await or stop.
    """
    writer = stream.writeStream.foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


#: Slice numbers that one checkpoint's batches may take.
RUN = 1 << 32


def first_slice(spark: SparkSession, log_path: str, checkpoint: str) -> int:
    """The slice number of batch 0 of the stream that ``checkpoint`` resumes or starts.

    Batch numbers restart with a new checkpoint. Each checkpoint therefore gets
    a range of its own, above all earlier ones, noted beside the log.
    """
    schema = StructType().add("checkpoint", "string").add("first", "long")
    runs = read_log(spark, f"{log_path}_runs", schema)
    resumed = not read_log(spark, f"{checkpoint}/offsets", StructType(), "text").isEmpty()
    own = runs.where(F.col("checkpoint") == checkpoint).agg(F.max("first")).first()[0]
    if resumed and own is not None:
        return own
    last = runs.agg(F.max("first")).first()[0]
    first = 0 if last is None else last + RUN
    spark.createDataFrame([(checkpoint, first)], schema).write.mode("append").parquet(f"{log_path}_runs")
    return first


def read_log(spark: SparkSession, path: str, schema: StructType, kind: str = "parquet") -> DataFrame:
    """A stream's log with its declared schema; a log that has no files yet
    (or does not exist yet) reads as empty rather than failing."""
    try:
        return spark.read.format(kind).load(path, schema=schema if schema.fields else None)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
