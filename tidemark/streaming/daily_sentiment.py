"""Daily sentiment kept current while scorer output streams in.

Articles are static: deduplicated, English, keyed by ``ingest_seq`` with their
ticker and UTC day, and written once as a lookup table. Each micro-batch of
scores is logged (latest complete row per article in the batch), then every
day the batch touches is recomputed from all scores logged so far and written
as that batch's slice of the daily log. The current table is the newest slice
per ``(ticker, date)``. Late scores and rescoring therefore update old days,
and since a day is recomputed whenever its scores change, the result does not
depend on how the stream is cut into batches. Slices are only appended: a
batch replayed after a failure appends identical rows, which the newest-slice
view cannot tell from one application. ``compact_scores`` folds the score log
into a snapshot so that later batches read the snapshot and the newer slices
only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark import session
from tidemark.functions.scores import SENTIMENT_LABELS, score_columns
from tidemark.functions.time import utc_day
from tidemark.operators.articles import dedup_articles, filter_english
from tidemark.schemas import ARTICLES, SCORE_ENTRY, SENTIMENT_SCORES
from tidemark.streaming.common import first_slice, read_log, read_stream, run_available

DAILY_COLUMNS = ["ticker", "date", *SENTIMENT_LABELS]
ARTICLE_DAYS = T.StructType([T.StructField("ingest_seq", T.LongType()), T.StructField("ticker", T.StringType()),
                             T.StructField("date", T.DateType())])
SCORE_FIELDS = [T.StructField("ingest_seq", T.LongType()), T.StructField("scored_at", T.TimestampType()),
                T.StructField("scores", T.ArrayType(SCORE_ENTRY))]
SCORE_LOG = T.StructType([*SCORE_FIELDS, T.StructField("batch_id", T.LongType())])
SCORE_SNAPSHOT = T.StructType([*SCORE_FIELDS, T.StructField("upto", T.LongType())])
DAILY_LOG = T.StructType([T.StructField("ticker", T.StringType()), T.StructField("date", T.DateType()),
                          *[T.StructField(c, T.DoubleType()) for c in SENTIMENT_LABELS],
                          T.StructField("batch_id", T.LongType())])


def write_article_days(articles: DataFrame, path: str) -> None:
    keyed = filter_english(dedup_articles(articles)).where(F.col("published_at").isNotNull())
    keyed.select("ingest_seq", "ticker", utc_day(F.col("published_at")).alias("date")).write.mode(
        "errorifexists").parquet(path)


def _latest_scores(scores: DataFrame) -> DataFrame:
    return (
        scores.where(F.col("scores").isNotNull())
        .groupBy("ingest_seq")
        .agg(F.max_by(F.struct("scored_at", "scores"), "scored_at").alias("s"))
        .select("ingest_seq", "s.scored_at", "s.scores")
    )


def _day_means(article_days: DataFrame, scores_log: DataFrame | None) -> DataFrame:
    if scores_log is None:
        joined = article_days.select("ticker", "date", *[F.lit(None).cast("double").alias(c) for c in SENTIMENT_LABELS])
    else:
        latest = _latest_scores(scores_log).select("ingest_seq", *score_columns(F.col("scores")))
        joined = article_days.join(latest, "ingest_seq", "left")
    return joined.groupBy("ticker", "date").agg(*[F.avg(c).alias(c) for c in SENTIMENT_LABELS])


def start_tables(spark: SparkSession, articles: DataFrame, folder: str) -> None:
    """The article lookup and the first daily slice, every day still unscored."""
    write_article_days(articles, f"{folder}/article_days")
    days = read_log(spark, f"{folder}/article_days", ARTICLE_DAYS)
    (_day_means(days, None).withColumn("batch_id", F.lit(-1).cast("long"))
     .write.mode("append")
     .partitionBy("batch_id").parquet(f"{folder}/daily"))


def scores_log(spark: SparkSession, folder: str) -> DataFrame:
    """All logged scores: the newest compacted snapshot, if any, plus the
    slices of later batches (read with partition pruning on ``batch_id``)."""
    slices = read_log(spark, f"{folder}/scores", SCORE_LOG)
    snapshots = read_log(spark, f"{folder}/scores_compacted", SCORE_SNAPSHOT)
    upto = snapshots.agg(F.max("upto").alias("u")).collect()[0]["u"]
    if upto is None:
        return slices.drop("batch_id")
    base = snapshots.where(F.col("upto") == upto).drop("upto")
    return base.unionByName(slices.where(F.col("batch_id") > upto).drop("batch_id"))


def compact_scores(spark: SparkSession, folder: str) -> None:
    """Fold the score log into one snapshot of the latest scores per article.

    The snapshot records the last batch it covers; older slices stay where
    they are and are simply no longer read.
    """
    slices = read_log(spark, f"{folder}/scores", SCORE_LOG)
    upto = slices.agg(F.max("batch_id").alias("u")).collect()[0]["u"]
    if upto is None:
        return
    current = _latest_scores(scores_log(spark, folder))
    current.withColumn("upto", F.lit(upto).cast("long")).write.mode("append").partitionBy("upto").parquet(
        f"{folder}/scores_compacted")


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str) -> None:
    """Log the batch's scores, then recompute and log every day it touches."""
    slice_ = _latest_scores(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
    (slice_.write.mode("append")
     .partitionBy("batch_id").parquet(f"{folder}/scores"))
    days = read_log(spark, f"{folder}/article_days", ARTICLE_DAYS)
    touched = days.join(slice_.select("ingest_seq"), "ingest_seq").select("ticker", "date").distinct()
    affected = days.join(touched, ["ticker", "date"], "left_semi")
    # Of the logged scores only those of the touched days are grouped.
    log = scores_log(spark, folder).join(affected.select("ingest_seq"), "ingest_seq", "left_semi")
    (_day_means(affected, log).withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("append")
     .partitionBy("batch_id").parquet(f"{folder}/daily"))


def current_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per ticker and day, the values from the newest slice that computed them."""
    log = read_log(spark, f"{folder}/daily", DAILY_LOG)
    newest = log.groupBy("ticker", "date").agg(F.max_by(F.struct(*SENTIMENT_LABELS), "batch_id").alias("v"))
    return newest.select("ticker", "date", *[F.col(f"v.{c}").alias(c) for c in SENTIMENT_LABELS])


def ingest(spark: SparkSession, scores_path: str, folder: str, checkpoint: str,
           files_per_batch: int | None = None, every: str | None = None) -> StreamingQuery:
    """Stream scorer output into the score and daily logs, resumable from ``checkpoint``;
    with ``every`` the query keeps running on that schedule (``run_available``)."""
    stream = read_stream(spark, scores_path, SENTIMENT_SCORES, files_per_batch)
    first = first_slice(spark, f"{folder}/scores", checkpoint)
    return run_available(stream, lambda batch, bid: apply_batch(spark, batch, first + bid, folder), checkpoint, every)


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sentiment from the stored articles and the streamed scores."""
    session.prepare(spark)
    folder = session.new_output_dir(spark, "sentiment-stream")
    start_tables(spark, spark.read.schema(ARTICLES).parquet(f"{data_dir}/articles.parquet"), folder)
    ingest(spark, f"{data_dir}/sentiment_scores.parquet", folder, f"{folder}/_checkpoint")
    return current_daily(spark, folder)
