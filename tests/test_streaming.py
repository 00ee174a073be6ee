"""Streaming jobs: same result as the batch jobs, however the input is cut
into files, and after a stop and restart from the checkpoint."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, data_dir, run_sql
from tidemark.plans import features_sql, news_sql, prices_sql
from tidemark.schemas import NEWS_PAGES, PRICES, SENTIMENT_SCORES
from tidemark.sources.tables import read_table
from tidemark.streaming import article_ingest, daily_sentiment, price_bars

SCALE = "sf0.01"


def _split_by_time(spark, table, schema, time_col, folder, parts=4):
    """Write a table as several files ordered by ``time_col``, oldest first."""
    df = spark.read.schema(schema).parquet(os.path.join(data_dir(SCALE), f"{table}.parquet"))
    ranked = df.withColumn("__b", F.ntile(parts).over(Window.orderBy(time_col)))
    paths = []
    for b in range(1, parts + 1):
        p = os.path.join(folder, f"part-{b}")
        ranked.where(F.col("__b") == b).drop("__b").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _land(paths, landing, first=0):
    """Link written part files into the landing folder, named in landing order."""
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths, start=first):
        for name in sorted(os.listdir(p)):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(landing, f"{i:03d}-{name}"))


def test_article_stream_matches_refresh_and_survives_restart(spark):
    work = tempfile.mkdtemp(prefix="article-stream-")
    parts = _split_by_time(spark, "news_pages", NEWS_PAGES, "fetched_at", os.path.join(work, "parts"))
    landing = os.path.join(work, "landing")
    table = os.path.join(work, "table")
    checkpoint = os.path.join(work, "ck")
    article_ingest.start_table(read_table(spark, data_dir(SCALE), "articles"), table)
    _land(parts[:2], landing, first=0)
    article_ingest.ingest(spark, landing, table, checkpoint, files_per_batch=1)
    _land(parts[2:], landing, first=2)
    article_ingest.ingest(spark, landing, table, checkpoint, files_per_batch=1)
    article_ingest.ingest(spark, landing, table, checkpoint, files_per_batch=1)
    actual = spark.read.parquet(table).toPandas()
    expected = run_sql(news_sql.REFRESH_ARTICLES_SQL, data_dir(SCALE))
    assert_same_rows(actual, expected, key=["ingest_seq"])


def test_price_stream_matches_upsert_and_replay_is_idempotent(spark):
    work = tempfile.mkdtemp(prefix="bar-stream-")
    parts = _split_by_time(spark, "prices", PRICES, "fetched_at", os.path.join(work, "parts"))
    landing = os.path.join(work, "landing")
    _land(parts, landing)
    log = os.path.join(work, "log")
    price_bars.ingest(spark, landing, log, os.path.join(work, "ck"), files_per_batch=1)
    first = price_bars.current_bars(spark, log).toPandas()
    batch = spark.read.schema(PRICES).parquet(parts[1])
    price_bars.apply_batch(batch, 1, log)
    again = price_bars.current_bars(spark, log).toPandas()
    price_bars.compact(spark, log)
    price_bars.apply_batch(spark.read.schema(PRICES).parquet(parts[3]), 9, log)
    compacted = price_bars.current_bars(spark, log).toPandas()
    expected = run_sql(prices_sql.MERGE_PRICE_BARS_SQL, data_dir(SCALE)).drop(columns=["restated"])
    assert_same_rows(first, expected, key=["ticker", "trade_date"])
    assert_same_rows(again, expected, key=["ticker", "trade_date"])
    assert_same_rows(compacted, expected, key=["ticker", "trade_date"])


def test_sentiment_stream_matches_batch_daily_sentiment(spark):
    work = tempfile.mkdtemp(prefix="sentiment-stream-")
    parts = _split_by_time(spark, "sentiment_scores", SENTIMENT_SCORES, "scored_at", os.path.join(work, "parts"))
    landing = os.path.join(work, "landing")
    _land(parts, landing)
    folder = os.path.join(work, "state")
    daily_sentiment.start_tables(spark, read_table(spark, data_dir(SCALE), "articles"), folder)
    daily_sentiment.ingest(spark, landing, folder, os.path.join(work, "ck"), files_per_batch=1)
    actual = daily_sentiment.current_daily(spark, folder).toPandas()
    expected = run_sql("WITH " + features_sql.SENTIMENT_CTE + " SELECT ticker, date, positive, neutral, negative FROM daily",
                       data_dir(SCALE))
    assert_same_rows(actual, expected, key=["ticker", "date"])


def test_forecast_metrics_stream_matches_batch_metrics(spark):
    from tidemark.plans import evaluation_sql
    from tidemark.streaming import forecast_metrics

    work = tempfile.mkdtemp(prefix="metrics-stream-")
    parts = _split_by_time(spark, "prices", PRICES, "fetched_at", os.path.join(work, "parts"))
    landing = os.path.join(work, "landing")
    folder = os.path.join(work, "state")
    forecasts = read_table(spark, data_dir(SCALE), "forecasts")
    _land(parts[:3], landing, first=0)
    forecast_metrics.ingest(spark, landing, forecasts, folder, os.path.join(work, "ck"), files_per_batch=1)
    _land(parts[3:], landing, first=3)
    forecast_metrics.ingest(spark, landing, forecasts, folder, os.path.join(work, "ck"), files_per_batch=1)
    actual = forecast_metrics.current_metrics(spark, folder).toPandas()
    expected = run_sql(evaluation_sql.METRICS_CTE + " SELECT * FROM metrics", data_dir(SCALE))
    assert_same_rows(actual, expected, key=["run_id", "ticker"])


def test_sentiment_stream_compaction_keeps_the_result(spark):
    work = tempfile.mkdtemp(prefix="sentiment-compact-")
    parts = _split_by_time(spark, "sentiment_scores", SENTIMENT_SCORES, "scored_at", os.path.join(work, "parts"))
    landing = os.path.join(work, "landing")
    folder = os.path.join(work, "state")
    checkpoint = os.path.join(work, "ck")
    daily_sentiment.start_tables(spark, read_table(spark, data_dir(SCALE), "articles"), folder)
    _land(parts[:2], landing, first=0)
    daily_sentiment.ingest(spark, landing, folder, checkpoint, files_per_batch=1)
    daily_sentiment.compact_scores(spark, folder)
    _land(parts[2:], landing, first=2)
    daily_sentiment.ingest(spark, landing, folder, checkpoint, files_per_batch=1)
    actual = daily_sentiment.current_daily(spark, folder).toPandas()
    expected = run_sql("WITH " + features_sql.SENTIMENT_CTE + " SELECT ticker, date, positive, neutral, negative FROM daily",
                       data_dir(SCALE))
    assert_same_rows(actual, expected, key=["ticker", "date"])


def test_price_stream_on_a_schedule(spark):
    work = tempfile.mkdtemp(prefix="bar-schedule-")
    parts = _split_by_time(spark, "prices", PRICES, "fetched_at", os.path.join(work, "parts"), parts=2)
    landing = os.path.join(work, "landing")
    _land(parts, landing)
    log = os.path.join(work, "log")
    query = price_bars.ingest(spark, landing, log, os.path.join(work, "ck"), every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(prices_sql.MERGE_PRICE_BARS_SQL, data_dir(SCALE)).drop(columns=["restated"])
    assert_same_rows(price_bars.current_bars(spark, log).toPandas(), expected, key=["ticker", "trade_date"])
