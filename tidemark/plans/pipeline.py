"""End-to-end jobs: scoring new articles, building the stored feature dataset
and serving the dashboard's data."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.functions.scores import SENTIMENT_LABELS
from tidemark.functions.text import combine_text, has_visible_text
from tidemark.operators import articles as A
from tidemark.operators import bars as B
from tidemark.operators import evaluation as E
from tidemark.operators import reports as R
from tidemark.operators import scoring
from tidemark.operators import sentiment as S
from tidemark.plans.evaluation import realised_returns
from tidemark.plans.features import feature_frame, store_features
from tidemark.schemas import ARTICLE_COLUMNS, ARTICLES, SENTIMENT_SCORES
from tidemark.sources import news as N
from tidemark.sources.prices import scan_prices
from tidemark.sources.tables import read_table

LEXICON_MODEL = "lexicon-v1"
SCORER_CUTOFF = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def _next_scoring_time(scores: DataFrame) -> dt.datetime:
    """One second after the latest stored score, so new rows sort last.

    A single aggregate value; jobs take their times from the data, not the clock.
    """
    latest = scores.agg(F.unix_micros(F.max("scored_at"))).first()[0]  # a collected timestamp has no zone
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=1, microseconds=latest or 0)


def _append_scores(spark: SparkSession, articles: DataFrame, scores: DataFrame, factory,
                   model: str) -> tuple[DataFrame, DataFrame]:
    """Score what is missing and store only the new rows.

    Scores are append-only, so the table after this run is the old table plus
    the appended files; nothing already stored is copied. Returns (table, new
    rows), the new rows read back from storage.
    """
    stamp = _next_scoring_time(scores)
    new = scoring.score_sentiment(articles, scores, factory, model, stamp)
    path = session.new_output_dir(spark, "sentiment_scores")
    new.write.mode("errorifexists").parquet(path)
    added = spark.read.schema(SENTIMENT_SCORES).parquet(path)
    return scores.select(*SENTIMENT_SCORES.fieldNames()).unionByName(added), added


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every unscored, non-blank English article with the lexicon
    scorer, store the scores and return the new rows as three probabilities."""
    session.prepare(spark)
    articles = read_table(spark, data_dir, "articles")
    scores = read_table(spark, data_dir, "sentiment_scores")
    _, new = _append_scores(spark, articles, scores, scoring.LexiconScorer, LEXICON_MODEL)
    return S.scores_to_columns(new)


def train_scorer(articles: DataFrame, scores: DataFrame, cutoff: dt.datetime, path: str) -> DataFrame:
    """Learn a scorer from the scores stored before ``cutoff``, save it, and score all other articles.

    The saved scorer lies in ``path``/scorer, its error on later scores in ``path``/errors.
    Returns every remaining article with the scorer's probabilities and its later scores;
    no rows if there is nothing to learn from.
    """
    readable = A.filter_english(A.dedup_articles(articles)).select("ingest_seq", combine_text().alias("text"))
    readable = readable.where(has_visible_text(F.col("text")))
    early = S.latest_scores(scores.where(F.col("scored_at") < F.lit(cutoff))).dropna()
    texts = session.checkpointed(readable.join(early, "ingest_seq", "left"))
    known, rest = texts.where("positive IS NOT NULL"), texts.where("positive IS NULL").select("ingest_seq", "text")
    later = S.latest_scores(scores).select("ingest_seq", *[F.col(c).alias(f"later_{c}") for c in SENTIMENT_LABELS])
    means = known.agg(*[F.avg(c).alias(c) for c in SENTIMENT_LABELS]).first().asDict()
    if means["positive"] is None:
        nothing = [F.lit(None).cast("double").alias(c) for c in SENTIMENT_LABELS]
        return rest.limit(0).select("ingest_seq", *nothing).join(later, "ingest_seq")
    scoring.fit_text_scorer(known).save(f"{path}/scorer")
    scored = scoring.apply_text_scorer(PipelineModel.load(f"{path}/scorer"), rest).drop("text")
    scored.join(later, "ingest_seq", "left").write.parquet(f"{path}/scores")
    found = articles.sparkSession.read.parquet(f"{path}/scores")
    scoring.scorer_errors(found, means).write.parquet(f"{path}/errors")
    return found


def train_sentiment_scorer(spark: SparkSession, data_dir: str, cutoff: dt.datetime = SCORER_CUTOFF) -> DataFrame:
    """Scores learned from those stored so far, beside the ones that came later."""
    session.prepare(spark)
    path = session.new_output_dir(spark, "scorer")
    return train_scorer(read_table(spark, data_dir, "articles"), read_table(spark, data_dir, "sentiment_scores"), cutoff, path)


def build_feature_dataset(spark: SparkSession, data_dir: str, start: dt.date | None = None,
                          end: dt.date | None = None) -> DataFrame:
    """Bars, refreshed articles, new scores, daily sentiment, features, stored.

    Each stage that changes a stored table writes a new snapshot and the next
    stage reads that snapshot, which also cuts the lineage. Returns the
    summary of the stored feature table.
    """
    session.prepare(spark)
    bars = scan_prices(read_table(spark, data_dir, "prices"), start, end)
    incoming = N.parse_news_pages(read_table(spark, data_dir, "news_pages"))
    refreshed = A.refresh_articles(read_table(spark, data_dir, "articles"), incoming)
    articles_path = session.new_output_dir(spark, "articles")
    refreshed.write.mode("errorifexists").parquet(articles_path)
    articles = spark.read.schema(ARTICLES).parquet(articles_path).select(*ARTICLE_COLUMNS)
    scores, _ = _append_scores(spark, articles, read_table(spark, data_dir, "sentiment_scores"),
                               scoring.LexiconScorer, LEXICON_MODEL)
    daily = S.daily_sentiment(articles, scores)
    stored = store_features(spark, B.add_ml_features(S.merge_sentiment_prices(bars, daily)))
    return R.dataset_summary(stored)


def _by_ticker(df: DataFrame, name: str, fields: list[str]) -> DataFrame:
    return df.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ticker: latest quote, the 90-day chart, fitted returns,
    the stored next-day forecast, recent forecast error and the last ten rows.

    The forecast shown is the latest run's prediction for the first day after
    the last bar; the recent error is that run's MAE over its ten latest
    realised forecasts (NULL with ten or fewer).
    """
    features = feature_frame(spark, data_dir)
    forecasts = read_table(spark, data_dir, "forecasts")
    returns = realised_returns(spark, data_dir)
    quote = R.latest_quote(features)
    chart = _by_ticker(R.price_chart_window(features), "chart", ["date", "close", "returns", "direction"])
    fitted = _by_ticker(E.historical_fit(returns, forecasts), "fitted", ["date", "close", "returns", "fitted"])
    recent = _by_ticker(R.recent_data(features), "recent", ["date", "close", "returns", "volume"])
    latest_run = forecasts.groupBy("ticker").agg(F.max(F.struct("made_at", "run_id")).alias("c")).select(
        "ticker", F.col("c.run_id").alias("run_id")
    )
    run_forecasts = forecasts.join(latest_run, ["ticker", "run_id"])
    ahead = run_forecasts.join(quote.select("ticker", F.col("date").alias("__last")), "ticker").where(
        (F.col("target_date") > F.col("__last")) & F.col("prediction").isNotNull()
    )
    next_day = ahead.groupBy("ticker").agg(F.min_by(F.struct("target_date", "prediction"), "target_date").alias("n"))
    next_day = next_day.select(
        "ticker", F.col("n.target_date").alias("forecast_date"), F.col("n.prediction").alias("forecast"),
        (F.col("n.prediction") * F.lit(100.0)).alias("forecast_pct"),
    )
    error = E.recent_mae(E.forecast_pairs(run_forecasts, returns)).select("ticker", "recent_mae")
    return (
        quote.join(next_day, "ticker", "left").join(error, "ticker", "left")
        .join(chart, "ticker", "left").join(fitted, "ticker", "left").join(recent, "ticker", "left")
    )
