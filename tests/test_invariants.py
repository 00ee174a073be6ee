"""Invariants: order and partitioning do not matter, series are independent,
joins keep the bar count, splits are ordered, windows end before targets."""

import pandas as pd
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, data_dir
from tidemark.operators import bars as B
from tidemark.operators import samples as S
from tidemark.operators import sentiment as SE
from tidemark.schemas import MODEL_INPUTS
from tidemark.sources.prices import latest_bars
from tidemark.sources.tables import read_table

SCALE = "sf0.01"


def _features(prices, articles, scores):
    return B.add_ml_features(SE.merge_sentiment_prices(latest_bars(prices), SE.daily_sentiment(articles, scores)))


def test_features_ignore_input_order_and_partitioning(spark):
    d = data_dir(SCALE)
    prices, articles, scores = (read_table(spark, d, t) for t in ("prices", "articles", "sentiment_scores"))
    base = _features(prices, articles, scores).toPandas()
    shuffled = _features(prices.orderBy(F.rand(7)).repartition(13), articles.repartition(1),
                         scores.orderBy(F.desc("scored_at")).repartition(5)).toPandas()
    assert_same_rows(shuffled, base, key=["ticker", "date"])


def test_adding_a_ticker_leaves_the_others_unchanged(spark):
    d = data_dir(SCALE)
    prices, articles, scores = (read_table(spark, d, t) for t in ("prices", "articles", "sentiment_scores"))
    tickers = sorted(r.ticker for r in prices.select("ticker").distinct().collect())
    keep = tickers[:-1]
    subset = _features(prices.where(F.col("ticker").isin(keep)), articles.where(F.col("ticker").isin(keep)), scores)
    full = _features(prices, articles, scores).where(F.col("ticker").isin(keep))
    assert_same_rows(subset.toPandas(), full.toPandas(), key=["ticker", "date"])


def test_sentiment_join_keeps_every_bar(spark):
    d = data_dir("odd")
    bars = latest_bars(read_table(spark, d, "prices"))
    daily = SE.daily_sentiment(read_table(spark, d, "articles"), read_table(spark, d, "sentiment_scores"))
    assert SE.merge_sentiment_prices(bars, daily).count() == bars.count()


def test_splits_are_ordered_and_disjoint(spark):
    d = data_dir(SCALE)
    feats = _features(*(read_table(spark, d, t) for t in ("prices", "articles", "sentiment_scores")))
    split = S.chronological_split(feats, 90).toPandas()
    order = {"train": 0, "validation": 1, "test": 2}
    for _, g in split.groupby("ticker"):
        g = g.sort_values("sample_pos")
        ranks = g["split"].map(order).to_numpy()
        assert (ranks[1:] >= ranks[:-1]).all()
        assert list(g["sample_pos"]) == list(range(len(g)))
        spans = g.groupby("split")["target_date"].agg(["min", "max"])
        if {"train", "validation"} <= set(spans.index):
            assert spans.loc["train", "max"] < spans.loc["validation", "min"]


def test_every_window_ends_before_its_target(spark):
    d = data_dir(SCALE)
    feats = _features(*(read_table(spark, d, t) for t in ("prices", "articles", "sentiment_scores")))
    day = MODEL_INPUTS.index("days_since_start")
    seqs = S.make_sequences(feats, 30, 1).select(
        "ticker", "target_date", F.element_at(F.element_at("x", -1), day + 1).alias("last_day"),
        F.element_at(F.element_at("x", 1), day + 1).alias("first_day"))
    dated = feats.select("ticker", F.col("date").alias("target_date"), F.col("days_since_start").alias("target_day"))
    rows = seqs.join(dated, ["ticker", "target_date"]).toPandas()
    assert len(rows) > 0
    assert (rows["last_day"] < rows["target_day"]).all()
    assert (rows["first_day"] < rows["last_day"]).all()


def _pandas_features(bars: pd.DataFrame) -> pd.DataFrame:
    """The feature derivation written directly in pandas, one ticker at a time."""
    out = []
    for _, g in bars.sort_values(["ticker", "date"]).groupby("ticker", sort=False):
        g = g.copy()
        close_ff = g["close"].ffill()
        prev = close_ff.shift(1)
        g["returns"] = (close_ff / prev.where(prev != 0)) - 1
        vol_ff = g["volume"].astype(float).ffill()
        vprev = vol_ff.shift(1)
        g["volume_change"] = (vol_ff / vprev.where(vprev != 0)) - 1
        g = g.iloc[1:].copy()
        for k in (5, 10, 20):
            g[f"ma_{k}"] = g["close"].rolling(k, min_periods=k).mean()
        for k in (5, 10):
            g[f"volatility_{k}"] = g["close"].rolling(k, min_periods=k).std()
        g["target_next_day_change"] = g["returns"].shift(-1)
        g["days_since_start"] = (pd.to_datetime(g["date"]) - pd.to_datetime(g["date"]).min()).dt.days
        out.append(g)
    cols = ["ticker", "date", "returns", "volume_change", "ma_5", "ma_10", "ma_20", "volatility_5",
            "volatility_10", "target_next_day_change", "days_since_start"]
    return pd.concat(out)[cols]


def test_features_match_a_pandas_model(spark):
    d = data_dir("odd")
    bars = latest_bars(read_table(spark, d, "prices"))
    with_sentiment = bars.select("*", *[F.lit(None).cast("double").alias(c) for c in ("positive", "neutral", "negative")])
    spark_rows = B.add_ml_features(with_sentiment).select(
        "ticker", "date", "returns", "volume_change", "ma_5", "ma_10", "ma_20", "volatility_5", "volatility_10",
        "target_next_day_change", "days_since_start").toPandas()
    expected = _pandas_features(bars.toPandas())
    expected["days_since_start"] = expected["days_since_start"].astype("int32")
    assert_same_rows(spark_rows, expected.reset_index(drop=True), key=["ticker", "date"], rel=1e-9, abs_=1e-12)


def test_jobs_accept_empty_tables(spark, tmp_path):
    from tidemark.cli import jobs
    from tidemark.schemas import TABLES

    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    every = jobs()
    for name in ("daily_market_features", "refresh_articles", "score_sentiment", "prepare_samples",
                 "fit_per_ticker_forecasters", "fit_pooled_forecaster", "dashboard_report",
                 "stream_price_bars", "stream_daily_sentiment", "stream_forecast_metrics"):
        assert every[name](spark, str(tmp_path)).count() == 0, name
