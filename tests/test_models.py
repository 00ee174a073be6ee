"""Forecasters against plain numpy and pandas versions of the same fits."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidemark.operators import forecast_studies, scoring
from tidemark.operators import forecasting as M
from tidemark.operators import samples as S
from tidemark.plans import features, models, pipeline
from tidemark.schemas import ARTICLES, MODEL_INPUTS, SENTIMENT_SCORES
from tidemark.sources.tables import read_table

INPUTS = ["a", "b"]
CUTOFF = dt.date(2024, 8, 1)


def series(tickers, days, signal=0.01, seed=1):
    """Made-up series in which one input tells the next day's return."""
    rng, rows = np.random.default_rng(seed), []
    for ticker in tickers:
        a = rng.normal(size=days)
        for i in range(days):
            change = float(signal * a[i - 1] + 0.001 * rng.normal()) if i else None
            rows.append((ticker, dt.date(2024, 1, 1) + dt.timedelta(days=i), float(a[i]), float(rng.normal()), change))
    return rows


@pytest.fixture(scope="module")
def planted(spark):
    return spark.createDataFrame(series(["A", "B"], 260), "ticker string, date date, a double, b double, returns double").cache()


def plain_ridge(x, y, penalty):
    """Ridge weights from the normal equations."""
    cx, cy = x - x.mean(0), y - y.mean()
    weights = np.linalg.solve(cx.T @ cx + penalty * len(y) * np.eye(x.shape[1]), cx.T @ cy)
    return weights, y.mean() - x.mean(0) @ weights


@pytest.mark.parametrize("shape", [(40, 6), (6, 40), (5, 5), (1, 3)])
def test_ridge_path_solves_the_normal_equations(shape):
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=shape), rng.normal(size=shape[0])
    for penalty, (weights, bias) in zip((10.0, 0.1, 1e-3), M.ridge_path(x, y, (10.0, 0.1, 1e-3)), strict=True):
        wanted, level = plain_ridge(x, y, penalty)
        assert weights == pytest.approx(wanted, abs=1e-8) and bias == pytest.approx(level, abs=1e-8)


def test_pooled_model_equals_ridge_over_all_tickers(planted):
    samples = S.prepare_samples(planted, 3, inputs=INPUTS)
    train = samples.where("split = 'train' AND y IS NOT NULL").toPandas()
    x = np.stack([np.concatenate([np.asarray(v) for v in window]) for window in train["x"]])
    (penalty, weights, bias), = M.pooled_models(samples, [0.5])
    wanted, level = plain_ridge(x, train["y"].to_numpy(), penalty)
    assert weights == pytest.approx(wanted, abs=1e-5) and bias == pytest.approx(level, abs=1e-5)


def test_pooled_models_are_exact_for_every_penalty(planted):
    samples = S.prepare_samples(planted, 3, inputs=INPUTS)
    train = samples.where("split = 'train'").toPandas()
    x = np.stack([np.concatenate([np.asarray(v) for v in window]) for window in train["x"]])
    found = M.pooled_models(samples, [0.5, 1e-3])
    assert [penalty for penalty, *_ in found] == [0.5, 1e-3]
    for penalty, weights, bias in found:
        wanted, level = plain_ridge(x, train["y"].to_numpy(), penalty)
        assert weights == pytest.approx(wanted, rel=1e-9, abs=1e-13) and bias == pytest.approx(level, rel=1e-9)


def test_pooled_fit_is_exact_and_predicts_every_window(planted):
    samples = S.prepare_samples(planted, 3, inputs=INPUTS)
    table = samples.toPandas()
    x = np.stack([np.concatenate([np.asarray(v) for v in window]) for window in table["x"]])
    train = (table["split"] == "train").to_numpy()
    y = table["y"].to_numpy()
    model = M.fit_pooled(samples, 1e-3)
    wanted, level = plain_ridge(x[train], y[train], 1e-3 / y[train].std(ddof=1))
    assert model.weights == pytest.approx(wanted, rel=1e-9, abs=1e-13) and model.bias == pytest.approx(level, rel=1e-9)
    found = M.pooled_predictions(model, samples).toPandas()
    assert list(found.columns) == [*table.columns.drop("x"), "prediction"]
    both = table.assign(wanted=x @ wanted + level).merge(found, on=["ticker", "sample_pos"])
    assert len(both) == len(table) and list(both["prediction"]) == pytest.approx(list(both["wanted"]), abs=1e-12)
    assert M.fit_pooled(samples.where("split = 'test'")) is None


@pytest.mark.parametrize("shape", [(60, 6), (12, 40)])
def test_several_targets_share_one_decomposition(shape, monkeypatch):
    rng = np.random.default_rng(3)
    x = rng.normal(size=shape) + 2
    targets = [rng.normal(size=shape[0] - short) for short in (0, 0, 1, 3)]
    wanted = [M.ridge_path(x[: len(y)], y, (10.0, 0.1)) for y in targets]
    for path, alone in zip(M.ridge_paths(x, targets, (10.0, 0.1)), wanted, strict=True):
        for (weights, bias), (other, level) in zip(path, alone, strict=True):
            assert weights == pytest.approx(other, abs=1e-10) and bias == pytest.approx(level, abs=1e-10)

    calls, eigh = [], np.linalg.eigh
    monkeypatch.setattr(np.linalg, "eigh", lambda a: calls.append(a.shape) or eigh(a))
    days = pd.DataFrame({"ticker": "A", "pos": range(60), "date": pd.date_range("2024-01-01", periods=60),
                         "x": list(rng.normal(size=(60, 2))), "y": rng.normal(size=60)})
    assert len(forecast_studies._horizons(days, M.TrainConfig(length=5), range(1, 11))) == 10 and len(calls) == 1


def test_choice_follows_validation_loss_alone(spark, planted):
    cfg = M.TrainConfig(length=3, penalties=(100.0, 0.01))
    pooled = [(0.5, np.full(6, 9.0), 1.0), (0.1, np.zeros(6), 0.0)]
    rows = M.scaled_rows(planted, INPUTS)
    chosen = {r.ticker: r for r in M.choose_forecasters(rows, pooled, cfg, INPUTS).collect()}
    for row in chosen.values():
        assert [c.kind for c in row.candidates] == ["zero", "own", "own", "pooled", "pooled"]
        assert row.chosen.loss == min(c.loss for c in row.candidates) and row.chosen.kind == "own"
        assert row.chosen.test_mae < row.candidates[0].test_mae / 4
    # Other returns in the test part change no choice and no fit, only the test error.
    late = F.col("pos") >= 3 + math.floor(257 * 0.8)
    other = M.choose_forecasters(rows.withColumn("y", F.when(late, -F.col("y")).otherwise(F.col("y"))), pooled, cfg, INPUTS)
    for row in other.collect():
        assert row.weights == chosen[row.ticker].weights and row.chosen.loss == chosen[row.ticker].chosen.loss
        assert row.chosen.test_mae > chosen[row.ticker].chosen.test_mae
    # Without any change in returns all losses are equal, and the tie goes to forecasting none.
    flat = M.choose_forecasters(rows.withColumn("y", F.lit(0.0)), pooled[1:], cfg, INPUTS)
    assert {r.chosen.kind for r in flat.collect()} == {"zero"}
    assert M.choose_forecasters(rows.where("pos < 6"), pooled, cfg, INPUTS).count() == 0


def wide(spark, rows):
    """Feature rows of which two inputs vary and the others are missing or constant."""
    frame = spark.createDataFrame(rows, "ticker string, date date, a double, b double, returns double")
    values = {"close": F.col("a"), "volume": F.col("b")}
    return frame.select("ticker", "date", "returns", *[values.get(c, F.lit(None).cast("double")).alias(c) for c in MODEL_INPUTS])


def test_saved_forecasters_serve_later_days(spark, tmp_path):
    rows = series(["A"], 260) + series(["SHORT"], 40) + [
        ("NEW", d, *rest) for _, d, *rest in series(["NEW"], 260) if d > CUTOFF]
    table, path = wide(spark, rows), str(tmp_path / "model")
    models.train_for_serving(table, path, CUTOFF)
    first, second = (models.serve(table, path, CUTOFF).toPandas() for _ in range(2))
    pd.testing.assert_frame_equal(first, second)
    days = [r[1] for r in rows if r[0] == "A"]
    assert set(first["ticker"]) == {"A"} and list(first["last_date"]) == [d for d in days if d > CUTOFF]
    assert list(first["target_date"])[:-1] == list(first["last_date"])[1:] and first["target_date"].isna().sum() == 1
    known = first.dropna()
    # About 120 samples for 180 varying inputs, of which one carries the signal.
    assert np.corrcoef(known["y"], known["prediction"])[0, 1] > 0.6

    # Rows that come later never change an earlier forecast.
    part = models.serve(table.where(F.col("date") <= F.lit(days[-10])), path, CUTOFF).toPandas()
    assert list(part["prediction"]) == list(first["prediction"])[: len(part)]
    with pytest.raises(Exception, match="length"):
        models.serve(table, path, CUTOFF, length=30).collect()
    with pytest.raises(Exception, match="(?i)path"):
        models.serve(table, path + "-missing", CUTOFF)


def metrics(rows):
    error = rows["y"] - rows["prediction"]
    spread = ((rows["y"] - rows["y"].mean()) ** 2).sum()
    return {
        "n": len(rows), "mae": error.abs().mean(), "mse": (error**2).mean(), "rmse": math.sqrt((error**2).mean()),
        "r2": 1 - (error**2).sum() / spread,
        "directional_accuracy": 100 * ((rows["y"] > 0) == (rows["prediction"] > 0)).mean(),
    }


def test_evaluation_covers_the_test_split(spark):
    folder = data_dir("sf0.01")
    predicted = models.predict_returns(spark, folder).where("split = 'test'").toPandas()
    found = models.train_and_evaluate(spark, folder).toPandas().set_index("ticker")
    assert len(found) > 2
    for ticker, rows in predicted.groupby("ticker"):
        for name, value in metrics(rows.dropna()).items():
            assert found.loc[ticker, name] == pytest.approx(value, rel=1e-9), (ticker, name)


def test_next_day_forecast_is_the_newest_window_through_the_model(spark):
    folder = data_dir("sf0.01")
    frame = features.feature_frame(spark, folder)
    fitted = {r.ticker: r for r in M.fit_per_series(M.scaled_rows(frame), models.TRAINING).collect()}
    newest = {r.ticker: r for r in S.robust_scale(frame).groupBy("ticker").agg(
        F.sort_array(F.collect_list(F.struct("date", "x"))).alias("rows")).collect()}
    found = models.forecast_next_day(spark, folder).collect()
    assert found
    for row in found:
        window = np.concatenate([np.asarray(r.x) for r in newest[row.ticker]["rows"][-90:]])
        wanted = window @ np.asarray(fitted[row.ticker].weights) + fitted[row.ticker].bias
        assert row.last_date == newest[row.ticker]["rows"][-1].date
        assert (row.prediction, row.prediction_pct) == pytest.approx((wanted, 100 * wanted), rel=1e-9, abs=1e-12)


def test_reloaded_models_forecast_the_same(spark):
    found = models.persist_and_reload_model(spark, data_dir("sf0.01")).collect()
    assert found and all(r.same and (r.features, r.length, r.horizon) == (22, 90, 1) for r in found)


def test_each_fold_is_fitted_on_its_own_past(spark):
    """One fold is filled, scaled, fitted and scored again by hand."""
    rows = series(["A"], 125, seed=5)
    rows[0] = (*rows[0][:2], None, *rows[0][3:])
    frame = spark.createDataFrame(rows, "ticker string, date date, a double, b double, returns double")
    cfg = M.TrainConfig(length=4, penalties=(0.1,))
    found = M.cross_validate_predictions(frame, cfg, 5, INPUTS).toPandas()
    for fold in range(5):
        held, end = 125 // 6, 125 - (4 - fold) * (125 // 6)
        part = pd.DataFrame(rows[:end], columns=["ticker", "date", *INPUTS, "returns"])
        part[[*INPUTS, "returns"]] = part[[*INPUTS, "returns"]].ffill().bfill()
        x = part[INPUTS]
        x = ((x - x.median()) / (x.quantile(0.75) - x.quantile(0.25))).to_numpy()
        windows = np.stack([x[i - 4 : i].ravel() for i in range(4, end)])
        y = part["returns"].to_numpy()[4:]
        cut = math.floor(len(y) * (1.0 - held / end))
        weights, bias = plain_ridge(windows[:cut], y[:cut], 0.1)
        got = found[found["fold"] == fold].sort_values("target_date")
        assert list(got["prediction"]) == pytest.approx(list(windows[cut:] @ weights + bias), abs=1e-9)


def test_fold_metrics_are_averaged_unweighted(spark):
    found = models.cross_validate(spark, data_dir("sf0.01")).toPandas()
    for _, rows in found.groupby("ticker"):
        folds, mean = rows[rows["fold"].notna()], rows[rows["fold"].isna()].iloc[0]
        assert len(folds) == 5 and mean["n"] == folds["n"].sum()
        assert mean["mae"] == pytest.approx(folds["mae"].mean()) and mean["r2"] == pytest.approx(folds["r2"].mean())


def test_dashboard_shows_the_newest_run(spark):
    folder = data_dir("sf0.01")
    found = {r.ticker: r for r in pipeline.dashboard_report(spark, folder).collect()}
    table = features.feature_frame(spark, folder).toPandas().sort_values("date")
    stored = read_table(spark, folder, "forecasts").toPandas().drop_duplicates()
    assert set(found) == set(table["ticker"])
    forecast = 0
    for ticker, rows in table.groupby("ticker"):
        row = found[ticker]
        assert (row.date, row.close) == (rows["date"].iloc[-1], pytest.approx(rows["close"].iloc[-1], nan_ok=True))
        assert [c.date for c in row.chart] == list(rows["date"])[-90:]
        assert [c.date for c in row.recent] == list(rows["date"])[-10:]
        own = stored[stored["ticker"] == ticker]
        own = own[own["run_id"] == own.sort_values(["made_at", "run_id"])["run_id"].iloc[-1]] if len(own) else own
        ahead = own[(own["target_date"] > row.date) & own["prediction"].notna()].sort_values("target_date")
        if len(ahead):
            forecast += 1
            assert (row.forecast_date, row.forecast) == (ahead["target_date"].iloc[0], ahead["prediction"].iloc[0])
        else:
            assert row.forecast is None
    assert forecast


def test_built_dataset_has_a_row_for_every_bar_but_the_first(spark):
    folder = data_dir("sf0.01")
    found = {r.ticker: r for r in pipeline.build_feature_dataset(spark, folder).collect()}
    bars = read_table(spark, folder, "prices").select("ticker", "trade_date").distinct().toPandas()
    for ticker, days in bars.groupby("ticker")["trade_date"]:
        days = sorted(days)
        assert (found[ticker].rows, found[ticker].first_date, found[ticker].last_date) == (len(days) - 1, days[1], days[-1])


def test_scorer_learns_which_words_tell_the_score(spark, tmp_path):
    """Made-up headlines in which one of three words tells the highest score."""
    cutoff, pick = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc), np.random.default_rng(7)
    words, filler = ["soars", "holds", "sinks"], ["shares", "market", "the", "bank", "today", "profit", "Zürich"]
    articles, scores = [], []
    for i in range(400):
        kind = i % 3
        title = " ".join([*pick.choice(filler, 6), words[kind], *pick.choice(filler, 6)])
        articles.append((i, "A", cutoff, f"{title} {i}", None, None, None, None, "en"))
        share = [0.8 if k == kind else 0.1 for k in range(3)]
        when = cutoff - dt.timedelta(days=1) if i < 200 else cutoff + dt.timedelta(days=1)
        if i < 390:
            scores.append((i, when, "m", list(zip(["Positive", "neutral", "NEGATIVE"], share, strict=True))))
    articles += [(900, "A", cutoff, "soars", None, None, None, None, "en"), (901, "B", cutoff, "soars", None, None, None, None, "en"),
                 (902, "A", cutoff, " \n", None, None, None, None, "en"), (903, "A", cutoff, "sinkt", None, None, None, None, "de")]
    tables = spark.createDataFrame(articles, ARTICLES), spark.createDataFrame(scores, SENTIMENT_SCORES)
    found = {r.ingest_seq: r for r in pipeline.train_scorer(*tables, cutoff, str(tmp_path / "scorer")).collect()}
    assert set(found) == {*range(200, 400), 900, 901} and found[900][1:4] == found[901][1:4]
    right = 0
    for i, row in found.items():
        assert sum(row[1:4]) == pytest.approx(1) and min(row[1:4]) >= 0
        assert (row.later_positive is None) == (i >= 390)
        right += i < 400 and int(np.argmax(row[1:4])) == i % 3
    assert right > 190
    errors = spark.read.parquet(str(tmp_path / "scorer/errors")).first()
    assert errors.articles == 190 and errors.error < errors.error_of_means / 2
    nothing = pipeline.train_scorer(tables[0], tables[1].where("ingest_seq >= 200"), cutoff, str(tmp_path / "none"))
    assert nothing.count() == 0 and nothing.columns == list(found[900].asDict())


def test_more_training_texts_make_more_parts(spark):
    texts = spark.range(10).coalesce(1).select("id", F.repeat(F.lit("word "), 200_000).alias("text"))
    dealt = scoring.dealt_by_size(texts)
    assert dealt.rdd.getNumPartitions() == 3 and dealt.count() == 10
    assert max(dealt.groupBy(F.spark_partition_id()).count().toPandas()["count"]) <= 4
    assert scoring.dealt_by_size(texts.limit(0)).count() == 0


def test_training_scale_sees_no_later_value(spark):
    rows = series(["A"], 100)
    rows = [(t, d, None if i < 20 else a, b, r) for i, (t, d, a, b, r) in enumerate(rows)]
    schema = "ticker string, date date, a double, b double, returns double"
    later = [(t, d, a if i < 85 else 99.0, -50.0 if i >= 85 else b, r) for i, (t, d, a, b, r) in enumerate(rows)]
    late_start = [(t, d, None if i < 85 else a, b, r) for i, (t, d, a, b, r) in enumerate(rows)]
    first, second, third = (
        [r.x for r in S.prepare_samples(spark.createDataFrame(v, schema), 5, inputs=INPUTS, fit_on="train")
         .where("split = 'train'").orderBy("sample_pos").collect()]
        for v in (rows, later, late_start))
    assert first == second
    assert all(day[0] == 0.0 for window in third for day in window)
