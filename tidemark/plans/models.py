"""Model jobs: fitting, applying, explaining, storing and cross-validating
return forecasters over the feature table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.operators import evaluation as E
from tidemark.operators import forecast_studies
from tidemark.operators import forecasting as M
from tidemark.operators import samples as S
from tidemark.plans.features import feature_frame, materialized_features

TRAINING = M.TrainConfig(length=90, horizon=1, test=0.2, validation=0.1)
SERVING = M.TrainConfig(length=90, horizon=1, test=0.0, validation=0.1)
CROSS_VALIDATION = M.TrainConfig(length=30, horizon=1, penalties=(100.0,))
POOLED_PENALTIES = (10.0, 0.1)
SCALER_CUTOFF = dt.date(2025, 3, 31)
METRIC_COLUMNS = ["n", "mae", "mse", "rmse", "r2", "directional_accuracy"]


def _fitted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    features = materialized_features(spark, data_dir)
    models = M.fit_per_series(M.scaled_rows(features), TRAINING)
    return features, models


def fit_per_ticker_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """An independent return forecaster per ticker, trained in parallel."""
    _, models = _fitted(spark, data_dir)
    return models.drop("history")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and penalty tried: training and validation loss and MAE."""
    _, models = _fitted(spark, data_dir)
    return M.training_history(models)


def predict_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """A predicted next-day return for every prepared 90-day window."""
    features, models = _fitted(spark, data_dir)
    samples = S.prepare_samples(features, TRAINING.length, TRAINING.horizon, TRAINING.test, TRAINING.validation)
    return M.predict(samples, models).select("ticker", "sample_pos", "target_date", "split", "y", "prediction")


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's next-day return, raw and in percent, from the window
    ending on its last bar."""
    features, models = _fitted(spark, data_dir)
    return M.forecast_next(S.latest_sequence(features, TRAINING.length), models)


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per ticker, score the test split, store model and scaler; return
    the test metrics per ticker with the path the model was stored under."""
    features, models = _fitted(spark, data_dir)
    folder = session.new_output_dir(spark, "forecaster")
    scaler = S.scaler_bundle(S.fit_robust_scaler(features), TRAINING.length, TRAINING.horizon)
    M.save_models(models, scaler, folder)
    stored, _ = M.load_models(spark, folder)
    samples = S.prepare_samples(features, TRAINING.length, TRAINING.horizon, TRAINING.test, TRAINING.validation)
    test = M.predict(samples.where(F.col("split") == "test"), stored).where(F.col("y").isNotNull())
    metrics = E.run_ticker_metrics(test, keys=("ticker",))
    return metrics.join(stored.select("ticker", "n_train", "n_validation", "penalty"), "ticker").select(
        "ticker", *METRIC_COLUMNS, "n_train", "n_validation", "penalty", F.lit(folder).alias("model_path")
    )


def persist_and_reload_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store models with their scaler, feature order, window length and
    horizon; reload them and check they forecast exactly as before."""
    features, models = _fitted(spark, data_dir)
    folder = session.new_output_dir(spark, "forecaster")
    scaler = S.scaler_bundle(S.fit_robust_scaler(features), TRAINING.length, TRAINING.horizon)
    models = session.checkpointed(models)
    M.save_models(models, scaler, folder)
    loaded, loaded_scaler = M.load_models(spark, folder)
    latest = S.latest_sequence(features, TRAINING.length)
    served = S.latest_sequence(features, TRAINING.length, scaler=loaded_scaler)
    before = M.forecast_next(latest, models).select("ticker", "last_date", F.col("prediction").alias("before"))
    after = M.forecast_next(served, loaded).select("ticker", F.col("prediction").alias("after"))
    meta = loaded_scaler.select("ticker", F.size("features").alias("features"), "length", "horizon")
    return before.join(after, "ticker").join(meta, "ticker").select(
        "ticker", "last_date", "before", "after", (F.col("before") == F.col("after")).alias("same"),
        "features", "length", "horizon",
    )


def apply_stored_scaler(spark: SparkSession, data_dir: str, cutoff: dt.date = SCALER_CUTOFF) -> DataFrame:
    """Scale the feature rows after ``cutoff`` with a scaler fitted and stored up to it."""
    features = materialized_features(spark, data_dir)
    path = session.new_output_dir(spark, "scaler")
    fitted = S.fit_robust_scaler(features.where(F.col("date") <= F.lit(cutoff)))
    S.scaler_bundle(fitted, TRAINING.length, TRAINING.horizon).write.parquet(path)
    return S.scale_new_rows(features, spark.read.parquet(path), cutoff)


def train_for_serving(features: DataFrame, path: str, cutoff: dt.date) -> None:
    """Fit a forecaster and a scaler per ticker on the rows up to ``cutoff`` and save both at ``path``."""
    known = features.where(F.col("date") <= F.lit(cutoff))
    scaler = S.scaler_bundle(S.fit_robust_scaler(known), SERVING.length, SERVING.horizon)
    M.save_models(M.fit_per_series(M.scaled_rows(known), SERVING).drop("history"), scaler, path)


def serve(features: DataFrame, path: str, cutoff: dt.date, length: int = SERVING.length) -> DataFrame:
    """The next return after every row dated after ``cutoff``, from the files at ``path`` alone.

    Without saved files, or with another window length than the saved one, this fails.
    """
    models, scaler = M.load_models(features.sparkSession, path)
    windows = S.serving_windows(features, scaler, cutoff, length)
    return M.predict(windows, models).select("ticker", "last_date", "target_date", "prediction", "y")


def serve_saved_forecaster(spark: SparkSession, data_dir: str, cutoff: dt.date = SCALER_CUTOFF) -> DataFrame:
    """Train up to ``cutoff``, save, then forecast every later day without fitting again."""
    features = materialized_features(spark, data_dir)
    path = session.new_output_dir(spark, "forecaster")
    train_for_serving(features, path, cutoff)
    return serve(features, path, cutoff)


def choose_and_save(features: DataFrame, path: str) -> DataFrame:
    """Choose a forecaster per ticker and save the winners with their scalers at ``path``.

    The stored models also hold every candidate's validation loss.
    """
    samples = S.prepare_samples(features, TRAINING.length, TRAINING.horizon, TRAINING.test, TRAINING.validation)
    pooled = M.pooled_models(samples, POOLED_PENALTIES)
    scaler = S.scaler_bundle(S.fit_robust_scaler(features), TRAINING.length, TRAINING.horizon)
    M.save_models(M.choose_forecasters(M.scaled_rows(features), pooled, TRAINING), scaler, path)
    return M.load_models(features.sparkSession, path)[0]


def select_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, the best of several forecasters by validation loss, beside forecasting no change."""
    path = session.new_output_dir(spark, "forecaster")
    models = choose_and_save(materialized_features(spark, data_dir), path)
    zero = F.element_at(F.filter("candidates", lambda c: c["kind"] == "zero"), 1)
    return models.select(
        "ticker", "train", "validation", "test", F.col("chosen.kind").alias("chosen"), F.col("chosen.loss").alias("loss"),
        F.col("chosen.test_mae").alias("test_mae"), zero["loss"].alias("zero_loss"), zero["test_mae"].alias("zero_test_mae"),
    )


def news_forecast_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, whether news sentiment brings forecasts closer to unseen returns."""
    return forecast_studies.news_forecast_gain(M.scaled_rows(feature_frame(spark, data_dir)), TRAINING)


def forecast_ten_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, a forecast for each of the next ten trading days and how good such forecasts were."""
    return forecast_studies.forecast_horizons(M.scaled_rows(feature_frame(spark, data_dir)), TRAINING)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding folds per ticker: per-fold held-out metrics and their
    unweighted mean (the row with a NULL fold)."""
    features = feature_frame(spark, data_dir)
    preds = M.cross_validate_predictions(features, CROSS_VALIDATION, folds=5)
    per_fold = E.run_ticker_metrics(preds, keys=("ticker", "fold")).select("ticker", "fold", *METRIC_COLUMNS)
    mean = per_fold.groupBy("ticker").agg(
        F.lit(None).cast("int").alias("fold"),
        F.sum("n").alias("n"),
        *[F.avg(c).alias(c) for c in METRIC_COLUMNS[1:]],
    )
    return per_fold.unionByName(mean)


def fit_pooled_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """One regressor over every ticker's training windows; its error per split."""
    # The flat rows are kept, not the windows, which are as many times larger as they are long.
    features = materialized_features(spark, data_dir)
    samples = S.prepare_samples(features, TRAINING.length, TRAINING.horizon, TRAINING.test, TRAINING.validation)
    model = M.fit_pooled(samples)
    if model is None:
        return spark.createDataFrame(
            [], "split string, n bigint, mae double, mse double, rmse double, r2 double, "
                "directional_accuracy double, inputs int, intercept double, iterations int")
    preds = M.pooled_predictions(model, samples).where(F.col("y").isNotNull())
    metrics = E.run_ticker_metrics(preds, keys=("split",))
    return metrics.select(
        "split", *METRIC_COLUMNS,
        F.lit(len(model.weights)).alias("inputs"),
        F.lit(model.bias).alias("intercept"),
        F.lit(1).alias("iterations"),  # solved in closed form
    )
