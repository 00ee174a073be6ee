"""Return forecasters: ridge models per ticker and over all tickers, the choice
among them, prediction, persistence and expanding-window cross-validation.

Per-ticker fits run in ``applyInPandas`` grouped by series key. Each group
receives the series' flat, already scaled rows (one 22-value vector per day),
never the windows: the windows (``length`` times larger) are cut inside the
group with a strided view, so they are never shuffled. A series is one
ticker's trading days, so a group stays small however many tickers there are.

A model is linear in the flattened window and fitted in closed form, for several
penalties on its weights; the validation samples choose one. Prediction needs no
Python: it is a dot product of the flattened window and the stored weights,
written with ``zip_with`` and ``aggregate``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.bars import DEFAULT_KEYS
from tidemark.operators.samples import (
    TARGET,
    filled_name,
    fill_gaps,
    fill_gaps_within,
    first_values,
    with_scaled,
    with_positions,
)
from tidemark.schemas import MODEL_INPUTS
from tidemark.session import ship_code


@dataclass(frozen=True)
class TrainConfig:
    """Window shape, split fractions and the penalties to try, strongest first."""

    length: int = 90
    horizon: int = 1
    test: float = 0.2
    validation: float = 0.1
    penalties: tuple[float, ...] = (1000.0, 100.0, 10.0, 1.0, 0.1)


HISTORY_ENTRY = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("penalty", T.DoubleType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("val_loss", T.DoubleType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("val_mae", T.DoubleType()),
    ]
)


def model_schema(keys: Sequence[str]) -> T.StructType:
    return T.StructType(
        [T.StructField(k, T.StringType() if k == "ticker" else T.IntegerType()) for k in keys]
        + [
            T.StructField("length", T.IntegerType()),
            T.StructField("horizon", T.IntegerType()),
            T.StructField("features", T.ArrayType(T.StringType())),
            T.StructField("weights", T.ArrayType(T.DoubleType())),
            T.StructField("bias", T.DoubleType()),
            T.StructField("n_train", T.IntegerType()),
            T.StructField("n_validation", T.IntegerType()),
            T.StructField("penalty", T.DoubleType()),
            T.StructField("train_loss", T.DoubleType()),
            T.StructField("val_loss", T.DoubleType()),
            T.StructField("history", T.ArrayType(HISTORY_ENTRY)),
        ]
    )


# ---------------------------------------------------------------- numpy core


def cut_windows_np(x: np.ndarray, y: np.ndarray, length: int, horizon: int) -> tuple[np.ndarray, np.ndarray]:
    """Flattened windows (oldest row first) and their targets, as a view."""
    n, f = x.shape
    count = max(0, n - length - horizon + 1)
    if count == 0:
        return np.zeros((0, length * f)), np.zeros(0)
    view = np.lib.stride_tricks.sliding_window_view(x, (length, f))[:count, 0]
    return view.reshape(count, length * f), y[length + horizon - 1: length + horizon - 1 + count]


def split_cuts(count: int, test: float, validation: float) -> tuple[int, int]:
    """Sample indices where validation and test start (double products, truncated)."""
    return int(math.floor(count * (1.0 - test - validation))), int(math.floor(count * (1.0 - test)))


def huber_loss(error: np.ndarray) -> float | None:
    """Mean over samples of e^2/2 up to an error of 1, |e| - 1/2 beyond; None without samples."""
    size = np.abs(error)
    return float(np.where(size <= 1, size * size / 2, size - 0.5).mean()) if len(error) else None


def mean_error(error: np.ndarray) -> float | None:
    """Mean absolute error, None without samples."""
    return float(np.abs(error).mean()) if len(error) else None


def ridge_path(x: np.ndarray, y: np.ndarray, penalties: Sequence[float]) -> list[tuple[np.ndarray, float]]:
    """Weights and bias that minimise mean squared error plus penalty * |weights|^2, per penalty.

    One eigendecomposition serves all penalties; it is taken over samples or over
    inputs, whichever are fewer.
    """
    center, level = x.mean(axis=0), float(y.mean())
    x, y = x - center, y - level
    few = len(y) <= x.shape[1]
    values, vectors = np.linalg.eigh(x @ x.T if few else x.T @ x)
    target = vectors.T @ (y if few else x.T @ y)
    models = []
    for penalty in penalties:
        solved = vectors @ (target / (np.maximum(values, 0) + penalty * len(y)))
        weights = x.T @ solved if few else solved
        models.append((weights, level - float(center @ weights)))
    return models


def ridge_paths(x: np.ndarray, targets: Sequence[np.ndarray], penalties: Sequence[float]) -> list[list[tuple[np.ndarray, float]]]:
    """The ``ridge_path`` of each of several targets, each of the first samples of ``x``.

    The samples that all targets have are decomposed once. What a target has beyond
    them is a few samples, which change the solution by a correction of as many terms.
    """
    shared = min(map(len, targets))
    center = x[:shared].mean(axis=0)
    x = x[: max(map(len, targets))] - center
    base, extra = x[:shared], x[shared:]
    few = shared <= x.shape[1]
    values, vectors = np.linalg.eigh(base @ base.T if few else base.T @ base)
    values = np.maximum(values, 0)
    turned = vectors.T @ (base @ extra.T if few else extra.T)
    paths = []
    for y in targets:
        count, level, more = len(y), float(y.mean()), len(y) - shared
        late, y = extra[:more], y - level
        first = vectors.T @ (y[:shared] if few else base.T @ y[:shared])
        # Inverses of the shared part for all penalties at once, applied to the target and to the late samples.
        scale = 1 / (values[:, None] + np.multiply(penalties, count))
        columns = np.concatenate([first[:, None, None], turned[:, None, :more]], axis=2) * scale[:, :, None]
        solved = vectors @ columns.reshape(len(values), -1)
        solved = (base.T @ solved if few else solved).reshape(x.shape[1], len(penalties), more + 1)
        models = []
        for i, penalty in enumerate(penalties):
            weights, of_late = solved[:, i, 0], solved[:, i, 1:]
            if more:
                of_late = (late.T - of_late) / (penalty * count) if few else of_late
                weights = weights + of_late @ y[shared:]
                centering = np.eye(more) - 1 / count
                weights = weights - of_late @ np.linalg.solve(np.eye(more) + centering @ late @ of_late, centering @ (late @ weights))
            models.append((weights, level - float((center + late.sum(axis=0) / count) @ weights)))
        paths.append(models)
    return paths


def fit_linear_window_model(xtr: np.ndarray, ytr: np.ndarray, xva: np.ndarray, yva: np.ndarray,
                            cfg: TrainConfig) -> dict:
    """Fit every penalty and keep the one with the lowest validation loss.

    Without validation samples the first penalty stays. Ties go to the stronger one.
    """
    models = ridge_path(xtr, ytr, cfg.penalties)
    history = []
    for step, (penalty, (weights, bias)) in enumerate(zip(cfg.penalties, models, strict=True)):
        errors, held_out = xtr @ weights + bias - ytr, xva @ weights + bias - yva
        history.append({"step": step, "penalty": penalty, "loss": huber_loss(errors), "val_loss": huber_loss(held_out),
                        "mae": mean_error(errors), "val_mae": mean_error(held_out)})
    best = min(history, key=lambda h: h["val_loss"] or 0.0)
    weights, bias = models[best["step"]]
    return {"weights": weights.tolist(), "bias": bias, "penalty": best["penalty"], "train_loss": best["loss"],
            "val_loss": best["val_loss"], "history": history}


def split_samples(pdf: pd.DataFrame, cfg: TrainConfig) -> list[tuple[np.ndarray, np.ndarray]]:
    """Windows and targets of the train, validation and test samples, those without a target left out."""
    x, y = group_arrays(pdf)
    xs, ys = cut_windows_np(x, y, cfg.length, cfg.horizon)
    cuts = [0, *split_cuts(len(ys), cfg.test, cfg.validation), len(ys)]
    parts = [(xs[a:b], ys[a:b]) for a, b in zip(cuts, cuts[1:])]
    return [(part[~np.isnan(target)], target[~np.isnan(target)]) for part, target in parts]


def group_arrays(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Inputs (0 where missing) and targets of one series in the order of its rows."""
    pdf = pdf.sort_values("pos")
    x = np.stack([np.asarray(v, dtype=float) for v in pdf["x"].to_numpy()]) if len(pdf) else np.zeros((0, 0))
    x = np.nan_to_num(x, nan=0.0)
    y = pdf["y"].to_numpy(dtype=float)
    return x, y


def _fit_group(pdf: pd.DataFrame, keys: Sequence[str], cfg: TrainConfig, inputs: Sequence[str]) -> pd.DataFrame:
    (xtr, ytr), (xva, yva), _ = split_samples(pdf, cfg)
    row = {**{k: pdf[k].iloc[0] for k in keys}, "length": cfg.length, "horizon": cfg.horizon, "features": list(inputs),
           "n_train": len(ytr), "n_validation": len(yva), "weights": None, "bias": None, "penalty": None,
           "train_loss": None, "val_loss": None, "history": []}
    if len(ytr):
        row |= fit_linear_window_model(xtr, ytr, xva, yva, cfg)
    elif len(pdf) >= cfg.length + cfg.horizon:
        row |= {"weights": [0.0] * cfg.length * len(inputs), "bias": 0.0}
    return pd.DataFrame([row])


# ---------------------------------------------------------------- Spark side


def scaled_rows(features: DataFrame, inputs: Sequence[str] = MODEL_INPUTS,
                keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Flat model rows per series: position, date, filled and robust-scaled
    input vector, filled target."""
    df = with_positions(fill_gaps(features, [*inputs, TARGET], keys), keys)
    return with_scaled(df, inputs, keys).select(
        *keys, "pos", "date", "x",
        F.col(filled_name(TARGET)).alias("y"),
    )


def fit_per_series(rows: DataFrame, cfg: TrainConfig = TrainConfig(), keys: Sequence[str] = DEFAULT_KEYS,
                   inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """One independent model per series, all series trained in parallel.

    A series too short for a single window gets NULL weights; one with windows but
    nothing to learn from gets the model that always forecasts 0.
    """
    keys = list(keys)
    schema = model_schema(keys)
    ship_code(rows.sparkSession)
    slim = rows.select(*keys, "pos", "x", "y")
    return slim.groupBy(*keys).applyInPandas(lambda pdf: _fit_group(pdf, keys, cfg, inputs), schema=schema)


def dot_predict(window: Column, weights: Column, bias: Column) -> Column:
    """``bias + <flatten(window), weights>``, evaluated in the JVM."""
    products = F.zip_with(F.flatten(window), weights, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v) + bias


def predict(samples: DataFrame, models: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """One predicted return per sample window from its series' model.

    A series that is absent from the model table, or whose model expects
    windows of another length, is an error; one whose model had too few rows to
    fit (NULL weights) gives no rows. The join is on the series key alone, so
    the samples keep the partitioning they were cut with and only the model
    table moves.
    """
    fitted = models.select(*keys, "weights", "bias", F.col("length").alias("__len"), F.lit(True).alias("__known"))
    joined = samples.join(fitted, list(keys), "left").where(F.col("__known").isNull() | F.col("weights").isNotNull())
    prediction = (
        F.when(F.col("__known").isNull(), F.raise_error(F.lit("no model for a series")).cast("double"))
        .when(F.size("x") != F.col("__len"), F.raise_error(F.lit("windows and model differ in length")).cast("double"))
        .otherwise(dot_predict(F.col("x"), F.col("weights"), F.col("bias")))
    )
    return joined.select(*[c for c in samples.columns if c != "x"], prediction.alias("prediction"))


def forecast_next(latest: DataFrame, models: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Next-day return forecast per series from its newest window, raw and in percent."""
    out = predict(latest, models, keys)
    return out.select(*keys, "last_date", "prediction", (F.col("prediction") * F.lit(100.0)).alias("prediction_pct"))


def training_history(models: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per model and penalty tried: training and validation loss and MAE."""
    return models.select(*keys, F.explode("history").alias("h")).select(
        *keys, "h.step", "h.penalty", "h.loss", "h.val_loss", "h.mae", "h.val_mae"
    )


def save_models(models: DataFrame, scaler: DataFrame, path: str) -> None:
    """Store the model table and its scaler bundle side by side."""
    models.write.mode("errorifexists").parquet(f"{path}/models")
    scaler.write.mode("errorifexists").parquet(f"{path}/scaler")


def load_models(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Reload what ``save_models`` stored; a missing model is an error."""
    return spark.read.parquet(f"{path}/models"), spark.read.parquet(f"{path}/scaler")


# ---------------------------------------------------------------- pooled model


#: Parts of the table of moments that are added up apart.
MOMENT_PARTS = 32


@dataclass(frozen=True)
class PooledModel:
    """A linear model of flattened windows, the same for every ticker."""

    weights: np.ndarray
    bias: float


def _windows(batch: pa.RecordBatch) -> np.ndarray:
    """The flattened windows of a batch as a matrix."""
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def training_moments(samples: DataFrame) -> np.ndarray | None:
    """Sums of products of each two inputs over all training windows; None without any.

    A constant 1 and the target follow the inputs. Each task adds up its own windows as
    they come, so none are kept, and the result has one size however many there are.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                rows = np.column_stack([_windows(batch), np.ones(batch.num_rows), batch["y"].to_numpy()])
                total = rows.T @ rows if total is None else total + rows.T @ rows
        if total is not None:
            parts = pa.array([part.tobytes() for part in np.array_split(total, MOMENT_PARTS)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(range(MOMENT_PARTS), pa.int32()), parts], names=["part", "sums"])

    def merge(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s.as_buffer()) for s in parts["sums"])
        return pa.table({"part": parts["part"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    ship_code(samples.sparkSession)
    schema = "part int, sums binary"
    train = samples.where((F.col("split") == "train") & F.col("y").isNotNull()).select(F.flatten("x").alias("x"), "y")
    parts = sorted(train.mapInArrow(add, schema).groupBy("part").applyInArrow(merge, schema).collect(), key=lambda r: r["part"])
    if not parts:
        return None
    total = np.concatenate([np.frombuffer(r["sums"]) for r in parts])
    return total.reshape(math.isqrt(len(total)), -1)


def solve_pooled(moments: np.ndarray, penalty: float) -> PooledModel:
    """Weights and bias that minimise mean squared error plus penalty * |weights|^2, from ``training_moments``."""
    count, means = moments[-2, -2], moments[-2] / moments[-2, -2]
    spread = moments / count - np.outer(means, means)
    weights = np.linalg.solve(spread[:-2, :-2] + penalty * np.eye(len(means) - 2), spread[:-2, -1])
    return PooledModel(weights, float(means[-1] - means[:-2] @ weights))


def fit_pooled(samples: DataFrame, reg_param: float = 1e-3) -> PooledModel | None:
    """One linear regression over the training windows of every ticker; None without any.

    ``reg_param`` is relative to the targets' standard deviation. The fit reads the windows once.
    """
    moments = training_moments(samples)
    if moments is None:
        return None
    count, total, squares = moments[-2, -2], moments[-2, -1], moments[-1, -1]
    spread = math.sqrt(max(0.0, squares - total * total / count) / max(1.0, count - 1))
    return solve_pooled(moments, reg_param / (spread or 1.0))


def pooled_models(samples: DataFrame, penalties: Sequence[float]) -> list[tuple[float, np.ndarray, float]]:
    """The pooled regression for each penalty: a fixed number of weights each, whatever the data's size.

    A penalty means the same as in ``ridge_path``; all of them share one pass over the windows.
    """
    moments = training_moments(samples)
    if moments is None:
        return []
    fitted = [(penalty, solve_pooled(moments, penalty)) for penalty in penalties]
    return [(penalty, model.weights, model.bias) for penalty, model in fitted]


def pooled_predictions(model: PooledModel, samples: DataFrame) -> DataFrame:
    """The samples with the model's ``prediction`` in place of their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = pa.array(_windows(batch) @ model.weights + model.bias)
                yield batch.drop_columns(["x"]).append_column("prediction", found)

    ship_code(samples.sparkSession)
    others = samples.drop("x")
    schema = T.StructType([*others.schema, T.StructField("prediction", T.DoubleType())])
    return samples.select(*others.columns, F.flatten("x").alias("x")).mapInArrow(run, schema)


# ---------------------------------------------------------------- choice

CANDIDATE = "struct<kind:string,penalty:double,loss:double,test_mae:double>"
CHOICE = (
    "ticker string, train bigint, validation bigint, test bigint, length int, horizon int, features array<string>,"
    f" candidates array<{CANDIDATE}>, chosen {CANDIDATE}, weights array<double>, bias double"
)


def _choose(pdf: pd.DataFrame, cfg: TrainConfig, inputs: Sequence[str],
            pooled: Sequence[tuple[float, np.ndarray, float]]) -> list[dict]:
    (xtr, ytr), (xva, yva), (xte, yte) = split_samples(pdf, cfg)
    if not (len(ytr) and len(yva) and len(yte)):
        return []
    own = zip(cfg.penalties, ridge_path(xtr, ytr, cfg.penalties), strict=True)
    models = [("zero", None, np.zeros(xtr.shape[1]), 0.0), *(("own", p, *model) for p, model in own),
              *(("pooled", *model) for model in pooled)]
    tried = [{"kind": kind, "penalty": penalty, "loss": huber_loss(yva - xva @ weights - bias),
              "test_mae": mean_error(yte - xte @ weights - bias)} for kind, penalty, weights, bias in models]
    # The first of equal losses wins, so ties go to zero, then to the ticker's own models.
    best = min(range(len(tried)), key=lambda i: tried[i]["loss"])
    return [{
        "ticker": pdf["ticker"].iloc[0], "train": len(ytr), "validation": len(yva), "test": len(yte),
        "length": cfg.length, "horizon": cfg.horizon, "features": list(inputs), "candidates": tried,
        "chosen": tried[best], "weights": models[best][2].tolist(), "bias": models[best][3],
    }]


def choose_forecasters(rows: DataFrame, pooled: Sequence[tuple[float, np.ndarray, float]],
                       cfg: TrainConfig = TrainConfig(), inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Per ticker, the model with the lowest loss on its validation samples.

    Candidates are forecasting no change, the ticker's own model and the ``pooled``
    ones (penalty, weights, bias; see ``pooled_models``), each with several penalties.
    Every candidate's validation loss is recorded. Test samples are only scored.
    Tickers without a sample in each split give no row.
    """
    ship_code(rows.sparkSession)
    slim = rows.select("ticker", "pos", "x", "y")
    columns = [f.name for f in T._parse_datatype_string(CHOICE)]
    return slim.groupBy("ticker").applyInPandas(
        lambda pdf: pd.DataFrame(_choose(pdf, cfg, inputs, pooled), columns=columns, dtype=object), schema=CHOICE)


# ---------------------------------------------------------------- cross-validation


def fold_rows(rows: DataFrame, folds: int = 5, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Replicate each series' flat rows into the expanding folds they belong to.

    Fold ``j`` keeps rows ``[0, e_j)`` with ``e_j = n - (folds-1-j) * (n // (folds+1))``,
    and records ``t``, the held-out row count. Series under ``folds+1`` rows
    give no folds.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    df = rows.withColumn("__n", n).where(F.col("__n") >= folds + 1)
    t = F.floor(F.col("__n") / F.lit(folds + 1))
    df = df.withColumn("__t", t).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    end = F.col("__n") - (F.lit(folds - 1) - F.col("fold")) * F.col("__t")
    return df.withColumn("fold_end", end).where(F.col("pos") < F.col("fold_end")).withColumn(
        "fold", F.col("fold").cast("int")
    )


def _cv_group(pdf: pd.DataFrame, keys: Sequence[str], cfg: TrainConfig) -> pd.DataFrame:
    key_values = {k: pdf[k].iloc[0] for k in keys}
    pdf = pdf.sort_values("pos")
    x, y = group_arrays(pdf)
    xs, ys = cut_windows_np(x, y, cfg.length, cfg.horizon)
    dates = pdf["date"].to_numpy()[cfg.length + cfg.horizon - 1:][: len(ys)]
    end = int(pdf["fold_end"].iloc[0])
    held = int(pdf["__t"].iloc[0])
    cut = int(math.floor(len(ys) * (1.0 - held / end))) if end else 0
    empty = pd.DataFrame({**{k: [] for k in keys}, "target_date": [], "y": [], "prediction": []})
    if cut == 0 or cut >= len(ys):
        return empty
    xtr, ytr = xs[:cut], ys[:cut]
    ok = ~np.isnan(ytr)
    if not ok.any():
        return empty
    weights, bias = ridge_path(xtr[ok], ytr[ok], cfg.penalties[:1])[0]
    pred = xs[cut:] @ weights + bias
    out = pd.DataFrame({"target_date": dates[cut:], "y": ys[cut:], "prediction": pred})
    for k, v in key_values.items():
        out.insert(0, k, v)
    return out[[*keys, "target_date", "y", "prediction"]]


def cross_validate_predictions(features: DataFrame, cfg: TrainConfig, folds: int = 5,
                               inputs: Sequence[str] = MODEL_INPUTS,
                               keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Held-out predictions of every expanding fold of every series.

    Each fold is prepared on its own rows ``[0, e)``: filled as if the series
    ended at ``e`` and scaled with ``(ticker, fold)`` as the series key, then
    fitted on the earlier samples with the first penalty and scored on the later
    ones. Held-out rows never steer training. Gap filling runs once per
    series before the rows are replicated into folds.
    """
    columns = [*inputs, TARGET]
    base = first_values(with_positions(features, keys).drop("__n"), columns, keys)
    folded = fold_rows(base, folds, keys)
    fold_keys = [*keys, "fold"]
    filled = fill_gaps_within(folded, columns, F.col("fold_end"), fold_keys)
    rows = with_scaled(filled, inputs, fold_keys).select(
        *fold_keys, "pos", "date", "fold_end", "__t", "x",
        F.col(filled_name(TARGET)).alias("y"),
    )
    schema = T.StructType(
        [T.StructField(k, T.StringType() if k == "ticker" else T.IntegerType()) for k in fold_keys]
        + [T.StructField("target_date", T.DateType()), T.StructField("y", T.DoubleType()),
           T.StructField("prediction", T.DoubleType())]
    )
    ship_code(rows.sparkSession)
    return rows.groupBy(*fold_keys).applyInPandas(lambda pdf: _cv_group(pdf, fold_keys, cfg), schema=schema)


def fitted_history(features: DataFrame, models: DataFrame, k: int = 90, keys: Sequence[str] = DEFAULT_KEYS,
                   inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Each series' last ``k`` rows with the model's fitted return for that day.

    Every window is predicted and joined back on its target date (never by
    position); the first rows of a series, which no window targets, get NULL.
    """
    from tidemark.operators.reports import tail_rows
    from tidemark.operators.samples import prepare_samples

    length = int(models.select(F.max("length")).collect()[0][0] or 0)
    samples = prepare_samples(features, length, 1, inputs=inputs, keys=keys)
    fitted = predict(samples, models, keys).select(*keys, F.col("target_date").alias("date"),
                                                   F.col("prediction").alias("fitted"))
    last = tail_rows(features.select(*keys, "date", "close", "returns"), k, tuple(keys))
    return last.join(fitted, [*keys, "date"], "left").select(*keys, "date", "close", "returns", "fitted")
