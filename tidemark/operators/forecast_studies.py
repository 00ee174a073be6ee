"""What forecasts gain from news, and how far ahead they reach.

Both studies fit the ridge forecasters of ``forecasting`` to each ticker's own rows, all
tickers in parallel. A ticker's flat daily rows are one group; windows are cut inside it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tidemark.functions.scores import SENTIMENT_LABELS
from tidemark.operators.forecasting import (
    TrainConfig,
    cut_windows_np,
    fit_linear_window_model,
    group_arrays,
    huber_loss,
    mean_error,
    ridge_paths,
    split_cuts,
    split_samples,
)
from tidemark.schemas import MODEL_INPUTS
from tidemark.session import ship_code

NEWS_GAIN = "ticker string, test bigint, mae_news double, mae_prices double, zero_mae double, news_closer bigint"
HORIZONS = "ticker string, horizon int, last_date date, prediction double, test bigint, mae double, zero_mae double"


def _columns(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _news_gain(pdf: pd.DataFrame, cfg: TrainConfig, inputs: Sequence[str]) -> list[tuple]:
    (xtr, ytr), (xva, yva), (xte, yte) = split_samples(pdf, cfg)
    if not (len(ytr) and len(yte)):
        return []
    from_news = np.tile(np.isin(inputs, SENTIMENT_LABELS), cfg.length)

    def errors(keep: np.ndarray | float) -> np.ndarray:
        model = fit_linear_window_model(xtr * keep, ytr, xva * keep, yva, cfg)
        return np.abs(yte - (xte * keep) @ np.asarray(model["weights"]) - model["bias"])

    with_news = errors(1.0)
    # Without any news both forecasters are the same one, down to the last digit.
    silent = not any(part[:, from_news].any() for part in (xtr, xva, xte))
    without = with_news if silent else errors(np.where(from_news, 0.0, 1.0))
    return [(pdf["ticker"].iloc[0], len(yte), with_news.mean(), without.mean(), mean_error(yte),
             int((with_news < without).sum()))]


def news_forecast_gain(rows: DataFrame, cfg: TrainConfig = TrainConfig(),
                       inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Per ticker, the test error of the same forecaster fitted with and without news sentiment.

    ``rows`` are those of ``scaled_rows``. Both fits choose their penalty on the
    validation samples. Tickers without training or test samples give no row.
    """
    ship_code(rows.sparkSession)
    columns = _columns(NEWS_GAIN)
    return rows.select("ticker", "pos", "x", "y").groupBy("ticker").applyInPandas(
        lambda pdf: pd.DataFrame(_news_gain(pdf, cfg, inputs), columns=columns), schema=NEWS_GAIN)


def _horizons(pdf: pd.DataFrame, cfg: TrainConfig, horizons: Sequence[int]) -> list[tuple]:
    x, y = group_arrays(pdf)
    if np.isnan(y).any():
        return []
    xs, _ = cut_windows_np(x, y, cfg.length, min(horizons))
    samples = []
    for horizon in horizons:
        ys = y[cfg.length + horizon - 1:]
        if len(ys) < 2:
            break
        fitted, seen = split_cuts(len(ys), cfg.test, cfg.validation)
        # With two samples or so there is nothing to validate on: the strongest penalty stays.
        samples.append((horizon, ys, fitted or seen, seen))
    if not samples:
        return []
    found = []
    paths = ridge_paths(xs, [ys[:fitted] for _, ys, fitted, _ in samples], cfg.penalties)
    for (horizon, ys, fitted, seen), models in zip(samples, paths, strict=True):
        losses = [huber_loss(ys[fitted:seen] - xs[fitted:seen] @ weights - bias) or 0.0 for weights, bias in models]
        weights, bias = models[int(np.argmin(losses))]  # the first of equal losses: the stronger penalty
        found.append((pdf["ticker"].iloc[0], horizon, pdf["date"].max(), float(x[-cfg.length:].ravel() @ weights + bias),
                      len(ys) - seen, mean_error(ys[seen:] - xs[seen:len(ys)] @ weights - bias), mean_error(ys[seen:])))
    return found


def forecast_horizons(rows: DataFrame, cfg: TrainConfig = TrainConfig(), horizons: Sequence[int] = range(1, 11)) -> DataFrame:
    """Per ticker and horizon, the forecast from its newest rows and its forecaster's test error.

    ``rows`` are those of ``scaled_rows``. Each horizon has a forecaster of its own,
    fitted to samples before the test part. ``zero_mae`` is the error of expecting no
    change: where ``mae`` isn't lower, the forecasts don't reach that far.
    """
    ship_code(rows.sparkSession)
    columns = _columns(HORIZONS)
    return rows.select("ticker", "pos", "date", "x", "y").groupBy("ticker").applyInPandas(
        lambda pdf: pd.DataFrame(_horizons(pdf, cfg, horizons), columns=columns), schema=HORIZONS)
