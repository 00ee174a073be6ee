"""The gain from news and forecasts for several days ahead, on made-up series."""

import datetime as dt

import numpy as np
import pytest

from tests.helpers import data_dir
from tidemark.operators.forecast_studies import forecast_horizons, news_forecast_gain
from tidemark.operators.forecasting import TrainConfig
from tidemark.plans import models
from tidemark.schemas import MODEL_INPUTS

ROWS = "ticker string, pos int, date date, x array<double>, y double"
NEWS = MODEL_INPUTS.index("positive")


def rows(ticker, x, y):
    start = dt.date(2024, 1, 1)
    return [(ticker, i, start + dt.timedelta(days=i), [float(v) for v in x[i]], None if y is None else float(y[i])) for i in range(len(x))]


def test_news_helps_where_it_tells_the_return(spark):
    rng = np.random.default_rng(3)
    told, silent, noise = (rng.normal(size=(500, len(MODEL_INPUTS))) for _ in range(3))
    silent[:, NEWS:NEWS + 3] = 0
    # The newest row of a window is the one before its target's.
    y = 0.01 * np.roll(told[:, NEWS], 1)
    data = rows("TOLD", told, y) + rows("SILENT", silent, 0.01 * rng.normal(size=500)) + rows("FLAT", noise, np.zeros(500))
    data += rows("SHORT", noise[:90], np.zeros(90)) + rows("NONE", noise, None)
    found = {r.ticker: r for r in news_forecast_gain(spark.createDataFrame(data, ROWS), TrainConfig(length=90)).collect()}
    assert set(found) == {"TOLD", "SILENT", "FLAT"} and {r.test for r in found.values()} == {82}
    assert found["TOLD"].mae_news < found["TOLD"].mae_prices and found["TOLD"].news_closer > 41
    assert found["TOLD"].zero_mae == pytest.approx(np.abs(y[-82:]).mean())
    assert found["SILENT"].mae_news == found["SILENT"].mae_prices and found["SILENT"].news_closer == 0
    assert found["FLAT"].mae_news == found["FLAT"].zero_mae == 0


def test_each_horizon_has_its_own_forecast(spark):
    """The return follows an input of three rows before, so only horizons up to three can be told."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 2))
    y = 0.01 * np.concatenate([np.zeros(3), x[:-3, 0]])
    data = rows("A", x, y) + rows("TINY", x[:7], y[:7]) + rows("NONE", x, None)
    cfg = TrainConfig(length=5, penalties=(1.0, 0.001))
    found = {(r.ticker, r.horizon): r for r in forecast_horizons(spark.createDataFrame(data, ROWS), cfg).collect()}
    assert set(found) == {*(("A", h) for h in range(1, 11)), ("TINY", 1)}
    for h in range(1, 11):
        row, count = found["A", h], 400 - 5 - h + 1
        assert row.test == count - int(count * 0.8) and row.last_date == dt.date(2024, 1, 1) + dt.timedelta(days=399)
        assert row.zero_mae == pytest.approx(np.abs(y[-row.test:]).mean())
        assert row.mae < row.zero_mae / 10 if h <= 3 else row.mae > row.zero_mae / 2
        if h <= 3:
            assert row.prediction == pytest.approx(0.01 * x[400 + h - 1 - 3, 0], abs=1e-3)
    # Other returns in the test part change no forecast.
    changed = y.copy()
    changed[-70:] *= -1
    again = forecast_horizons(spark.createDataFrame(rows("A", x, changed), ROWS), cfg).collect()
    assert [r.prediction for r in again] == [found["A", r.horizon].prediction for r in again]


def test_studies_cover_the_stored_tickers(spark):
    folder = data_dir("sf0.01")
    gain = models.news_forecast_gain(spark, folder).toPandas()
    ahead = models.forecast_ten_days(spark, folder).toPandas()
    assert len(gain) and not gain.isna().any().any() and not ahead.isna().any().any()
    assert (ahead.groupby("ticker")["horizon"].nunique() == 10).all() and np.isfinite(ahead["prediction"]).all()
