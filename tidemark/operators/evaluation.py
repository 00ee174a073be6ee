"""Forecast evaluation: stored forecasts paired with realised returns, error
metrics per run and ticker, residual distributions and model selection.

A pair is one distinct ``(run_id, ticker, target_date)`` forecast with a
prediction, joined to the realised return of that bar. Every metric is a
grouped aggregate with map-side partial aggregation; windows appear only where
order matters (the latest ten forecasts, plot thinning), and those are
partitioned by run and ticker, so a group is one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RUN_TICKER = ("run_id", "ticker")


def distinct_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per ``(run_id, ticker, target_date)`` with a prediction."""
    return (
        forecasts.where(F.col("prediction").isNotNull())
        .groupBy("run_id", "ticker", "target_date")
        .agg(F.max("prediction").alias("prediction"))
    )


def forecast_pairs(forecasts: DataFrame, returns: DataFrame) -> DataFrame:
    """Forecasts joined to the realised return ``y`` of their target day.

    ``returns`` has ``ticker, date, returns``. Forecasts for days without a
    bar, or whose bar has no return, give no pair.
    """
    realised = returns.select(
        "ticker", F.col("date").alias("target_date"), F.col("returns").alias("y")
    ).where(F.col("y").isNotNull())
    return distinct_forecasts(forecasts).join(realised, ["ticker", "target_date"]).select(
        "run_id", "ticker", "target_date", "y", "prediction"
    )


def _error() -> Column:
    return F.col("y") - F.col("prediction")


def forecast_residuals(pairs: DataFrame) -> DataFrame:
    return pairs.select("run_id", "ticker", "target_date", "y", "prediction", _error().alias("residual"))


def _r2(n: Column, sse: Column, var_pop: Column, y_min: Column, y_max: Column) -> Column:
    """1 - SSE/SST, not a squared correlation. Constant ``y``: 1 for a
    perfect fit, else 0. Under two pairs: NULL."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(y_min == y_max, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / (var_pop * n))
    )


def regression_metrics(pairs: DataFrame, keys: Sequence[str] = RUN_TICKER) -> DataFrame:
    """n, MAE, MSE, RMSE and R squared per group."""
    e = _error()
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("__sse"),
        F.var_pop("y").alias("__var"),
        F.min("y").alias("__ymin"),
        F.max("y").alias("__ymax"),
    )
    return agg.select(
        *keys, "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
        _r2(F.col("n"), F.col("__sse"), F.col("__var"), F.col("__ymin"), F.col("__ymax")).alias("r2"),
    )


def _same_direction() -> Column:
    return ((F.col("y") > 0) == (F.col("prediction") > 0)).cast("double")


def directional_accuracy(pairs: DataFrame, keys: Sequence[str] = RUN_TICKER) -> DataFrame:
    """Percent of pairs whose sign call is right, compared pair by pair; zero
    counts as not up on both sides."""
    return pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        (F.avg(_same_direction()) * F.lit(100.0)).alias("directional_accuracy"),
    )


def run_ticker_metrics(pairs: DataFrame, keys: Sequence[str] = RUN_TICKER) -> DataFrame:
    """Every metric of one group in one pass."""
    e = _error()
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.sum(e * e).alias("__sse"),
        F.var_pop("y").alias("__var"),
        F.min("y").alias("__ymin"),
        F.max("y").alias("__ymax"),
        (F.avg(_same_direction()) * F.lit(100.0)).alias("directional_accuracy"),
    )
    return agg.select(
        *keys, "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
        _r2(F.col("n"), F.col("__sse"), F.col("__var"), F.col("__ymin"), F.col("__ymax")).alias("r2"),
        "directional_accuracy",
    )


def mean_run_metrics(pairs: DataFrame) -> DataFrame:
    """Unweighted mean over tickers of each run's per-ticker metrics."""
    per = run_ticker_metrics(pairs)
    return per.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("tickers"),
        *[F.avg(c).alias(c) for c in ("mae", "mse", "rmse", "r2", "directional_accuracy")],
    )


def residual_histogram(pairs: DataFrame, bins: int = 50) -> DataFrame:
    """Residual counts in ``bins`` equal-width bins over each run's range.

    Bin ``b`` covers ``[lo + b*w, lo + (b+1)*w)``, the last one closed; a zero
    range is widened by 0.5 on both sides. Empty bins are listed with count 0.
    The per-run range table has one row per run; the planner broadcasts it
    after measuring it, so a run holding most residuals causes no skew.
    """
    res = pairs.select("run_id", _error().alias("r"))
    stats = res.groupBy("run_id").agg(F.min("r").alias("__lo"), F.max("r").alias("__hi"))
    same = F.col("__lo") == F.col("__hi")
    edges = stats.select(
        "run_id",
        F.when(same, F.col("__lo") - F.lit(0.5)).otherwise(F.col("__lo")).alias("lo"),
        ((F.when(same, F.col("__hi") + F.lit(0.5)).otherwise(F.col("__hi"))
          - F.when(same, F.col("__lo") - F.lit(0.5)).otherwise(F.col("__lo"))) / F.lit(float(bins))).alias("w"),
    )
    binned = res.join(edges, "run_id").select(
        "run_id", F.least(F.floor((F.col("r") - F.col("lo")) / F.col("w")), F.lit(bins - 1)).cast("int").alias("bin")
    )
    counts = binned.groupBy("run_id", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = edges.select("run_id", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["run_id", "bin"], "left").select(
        "run_id", "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce("count", F.lit(0).cast("bigint")).alias("count"),
    )


def recent_mae(pairs: DataFrame, k: int = 10) -> DataFrame:
    """MAE of the ``k`` latest pairs, only for groups with more than ``k``.

    The row limit plans as a per-group limit before the window sort.
    """
    w = Window.partitionBy(*RUN_TICKER).orderBy(F.col("target_date").desc())
    counts = pairs.groupBy(*RUN_TICKER).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > k)
    latest = pairs.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k)
    return latest.join(counts.select(*RUN_TICKER), list(RUN_TICKER)).groupBy(*RUN_TICKER).agg(
        F.min("target_date").alias("from_date"), F.avg(F.abs(_error())).alias("recent_mae")
    )


def downsample(pairs: DataFrame, points: int = 200) -> DataFrame:
    """At most ``points`` evenly spaced pairs per run and ticker, for plotting.

    With n > points, positions ``floor(i * ((n-1)/(points-1)))`` for
    ``i < points-1`` are kept, plus the last. The step exceeds 1, so at most
    one ``i`` lands on a position and it lies next to ``pos / step``; checking
    its neighbours decides membership exactly, without generating the list
    or joining it back.
    """
    w = Window.partitionBy(*RUN_TICKER).orderBy("target_date")
    whole = Window.partitionBy(*RUN_TICKER)
    df = pairs.withColumn("pos", (F.row_number().over(w) - 1).cast("int")).withColumn(
        "__n", F.count(F.lit(1)).over(whole)
    )
    step = (F.col("__n") - 1).cast("double") / F.lit(float(points - 1))
    guess = F.floor(F.try_divide(F.col("pos").cast("double"), step))  # NULL for a single pair
    hit = F.lit(False)
    for delta in (-1, 0, 1):
        i = guess + F.lit(delta)
        hit = hit | ((i >= 0) & (i <= points - 2) & (F.floor(i.cast("double") * step) == F.col("pos")))
    keep = (F.col("__n") <= points) | (F.col("pos") == F.col("__n") - 1) | hit
    return df.where(keep).select("run_id", "ticker", "target_date", "pos", "y", "prediction")


def huber(e: Column, delta: float = 1.0) -> Column:
    return F.when(F.abs(e) <= delta, e * e / F.lit(2.0)).otherwise(F.abs(e) - F.lit(delta / 2.0))


def select_best_run(pairs: DataFrame) -> DataFrame:
    """Per ticker, the run with the least mean Huber loss; ties to the smaller run."""
    losses = pairs.groupBy(*RUN_TICKER).agg(
        F.avg(huber(_error())).alias("loss"), F.count(F.lit(1)).alias("n")
    )
    best = losses.groupBy("ticker").agg(F.min(F.struct("loss", "run_id", "n")).alias("b"))
    return best.select("ticker", "b.run_id", "b.loss", "b.n")


def latest_run_predictions(forecasts: DataFrame) -> DataFrame:
    """Each ticker's predictions from its run with the latest ``made_at``
    (ties to the larger run id), one per target day."""
    chosen = forecasts.groupBy("ticker").agg(F.max(F.struct("made_at", "run_id")).alias("c")).select(
        "ticker", F.col("c.run_id").alias("run_id")
    )
    rows = forecasts.groupBy("run_id", "ticker", "target_date").agg(F.max("prediction").alias("prediction"))
    return rows.join(chosen, ["ticker", "run_id"]).select("ticker", "target_date", "prediction")


def historical_fit(returns: DataFrame, forecasts: DataFrame, k: int = 90) -> DataFrame:
    """Each ticker's last ``k`` bars with the latest run's fitted return,
    joined on the date (never by position)."""
    w = Window.partitionBy("ticker").orderBy(F.col("date").desc())
    last = returns.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= k)
    fitted = latest_run_predictions(forecasts).select(
        "ticker", F.col("target_date").alias("date"), F.col("prediction").alias("fitted")
    )
    return last.join(fitted, ["ticker", "date"], "left").select("ticker", "date", "close", "returns", "fitted")


def strategy_returns(pairs: DataFrame) -> DataFrame:
    """What acting on a run's forecasts earned per day, beside holding every ticker.

    Equal stakes go to every ticker forecast to rise; without one the day earns 0.
    Growth is compounded over the run's days, one row each, so a loss of everything
    leaves nothing for later days.
    """
    rises = F.col("prediction") > 0
    daily = pairs.groupBy("run_id", "target_date").agg(
        F.count("*").alias("tickers"),
        F.count_if(rises).alias("held"),
        F.coalesce(F.avg(F.when(rises, F.col("y"))), F.lit(0.0)).alias("strategy_return"),
        F.avg("y").alias("market_return"),
    )
    upto = Window.partitionBy("run_id").orderBy("target_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    growth = [(F.product(1 + F.col(f"{c}_return")).over(upto) - 1).alias(f"{c}_growth") for c in ("strategy", "market")]
    return daily.select("*", *growth)
