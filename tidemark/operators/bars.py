"""Per-series bar features: returns, rolling trend and volatility, targets and
calendar columns.

Every window here is partitioned by the series keys and ordered by ``date``,
and frames count rows (trading days), not calendar days. All operators share
one ordering, so a whole feature derivation plans as one exchange and one sort
followed by window nodes. A series is one ticker's trading days, about 252
rows a year, so a partition always fits one task; scale comes from the number
of tickers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.numeric import ratio_change
from tidemark.schemas import FEATURE_COLUMNS

DEFAULT_KEYS: tuple[str, ...] = ("ticker",)
MA_WINDOWS = (5, 10, 20)
VOLATILITY_WINDOWS = (5, 10)


def series_window(keys: Sequence[str] = DEFAULT_KEYS, order: str = "date") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def _upto_now(keys: Sequence[str]) -> WindowSpec:
    return series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def bridged_change(df: DataFrame, column: str, out: str, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """``out`` = value over the previous row's value, minus 1.

    Missing values are first bridged by the last known one, for this ratio
    only, so a missing close after a known one gives 0. The first row, rows
    without an earlier value and zero denominators give NULL.
    """
    filled = f"__{out}_filled"
    w = series_window(keys)
    return (
        df.withColumn(filled, F.last(F.col(column).cast("double"), ignorenulls=True).over(_upto_now(keys)))
        .withColumn(out, ratio_change(F.col(filled), F.lag(filled, 1).over(w)))
        .drop(filled)
    )


def price_returns(bars: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Adds ``returns`` and ``price_change_abs`` (its absolute value)."""
    out = bridged_change(bars, "close", "returns", keys)
    return out.withColumn("price_change_abs", F.abs("returns"))


def volume_change(bars: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Adds ``volume_change``; the day after a halted (zero-volume) session is NULL."""
    return bridged_change(bars, "volume", "volume_change", keys)


def drop_first_bar(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS, position: str | None = None) -> DataFrame:
    """Removes each series' earliest row; run it after the change columns.

    With ``position`` set, the kept rows are numbered from 0 in date order.
    """
    rn = "__row_number"
    out = df.withColumn(rn, F.row_number().over(series_window(keys))).where(F.col(rn) > 1)
    if position:
        out = out.withColumn(position, (F.col(rn) - 2).cast("int"))
    return out.drop(rn)


def _trailing(keys: Sequence[str], k: int) -> WindowSpec:
    return series_window(keys).rowsBetween(1 - k, Window.currentRow)


def trailing_mean(column: str, k: int, keys: Sequence[str] = DEFAULT_KEYS) -> Column:
    """Mean of the current and k-1 earlier values; NULL unless all k exist."""
    frame = _trailing(keys, k)
    return F.when(F.count(column).over(frame) == k, F.avg(column).over(frame))


def trailing_stddev(column: str, k: int, keys: Sequence[str] = DEFAULT_KEYS) -> Column:
    """Sample standard deviation (divisor k-1) over k rows; NULL unless all k exist."""
    frame = _trailing(keys, k)
    return F.when(F.count(column).over(frame) == k, F.stddev_samp(column).over(frame))


def moving_averages(df: DataFrame, windows: Sequence[int] = MA_WINDOWS, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Adds ``ma_k`` and ``price_to_ma_k`` = close / ma_k for each k."""
    for k in windows:
        df = df.withColumn(f"ma_{k}", trailing_mean("close", k, keys))
    for k in windows:
        df = df.withColumn(f"price_to_ma_{k}", F.try_divide(F.col("close"), F.col(f"ma_{k}")))
    return df


def rolling_volatility(df: DataFrame, windows: Sequence[int] = VOLATILITY_WINDOWS,
                       keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Adds ``volatility_k``: standard deviation of close (not of returns)."""
    for k in windows:
        df = df.withColumn(f"volatility_{k}", trailing_stddev("close", k, keys))
    return df


def next_day_targets(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Adds the next row's return and a 1/0 up label; the last row's label is 0."""
    nxt = F.lead("returns", 1).over(series_window(keys))
    return (
        df.withColumn("target_next_day_change", nxt)
        .withColumn("target_next_day_up", F.when(F.col("target_next_day_change") > 0, 1).otherwise(0).cast("int"))
    )


def hl_spread(df: DataFrame) -> DataFrame:
    """Adds ``hl_spread`` = (high - low) / close; NULL over a zero close."""
    return df.withColumn("hl_spread", F.try_divide(F.col("high") - F.col("low"), F.col("close")))


def calendar_features(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Adds calendar days since the series' first row and the weekday (Monday 0).

    The first date comes from a running minimum over the shared ordering, so
    it needs no window of its own.
    """
    first = F.min("date").over(_upto_now(keys))
    return (
        df.withColumn("days_since_start", F.datediff(F.col("date"), first).cast("int"))
        .withColumn("day_of_week", F.weekday("date").cast("int"))
    )


def add_ml_features(merged: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """All derived columns of the feature table, in stored order.

    The change columns are computed on every bar; then each series' first bar
    is dropped and the rolling windows, targets and calendar columns count
    the remaining rows. Built as four projections over one window ordering
    (fill, change, drop, roll), which keeps the plan small to analyse.
    """
    w = series_window(keys)
    upto = _upto_now(keys)
    filled = merged.select(
        "*",
        F.last(F.col("close").cast("double"), ignorenulls=True).over(upto).alias("__close_ff"),
        F.last(F.col("volume").cast("double"), ignorenulls=True).over(upto).alias("__volume_ff"),
        F.row_number().over(w).alias("__rn"),
    )
    changed = filled.select(
        "*",
        ratio_change(F.col("__close_ff"), F.lag("__close_ff", 1).over(w)).alias("returns"),
        ratio_change(F.col("__volume_ff"), F.lag("__volume_ff", 1).over(w)).alias("volume_change"),
    ).where(F.col("__rn") > 1)
    rolled = changed.select(
        "*",
        *[trailing_mean("close", k, keys).alias(f"ma_{k}") for k in MA_WINDOWS],
        *[trailing_stddev("close", k, keys).alias(f"volatility_{k}") for k in VOLATILITY_WINDOWS],
        F.lead("returns", 1).over(w).alias("target_next_day_change"),
        F.min("date").over(upto).alias("__first_date"),
    )
    derived = {
        "price_change": F.col("returns"),
        "price_change_abs": F.abs("returns"),
        **{f"price_to_ma_{k}": F.try_divide(F.col("close"), F.col(f"ma_{k}")) for k in MA_WINDOWS},
        "target_next_day_up": F.when(F.col("target_next_day_change") > 0, 1).otherwise(0).cast("int"),
        "hl_spread": F.try_divide(F.col("high") - F.col("low"), F.col("close")),
        "days_since_start": F.datediff(F.col("date"), F.col("__first_date")).cast("int"),
        "day_of_week": F.weekday("date").cast("int"),
    }
    extra = [k for k in keys if k not in FEATURE_COLUMNS]
    return rolled.select(*extra, *[derived[c].alias(c) if c in derived else F.col(c) for c in FEATURE_COLUMNS])
