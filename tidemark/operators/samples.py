"""Model samples: input vectors, gap filling, robust scaling, sliding windows,
chronological splits and expanding cross-validation folds.

Everything is per series (``keys``, by default the ticker) and ordered by
date. Filling, scaling statistics and window cutting are all window
expressions over the same partitioning, so preparing samples costs one
exchange by series key and no join back: the scaler's percentiles are
whole-partition window aggregates. Windows multiply the data by their length
(90 rows of 22 doubles is about 16 KB per sample), so they are cut last and
nothing is shuffled after them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.bars import DEFAULT_KEYS, series_window
from tidemark.schemas import MODEL_INPUTS

TARGET = "returns"
QUANTILES = (0.25, 0.5, 0.75)


def _whole(keys: Sequence[str]):
    return Window.partitionBy(*keys)


def filled_name(c: str) -> str:
    return f"__f_{c}"


def fill_gaps_within(features: DataFrame, columns: Sequence[str], limit: Column,
                     keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Like ``fill_gaps``, but as if each row's series ended before position
    ``limit`` (a column, e.g. a fold's end): the backward fill only takes a
    first value that lies before ``limit``.

    Forward filling never looks ahead, so it is shared by every prefix of a
    series; computing it once and then replicating rows into prefixes costs
    one pass of window work instead of one per prefix. ``features`` carries
    ``pos`` and the prefix column, and the ``__first_*`` columns from
    ``first_values``.
    """
    return features.select(
        "*",
        *[
            F.coalesce(
                F.col(f"__ffill_{c}"),
                F.when(F.col(f"__first_pos_{c}") < limit, F.col(f"__first_{c}")),
            ).alias(filled_name(c))
            for c in columns
        ],
    )


def first_values(features: DataFrame, columns: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Adds, per column, the forward fill so far, the series' first non-null
    value and its position (``pos`` must be present)."""
    w = series_window(keys)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cols = []
    for c in columns:
        v = F.col(c).cast("double")
        cols += [
            F.last(v, ignorenulls=True).over(upto).alias(f"__ffill_{c}"),
            F.first(v, ignorenulls=True).over(whole).alias(f"__first_{c}"),
            F.min(F.when(v.isNotNull(), F.col("pos"))).over(whole).alias(f"__first_pos_{c}"),
        ]
    return features.select("*", *cols)


def feature_matrix(features: DataFrame, inputs: Sequence[str] = MODEL_INPUTS,
                   keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The model inputs of each row as one ordered vector (NULLs kept), the
    unfilled target and a zero-based position."""
    w = series_window(keys)
    return features.select(
        *keys, "date",
        (F.row_number().over(w) - 1).cast("int").alias("pos"),
        F.array(*[F.col(c).cast("double") for c in inputs]).alias("x"),
        F.col(TARGET).alias("y"),
    )


def fill_gaps(features: DataFrame, columns: Sequence[str], keys: Sequence[str] = DEFAULT_KEYS,
              leading: bool = True) -> DataFrame:
    """Adds a filled copy of each column: the last earlier value, then for
    leading gaps the first later one. An all-NULL column stays NULL. Without
    ``leading`` no value comes from a later row, and leading gaps stay NULL.

    The backward part reads the whole partition once (an unbounded frame),
    rather than a shrinking frame that would be quadratic in series length.
    """
    w = series_window(keys)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = [
        F.coalesce(
            F.last(F.col(c).cast("double"), ignorenulls=True).over(upto),
            F.first(F.col(c).cast("double"), ignorenulls=True).over(whole) if leading else F.lit(None),
        ).alias(filled_name(c))
        for c in columns
    ]
    return features.select("*", *filled)


def fill_features(features: DataFrame, inputs: Sequence[str] = MODEL_INPUTS,
                  keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Filled input vectors and filled target per row."""
    df = fill_gaps(features, [*inputs, TARGET], keys)
    return df.select(
        *keys, "date",
        F.array(*[F.col(filled_name(c)) for c in inputs]).alias("x"),
        F.col(filled_name(TARGET)).alias("y"),
    )


def _scale_from(q: Column) -> Column:
    iqr = q[2] - q[0]
    return F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)


def with_scaled(df: DataFrame, inputs: Sequence[str], keys: Sequence[str], name: str = "x",
                fit_rows: Column | None = None) -> DataFrame:
    """Adds ``name``: ``(value - median) / (q75 - q25)`` per filled input, 0 where NULL.

    Percentiles are exact and linearly interpolated, computed once per input as
    whole-partition window aggregates; a zero range scales by 1. With
    ``fit_rows`` only those rows feed the statistics (e.g. training rows).
    """
    probs = F.array(*[F.lit(p) for p in QUANTILES])
    fitted = df
    for i, c in enumerate(inputs):
        v = F.col(filled_name(c))
        fit_v = v if fit_rows is None else F.when(fit_rows, v)
        fitted = fitted.withColumns({f"__q{i}": F.percentile(fit_v, probs).over(_whole(keys))})
    scaled = [
        F.coalesce((F.col(filled_name(c)) - F.col(f"__q{i}")[1]) / _scale_from(F.col(f"__q{i}")), F.lit(0.0))
        for i, c in enumerate(inputs)
    ]
    return fitted.select(*df.columns, F.array(*scaled).alias(name))


def with_stored_scaler(df: DataFrame, scaler: DataFrame, inputs: Sequence[str], keys: Sequence[str],
                       name: str = "x") -> DataFrame:
    """Adds ``name``: filled inputs scaled by a stored ``scaler_bundle``, 0 where NULL or without a center.

    Series without a stored scaler give no rows. The stored feature order must
    be that of ``inputs``.
    """
    stored = scaler.select(*keys, F.col("features").alias("__f"), F.col("center").alias("__c"), F.col("scale").alias("__s"))
    same = F.col("__f") == F.array(*[F.lit(c) for c in inputs])
    scaled = F.array(*[
        F.coalesce((F.col(filled_name(c)) - F.col("__c")[i]) / F.col("__s")[i], F.lit(0.0)) for i, c in enumerate(inputs)
    ])
    wrong = F.raise_error(F.lit("the stored scaler has other features")).cast("array<double>")
    return df.join(stored, list(keys)).select(*df.columns, F.when(same, scaled).otherwise(wrong).alias(name))


def robust_scale(features: DataFrame, inputs: Sequence[str] = MODEL_INPUTS,
                 keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Filled and scaled input vectors per row."""
    return with_scaled(fill_gaps(features, list(inputs), keys), inputs, keys).select(*keys, "date", "x")


def scale_new_rows(features: DataFrame, scaler: DataFrame, after: dt.date, inputs: Sequence[str] = MODEL_INPUTS,
                   keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Rows dated after ``after``, scaled by a stored scaler alone.

    Gaps take the last earlier value, also from before that day, so that later
    rows never change an earlier vector.
    """
    upto = series_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = features.select(
        *keys, "date", *[F.last(F.col(c).cast("double"), ignorenulls=True).over(upto).alias(filled_name(c)) for c in inputs]
    )
    return with_stored_scaler(filled.where(F.col("date") > F.lit(after)), scaler, inputs, keys).select(*keys, "date", "x")


def fit_robust_scaler(features: DataFrame, inputs: Sequence[str] = MODEL_INPUTS,
                      keys: Sequence[str] = DEFAULT_KEYS, approximate: bool = False,
                      accuracy: int = 10000) -> DataFrame:
    """Per series and input: q25, median, q75 and scale over the filled values.

    All inputs are aggregated in one pass per series, and only the results are
    unpivoted. The approximate form uses ``percentile_approx`` for very long
    histories.
    """
    df = fill_gaps(features, list(inputs), keys)
    names = F.array(*[F.lit(c) for c in inputs])
    probs = F.array(*[F.lit(p) for p in QUANTILES])
    fit = (lambda v: F.percentile_approx(v, probs, accuracy)) if approximate else (lambda v: F.percentile(v, probs))
    wide = df.groupBy(*keys).agg(*[fit(F.col(filled_name(c))).alias(f"__q{i}") for i, c in enumerate(inputs)])
    agg = wide.select(*keys, F.posexplode(F.array(*[F.col(f"__q{i}") for i in range(len(inputs))])).alias("feature_index", "q"))
    return agg.select(
        *keys,
        F.element_at(names, F.col("feature_index") + 1).alias("feature"),
        F.col("feature_index").cast("int").alias("feature_index"),
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("center"), F.col("q")[2].alias("q75"),
        _scale_from(F.col("q")).alias("scale"),
    )


def scaler_bundle(scaler: DataFrame, length: int, horizon: int, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The scaler as one row per series: feature order, centers and scales
    as arrays, with the window length and horizon the model expects."""
    ordered = scaler.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("feature_index", "feature", "center", "scale"))).alias("s")
    )
    return ordered.select(
        *keys,
        F.col("s.feature").alias("features"),
        F.col("s.center").alias("center"),
        F.col("s.scale").alias("scale"),
        F.lit(length).alias("length"),
        F.lit(horizon).alias("horizon"),
    )


def split_label(pos: Column, count: Column, test: float = 0.2, validation: float = 0.1) -> Column:
    """'train', 'validation' or 'test' for sample ``pos`` of ``count``.

    The cuts truncate double products, with the fractions formed as
    ``1 - test - validation`` and ``1 - test`` in double precision.
    """
    n = count.cast("double")
    train_cut = F.floor(n * F.lit(1.0 - test - validation))
    val_cut = F.floor(n * F.lit(1.0 - test))
    return F.when(pos < train_cut, F.lit("train")).when(pos < val_cut, F.lit("validation")).otherwise(F.lit("test"))


def with_positions(df: DataFrame, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    w = series_window(keys)
    return df.withColumn("pos", (F.row_number().over(w) - 1).cast("int")).withColumn(
        "__n", F.count(F.lit(1)).over(_whole(keys))
    )


def cut_windows(df: DataFrame, vector: Column, target: Column, length: int, horizon: int = 1,
                keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Sliding samples: for row ``i`` from ``length``, ``x`` holds the vectors
    of rows ``i-length .. i-1`` (oldest first) and ``y`` the target of row
    ``i+horizon-1``. ``df`` must carry ``pos`` and ``__n`` (``with_positions``)."""
    w = series_window(keys)
    frame = w.rowsBetween(-length, -1)
    ahead = horizon - 1
    y = target if ahead == 0 else F.lead(target, ahead).over(w)
    target_date = F.col("date") if ahead == 0 else F.lead("date", ahead).over(w)
    return (
        df.select(
            *keys, "pos", "__n",
            target_date.alias("target_date"),
            F.collect_list(vector).over(frame).alias("x"),
            y.alias("y"),
        )
        .where((F.col("pos") >= length) & (F.col("pos") + ahead <= F.col("__n") - 1))
        .select(*keys, (F.col("pos") - length).cast("int").alias("sample_pos"), "target_date", "x", "y", "__n")
    )


def make_sequences(features: DataFrame, length: int = 30, horizon: int = 1,
                   inputs: Sequence[str] = MODEL_INPUTS, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Filled, unscaled input windows with the filled next return."""
    df = with_positions(fill_gaps(features, [*inputs, TARGET], keys), keys)
    vector = F.array(*[F.col(filled_name(c)) for c in inputs])
    out = cut_windows(df, vector, F.col(filled_name(TARGET)), length, horizon, keys)
    return out.select(*keys, "sample_pos", "target_date", "x", "y")


def prepare_samples(features: DataFrame, length: int = 90, horizon: int = 1, test: float = 0.2,
                    validation: float = 0.1, inputs: Sequence[str] = MODEL_INPUTS,
                    keys: Sequence[str] = DEFAULT_KEYS, fit_on: str = "all") -> DataFrame:
    """Scaled input windows with next-return targets and a time-ordered split.

    ``fit_on="all"`` fits the scaler over every row, as the dashboard does;
    ``fit_on="train"`` fits it only on rows the training samples touch, and leading
    gaps count as the median instead of taking a later value, so no validation or
    test value shapes a training sample.
    """
    df = with_positions(fill_gaps(features, [*inputs, TARGET], keys, leading=fit_on == "all"), keys)
    fit_rows = None
    if fit_on == "train":
        samples = F.greatest(F.col("__n") - F.lit(length + horizon - 1), F.lit(0)).cast("double")
        train_cut = F.floor(samples * F.lit(1.0 - test - validation))
        fit_rows = F.col("pos") < train_cut + F.lit(length + horizon - 1)
    elif fit_on != "all":
        raise ValueError("fit_on must be 'all' or 'train'")
    df = with_scaled(df, inputs, keys, "__x", fit_rows)
    out = cut_windows(df, F.col("__x"), F.col(filled_name(TARGET)), length, horizon, keys)
    total = F.greatest(F.col("__n") - F.lit(length + horizon - 1), F.lit(0))
    return out.select(
        *keys, "sample_pos", "target_date", "x", "y",
        split_label(F.col("sample_pos"), total, test, validation).alias("split"),
    )


def chronological_split(features: DataFrame, length: int = 90, test: float = 0.2, validation: float = 0.1,
                        keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The split of every sample, without building the windows themselves."""
    df = with_positions(features.select(*keys, "date"), keys).where(F.col("pos") >= length)
    total = F.greatest(F.col("__n") - F.lit(length), F.lit(0))
    sample_pos = (F.col("pos") - length).cast("int")
    return df.select(
        *keys, sample_pos.alias("sample_pos"), F.col("date").alias("target_date"),
        split_label(sample_pos, total, test, validation).alias("split"),
    )


def split_sizes(features: DataFrame, length: int = 90, test: float = 0.2, validation: float = 0.1,
                inputs: Sequence[str] = MODEL_INPUTS, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Per series: samples and how many fall in each split."""
    counts = features.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    n = F.greatest(F.col("__n") - F.lit(length), F.lit(0)).cast("double")
    train = F.floor(n * F.lit(1.0 - test - validation))
    upto_val = F.floor(n * F.lit(1.0 - test))
    return counts.select(
        *keys, n.cast("int").alias("samples"), train.cast("int").alias("train"),
        (upto_val - train).cast("int").alias("validation"), (n - upto_val).cast("int").alias("test"),
        F.lit(len(inputs)).cast("int").alias("features"),
    )


def expanding_folds(features: DataFrame, folds: int = 5, length: int = 30,
                    keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """Expanding-window time-series folds and their sample counts.

    With ``t = n // (folds+1)``, fold ``j`` ends at ``e = n - (folds-1-j)*t``,
    trains on rows ``[0, e-t)`` and holds out ``[e-t, e)``. Samples of
    ``length`` rows are cut from ``[0, e)``, and the held-out share ``t/e`` is
    applied to their count.
    """
    counts = features.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") >= folds + 1)
    t = F.floor(F.col("__n") / F.lit(folds + 1))
    df = counts.select(*keys, "__n", t.alias("__t"), F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold"))
    end = F.col("__n") - (F.lit(folds - 1) - F.col("fold")) * F.col("__t")
    df = df.withColumn("end", end).withColumn("samples", F.greatest(F.col("end") - F.lit(length), F.lit(0)))
    train_samples = F.floor(
        F.col("samples").cast("double") * (F.lit(1.0) - F.col("__t").cast("double") / F.col("end").cast("double"))
    )
    return df.select(
        *keys, F.col("fold").cast("int").alias("fold"), (F.col("end") - F.col("__t")).cast("int").alias("train_end"),
        F.col("end").cast("int").alias("end"), F.col("samples").cast("int").alias("samples"),
        train_samples.cast("int").alias("train_samples"),
        (F.col("samples") - train_samples).cast("int").alias("held_out_samples"),
    )


def latest_window(df: DataFrame, vector: Column, length: int, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """The last ``length`` vectors of each series with at least that many rows.

    Rows are cut with a per-series limit first; the grouping then reuses the
    window's partitioning, so only ``length`` rows per series are gathered.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    counts = Window.partitionBy(*keys)
    tail = (
        df.select(*keys, "date", vector.alias("__v"), F.row_number().over(w).alias("__rk"),
                  F.count(F.lit(1)).over(counts).alias("__n"))
        .where((F.col("__rk") <= length) & (F.col("__n") >= length))
    )
    grouped = tail.groupBy(*keys).agg(
        F.max("date").alias("last_date"), F.sort_array(F.collect_list(F.struct("date", "__v"))).alias("__w")
    )
    return grouped.select(*keys, "last_date", F.col("__w.__v").alias("x"))


def latest_sequence(features: DataFrame, length: int = 90, inputs: Sequence[str] = MODEL_INPUTS,
                    keys: Sequence[str] = DEFAULT_KEYS, scaler: DataFrame | None = None) -> DataFrame:
    """The newest scaled window per series, ending on its last row.

    With a stored ``scaler`` (see ``scaler_bundle``) nothing is fitted anew.
    """
    df = fill_gaps(features, list(inputs), keys)
    df = with_scaled(df, inputs, keys, "__x") if scaler is None else with_stored_scaler(df, scaler, inputs, keys, "__x")
    return latest_window(df, F.col("__x"), length, keys)


def serving_windows(features: DataFrame, scaler: DataFrame, after: dt.date, length: int,
                    inputs: Sequence[str] = MODEL_INPUTS, keys: Sequence[str] = DEFAULT_KEYS) -> DataFrame:
    """For every row dated after ``after``, the window that ends on it, scaled by a stored scaler.

    ``target_date`` and ``y`` are the next row's date and return, NULL for the newest
    row. Gaps take the last earlier value, so later rows never change a window. Only the
    ``length - 1`` rows before that day are kept besides the new ones.
    """
    w = series_window(keys)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = features.select(
        *keys, "date", F.row_number().over(w).alias("pos"),
        F.count(F.when(F.col("date") <= F.lit(after), 1)).over(_whole(keys)).alias("__old"),
        F.lead("date", 1).over(w).alias("target_date"), F.lead(TARGET, 1).over(w).alias("y"),
        *[F.last(F.col(c).cast("double"), ignorenulls=True).over(upto).alias(filled_name(c)) for c in inputs],
    ).where(F.col("pos") > F.col("__old") - (length - 1))
    scaled = with_stored_scaler(filled, scaler, inputs, keys, "__x")
    windows = scaled.select(
        *keys, F.col("date").alias("last_date"), "target_date", "y", "pos",
        F.collect_list("__x").over(w.rowsBetween(1 - length, 0)).alias("x"),
    )
    return windows.where((F.col("last_date") > F.lit(after)) & (F.col("pos") >= length)).drop("pos")
