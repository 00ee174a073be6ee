"""Daily bars: cleaning landed downloads, upserting the stored bar table and
reshaping wide multi-ticker downloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import nan_to_null

PRICE_FIELDS = ("open", "high", "low", "close", "volume")


def latest_bars(prices: DataFrame, fields: tuple[str, ...] = PRICE_FIELDS) -> DataFrame:
    """One bar per ticker and session day: the landing with the latest ``fetched_at``.

    Repeated landings and restatements collapse in a map-side partial
    aggregate before the shuffle, so a ticker landed many times costs little
    more than one landed once. Each field is its own ``max_by``; fields a
    caller does not need are pruned before the scan. NaN becomes NULL.
    """
    aggs = [F.max_by(f, "fetched_at").alias(f) for f in fields]
    out = prices.groupBy("ticker", "trade_date").agg(*aggs)
    cols: list[Column] = [F.col("ticker"), F.col("trade_date").alias("date")]
    for f in fields:
        cols.append(nan_to_null(f).alias(f) if f != "volume" else F.col(f))
    return out.select(*cols)


def scan_prices(prices: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                tickers: list[str] | None = None) -> DataFrame:
    """Clean bars for session days in ``[start, end)``; the end is exclusive.

    The window and ticker filters sit on the raw ``trade_date`` and
    ``ticker`` columns, so they reach the Parquet scan as pushed filters.
    """
    if start is not None:
        prices = prices.where(F.col("trade_date") >= F.lit(start))
    if end is not None:
        prices = prices.where(F.col("trade_date") < F.lit(end))
    if tickers is not None:
        prices = prices.where(F.col("ticker").isin(list(tickers)))
    return latest_bars(prices).select("ticker", "date", "open", "high", "low", "close", "volume")


def upsert_bars(stored: DataFrame | None, landed: DataFrame) -> DataFrame:
    """Apply landed bars to a stored bar table keyed by ticker and session day.

    ``stored`` has ``ticker, trade_date, open, high, low, close, volume,
    fetched_at, restated``. A landing replaces the stored bar when its
    ``fetched_at`` is later; landings at or before the stored time were
    applied already, so replaying them changes nothing. ``restated`` counts
    the distinct landing times a key has seen, minus one.
    """
    per_landing = (
        landed.groupBy("ticker", "trade_date", "fetched_at")
        .agg(*[F.max(f).alias(f) for f in PRICE_FIELDS])
    )
    if stored is None:
        stored_keys = None
    else:
        stored_keys = stored.select(
            "ticker", "trade_date", F.col("fetched_at").alias("stored_at"),
            F.col("restated").alias("stored_restated"),
        )
        per_landing = (
            per_landing.join(stored_keys, ["ticker", "trade_date"], "left")
            .where(F.col("stored_at").isNull() | (F.col("fetched_at") > F.col("stored_at")))
        )
    fresh = per_landing.groupBy("ticker", "trade_date").agg(
        *[F.max_by(f, "fetched_at").alias(f) for f in PRICE_FIELDS],
        F.max("fetched_at").alias("fetched_at"),
        F.count("*").alias("landings"),
        *([F.max("stored_at").alias("stored_at"), F.max("stored_restated").alias("stored_restated")]
          if stored is not None else []),
    )
    if stored is None:
        restated = F.col("landings") - F.lit(1)
    else:
        restated = F.when(F.col("stored_at").isNull(), F.col("landings") - F.lit(1)).otherwise(
            F.col("stored_restated") + F.col("landings")
        )
    updated = fresh.select(
        "ticker", "trade_date",
        *[nan_to_null(f).alias(f) for f in ("open", "high", "low", "close")],
        "volume", "fetched_at", restated.cast("int").alias("restated"),
    )
    if stored is None:
        return updated
    kept = stored.join(updated.select("ticker", "trade_date"), ["ticker", "trade_date"], "left_anti")
    return kept.unionByName(updated)


def flatten_price_columns(wide: DataFrame, date_column: str = "date", separator: str = "__",
                          fields: tuple[str, ...] = ("close", "high", "low", "open", "volume")) -> DataFrame:
    """Turn a wide download (one column per field and ticker) into long bars.

    Columns are named ``<field><separator><ticker>``; the ticker is taken from
    the header and kept as a column. Each input row becomes one row per
    ticker through ``inline``, without a shuffle; rows whose fields are all
    NULL (the ticker had no bar that day) are dropped.
    """
    tickers: list[str] = []
    for name in wide.columns:
        if separator in name:
            field, ticker = name.split(separator, 1)
            if field in fields and ticker not in tickers:
                tickers.append(ticker)
    if not tickers:
        raise ValueError("no <field><separator><ticker> columns found")

    def field_col(field: str, ticker: str) -> Column:
        name = f"{field}{separator}{ticker}"
        target = "bigint" if field == "volume" else "double"
        if name in wide.columns:
            return F.col(f"`{name}`").cast(target).alias(field)
        return F.lit(None).cast(target).alias(field)

    entries = F.array(
        *[F.struct(F.lit(t).alias("ticker"), *[field_col(f, t) for f in fields]) for t in tickers]
    )
    long = wide.select(F.col(date_column).alias("date"), F.inline(entries))
    any_value = None
    for f in fields:
        cond = F.col(f).isNotNull()
        any_value = cond if any_value is None else (any_value | cond)
    return long.where(any_value).select("ticker", "date", *fields)


def missing_sessions(prices: DataFrame) -> DataFrame:
    """Per ticker, each run of sessions without a usable bar.

    A session is a day on which any ticker has a bar; a bar is usable if its
    latest landing has a close. Runs start at the ticker's first bar. Only the
    ends of runs are computed, so sessions are never laid out for every ticker.
    """
    bars = prices.groupBy("ticker", "trade_date").agg(F.max_by("close", "fetched_at").alias("close"))
    days = prices.select("trade_date").distinct().withColumn("nth", F.row_number().over(Window.orderBy("trade_date")))
    last = days.agg(F.max("nth").alias("last"))
    numbered = bars.join(days, "trade_date")
    usable = numbered.where(F.col("close").isNotNull() & ~F.isnan("close")).select("ticker", "nth")
    before = numbered.groupBy("ticker").agg((F.min("nth") - 1).alias("nth"))
    after = before.select("ticker").join(last).select("ticker", (F.col("last") + 1).alias("nth"))
    follow = F.lead("nth").over(Window.partitionBy("ticker").orderBy("nth"))
    gaps = usable.union(before).union(after).withColumn("next", follow).where(F.col("next") - F.col("nth") > 1)
    gaps = gaps.select("ticker", (F.col("nth") + 1).alias("a"), (F.col("next") - 1).alias("b"))
    return (
        gaps.join(days.toDF("from_date", "a"), "a").join(days.toDF("to_date", "b"), "b").join(last)
        .select(
            "ticker", "from_date", "to_date", (F.col("b") - F.col("a") + 1).cast("int").alias("sessions"),
            (F.col("b") == F.col("last")).alias("reaches_end"),
        )
    )


ARCHIVE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"
ARCHIVE_NUMBER = r"\A([+-]?)(?:([0-9]+)\.?([0-9]*)|\.([0-9]+))(?:[eE]([+-]?[0-9]+))?\z"


def archive_day(text: Column) -> Column:
    """The day that an archive line names, NULL unless it is a real one written YYYY-MM-DD."""
    day = F.regexp_replace(text, ARCHIVE_SPACE, "")
    return F.when(day.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), day).try_cast("date")


def undated_lines(lines: DataFrame) -> DataFrame:
    """The archive lines that ``parse_archive`` leaves out, for someone to look at."""
    return lines.where(archive_day(F.col("trade_date")).isNull())


def whole_number(text: Column) -> Column:
    """A plain number's value where it is whole and fits 64 bits, else NULL.

    Decided from the digits and the exponent, so no fraction is too small to count.
    """
    group = {n: F.regexp_extract(text, ARCHIVE_NUMBER, n) for n in range(1, 6)}
    fraction = F.concat(group[3], group[4])
    digits = F.concat(group[2], fraction)
    kept = F.regexp_replace(digits, "^0+|0+$", "")
    ending = F.length(F.regexp_extract(digits, "0*$", 0))
    exponent = F.when(group[5] == "", F.lit(0)).otherwise(group[5].try_cast("int"))
    zeros = exponent - F.length(fraction) + ending
    value = F.concat(F.replace(group[1], F.lit("+"), F.lit("")), kept, F.repeat(F.lit("0"), zeros)).try_cast("long")
    return F.when(~text.rlike(ARCHIVE_NUMBER), None).when(kept == "", 0).when(zeros.between(0, 19), value).cast("long")


def parse_archive(lines: DataFrame) -> DataFrame:
    """Typed bars from archive lines whose every field is text.

    Lines without a real day written YYYY-MM-DD are left out (see ``undated_lines``);
    of several lines for one ticker and day the last one counts. Fields that are no
    plain number become NULL, as does a volume that is not whole, and ``unreadable``
    counts those that were not blank.
    """
    fields = ["open", "high", "low", "close", "volume"]
    text = [F.regexp_replace(c, ARCHIVE_SPACE, "").alias(c) for c in fields]
    dated = lines.select("ticker", "line_id", archive_day(F.col("trade_date")).alias("date"), *text)
    latest = dated.where("date IS NOT NULL").groupBy("ticker", "date").agg(
        F.max_by(F.struct(*fields), "line_id").alias("line")
    )
    values = {"volume": whole_number(F.col("line.volume"))}
    for c in fields[:4]:
        value = F.when(F.col(f"line.{c}").rlike(ARCHIVE_NUMBER), F.col(f"line.{c}")).try_cast("double")
        values[c] = F.when(F.abs(value) < float("inf"), value)
    typed = latest.select("ticker", "date", "line", *[values[c].alias(c) for c in fields])
    lost = [F.when(F.col(c).isNull() & (F.col(f"line.{c}") != ""), 1).otherwise(0) for c in fields]
    return typed.select("ticker", "date", *fields, sum(lost[1:], lost[0]).alias("unreadable"))


def price_adjustments(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """What each split or dividend does to earlier prices and volumes of its ticker.

    Returns ``ticker``, ``date`` (the first day without the old shares or the dividend),
    ``price_factor`` and ``volume_factor``. The latest announcement of a day and kind
    counts; withdrawn ones and values that are not above 0 do nothing. A dividend is
    measured by the last close known before its day, and ignored unless that is higher.
    Days after the ticker's last bar change nothing yet and are left out.
    """
    known = actions.where(F.col("kind").isin("split", "dividend")).groupBy("ticker", "ex_date").agg(*[
        F.max_by(F.when(F.col("kind") == kind, F.col("value")), F.when(F.col("kind") == kind, F.col("fetched_at"))).alias(kind)
        for kind in ("split", "dividend")
    ])
    usable = {c: F.when((F.col(c) > 0) & (F.col(c) < float("inf")), F.col(c)).alias(c) for c in ("split", "dividend")}
    events = known.select("ticker", F.col("ex_date").alias("date"), *usable.values(), F.lit(None).cast("double").alias("close"))
    days = bars.select("ticker", "date", *[F.lit(None).cast("double").alias(c) for c in usable], "close", F.lit(True).alias("bar"))
    # On one day the event comes first, so the close before it is an earlier day's.
    order = Window.partitionBy("ticker").orderBy("date", F.col("bar").asc_nulls_first())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = days.unionByName(events, allowMissingColumns=True).withColumns({
        "before": F.last("close", ignorenulls=True).over(before),
        "last": F.max(F.when(F.col("bar"), F.col("date"))).over(Window.partitionBy("ticker")),
    })
    share = F.when(F.col("before") > F.col("dividend"), F.col("dividend") / F.col("before")).otherwise(F.lit(0.0))
    split = F.coalesce("split", F.lit(1.0))
    return placed.where(F.col("bar").isNull() & (F.col("date") <= F.col("last"))).select(
        "ticker", "date", ((1 - share) / split).alias("price_factor"), split.alias("volume_factor")
    )


def adjust_bars(bars: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Bars as if all later splits and dividends had happened before them.

    Prices are multiplied by the factors of every later day, volumes likewise. The
    factors are multiplied from the newest day back, in one pass over each series.
    """
    factors = ("price_factor", "volume_factor")
    days = bars.select("*", *[F.lit(1.0).alias(c) for c in factors], F.lit(True).alias("bar"))
    # Backwards in time, a day's bar comes before its event, which does not touch it.
    back = Window.partitionBy("ticker").orderBy(F.col("date").desc(), F.col("bar").desc_nulls_last())
    upto = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = days.unionByName(adjustments, allowMissingColumns=True).withColumns(
        {f"all_{c}": F.product(c).over(upto) for c in factors}
    )
    price, volume = (F.col(f"all_{c}") for c in factors)
    return running.where("bar").select(
        "ticker", "date",
        *[(F.col(c) * price).alias(c) for c in ("open", "high", "low", "close")],
        (F.col("volume") * volume).alias("volume"),
    )
