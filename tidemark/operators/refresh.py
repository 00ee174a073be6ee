"""Find the rows of a stored feature table that newly landed data changes.

A bar enters more rows than its own: the next rows' windows and previous close, and
the target of the row before. Those rows are recalculated from a slice of the series
that starts just early enough; all others are left alone. A new sentiment score
changes its article's day only. The result is compared with the stored values, so a
landing that repeats what is known changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import utc_day
from tidemark.operators.bars import MA_WINDOWS, VOLATILITY_WINDOWS, add_ml_features, series_window
from tidemark.operators.sentiment import daily_sentiment, merge_sentiment_prices
from tidemark.schemas import FEATURE_COLUMNS
from tidemark.session import checkpointed
from tidemark.sources.prices import latest_bars

KEY = ["ticker", "date"]
SENTIMENT = ["positive", "neutral", "negative"]
LONGEST = max(*MA_WINDOWS, *VOLATILITY_WINDOWS)


def slice_starts(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Per ticker with new bars, the day from which its series must be read.

    From there to the first new bar lie a full window for the row before that bar and
    one row more, as a series' first row is dropped. The day itself has a close and a
    volume, which bridge any gap after it. ``start`` is NULL where the stored series is
    too short for that and has to be read whole. ``first_date`` is the stored series'
    first day.
    """
    late = landed.groupBy("ticker").agg(F.min("trade_date").alias("late_date"))
    rows = stored.select(*KEY, "close", "volume").join(late, "ticker")
    back = F.row_number().over(Window.partitionBy("ticker").orderBy(F.col("date").desc()))
    before = rows.where(F.col("date") < F.col("late_date")).withColumn("back", back)
    fits = (F.col("back") > LONGEST) & F.col("close").isNotNull() & F.col("volume").isNotNull()
    starts = before.groupBy("ticker").agg(F.max(F.when(fits, F.col("date"))).alias("start"))
    first = rows.groupBy("ticker").agg(F.min("date").alias("first_date"))
    return late.join(starts, "ticker", "left").join(first, "ticker", "left").select("ticker", "start", "first_date")


def touched_rows(bars: DataFrame) -> DataFrame:
    """Ticker and day of every row that a bar marked ``new`` enters.

    A row depends on the bars of its longest window, on the bars back to the last known
    volume and close before it and, through its target, on what the next row's return
    depends on. ``bars`` has ``start`` and ``first_date`` of ``slice_starts``. Where the
    series now begins on another day, all its rows count days anew.
    """
    w = series_window()
    upto, before = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    placed = bars.withColumn("at", F.row_number().over(w))

    def last_known(c: str) -> Column:
        return F.coalesce(F.max(F.when(F.col(c).isNotNull(), F.col("at"))).over(before), F.lit(1))

    second = F.max(F.when(F.col("at") == 2, F.col("date"))).over(Window.partitionBy("ticker"))
    known = placed.select(
        *KEY, "at",
        F.coalesce(F.max(F.when(F.col("new"), F.col("at"))).over(upto), F.lit(0)).alias("newest"),
        last_known("close").alias("close_at"),
        last_known("volume").alias("volume_at"),
        (F.col("start").isNull() & ~second.eqNullSafe(F.col("first_date"))).alias("moved"),
    )
    returns = F.col("newest") >= F.col("close_at")
    window = F.col("newest") >= F.greatest(F.least(F.col("at") - (LONGEST - 1), F.col("volume_at")), F.lit(1))
    following = F.coalesce(F.lead(returns, 1).over(w), F.lit(False))
    return known.select(*KEY, (returns | window | following | F.col("moved")).alias("touched")).where("touched").select(*KEY)


def differs(a: Column, b: Column, kind: T.DataType, tolerance: float = 1e-9) -> Column:
    """Whether two values differ; NULLs are equal, and doubles up to a tolerance."""
    if not isinstance(kind, T.DoubleType):
        return ~a.eqNullSafe(b)
    size = F.greatest(F.lit(1.0), F.abs(a), F.abs(b))
    return F.coalesce(F.abs(a - b) > size * tolerance, a.isNull() != b.isNull())


def feature_changes(stored: DataFrame, prices: DataFrame, articles: DataFrame, scores: DataFrame,
                    since: dt.datetime) -> DataFrame:
    """Rows that the stored feature table lacks or holds with other values.

    ``stored`` was built from the bars and scores that landed before ``since``; the
    other tables are complete. Returns the feature columns with their present values
    and ``change``: ``insert`` or ``update``. No row ever leaves the table.
    """
    landed = prices.where(F.col("fetched_at") >= F.lit(since)).select("ticker", "trade_date").distinct()
    starts = checkpointed(slice_starts(stored, landed))
    recent = prices.join(starts, "ticker")
    earliest, whole = starts.agg(F.min("start"), F.bool_or(F.col("start").isNull())).first()
    if earliest and not whole:
        # One literal day lets the scan skip older files; each ticker's own day follows.
        recent = recent.where(F.col("trade_date") >= F.lit(earliest))
    recent = recent.where(F.col("start").isNull() | (F.col("trade_date") >= F.col("start")))
    bars = checkpointed(latest_bars(recent.select(*prices.columns)))
    marked = bars.join(landed.select("ticker", F.col("trade_date").alias("date"), F.lit(True).alias("new")), KEY, "left")
    touched = checkpointed(touched_rows(marked.join(starts, "ticker")))

    scored = scores.where(F.col("scored_at") >= F.lit(since)).select("ingest_seq").distinct()
    days = articles.select("ingest_seq", "ticker", utc_day(F.col("published_at")).alias("date"))
    news = days.join(scored, "ingest_seq", "left_semi").where(F.col("date").isNotNull()).select(*KEY).distinct()
    news = checkpointed(news.join(touched, KEY, "left_anti"))

    # Copies of an article share its day, so whole days are enough to find the first copy.
    needed = days.join(touched.unionByName(news), KEY, "left_semi").select("ingest_seq")
    daily = checkpointed(daily_sentiment(
        articles.join(needed, "ingest_seq", "left_semi"), scores.join(needed, "ingest_seq", "left_semi")))

    first = starts.select("ticker", F.when(F.col("start").isNotNull(), F.col("first_date")).alias("since_date"))
    series = add_ml_features(merge_sentiment_prices(bars, daily)).join(touched, KEY, "left_semi").join(first, "ticker")
    since_start = F.coalesce(F.datediff("date", "since_date"), F.col("days_since_start")).cast("int")
    recalculated = series.withColumn("days_since_start", since_start).select(*FEATURE_COLUMNS)
    rescored = stored.drop(*SENTIMENT).join(news, KEY, "left_semi").join(daily, KEY, "left").select(*FEATURE_COLUMNS)

    now = recalculated.unionByName(rescored)
    old = stored.select(*KEY, F.struct(*[c for c in FEATURE_COLUMNS if c not in KEY]).alias("old"))
    changed = F.lit(False)
    for field in now.schema:
        if field.name not in KEY:
            changed = changed | differs(F.col(field.name), F.col("old")[field.name], field.dataType)
    kind = F.when(F.col("old").isNull(), "insert").when(changed, "update")
    return now.join(old, KEY, "left").select(*FEATURE_COLUMNS, kind.alias("change")).where(F.col("change").isNotNull())
