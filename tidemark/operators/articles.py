"""Stored articles: deduplication, filters, resume marks and the insert-only
refresh from landed news pages.

An article is identified by ``(ticker, title, published_at)`` with NULL equal
to NULL. Deduplication is a grouped aggregate rather than a window: repeated
copies of one article collapse in the map-side partial aggregate, so even a
very hot key never reaches a reducer as one large group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import WHITE_SPACE_CLASS, combine_text, mentions_term, strip_space, with_breaks
from tidemark.schemas import ARTICLE_COLUMNS
from tidemark.session import checkpointed

ARTICLE_KEY = ("ticker", "title", "published_at")
ENGLISH = "en"


def _utc(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def first_arrivals(articles: DataFrame) -> DataFrame:
    """The ``ingest_seq`` of each article key's earliest row.

    A hash aggregate on the key with a map-side partial step: repeated copies
    of a hot article collapse before the shuffle, and no text column is
    carried through it.
    """
    return articles.groupBy(*ARTICLE_KEY).agg(F.min("ingest_seq").alias("ingest_seq")).select("ingest_seq")


def dedup_articles(articles: DataFrame) -> DataFrame:
    """One row per article key; the row with the lowest ``ingest_seq`` wins whole.

    ``ingest_seq`` is unique, so the winners are selected by a semi-join on
    it: rows move once, by a key without skew.
    """
    return articles.join(first_arrivals(articles), "ingest_seq", "left_semi").select(*articles.columns)


def filter_english(articles: DataFrame, language: str = ENGLISH) -> DataFrame:
    """Rows whose language is exactly ``language`` (no trimming, case-sensitive)."""
    return articles.where(F.col("language") == F.lit(language))


def filter_published(articles: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows published from ``start`` 00:00 UTC through the whole of ``end``."""
    lo = _utc(start)
    hi = _utc(end + dt.timedelta(days=1))
    return articles.where((F.col("published_at") >= F.lit(lo)) & (F.col("published_at") < F.lit(hi)))


def search_company_articles(articles: DataFrame, companies: DataFrame) -> DataFrame:
    """Articles whose text names their company or its ticker as a whole word.

    The join with ``companies`` is left to the planner: the company list is
    small, so adaptive execution broadcasts it after measuring it, and a hot
    ticker then costs no shuffle skew.
    """
    names = companies.select("ticker", strip_space(F.col("company_name")).alias("__name"))
    text = combine_text()
    matched = articles.join(names, "ticker").where(
        mentions_term(text, F.col("ticker")) | mentions_term(text, F.col("__name"))
    )
    return matched.select(*articles.columns)


def last_published(articles: DataFrame) -> DataFrame:
    """Per ticker: the latest non-null publication instant and the row count."""
    return articles.groupBy("ticker").agg(
        F.max("published_at").alias("mark"), F.count(F.lit(1)).alias("articles")
    )


def articles_since_mark(incoming: DataFrame, stored: DataFrame, start: dt.date) -> DataFrame:
    """Incoming articles published at least one second after the ticker's mark.

    A ticker without a mark starts at ``start`` 00:00 UTC. A NULL publication
    time is never kept. The marks table has one row per ticker.
    """
    marks = last_published(stored).select("ticker", "mark")
    since = F.coalesce(F.col("mark") + F.expr("INTERVAL 1 SECOND"), F.lit(_utc(start)))
    return (
        incoming.join(marks, "ticker", "left")
        .where(F.col("published_at") >= since)
        .select(*incoming.columns)
    )


def union_articles(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored and incoming rows stacked by column name, with their origin."""
    left = stored.select(F.lit("stored").alias("origin"), *stored.columns)
    right = incoming.select(F.lit("incoming").alias("origin"), *incoming.columns)
    out = left.unionByName(right, allowMissingColumns=True)
    return out.select(
        "origin", "ingest_seq", "batch", "page", "position",
        "ticker", "published_at", "title", "description", "snippet", "source", "url", "language",
    )


def first_incoming(incoming: DataFrame) -> DataFrame:
    """One incoming row per article key: the earliest by
    ``(fetched_at, batch, page, position)``.

    The winners are found by their place in the feed; article texts are not grouped.
    """
    place = ["batch", "page", "position"]
    first = incoming.groupBy(*ARTICLE_KEY).agg(F.min(F.struct("fetched_at", *place)).alias("first"))
    return incoming.join(first.select(*[F.col(f"first.{c}") for c in place]), place, "left_semi")


def without_known(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming articles whose key no stored row has; NULLs in a key are equal."""
    known = stored.select(*[F.col(k).alias(f"__known_{k}") for k in ARTICLE_KEY])
    same = [F.col(k).eqNullSafe(F.col(f"__known_{k}")) for k in ARTICLE_KEY]
    return incoming.join(known, same, "left_anti")


def number_in_order(rows: DataFrame, order: list[str], first: int, out: str = "ingest_seq") -> DataFrame:
    """Number rows consecutively from ``first`` in ``order``, without any task
    seeing every row.

    The rows are range-sorted and checkpointed with a per-partition row index;
    the per-partition counts (one small row per partition, never per row) give
    each partition its offset.
    """
    staged = checkpointed(rows.orderBy(*order).withColumn("__mono", F.monotonically_increasing_id()))
    staged = staged.withColumn("__part", F.shiftright("__mono", 33))
    counts = staged.groupBy("__part").agg(F.count("*").alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__part")) - F.col("__rows")
    place = F.lit(first) + F.col("__before") + F.col("__mono") - F.shiftleft("__part", 33)
    numbered = staged.join(counts.select("__part", before.alias("__before")), "__part")
    return numbered.withColumn(out, place.cast("bigint")).drop("__mono", "__part", "__before")


def refresh_articles(stored: DataFrame, incoming: DataFrame, language: str = ENGLISH,
                     since_mark: dt.date | None = None, force: bool = False) -> DataFrame:
    """Insert-only merge of incoming articles into the stored table.

    One row per article key. Any stored row beats any incoming one; among
    stored rows the lowest ``ingest_seq`` wins, among incoming ones the
    earliest arrival. Stored rows keep their text and ``ingest_seq`` whatever
    their language; only incoming rows in ``language`` are added, numbered
    after the largest stored ``ingest_seq`` in arrival order. Running it again
    on its own output with the same pages adds nothing.

    ``since_mark`` (a start day) keeps only incoming articles newer than each
    ticker's stored mark, as an incremental fetch would request them.
    ``force`` rebuilds the table from the incoming articles alone, numbering
    after the old table; the old table is only read, never deleted first.
    """
    # Parsed once; the winners are then picked by key and fetched with their texts.
    english = checkpointed(filter_english(incoming, language))
    if since_mark is not None:
        english = articles_since_mark(english, stored, since_mark)
    top = stored.agg(F.max("ingest_seq").alias("m")).collect()[0]["m"]
    if force:
        fresh = first_incoming(english)
        numbered = number_in_order(fresh, ["fetched_at", "batch", "page", "position"], (top or 0) + 1)
        return numbered.select(*ARTICLE_COLUMNS)
    stored_best = dedup_articles(stored)
    fresh = first_incoming(english)
    new = without_known(fresh, stored)
    numbered = number_in_order(new, ["fetched_at", "batch", "page", "position"], (top or 0) + 1)
    return stored_best.unionByName(numbered.select(*ARTICLE_COLUMNS))


def search_terms(search: Column) -> Column:
    """The terms of a search text: parts between vertical bars, without the white
    space and double quotes around them; empty parts are left out."""
    edges = f'^["{WHITE_SPACE_CLASS}]+|["{WHITE_SPACE_CLASS}]+$'
    parts = F.transform(F.split(search, r"\|"), lambda part: F.regexp_replace(part, edges, ""))
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def audit_requests(requests: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per fetch run: articles delivered, and those outside what was asked for.

    ``delivered`` has the parsed articles of all pages by ``batch``. Each article is
    judged beside its request and only counts are shuffled further, so a run with many
    pages is no larger group than its count. Terms are prepared once for each request.
    """
    asked = requests.select(
        "batch",
        F.transform(search_terms(F.col("search")), with_breaks).alias("terms"),
        "published_after", "published_before", F.col("language").alias("asked_language"),
    )
    text = with_breaks(combine_text())
    judged = delivered.select("batch", "published_at", "language", text.alias("text")).join(asked, "batch").select(
        "batch",
        (F.col("published_at").isNull()
         | F.coalesce(F.col("published_at") < F.col("published_after"), F.lit(False))
         | F.coalesce(F.col("published_at") > F.col("published_before"), F.lit(False))).alias("outside"),
        (F.col("asked_language").isNotNull() & ~F.col("language").eqNullSafe(F.col("asked_language"))).alias("other"),
        ((F.size("terms") > 0) & ~F.exists("terms", lambda term: F.contains(F.col("text"), term))).alias("off_topic"),
    )
    counts = judged.groupBy("batch").agg(
        F.count("*").alias("delivered"),
        F.count_if("outside").alias("outside_window"),
        F.count_if("other").alias("off_language"),
        F.count_if("off_topic").alias("off_topic"),
    )
    names = ["delivered", "outside_window", "off_language", "off_topic"]
    return requests.select("batch", "ticker").join(counts, "batch", "left").select(
        "batch", "ticker", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in names]
    )
