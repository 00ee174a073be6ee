"""Landed news-feed pages: flattening, health counts and timestamp spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import parse_feed_time, utc_day

# The fields an article keeps from the feed, all read as text.
FEED_FIELDS = ("title", "description", "snippet", "url", "language", "published_at", "source")

# A page body: only its ``data`` array, each element kept as raw JSON text so
# that one malformed element (a bare string, a number) cannot void the page.
PAGE_BODY = T.StructType([T.StructField("data", T.ArrayType(T.StringType()))])

# A body that is one JSON object with nothing but JSON white space around it.
_OBJECT_TEXT = r"^[ \t\n\r]*\{[\s\S]*\}[ \t\n\r]*$"


def is_json_object_text(body: Column) -> Column:
    """Cheap shape check that rejects HTML, arrays and bodies with trailing text;
    the parser then rejects anything that is not valid JSON."""
    return F.coalesce(body.rlike(_OBJECT_TEXT), F.lit(False)) & F.json_object_keys(body).isNotNull()

INCOMING_COLUMNS = [
    "batch", "page", "position", "fetched_at", "published_at_text", "ticker", "published_at",
    "title", "description", "snippet", "source", "url", "language",
]


def single_pages(pages: DataFrame) -> DataFrame:
    """One row per ``(batch, page)``, however often it landed.

    Only the keys are grouped; bodies move only for pages that landed repeatedly.
    """
    key = ["batch", "page"]
    repeated = pages.groupBy(*key).agg(F.count("*").alias("landed")).where("landed > 1").select(*key)
    once = pages.join(repeated, key, "left_anti")
    return once.unionByName(pages.join(repeated, key, "left_semi").dropDuplicates(key))


def parse_news_pages(pages: DataFrame, observation: Observation | None = None) -> DataFrame:
    """One article row per element of each usable page's ``data`` array.

    The body is parsed with an explicit schema. An error page, an HTML body,
    a JSON value that is not an object or an object without a ``data`` array
    yields no rows; an empty array yields none either. Absent fields and JSON
    null become NULL; escaped and raw non-ASCII text decode alike; a
    malformed element (a bare string or number) gives a row of NULLs rather
    than voiding its page. ``position`` is the zero-based array index.

    With an ``observation``, the distinct pages, error pages and unparsable
    bodies are counted in the same pass (``observation.get`` after an action).
    """
    distinct = single_pages(pages)
    ok = F.col("status") == 200
    flagged = distinct.select(
        "batch", "page", "ticker", "fetched_at", ok.alias("__ok"),
        F.when(ok & is_json_object_text(F.col("body")), F.from_json("body", PAGE_BODY)["data"]).alias("__data"),
    )
    if observation is not None:
        flagged = flagged.observe(
            observation,
            F.count(F.lit(1)).alias("pages"),
            F.count_if(~F.col("__ok")).alias("error_pages"),
            F.count_if(F.col("__ok") & F.col("__data").isNull()).alias("unparsable_pages"),
        )
    items = flagged.where(F.col("__data").isNotNull()).select(
        "batch", "page", "ticker", "fetched_at",
        F.posexplode("__data").alias("position", "element"),
    )
    fields = items.select(
        "batch", "page", "ticker", "fetched_at", "position",
        F.json_tuple("element", *FEED_FIELDS).alias(*FEED_FIELDS),
    )
    return fields.select(
        "batch", "page", "position", "fetched_at",
        F.col("published_at").alias("published_at_text"),
        "ticker",
        parse_feed_time(F.col("published_at")).alias("published_at"),
        *[F.col(f) for f in ("title", "description", "snippet", "source", "url", "language")],
    )


def page_health(pages: DataFrame) -> DataFrame:
    """Per ticker: pages landed, repeated landings, error pages, unparsable
    bodies, empty pages and articles delivered.

    A page is unparsable when its status is 200 but its body is not a JSON
    object carrying a ``data`` array.
    """
    data = F.when(is_json_object_text(F.col("body")), F.from_json("body", PAGE_BODY)["data"])
    sizes = pages.select("batch", "page", "ticker", "status", F.when(data.isNotNull(), F.size(data)).alias("size"))
    flagged = sizes.dropDuplicates(["batch", "page"])
    ok = F.col("status") == 200
    landed = pages.groupBy("ticker").agg(F.count("*").alias("landed"))
    counts = flagged.groupBy("ticker").agg(
        F.count("*").alias("pages"),
        F.count_if(~ok).alias("error_pages"),
        F.count_if(ok & F.col("size").isNull()).alias("unparsable_pages"),
        F.count_if(ok & (F.col("size") == 0)).alias("empty_pages"),
        F.sum(F.when(ok, F.col("size")).otherwise(0)).cast("bigint").alias("articles"),
    )
    return (
        counts.join(landed, "ticker")
        .select(
            "ticker", "pages", (F.col("landed") - F.col("pages")).alias("repeated_landings"),
            "error_pages", "unparsable_pages", "empty_pages",
            F.coalesce("articles", F.lit(0).cast("bigint")).alias("articles"),
        )
    )


def parse_publish_times(pages: DataFrame) -> DataFrame:
    """Every distinct publication-time spelling with its instant and UTC day."""
    texts = (
        parse_news_pages(pages)
        .select("published_at_text")
        .where(F.col("published_at_text").isNotNull())
        .distinct()
    )
    parsed = texts.select("published_at_text", parse_feed_time(F.col("published_at_text")).alias("published_at"))
    return parsed.select("published_at_text", "published_at", utc_day(F.col("published_at")).alias("published_date"))
