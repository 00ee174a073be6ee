"""Publication-time parsing for the spellings the news feed uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three UTC spellings the news feed sends for ``published_at``: the
# shape each must have exactly, and the pattern that reads it.
FEED_TIME_SPELLINGS = [
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}Z$", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\+00:00$", "yyyy-MM-dd HH:mm:ssXXX"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$", "yyyy-MM-dd'T'HH:mm:ssX"),
]

# How the article cache spells publication times in CSV.
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def parse_feed_time(text: Column) -> Column:
    """The UTC instant a feed timestamp denotes, NULL for anything else.

    Each spelling must match its shape exactly; impossible dates or times
    (February 30th, hour 24) fail the strict parser and give NULL too. The
    zone is read from the text, so the result does not depend on the session.
    """
    return F.coalesce(
        *[
            F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit(pattern)))
            for shape, pattern in FEED_TIME_SPELLINGS
        ]
    )


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant; sessions run in UTC (``session.prepare``)."""
    return F.to_date(ts)
