"""Explicit schemas of the stored tables and of the news feed's page body.

Nothing is inferred at read time: a landed file either matches these or its
columns come back null.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMPANIES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("listed_on", T.DateType()),
    ]
)

PRICES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

NEWS_PAGES = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

ARTICLES = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("snippet", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("language", T.StringType()),
    ]
)

ARTICLE_COLUMNS = [f.name for f in ARTICLES.fields]
ARTICLE_TEXT_COLUMNS = ["title", "description", "snippet", "source", "url", "language"]

SCORE_ENTRY = T.StructType(
    [T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType())]
)

SENTIMENT_SCORES = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("model", T.StringType()),
        T.StructField("scores", T.ArrayType(SCORE_ENTRY)),
    ]
)

FORECASTS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("target_date", T.DateType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("made_at", T.TimestampType()),
    ]
)

ARCHIVE_BARS = T.StructType(
    [T.StructField("line_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("ticker", "trade_date", "open", "high", "low", "close", "volume")]
)

CORPORATE_ACTIONS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("ex_date", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

NEWS_REQUESTS = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("search", T.StringType()),
        T.StructField("published_after", T.TimestampType()),
        T.StructField("published_before", T.TimestampType()),
        T.StructField("language", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

TABLES = {
    "companies": COMPANIES,
    "prices": PRICES,
    "news_pages": NEWS_PAGES,
    "articles": ARTICLES,
    "sentiment_scores": SENTIMENT_SCORES,
    "forecasts": FORECASTS,
    "archive_bars": ARCHIVE_BARS,
    "corporate_actions": CORPORATE_ACTIONS,
    "news_requests": NEWS_REQUESTS,
}

# One element of a news page's ``data`` array. Every field is read as text;
# ``published_at`` is parsed afterwards so a bad spelling nulls one value
# instead of the whole page.
FEED_ARTICLE = T.StructType(
    [
        T.StructField("uuid", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("snippet", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("published_at", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("relevance_score", T.StringType()),
    ]
)

PAGE_BODY = T.StructType(
    [
        T.StructField("meta", T.MapType(T.StringType(), T.StringType())),
        T.StructField("data", T.ArrayType(FEED_ARTICLE)),
    ]
)

# Bars after cleaning: one row per ticker and session day.
BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]

# The feature table, in its stored column order.
FEATURE_COLUMNS = [
    "ticker", "date", "close", "high", "low", "open", "volume",
    "positive", "neutral", "negative",
    "price_change", "price_change_abs", "volume_change", "returns",
    "ma_5", "ma_10", "ma_20",
    "price_to_ma_5", "price_to_ma_10", "price_to_ma_20",
    "volatility_5", "volatility_10",
    "target_next_day_change", "target_next_day_up",
    "hl_spread", "days_since_start", "day_of_week",
]

# The model inputs: every feature column except the key, the return and the
# two targets, in table order.
MODEL_INPUTS = [
    c for c in FEATURE_COLUMNS
    if c not in ("ticker", "date", "returns", "target_next_day_change", "target_next_day_up")
]
