"""Which companies an article names, and daily sentiment for all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scores import SENTIMENT_LABELS
from tidemark.functions.text import combine_text, strip_space, with_breaks
from tidemark.functions.time import utc_day
from tidemark.operators.articles import filter_english
from tidemark.operators.sentiment import latest_scores

STORY = ("title", "published_at")
NOT_WORD = r"[^\p{L}\p{N}]+"


def company_terms(companies: DataFrame) -> DataFrame:
    """Ticker and name of each company as search terms, each with its longest word.

    A text that holds a term holds all of the term's words; the longest one is the
    rarest as a rule. A term without letters and digits has the empty word.
    """
    names = F.explode(F.array_distinct(F.array(strip_space(F.col("ticker")), strip_space(F.col("company_name")))))
    terms = companies.select("ticker", names.alias("term")).where(F.length("term") > 0)
    words = F.transform(F.split(F.lower("term"), NOT_WORD), lambda w: F.struct(F.length(w).alias("size"), w.alias("word")))
    return terms.select("ticker", with_breaks(F.col("term")).alias("term"), F.array_max(words)["word"].alias("word"))


def company_mentions(articles: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per article (``ingest_seq``) and company that its text names.

    Articles meet companies at a shared word, and texts join only these pairs, so no
    text is compared with every company and none is copied for each of its words.
    """
    text = combine_text()
    # Every text also has the empty word, for terms without any.
    words = F.array_union(F.split(F.lower(text), NOT_WORD), F.array(F.lit("")))
    pairs = articles.select("ingest_seq", F.explode(words).alias("word")).join(company_terms(companies), "word")
    texts = articles.select("ingest_seq", with_breaks(text).alias("text"))
    named = pairs.join(texts, "ingest_seq").where(F.contains(F.col("text"), F.col("term")))
    return named.select("ingest_seq", "ticker").distinct()


def shared_news_sentiment(articles: DataFrame, companies: DataFrame, scores: DataFrame) -> DataFrame:
    """Per company and UTC day, the mean sentiment of all English articles that name it.

    An article fetched for several tickers counts once, as its earliest row.
    ``borrowed`` counts the articles that were never fetched for the company itself.
    """
    published = articles.where(F.col("published_at").isNotNull())
    fetched = published.groupBy(*STORY, "ticker").agg(F.min("ingest_seq").alias("own"))
    first = fetched.groupBy(*STORY).agg(F.min("own").alias("ingest_seq"))
    stories = filter_english(published.join(first.select("ingest_seq"), "ingest_seq", "left_semi"))
    same = F.col("a.title").eqNullSafe(F.col("b.title")) & (F.col("a.published_at") == F.col("b.published_at"))
    own = fetched.alias("a").join(first.alias("b"), same).select("ingest_seq", "ticker", F.lit(True).alias("own"))
    days = stories.select("ingest_seq", utc_day(F.col("published_at")).alias("date"))
    counted = (
        company_mentions(stories, companies).join(own, ["ingest_seq", "ticker"], "left")
        .join(days, "ingest_seq").join(latest_scores(scores), "ingest_seq", "left")
    )
    return counted.groupBy("ticker", "date").agg(
        F.count("*").alias("articles"), F.count_if(F.col("own").isNull()).alias("borrowed"),
        *[F.avg(c).alias(c) for c in SENTIMENT_LABELS])
