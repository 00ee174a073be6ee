"""News, article, sentiment and bar-table jobs against their reference SQL."""

import pytest

from tests.helpers import assert_same_rows, data_dir, run_sql
from tidemark.plans import news, news_sql, prices, prices_sql, sentiment, sentiment_sql

CASES = [
    ("parse_news_pages", news.parse_news_pages, news_sql.PARSE_NEWS_PAGES_SQL, ["batch", "page", "position"]),
    ("parse_publish_times", news.parse_publish_times, news_sql.PARSE_PUBLISH_TIMES_SQL, ["published_at_text"]),
    ("dedup_articles", news.dedup_articles, news_sql.DEDUP_ARTICLES_SQL, ["ingest_seq"]),
    ("filter_english", news.filter_english, news_sql.FILTER_ENGLISH_SQL, ["ingest_seq"]),
    ("filter_published_window", news.filter_published_window, news_sql.FILTER_PUBLISHED_WINDOW_SQL, ["ingest_seq"]),
    ("search_company_articles", news.search_company_articles, news_sql.SEARCH_COMPANY_ARTICLES_SQL, ["ingest_seq"]),
    ("audit_news_requests", news.audit_news_requests, news_sql.AUDIT_NEWS_REQUESTS_SQL, ["batch"]),
    ("last_published", news.last_published, news_sql.LAST_PUBLISHED_SQL, ["ticker"]),
    ("articles_since_mark", news.articles_since_mark, news_sql.ARTICLES_SINCE_MARK_SQL, ["batch", "page", "position"]),
    ("union_articles", news.union_articles, news_sql.UNION_ARTICLES_SQL, None),
    ("refresh_articles", news.refresh_articles, news_sql.REFRESH_ARTICLES_SQL, ["ingest_seq"]),
    ("article_csv_roundtrip", news.article_csv_roundtrip, news_sql.ARTICLE_CSV_ROUNDTRIP_SQL, None),
    ("scores_to_columns", sentiment.scores_to_columns, sentiment_sql.SCORES_TO_COLUMNS_SQL, ["ingest_seq", "scored_at"]),
    ("apply_latest_scores", sentiment.apply_latest_scores, sentiment_sql.APPLY_LATEST_SCORES_SQL, ["ingest_seq"]),
    ("daily_sentiment", sentiment.daily_sentiment, sentiment_sql.DAILY_SENTIMENT_SQL, ["ticker", "date"]),
    ("shared_news_sentiment", sentiment.shared_news_sentiment, news_sql.SHARED_NEWS_SENTIMENT_SQL, ["ticker", "date"]),
    ("articles_to_score", sentiment.articles_to_score, sentiment_sql.ARTICLES_TO_SCORE_SQL, ["ingest_seq"]),
    ("blank_text_articles", sentiment.blank_text_articles, sentiment_sql.BLANK_TEXT_ARTICLES_SQL, ["ingest_seq"]),
    ("combine_article_text", sentiment.combine_article_text, sentiment_sql.COMBINE_ARTICLE_TEXT_SQL, ["ingest_seq"]),
    ("score_coverage", sentiment.score_coverage, sentiment_sql.SCORE_COVERAGE_SQL, ["ticker"]),
    ("missing_score_counts", sentiment.missing_score_counts, sentiment_sql.MISSING_SCORE_COUNTS_SQL, ["ticker"]),
    ("scan_prices", prices.scan_prices, prices_sql.SCAN_PRICES_SQL, ["ticker", "date"]),
    ("merge_price_bars", prices.merge_price_bars, prices_sql.MERGE_PRICE_BARS_SQL, ["ticker", "trade_date"]),
    ("price_freshness", prices.price_freshness, prices_sql.PRICE_FRESHNESS_SQL, ["ticker"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql, key):
    folder = data_dir(scale)
    actual = job(spark, folder).toPandas()
    expected = run_sql(sql, folder)
    assert_same_rows(actual, expected, key=key)
