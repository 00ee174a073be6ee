"""Whole-word search and the audit of fetch runs. All texts are made up for the test."""

import datetime as dt
import random

import regex
from pyspark.sql import functions as F

from tidemark.functions.text import mentions_term
from tidemark.operators.articles import audit_requests, search_terms
from tidemark.operators.evaluation import strategy_returns


def test_terms_equal_a_plain_search(spark):
    """Odd signs, other scripts and characters outside the basic plane beside and inside terms."""
    pick = random.Random(6)
    signs = ["a", "B", "ß", "é", "公", "𝐀", "🚀", "1", " ", ".", "$", "\\", "[", "\\E", '"', "-", "\u0001", "\n"]
    rows = [("".join(pick.choices(signs, k=pick.randint(0, 9))), "".join(pick.choices(signs, k=pick.randint(0, 3)))) for _ in range(6000)]
    rows += [("xab ab ab", "ab ab"), ("Yahoo! rises", "yahoo!"), ("Yahoo!s", "yahoo!"), ("AT&T", "at&t"), (None, "a"), ("a", None)]
    found = spark.createDataFrame(rows, "text string, term string").select("*", mentions_term(F.col("text"), F.col("term")).alias("found"))
    hits = 0
    for text, term, hit in found.collect():
        if text is None or term is None:
            assert not hit
            continue
        text, term = (s.replace("\u0001", " ").lower() for s in (text, term))
        wanted = bool(term) and bool(regex.search(rf"(?<![\p{{L}}\p{{N}}]){regex.escape(term)}(?![\p{{L}}\p{{N}}])", text))
        assert hit == wanted, (text, term)
        hits += hit
    assert hits > 100


def test_search_text_is_split_into_terms(spark):
    cases = {'"Acme Inc "|ACM': ["Acme Inc", "ACM"], ' " "x" | ||"" ': ["x"], 'a "b" c': ['a "b" c'], "": [], None: []}
    rows = spark.createDataFrame([(k,) for k in cases], "search string").select("search", search_terms(F.col("search")).alias("terms"))
    assert {r.search: r.terms for r in rows.collect()} == cases


def test_audit_counts_what_was_not_asked_for(spark):
    def at(hour):
        return dt.datetime(2025, 1, 2, hour, tzinfo=dt.timezone.utc)

    requests = spark.createDataFrame(
        [(1, "A", '"Acme Inc "|ACM', at(8), at(12), "en"), (2, "A", None, None, None, None), (3, "B", "b", None, None, "en")],
        "batch long, ticker string, search string, published_after timestamp, published_before timestamp, language string")
    articles = [
        (1, at(8), "ACME inc. rises", None, "", "en"), (1, at(12), "acm", "", "", "EN"), (1, at(13), "Acme", "Inc", None, None),
        (1, None, "ACMs", None, None, "en"), (2, None, None, None, None, None), (9, at(9), "acm", None, None, "en"),
    ]
    delivered = spark.createDataFrame(
        articles, "batch long, published_at timestamp, title string, description string, snippet string, language string")
    found = {tuple(r) for r in audit_requests(requests, delivered).collect()}
    assert found == {(1, "A", 4, 2, 2, 1), (2, "A", 1, 1, 0, 0), (3, "B", 0, 0, 0, 0)}


def test_growth_with_an_idle_day_and_a_total_loss(spark):
    days = [dt.date(2025, 1, d) for d in range(2, 6)]
    pairs = [(1, "A", days[0], 0.5, 0.1), (1, "B", days[0], -0.1, -0.1), (1, "A", days[1], 0.2, 0.0),
             (1, "A", days[2], -1.0, 0.3), (1, "A", days[3], 1.0, 0.3), (2, "A", days[3], 0.1, 0.3)]
    rows = spark.createDataFrame(pairs, "run_id long, ticker string, target_date date, y double, prediction double")
    found = {(r.run_id, r.target_date): r for r in strategy_returns(rows).collect()}
    run = [found[1, d] for d in days]
    assert [(r.tickers, r.held) for r in run] == [(2, 1), (1, 0), (1, 1), (1, 1)]
    assert [round(r.strategy_growth, 9) for r in run] == [0.5, 0.5, -1.0, -1.0]
    assert [round(r.market_growth, 9) for r in run] == [0.2, 0.44, -1.0, -1.0]
    assert found[2, days[3]].strategy_growth == found[2, days[3]].market_growth
