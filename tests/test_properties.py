"""Properties of the scalar helpers, scoring, models, CSV round trips and plans."""

import datetime as dt
import math
import os
import random
import tempfile
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.numeric import round_half_even
from tidemark.functions.text import mentions_term
from tidemark.functions.time import parse_feed_time
from tidemark.operators import bars as B
from tidemark.operators import forecasting as M
from tidemark.operators import samples as S
from tidemark.operators import scoring
from tidemark.sources import article_csv
from tidemark.sources.news import page_health


def exact_round(x: float, digits: int) -> float:
    return float(Decimal(x).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_EVEN))


@settings(max_examples=1, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=200, max_size=200))
def test_round_half_even_matches_exact_decimal(spark, values):
    ties = [k / 1000 for k in range(-3000, 3000, 5)] + [2.675, 0.125, 1.005, 10.285, -2.675]
    data = [(v,) for v in values + ties]
    out = spark.createDataFrame(data, "v double").select(
        "v", round_half_even("v", 2).alias("r2"), round_half_even("v", 6).alias("r6")).collect()
    for row in out:
        assert row.r2 == exact_round(row.v, 2), row.v
        assert row.r6 == exact_round(row.v, 6), row.v


def test_feed_time_spellings(spark):
    texts = ["2025-05-01T10:00:00.000000Z", "2025-05-01 10:00:00+00:00", "2025-05-01T10:00:00Z",
             "2025-02-30T10:00:00Z", "2025-05-01T24:00:00Z", "n/a", "", " 2025-05-01T10:00:00Z",
             "2025-05-01 10:00:00+05:00", "2025-05-01T10:00:00.123456Z"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", parse_feed_time(F.col("t")).alias("p")).collect()
    got = {r.t: r.p for r in rows}
    ten = dt.datetime(2025, 5, 1, 10)
    assert got[texts[0]] == got[texts[1]] == got[texts[2]] == ten
    assert got[texts[9]] == dt.datetime(2025, 5, 1, 10, 0, 0, 123456)
    assert all(got[t] is None for t in texts[3:9])


def test_whole_word_company_match(spark):
    cases = [("Shares of Zürn Seldanpra rose", "zürn seldanpra", True),
             ("ZürnSeldanpra rose", "zürn seldanpra", False),
             ("Ixarcal N.V. stock", "Ixarcal N.V.", True),
             ("IxarcalXNXVX stock", "Ixarcal N.V.", False),
             ("(ABC) up", "ABC", True), ("ABC1 up", "ABC", False), ("anything", "", False)]
    df = spark.createDataFrame([(t, n) for t, n, _ in cases], "text string, term string")
    got = [r.m for r in df.select(mentions_term(F.col("text"), F.col("term")).alias("m")).collect()]
    assert got == [c[2] for c in cases]


def test_page_health_counts(spark):
    # Made-up feed pages for the test: a repeat, an error page and an HTML body.
    good = '{"data": [{"title": "a"}, {"title": "b"}]}'
    rows = [(1, "T", 1, 200, dt.datetime(2025, 1, 1), good), (1, "T", 1, 200, dt.datetime(2025, 1, 1), good),
            (1, "T", 2, 200, dt.datetime(2025, 1, 1), '{"data": []}'),
            (2, "T", 1, 429, dt.datetime(2025, 1, 1), '{"error": {"code": "rate_limit_reached"}}'),
            (3, "T", 1, 200, dt.datetime(2025, 1, 1), "<html>502</html>")]
    pages = spark.createDataFrame(rows, "batch long, ticker string, page int, status int, fetched_at timestamp, body string")
    h = page_health(pages).collect()[0]
    assert (h.pages, h.repeated_landings, h.error_pages, h.unparsable_pages, h.empty_pages, h.articles) == (4, 1, 1, 1, 1, 2)


def test_scoring_twice_adds_nothing(spark):
    # Made-up articles for the test.
    arts = spark.createDataFrame(
        [(1, "T", None, "Shares surge on record profit", None, None, None, None, "en"),
         (2, "T", None, "Stock slumps as losses widen", None, None, None, None, "en"),
         (3, "T", None, " \t", None, None, None, None, "en"),
         (4, "T", None, "Acciones suben", None, None, None, None, "es")],
        "ingest_seq long, ticker string, published_at timestamp, title string, description string, "
        "snippet string, source string, url string, language string")
    empty = spark.createDataFrame([], "ingest_seq long, scored_at timestamp, model string, "
                                      "scores array<struct<label:string,score:double>>")
    first = scoring.score_sentiment(arts, empty, scoring.LexiconScorer, "lexicon", dt.datetime(2025, 1, 1))
    rows = {r.ingest_seq: {e.label: e.score for e in r.scores} for r in first.collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1]["positive"] > rows[1]["negative"] and rows[2]["negative"] > rows[2]["positive"]
    assert all(math.isclose(sum(v.values()), 1.0) for v in rows.values())
    second = scoring.score_sentiment(arts, empty.unionByName(first), scoring.LexiconScorer, "lexicon",
                                     dt.datetime(2025, 1, 2))
    assert second.count() == 0


def test_model_recovers_a_planted_signal(spark):
    rng = np.random.default_rng(3)
    rows = []
    for ticker in ("AAA", "BBB"):
        days = 320
        a = rng.normal(size=days)
        for i, d in enumerate(B_weekdays(days)):
            ret = float(0.01 * a[i - 1]) if i else 0.0
            rows.append((ticker, d, float(a[i]), float(rng.normal()), ret))
    df = spark.createDataFrame(rows, "ticker string, date date, a double, b double, returns double")
    cfg = M.TrainConfig(length=5, horizon=1, penalties=(1.0, 1e-3, 1e-6))
    models = M.fit_per_series(M.scaled_rows(df, inputs=["a", "b"]), cfg, inputs=["a", "b"])
    samples = S.prepare_samples(df, length=5, horizon=1, inputs=["a", "b"])
    preds = M.predict(samples.where(F.col("split") == "test"), models).toPandas()
    corr = np.corrcoef(preds["y"], preds["prediction"])[0, 1]
    assert corr > 0.95
    history = M.training_history(models).count()
    assert history == 2 * 3


def B_weekdays(n):
    out, d = [], dt.date(2024, 1, 1)
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def test_article_csv_round_trip_keeps_awkward_text(spark):
    # Made-up article text for the test: quotes, blank lines, edge spaces, non-ASCII.
    texts = ['He said ""hi"" and left', "line one\n\nline three", "  padded  ", "Zürich – “quoted”",
             "comma, inside", "tab\tinside", "ends with newline\n", "\r\nwindows"]
    rows = [(i, "T", dt.datetime(2025, 1, 15, 9, 57, 56, 123456, tzinfo=dt.timezone.utc), t, None, t, "src", "u", "en")
            for i, t in enumerate(texts)]
    arts = spark.createDataFrame(rows, "ingest_seq long, ticker string, published_at timestamp, title string, "
                                       "description string, snippet string, source string, url string, language string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "cache")
    article_csv.write_article_csv(arts, path)
    back = article_csv.read_article_csv(spark, path).collect()
    assert [r.title for r in back] == texts
    assert [r.description for r in back] == [None] * len(texts)
    assert back[0].published_at == dt.datetime(2025, 1, 15, 9, 57, 56, 123456)
    assert article_csv.read_article_csv(spark, path + "-missing").count() == 0


def test_feature_windows_share_one_exchange(spark):
    rows = [(t, d, 1.0, 1.0, 1.0, 1.0 + random.random(), 10, None, None, None)
            for t in ("A", "B") for d in B_weekdays(30)]
    df = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double, "
                                     "volume bigint, positive double, neutral double, negative double")
    plan = B.add_ml_features(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(ticker") == 1
    assert plan.count("Sort [ticker") == 1


def test_approximate_scaler_ranks_within_tolerance(spark):
    from tests.helpers import data_dir
    from tidemark.plans import features

    feats = features.feature_frame(spark, data_dir("sf0.01"))
    approx = {(r.ticker, r.feature): r for r in S.fit_robust_scaler(feats, approximate=True).collect()}
    filled = S.fill_gaps(feats, list(S.MODEL_INPUTS)).toPandas()
    for (ticker, feature), r in approx.items():
        values = np.sort(filled.loc[filled.ticker == ticker, f"__f_{feature}"].dropna().to_numpy())
        m = len(values)
        if m == 0:
            assert r.center is None
            continue
        for p, v in ((0.25, r.q25), (0.5, r.center), (0.75, r.q75)):
            # With ties a value covers a range of ranks; the band must meet it.
            below, upto = np.searchsorted(values, v, side="left"), np.searchsorted(values, v, side="right")
            lo, hi = p * m - 0.01 * m - 1, p * m + 0.01 * m + 1
            assert upto >= lo and below <= hi, (ticker, feature, p)
        assert r.scale == (r.q75 - r.q25 if r.q75 != r.q25 else 1.0)


def test_malformed_pages_parse_like_the_reference_sql(spark, tmp_path):
    from tests.helpers import assert_same_rows, run_sql
    from tidemark.plans import news, news_sql

    # Made-up feed pages for the test, including malformed ones.
    bodies = [
        '{"data": [{"title": "a"}, "oops", 5, null, {"title": "b\\u00e9", "language": 7}]}',
        '{"data": [{"title": {"nested": 1}, "published_at": "2025-05-01T10:00:00Z"}, {"title": ["x"]}]}',
        '{"data": {"title": "not an array"}}',
        '{"meta": {"found": 1}, "data": [{"title": "c"}]} trailing',
        '<html><body>502 Bad Gateway</body></html>',
        '{"data": []}',
        '{"data": [{"title": "line\\nbreak \\"quoted\\"", "published_at": "2025-02-30 10:00:00+00:00"}]}',
    ]
    rows = [(i, "T", 1, 200, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), b) for i, b in enumerate(bodies)]
    rows.append((99, "T", 1, 502, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), bodies[0]))
    spark.createDataFrame(rows, "batch long, ticker string, page int, status int, fetched_at timestamp, body string") \
        .coalesce(1).write.parquet(str(tmp_path / "news_pages.parquet"))
    actual = news.parse_news_pages(spark, str(tmp_path)).toPandas()
    expected = run_sql(news_sql.PARSE_NEWS_PAGES_SQL, str(tmp_path))
    assert len(actual) == 8
    assert_same_rows(actual, expected, key=["batch", "page", "position"])


def test_page_counts_are_observed_in_the_same_pass(spark, tmp_path):
    # Made-up feed pages for the test.
    from tidemark.plans import news

    good = '{"data": [{"title": "a"}]}'
    rows = [(1, "T", 1, 200, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), good)] * 2 + [
        (2, "T", 1, 429, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), '{"error": {}}'),
        (3, "T", 1, 200, dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), "<html>502</html>")]
    spark.createDataFrame(rows, "batch long, ticker string, page int, status int, fetched_at timestamp, body string") \
        .coalesce(1).write.parquet(str(tmp_path / "news_pages.parquet"))
    df, observation = news.parse_news_pages_observed(spark, str(tmp_path))
    assert df.count() == 1
    assert observation.get == {"pages": 3, "error_pages": 1, "unparsable_pages": 1}


def test_lexicon_reads_the_whole_text():
    scorer = scoring.LexiconScorer()
    late = scorer([" ".join(["the"] * 600 + ["surge"] * 300)])[0]
    early = scorer([" ".join(["surge"] * 300 + ["the"] * 600)])[0]
    assert late == early and late[0]["score"] > late[2]["score"]
    assert math.isclose(sum(d["score"] for d in late), 1.0)


def _executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sentiment_path_uses_hash_aggregates(spark):
    from tests.helpers import data_dir
    from tidemark.plans import sentiment

    plan = _executed(sentiment.daily_sentiment(spark, data_dir("sf0.001")))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_sample_preparation_shuffles_once(spark):
    rows = [(t, d, float(i), float(i % 7), float(i % 3) / 100) for t in ("A", "B")
            for i, d in enumerate(B_weekdays(120))]
    df = spark.createDataFrame(rows, "ticker string, date date, a double, b double, returns double")
    plan = _executed(S.prepare_samples(df, length=10, inputs=["a", "b"]))
    assert plan.count("Exchange hashpartitioning(ticker") == 1


def test_prediction_stays_in_the_jvm(spark):
    samples = spark.createDataFrame([("A", 0, [[1.0, 2.0]], 0.1)], "ticker string, sample_pos int, x array<array<double>>, y double")
    models = spark.createDataFrame([("A", 1, [0.5, 0.25], 0.1)], "ticker string, length int, weights array<double>, bias double")
    out = M.predict(samples, models)
    plan = _executed(out)
    assert "Python" not in plan
    assert out.collect()[0].prediction == 0.5 + 0.5 + 0.1


def test_python_jobs_run_from_any_working_folder(tmp_path):
    import subprocess
    import sys
    import textwrap

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {repo!r})
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
        from tidemark.operators import scoring
        pending = spark.createDataFrame([(1, "shares surge"), (2, "losses widen")], "ingest_seq long, text string")
        rows = scoring.score_texts(pending, scoring.LexiconScorer).collect()
        assert len(rows) == 2
        spark.stop()
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]


def test_fitted_history_joins_model_output_by_date(spark):
    rows = [("A", d, float(i), float(i), float(i % 3) / 100) for i, d in enumerate(B_weekdays(12))]
    df = spark.createDataFrame(rows, "ticker string, date date, a double, close double, returns double")
    # A fixed-weight model: the prediction is the scaled value of the last row in the window.
    models = spark.createDataFrame([("A", 2, [0.0, 1.0], 0.0)], "ticker string, length int, weights array<double>, bias double")
    out = M.fitted_history(df, models, k=5, inputs=["a"]).orderBy("date").collect()
    scaled = {r.date: r.x[0] for r in S.robust_scale(df, inputs=["a"]).collect()}
    dates = [r.date for r in df.orderBy("date").collect()]
    assert [r.date for r in out] == dates[-5:]
    for r in out:
        previous = dates[dates.index(r.date) - 1]
        assert r.fitted == pytest.approx(scaled[previous])
