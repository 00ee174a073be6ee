"""Hand-computed cases for the operators' edges, on small frames built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import articles as A
from tidemark.operators import bars as B
from tidemark.operators import evaluation as E
from tidemark.operators import reports as R
from tidemark.operators import samples as S
from tidemark.operators import sentiment as SE
from tidemark.functions.text import combine_text

BAR_SCHEMA = ("ticker string, date date, open double, high double, low double, close double, volume bigint, "
              "positive double, neutral double, negative double")
MONDAY = dt.date(2025, 1, 6)


def weekdays(start, n):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def bars_frame(spark, closes, volumes=None, dates=None, ticker="T"):
    dates = dates or weekdays(MONDAY, len(closes))
    volumes = volumes or [100] * len(closes)
    rows = [(ticker, d, c, c, c, c, v, None, None, None) for d, c, v in zip(dates, closes, volumes)]
    return spark.createDataFrame(rows, BAR_SCHEMA)


def by_date(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("date").collect()]


def test_features_on_a_steady_rise(spark):
    out = B.add_ml_features(bars_frame(spark, [10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 16.0]))
    rows = out.orderBy("date").collect()
    assert len(rows) == 6
    assert rows[0]["returns"] == pytest.approx(0.1)
    assert [r["ma_5"] for r in rows] == [None, None, None, None, pytest.approx(13.0), pytest.approx(14.0)]
    assert rows[4]["volatility_5"] == pytest.approx(1.581139, abs=1e-6)
    assert [r["target_next_day_up"] for r in rows] == [1, 1, 1, 1, 1, 0]


def test_returns_bridge_a_missing_close(spark):
    out = B.price_returns(bars_frame(spark, [10.0, None, 12.0]))
    got = [r[0] for r in by_date(out, "returns")]
    assert got[0] is None and got[1] == 0.0 and got[2] == pytest.approx(0.2)


def test_volume_change_after_a_halted_session(spark):
    out = B.volume_change(bars_frame(spark, [1.0, 1.0, 1.0], volumes=[100, 0, 50]))
    assert [r[0] for r in by_date(out, "volume_change")] == [None, -1.0, None]


def test_calendar_after_dropping_the_first_bar(spark):
    thu = dt.date(2025, 1, 9)
    out = B.add_ml_features(bars_frame(spark, [1.0, 2.0, 3.0], dates=[thu, thu + dt.timedelta(1), thu + dt.timedelta(4)]))
    assert by_date(out, "days_since_start", "day_of_week") == [(0, 4), (3, 0)]


def test_weekend_news_does_not_join(spark):
    # Made-up articles and scores for the test.
    fri = dt.date(2025, 1, 10)
    arts = spark.createDataFrame(
        [(1, "T", dt.datetime(2025, 1, 10, 9, tzinfo=dt.timezone.utc), "a", None, None, None, None, "en"),
         (2, "T", dt.datetime(2025, 1, 10, 23, 59, tzinfo=dt.timezone.utc), "b", None, None, None, None, "en"),
         (3, "T", dt.datetime(2025, 1, 11, 12, tzinfo=dt.timezone.utc), "c", None, None, None, None, "en")],
        "ingest_seq long, ticker string, published_at timestamp, title string, description string, "
        "snippet string, source string, url string, language string")
    scores = spark.createDataFrame(
        [(i, dt.datetime(2025, 2, 1), "m", [("Positive", p), ("neutral", 0.0), ("NEGATIVE", 1 - p)])
         for i, p in [(1, 0.25), (2, 0.75), (3, 1.0)]],
        "ingest_seq long, scored_at timestamp, model string, scores array<struct<label:string,score:double>>")
    daily = SE.daily_sentiment(arts, scores)
    bars = bars_frame(spark, [1.0, 1.0], dates=[fri, fri + dt.timedelta(3)]).drop("positive", "neutral", "negative")
    merged = SE.merge_sentiment_prices(bars, daily)
    assert [r[0] for r in by_date(merged, "positive")] == [0.5, None]


def test_combine_text_skips_empty_and_null(spark):
    df = spark.createDataFrame([("a", "", "b"), ("a", None, "b"), (None, None, None), ("a", " ", "b")],
                               "title string, description string, snippet string")
    assert [r[0] for r in df.select(combine_text()).collect()] == ["a b", "a b", "", "a   b"]


def test_blank_text_is_kept_but_never_scored(spark):
    # Made-up articles for the test, one with only white space.
    arts = spark.createDataFrame(
        [(1, "T", None, "\n\t", None, None, None, None, "en"), (2, "T", None, "x", None, None, None, None, "en")],
        "ingest_seq long, ticker string, published_at timestamp, title string, description string, "
        "snippet string, source string, url string, language string")
    scores = spark.createDataFrame([], "ingest_seq long, scored_at timestamp, model string, "
                                       "scores array<struct<label:string,score:double>>")
    assert [r.ingest_seq for r in SE.articles_to_score(arts, scores).collect()] == [2]
    assert [r.ingest_seq for r in SE.blank_text_articles(arts).collect()] == [1]
    applied = SE.apply_latest_scores(arts, scores).orderBy("ingest_seq").collect()
    assert len(applied) == 2 and applied[0]["positive"] is None


def test_earliest_arrival_wins_across_spellings(spark):
    from tidemark.sources.news import parse_news_pages

    ts = dt.datetime(2025, 5, 1, 10, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame(
        [(5, "T", ts, "Same", "d", "s", "src", "u1", "en"), (3, "T", ts, "Same", "trimmed", "s", "src", "u2", "en")],
        "ingest_seq long, ticker string, published_at timestamp, title string, description string, "
        "snippet string, source string, url string, language string")
    # A made-up feed page for the test, landed twice.
    body = '{"data": [{"title": "Same", "published_at": "2025-05-01 10:00:00+00:00", "language": "en"},' \
           ' {"title": "New", "published_at": "2025-05-01T11:00:00Z", "language": "en"}]}'
    pages = spark.createDataFrame([(1, "T", 1, 200, dt.datetime(2025, 5, 2), body)] * 2,
                                  "batch long, ticker string, page int, status int, fetched_at timestamp, body string")
    out = A.refresh_articles(stored, parse_news_pages(pages)).orderBy("ingest_seq").collect()
    assert [(r.ingest_seq, r.title, r.description) for r in out] == [(3, "Same", "trimmed"), (6, "New", None)]
    again = A.refresh_articles(spark.createDataFrame(out, stored.schema), parse_news_pages(pages))
    assert sorted(r.ingest_seq for r in again.collect()) == [3, 6]


def test_mark_excludes_its_own_second(spark):
    mark = dt.datetime(2025, 5, 1, 10, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame([(1, "T", mark)], "ingest_seq long, ticker string, published_at timestamp")
    incoming = spark.createDataFrame(
        [("T", mark, "a"), ("T", mark + dt.timedelta(seconds=1), "b"), ("U", None, "c"),
         ("U", dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), "d")],
        "ticker string, published_at timestamp, title string")
    kept = A.articles_since_mark(incoming, stored, dt.date(2024, 1, 1))
    assert sorted(r.title for r in kept.collect()) == ["b", "d"]


def test_fill_forward_then_backward(spark):
    df = spark.createDataFrame([("T", d, v) for d, v in zip(weekdays(MONDAY, 5), [None, 2.0, None, 5.0, None])],
                               "ticker string, date date, v double")
    out = S.fill_gaps(df, ["v"]).orderBy("date").select("__f_v").collect()
    assert [r[0] for r in out] == [2.0, 2.0, 2.0, 5.0, 5.0]


def test_robust_scaler_edges(spark):
    df = spark.createDataFrame([("T", d, v, 7.0) for d, v in zip(weekdays(MONDAY, 4), [1.0, 2.0, 4.0, 8.0])],
                               "ticker string, date date, a double, c double")
    fit = {r.feature: r for r in S.fit_robust_scaler(df, inputs=["a", "c"]).collect()}
    assert fit["a"].center == 3.0 and fit["a"].scale == 3.25
    assert fit["c"].scale == 1.0
    scaled = S.robust_scale(df, inputs=["a", "c"]).orderBy("date").collect()
    assert scaled[-1].x[0] == pytest.approx(1.538462, abs=1e-6)
    assert all(r.x[1] == 0.0 for r in scaled)


def test_window_cut_with_horizon(spark):
    df = spark.createDataFrame([("T", d, float(i), float(i)) for i, d in enumerate(weekdays(MONDAY, 6))],
                               "ticker string, date date, v double, returns double")
    out = S.make_sequences(df, length=3, horizon=2, inputs=["v"]).orderBy("sample_pos").collect()
    assert [([x[0] for x in r.x], r.y) for r in out] == [([0.0, 1.0, 2.0], 4.0), ([1.0, 2.0, 3.0], 5.0)]
    latest = S.latest_window(S.fill_gaps(df, ["v"]), F.array("__f_v"), 3).collect()
    assert [x[0] for x in latest[0].x] == [3.0, 4.0, 5.0]


def test_split_cuts_at_ninety_samples(spark):
    df = spark.range(90).select(F.col("id").alias("pos"))
    got = df.select(S.split_label(F.col("pos"), F.lit(90)).alias("s")).groupBy("s").count().collect()
    assert {r.s: r["count"] for r in got} == {"train": 63, "validation": 9, "test": 18}


def test_expanding_folds_layout(spark):
    df = spark.createDataFrame([("T", d) for d in weekdays(MONDAY, 120)], "ticker string, date date")
    out = S.expanding_folds(df, 5, 30).orderBy("fold").collect()
    assert [r.end for r in out] == [40, 60, 80, 100, 120]
    assert [r.samples for r in out] == [10, 30, 50, 70, 90]
    assert [r.train_samples for r in out] == [5, 20, 37, 56, 75]


PAIR_SCHEMA = "run_id long, ticker string, target_date date, y double, prediction double"


def pairs_frame(spark, ys, preds, run=1):
    return spark.createDataFrame(
        [(run, "T", d, y, p) for d, y, p in zip(weekdays(MONDAY, len(ys)), ys, preds)], PAIR_SCHEMA)


def test_metrics_compare_pair_by_pair(spark):
    ys = [0.02, -0.02, 0.04, -0.04]
    pairs = pairs_frame(spark, ys, [y / 2 for y in ys])
    m = E.run_ticker_metrics(pairs).collect()[0]
    assert m.mae == pytest.approx(0.015) and m.mse == pytest.approx(0.00025)
    assert m.r2 == pytest.approx(0.75) and m.directional_accuracy == 100.0


def test_r2_edges(spark):
    const = E.regression_metrics(pairs_frame(spark, [0.1, 0.1, 0.1], [0.1, 0.1, 0.1])).collect()[0]
    off = E.regression_metrics(pairs_frame(spark, [0.1, 0.1], [0.1, 0.2])).collect()[0]
    single = E.regression_metrics(pairs_frame(spark, [0.1], [0.2])).collect()[0]
    assert (const.r2, off.r2, single.r2) == (1.0, 0.0, None)


def test_histogram_closes_the_last_bin(spark):
    pairs = pairs_frame(spark, [0.0, 1.0, 2.0, 3.0, 4.0], [0.0] * 5)
    out = E.residual_histogram(pairs, bins=2).orderBy("bin").collect()
    assert [r["count"] for r in out] == [2, 3]
    flat = E.residual_histogram(pairs_frame(spark, [1.0, 1.0], [0.0, 0.0]), bins=2).orderBy("bin").collect()
    assert (flat[0].lower, flat[1].upper) == (0.5, 1.5)


def test_downsample_positions(spark):
    pairs = pairs_frame(spark, [float(i) for i in range(11)], [0.0] * 11)
    assert [r.pos for r in E.downsample(pairs, points=4).orderBy("pos").collect()] == [0, 3, 6, 10]
    big = pairs_frame(spark, [float(i) for i in range(1000)], [0.0] * 1000)
    kept = [r.pos for r in E.downsample(big, points=200).orderBy("pos").collect()]
    expected = sorted({int(i * (999 / 199)) for i in range(199)} | {999})
    assert kept == expected


def test_recent_error_needs_more_than_ten(spark):
    assert E.recent_mae(pairs_frame(spark, [0.1] * 10, [0.0] * 10)).count() == 0
    out = E.recent_mae(pairs_frame(spark, [1.0] + [0.1] * 10, [0.0] * 11)).collect()[0]
    assert out.recent_mae == pytest.approx(0.1)


def test_best_run_ties_to_smaller_id(spark):
    pairs = pairs_frame(spark, [0.1, 0.2], [0.0, 0.0], run=2).unionByName(pairs_frame(spark, [0.1, 0.2], [0.0, 0.0], run=1))
    assert E.select_best_run(pairs).collect()[0].run_id == 1


def test_quote_with_one_row(spark):
    df = spark.createDataFrame([("T", MONDAY, 5.0, None)], "ticker string, date date, close double, returns double")
    q = R.latest_quote(df).collect()[0]
    assert (q.change, q.change_pct, q.last_return) == (0.0, 0.0, 0.0)


def test_recent_data_rounds_the_stored_double(spark):
    df = spark.createDataFrame([("T", MONDAY, 0.125, 2.675e-6, 1), ("T", MONDAY + dt.timedelta(1), 2.675, None, 2)],
                               "ticker string, date date, close double, returns double, volume bigint")
    out = R.recent_data(df).orderBy("date").collect()
    assert [r.close for r in out] == [0.12, 2.67]
    assert out[0].returns == round(2.675e-6, 6) and out[1].returns is None


def test_refresh_force_and_mark_options(spark):
    from tidemark.sources.news import parse_news_pages

    ts = dt.datetime(2025, 5, 1, 10, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame([(7, "T", ts, "Old", None, None, None, None, "en")],
                                   "ingest_seq long, ticker string, published_at timestamp, title string, "
                                   "description string, snippet string, source string, url string, language string")
    # A made-up feed page for the test.
    body = '{"data": [{"title": "Before", "published_at": "2025-05-01T09:00:00Z", "language": "en"},' \
           ' {"title": "After", "published_at": "2025-05-01T11:00:00Z", "language": "en"}]}'
    pages = parse_news_pages(spark.createDataFrame(
        [(1, "T", 1, 200, dt.datetime(2025, 5, 2), body)],
        "batch long, ticker string, page int, status int, fetched_at timestamp, body string"))
    marked = A.refresh_articles(stored, pages, since_mark=dt.date(2024, 1, 1))
    assert sorted(r.title for r in marked.collect()) == ["After", "Old"]
    forced = A.refresh_articles(stored, pages, force=True).orderBy("ingest_seq").collect()
    assert [(r.ingest_seq, r.title) for r in forced] == [(8, "Before"), (9, "After")]


def test_csv_table_reader_treats_missing_as_empty(spark, tmp_path):
    from tidemark.sources.tables import read_csv_table, write_table

    df = spark.createDataFrame([("a,b", 1), (" x ", 2)], "t string, n int")
    write_table(df, str(tmp_path / "t"), fmt="csv")
    back = sorted((r.t, r.n) for r in read_csv_table(spark, str(tmp_path / "t"), df.schema).collect())
    assert back == [(" x ", 2), ("a,b", 1)]
    assert read_csv_table(spark, str(tmp_path / "none"), df.schema).count() == 0


def test_bar_upsert_replay_changes_nothing(spark):
    from tidemark.sources.prices import upsert_bars

    t0, t1 = dt.datetime(2025, 1, 6, 22), dt.datetime(2025, 1, 20, 22)
    landed = spark.createDataFrame(
        [("T", MONDAY, 1.0, 2.0, 0.5, 1.5, 10, t0), ("T", MONDAY, 1.0, 2.1, 0.4, float("nan"), 10, t1),
         ("T", MONDAY, 1.0, 2.1, 0.4, float("nan"), 10, t1), ("U", MONDAY, 3.0, 3.0, 3.0, 3.0, 0, t0)],
        "ticker string, trade_date date, open double, high double, low double, close double, volume bigint, "
        "fetched_at timestamp")
    once = upsert_bars(None, landed)
    rows = {r.ticker: r for r in once.collect()}
    assert rows["T"].close is None and rows["T"].high == 2.1 and rows["T"].restated == 1
    assert rows["U"].restated == 0 and rows["U"].volume == 0
    twice = upsert_bars(spark.createDataFrame(once.collect(), once.schema), landed)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    later = landed.limit(1).withColumn("fetched_at", F.lit(dt.datetime(2025, 2, 1, 22))).withColumn("close", F.lit(1.7))
    moved = {r.ticker: r for r in upsert_bars(spark.createDataFrame(once.collect(), once.schema), later).collect()}
    assert moved["T"].close == 1.7 and moved["T"].restated == 2 and moved["U"].restated == 0


def test_flatten_wide_download(spark):
    from tidemark.sources.prices import flatten_price_columns

    wide = spark.createDataFrame(
        [(MONDAY, 1.0, 2.0, 0.5, 1.5, 10, None, None, None, None, None),
         (MONDAY + dt.timedelta(1), 1.1, 2.1, 0.6, 1.6, 11, 5.0, None, None, None, 0)],
        "date date, close__AB double, high__AB double, low__AB double, open__AB double, volume__AB bigint, "
        "`close__X.Y` double, `high__X.Y` double, `low__X.Y` double, `open__X.Y` double, `volume__X.Y` bigint")
    out = flatten_price_columns(wide).orderBy("ticker", "date").collect()
    assert [(r.ticker, r.date, r.close, r.volume) for r in out] == [
        ("AB", MONDAY, 1.0, 10), ("AB", MONDAY + dt.timedelta(1), 1.1, 11), ("X.Y", MONDAY + dt.timedelta(1), 5.0, 0)]
    partial = flatten_price_columns(wide.select("date", "close__AB"))
    assert [(r.close, r.volume) for r in partial.orderBy("date").collect()] == [(1.0, None), (1.1, None)]


# A made-up article cache in the CSV layout: camel-case header, quoted fields
# with blank lines, doubled quotes, typographic punctuation, both timestamp
# spellings, rows out of time order, a weekend article and one minutes before
# UTC midnight.
CACHE_CSV = (
    'ticker,publishedAt,title,description,snippet,source,url\n'
    'T,2025-01-15T09:57:56.000000Z,"Chipmaker beats, shares rise","First line\n\nsecond ""quoted"" line",'
    'snip,wire.example,https://wire.example/a\n'
    'T,2025-01-14 23:58:00+00:00,Late note,,“curly” – dash,wire.example,https://wire.example/b\n'
    'T,2025-01-18T12:00:00.000000Z,Weekend piece,d,s,wire.example,https://wire.example/c\n'
)


def test_reads_a_hand_written_article_cache(spark, tmp_path):
    from tidemark.sources.article_csv import read_article_csv

    path = tmp_path / "cache.csv"
    path.write_text(CACHE_CSV, encoding="utf-8")
    rows = read_article_csv(spark, str(path)).collect()
    assert [r.title for r in rows] == ["Chipmaker beats, shares rise", "Late note", "Weekend piece"]
    assert rows[0].description == 'First line\n\nsecond "quoted" line'
    assert rows[1].description is None and rows[1].snippet == "“curly” – dash"
    assert rows[1].published_at == dt.datetime(2025, 1, 14, 23, 58)
    assert rows[2].published_at.weekday() == 5


def test_reads_scored_rows_with_exponent_scores(spark, tmp_path):
    from tidemark.sources.tables import read_csv_table

    # Made-up scored rows in the scored-article CSV layout.
    text = ("ticker,publishedAt,title,description,snippet,source,url,published_date,positive,neutral,negative\n"
            "T,2025-01-15 09:57:56+00:00,a,,,s,u,2025-01-15,1.2e-05,0.99,9.8e-03\n")
    (tmp_path / "scored.csv").write_text(text, encoding="utf-8")
    schema = ("ticker string, publishedAt string, title string, description string, snippet string, source string, "
              "url string, published_date date, positive double, neutral double, negative double")
    r = read_csv_table(spark, str(tmp_path / "scored.csv"), spark.createDataFrame([], schema).schema).collect()[0]
    assert (r.positive, r.neutral, r.negative, r.published_date) == (1.2e-05, 0.99, 9.8e-03, dt.date(2025, 1, 15))


def test_command_line_lists_every_job(capsys):
    from tidemark.cli import jobs, main

    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == list(jobs())
    assert {"daily_market_features", "refresh_articles", "stream_price_bars", "cross_validate"} <= set(listed)
    assert "parse_news_pages_observed" not in listed


def test_shared_folder_comes_from_the_session(spark):
    from tidemark import session

    base = session.shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    out = session.new_output_dir(spark, "x")
    assert out.startswith(base + "/tidemark/x/") and out != session.new_output_dir(spark, "x")
