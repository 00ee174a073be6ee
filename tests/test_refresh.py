"""The stored feature table after late, restated and missing bars and new scores,
against a full rebuild."""

import datetime as dt
import random

import pytest

from tests.helpers import assert_same_rows
from tidemark.operators import refresh
from tidemark.plans import features
from tidemark.schemas import ARTICLES, FEATURE_COLUMNS, PRICES, SENTIMENT_SCORES
from tidemark.sources import feature_table

SINCE = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
BEFORE, AFTER = SINCE - dt.timedelta(days=1), SINCE + dt.timedelta(hours=1)
START = dt.date(2024, 6, 3)


def write(spark, folder, prices, articles=(), scores=()):
    for name, rows, schema in [
        ("prices", prices, PRICES), ("articles", articles, ARTICLES), ("sentiment_scores", scores, SENTIMENT_SCORES),
    ]:
        spark.createDataFrame(list(rows), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def bar(ticker, day, close, volume=100, landed=BEFORE):
    other = None if close is None else close + 1.0
    return (ticker, START + dt.timedelta(days=day), close, other, close, close, volume, landed)


def updated(spark, folder):
    """The table of before, brought up to date twice: both reports and the table."""
    path = f"{folder}/table"
    feature_table.create(features.features_before(spark, folder, SINCE), path)
    first = features.update_features(spark, path, folder, SINCE)
    second = features.update_features(spark, path, folder, SINCE)
    assert second.count() == 0
    return first, feature_table.current(spark, path, first.drop("change").schema)


def test_any_landing_gives_the_rebuilt_table(spark, tmp_path):
    """Made-up series with gaps, in which bars anywhere arrive late or are restated."""
    pick = random.Random(4)
    prices = []
    for n in range(60):
        gaps, late = pick.choice([0.0, 0.1, 0.7]), pick.choice([0.0, 0.01, 0.05, 0.3])
        for day in range(pick.choice([1, 3, 30, 70])):
            close = None if pick.random() < gaps else round(pick.uniform(5, 9), 2)
            volume = pick.choice([None, 0, 50, 60]) if gaps else 70
            if pick.random() >= late:
                prices.append(bar(f"T{n}", day, close, volume))
                if pick.random() >= late:
                    continue
            prices += [bar(f"T{n}", day, pick.choice([close, None, 7.5]), volume, AFTER)] * 2
    folder = str(tmp_path)
    write(spark, folder, prices)
    changes, table = updated(spark, folder)
    whole = features.feature_frame(spark, folder).toPandas()
    assert_same_rows(table.toPandas(), whole, key=["ticker", "date"])

    before = {(r.ticker, r.date): r for r in features.features_before(spark, folder, SINCE).collect()}
    differing = set()
    for row in features.feature_frame(spark, folder).collect():
        old = before.get((row.ticker, row.date))
        same = old and all(
            a == b or (a is not None and b is not None and isinstance(a, float) and a == pytest.approx(b, rel=1e-9, abs=1e-9))
            for a, b in zip(row, old, strict=True)
        )
        if not same:
            differing.add((row.ticker, row.date, "update" if old else "insert"))
    assert differing == {(r.ticker, r.date, r.change) for r in changes.collect()}
    assert {"insert", "update"} == {change for *_, change in differing}


def test_only_dependent_rows_are_recalculated(spark):
    """One restated bar enters the row before it, its own and the 19 that follow."""
    days = [START + dt.timedelta(days=i) for i in range(80)]
    rows = [("A", d, 1.0, 1, None if i != 40 else True, days[0], days[1]) for i, d in enumerate(days)]
    bars = spark.createDataFrame(rows, "ticker string, date date, close double, volume long, new boolean, start date, first_date date")
    found = sorted(r.date for r in refresh.touched_rows(bars).collect())
    assert found == days[39:60]


def test_a_new_score_changes_its_day_only(spark, tmp_path):
    folder = str(tmp_path)
    noon = dt.datetime(2024, 6, 20, 12, tzinfo=dt.timezone.utc)
    texts = ("t", "d", "s", "src", "u", "en")
    articles = [(1, "A", noon, *texts), (2, "A", noon + dt.timedelta(days=1), *texts), (3, "B", noon, *texts)]
    score = [("positive", 0.5), ("neutral", 0.25), ("negative", 0.25)]
    scores = [(1, BEFORE, "m", score), (2, AFTER, "m", score), (1, AFTER, "m", None), (3, AFTER, "m", score)]
    write(spark, folder, [bar("A", d, 5.0 + d) for d in range(40)], articles, scores)
    changes, table = updated(spark, folder)
    assert [(r.date, r.positive, r.change) for r in changes.collect()] == [(dt.date(2024, 6, 21), 0.5, "update")]
    assert table.columns == FEATURE_COLUMNS and table.where("positive = 0.5").count() == 2


def test_empty_tables(spark, tmp_path):
    write(spark, str(tmp_path), [])
    changes, table = updated(spark, str(tmp_path))
    assert changes.count() == 0 and table.count() == 0
