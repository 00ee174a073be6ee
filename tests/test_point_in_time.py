"""Features as known on their day, on made-up bars of which many land late."""

import datetime as dt
import random

import duckdb

from tests.helpers import assert_same_rows, run_sql
from tests.test_refresh import write
from tidemark.operators import point_in_time
from tidemark.plans import features, features_sql
from tidemark.sources.tables import read_table

START = dt.date(2024, 6, 3)
TABLES = ("prices", "articles", "sentiment_scores")


def instant(day, hour):
    return dt.datetime(START.year, START.month, START.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=day, hours=hour)


def test_any_landing_gives_what_was_known(spark, tmp_path):
    """Against a table built anew for every day. A landing at hour 30 exactly is too late."""
    pick = random.Random(8)
    prices, articles, scores = [], [], []
    for n in range(40):
        gaps, late = pick.choice([0.0, 0.1, 0.6]), pick.choice([0.0, 0.03, 0.2, 0.7])
        for day in range(pick.choice([1, 3, 30, 75])):
            for _ in range(1 + (pick.random() < late)):
                close = None if pick.random() < gaps else round(pick.uniform(5, 9), 2)
                hour = pick.choice([30, 54, 400, 1500]) if pick.random() < late else pick.choice([22, 29.99])
                bar = (f"T{n}", START + dt.timedelta(days=day), close, 9.5, 4.5, close,
                       pick.choice([None, 0, 50, 60]) if gaps else 70, instant(day, hour + pick.random() / 1000))
                prices += [bar] * pick.choice([1, 1, 2])
            if pick.random() < 0.3:
                seq = len(articles)
                articles.append((seq, f"T{n}", instant(day, 12), f"{seq}", None, None, None, None, "en"))
                for hour in {pick.choice([13, 29, 30, 90]), pick.choice([14, 31])}:
                    share = pick.random()
                    scores.append((seq, instant(day, hour), "m", [("positive", share), ("neutral", 0.0), ("negative", 1 - share)]))
    stored, plain = tmp_path / "stored", tmp_path / "plain"
    plain.mkdir()
    write(spark, str(stored), prices, articles, scores)
    for name in TABLES:
        duckdb.sql(f"COPY (FROM '{stored}/{name}.parquet/*.parquet') TO '{plain}/{name}.parquet'")
    found = features.point_in_time_features(spark, str(stored)).toPandas()
    assert_same_rows(found, run_sql(features_sql.POINT_IN_TIME_FEATURES_SQL, str(plain)), key=["ticker", "date"])
    assert len(found) > 500

    # However many bars land late, each period takes along only what its windows reach.
    versions = point_in_time.bar_versions(read_table(spark, str(stored), "prices")).cache()
    late = versions.where("seen > date").select("ticker", "seen").distinct().count()
    assert point_in_time.bars_by_period(versions).where("date < since").count() < 75 * late
