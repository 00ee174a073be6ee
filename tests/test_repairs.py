"""Jobs restarted with a new checkpoint, series with one pair, stored scalers
and models that do not fit, gaps in price series, and archive lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import evaluation, forecasting, samples
from tidemark.plans import pipeline
from tidemark.schemas import PRICES
from tidemark.sources import prices
from tidemark.streaming import price_bars

NOW = dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc)


def land(spark, path, day, close, hours=0):
    bar = ("A", dt.date(2025, 1, day), close, close, close, close, 1, NOW + dt.timedelta(hours=hours))
    spark.createDataFrame([bar], PRICES).coalesce(1).write.mode("append").parquet(path)


def test_bars_landed_after_compaction_and_a_new_checkpoint_are_kept(spark, tmp_path):
    landed, log = str(tmp_path / "landed"), str(tmp_path / "log")
    land(spark, landed, 2, 1.0)
    price_bars.ingest(spark, landed, log, str(tmp_path / "first"))
    land(spark, landed, 3, 2.0)
    price_bars.ingest(spark, landed, log, str(tmp_path / "first"))
    price_bars.compact(spark, log)
    later = str(tmp_path / "later")
    land(spark, later, 6, 3.0)
    price_bars.ingest(spark, later, log, str(tmp_path / "second"))
    assert sorted(r["close"] for r in price_bars.current_bars(spark, log).collect()) == [1.0, 2.0, 3.0]


def test_one_pair_is_kept_without_code_generation(spark):
    pairs = spark.createDataFrame([(1, "A", dt.date(2025, 1, 2), 0.1, 0.2)], "run_id long, ticker string, target_date date, y double, prediction double")
    spark.conf.set("spark.sql.codegen.wholeStage", "false")
    spark.conf.set("spark.sql.codegen.factoryMode", "NO_CODEGEN")
    try:
        assert evaluation.downsample(pairs).count() == 1
        assert len(evaluation.downsample(pairs).collect()) == 1
    finally:
        spark.conf.unset("spark.sql.codegen.wholeStage")
        spark.conf.unset("spark.sql.codegen.factoryMode")


def test_next_scoring_time_does_not_follow_the_local_zone(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        scores = spark.sql("SELECT TIMESTAMP '2025-01-02 03:04:05 UTC' AS scored_at")
        assert pipeline._next_scoring_time(scores) == dt.datetime(2025, 1, 2, 3, 4, 6, tzinfo=dt.timezone.utc)
    finally:
        monkeypatch.undo()
        time.tzset()


def test_prediction_needs_a_model_of_the_same_length(spark):
    windows = spark.createDataFrame([("A", [[1.0], [2.0]])], "ticker string, x array<array<double>>")
    schema = "ticker string, weights array<double>, bias double, length int"
    right = spark.createDataFrame([("A", [1.0, 10.0], 0.5, 2)], schema)
    assert forecasting.predict(windows, right).first()["prediction"] == 21.5
    for rows in ([("A", [1.0], 0.5, 1)], [("B", [1.0, 10.0], 0.5, 2)]):
        with pytest.raises(Exception, match="model"):
            forecasting.predict(windows, spark.createDataFrame(rows, schema)).collect()
    assert forecasting.predict(windows, spark.createDataFrame([("A", None, None, 2)], schema)).count() == 0


def test_stored_scaler_leaves_earlier_rows_unchanged(spark):
    values = [1.0, 2.0, None, 4.0, 5.0, None, 90.0]
    rows = [("A", dt.date(2025, 1, i + 1), v) for i, v in enumerate(values)]
    features = spark.createDataFrame(rows, "ticker string, date date, f double")
    cutoff = dt.date(2025, 1, 5)
    scaler = samples.scaler_bundle(samples.fit_robust_scaler(features.where(F.col("date") <= F.lit(cutoff)), ["f"]), 2, 1)
    scaled = {r["date"].day: r["x"] for r in samples.scale_new_rows(features, scaler, cutoff, ["f"]).collect()}
    assert scaled == {6: [1.5], 7: [44.0]}  # median 2 and range 2 of 1, 2, 2, 4, 5


def test_percentiles_are_computed_once_for_each_input(spark):
    features = spark.createDataFrame([("A", dt.date(2025, 1, 1), 1.0, 2.0)], "ticker string, date date, f double, g double")
    plan = samples.robust_scale(features, ["f", "g"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("percentile(") == 2


def test_gaps_start_at_the_first_bar_and_may_reach_the_end(spark):
    days = [dt.date(2025, 1, d) for d in (2, 3, 6, 7, 8)]
    rows = [("ALL", d, 1.0, 1) for d in days]
    rows += [("A", days[1], None, 1), ("A", days[2], 5.0, 1), ("A", days[3], 5.0, 1), ("A", days[3], float("nan"), 2)]
    bars = spark.createDataFrame(rows, "ticker string, trade_date date, close double, fetched_at int")
    found = {tuple(r) for r in prices.missing_sessions(bars).collect()}
    assert found == {("A", days[1], days[1], 1, False), ("A", days[3], days[4], 2, True)}


def test_archive_fields_become_numbers_or_are_counted(spark):
    rows = [
        (1, "A", "2018-03-05", "1", "1", "1", "1", "1"),
        (2, "A", " 2018-03-05\n", " 1.5 ", "N/A", "1,000", "", "1.2e3"),
        (3, "A", "2018-02-30", "1", "1", "1", "1", "1"),
        (4, "A", "5.3.2018", "1", "1", "1", "1", "1"),
        (5, "B", "2018-03-05", "-.5", "1e999", "NaN", None, "1.5"),
    ]
    lines = spark.createDataFrame(rows, "line_id long, ticker string, trade_date string, open string, high string, low string, close string, volume string")
    day = dt.date(2018, 3, 5)
    found = {tuple(r) for r in prices.parse_archive(lines).collect()}
    assert found == {("A", day, 1.5, None, None, None, 1200, 2), ("B", day, -0.5, None, None, None, None, 3)}
