"""Archived bars: numbers landed as text, undated lines, splits and dividends."""

import datetime as dt
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidemark.operators.bars import price_returns
from tidemark.plans import prices as jobs
from tidemark.sources import prices

BARS = "ticker string, date date, open double, high double, low double, close double, volume long"
ACTIONS = "ticker string, ex_date date, kind string, value double, fetched_at int"


def day(n):
    return dt.date(2018, 3, 1) + dt.timedelta(days=n)


def plain_whole(text):
    """The value of a plain number with exact fractions, where it is whole and fits."""
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    digits, _, exponent = text.lower().partition("e")
    if Fraction(digits) and abs(int(exponent or 0)) > 400:
        return None
    value = Fraction(digits) and Fraction(text)
    return int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None


def test_volumes_are_whole_or_missing(spark):
    pick = random.Random(8)
    texts = ["1e-19", "12345.00000000000000000001", "12345.0", "1.2e3", "1200e-2", "0e-5", "-0.0", ".5e1", "5.", "+7", "-30e-1",
             "9223372036854775807", "9223372036854775808", "-9223372036854775808", "1e18", "1e19", "00012", "", ".", "e5", "1e",
             "NaN", "1,000", "1 0", "0x1", "١٢", "1e300", "12.5.1"]
    texts += ["".join(pick.choices("00123.e-", k=pick.randint(1, 9))) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", prices.whole_number(F.col("text")).alias("value")).collect()
    assert {r.text: r.value for r in found} == {t: plain_whole(t) for t in texts}
    assert sum(r.value is not None for r in found) > 500


def test_undated_lines_are_kept_aside(spark):
    days = ["2018-03-05", " 2018-03-05\n", "2018-02-30", "5.3.2018", "", None, "2018-3-5"]
    lines = spark.createDataFrame([(i, "A", d, "1", "1", "1", "1", "1") for i, d in enumerate(days)],
                                  "line_id long, ticker string, trade_date string, open string, high string, low string, close string, volume string")
    assert sorted(r.line_id for r in prices.undated_lines(lines).collect()) == [2, 3, 4, 5, 6]
    assert prices.parse_archive(lines).count() == 1


def test_split_dividend_and_both_on_one_day(spark):
    """A 2-for-1 split on day 2, a dividend of 1 on day 3, on day 5 a 1-for-10 split and a dividend of 2."""
    closes = [20.0, 20.0, 10.0, 9.0, None, 70.0]
    bars = spark.createDataFrame([("A", day(i), 1.0, 1.0, 1.0, c, 100) for i, c in enumerate(closes)], BARS)
    actions = spark.createDataFrame([
        ("A", day(2), "split", 3.0, 1), ("A", day(2), "split", 2.0, 2), ("A", day(2), "split", 2.0, 2),
        ("A", day(3), "dividend", 1.0, 1), ("A", day(5), "split", 0.1, 1), ("A", day(5), "dividend", 2.0, 1),
        ("A", day(1), "dividend", 5.0, 1), ("A", day(1), "dividend", None, 2),  # withdrawn
        ("A", day(4), "dividend", 9.0, 1),  # as much as the last close
        ("A", day(4), "Split", 7.0, 1), ("A", day(0), "split", 5.0, 1), ("A", day(9), "split", 5.0, 1), ("B", day(2), "split", 5.0, 1),
        ("A", day(1), "split", float("nan"), 1), ("A", day(3), "split", -1.0, 1), ("A", day(4), "split", float("inf"), 1),
    ], ACTIONS)
    found = price_returns(prices.adjust_bars(bars, prices.price_adjustments(bars, actions))).orderBy("date").collect()
    last, dividend, split = (1 - 2 / 9) / 0.1, 1 - 1 / 10, 1 / 2
    factors = [last * dividend * split, last * dividend * split, last * dividend, last, last, 1.0]
    assert [r.open for r in found] == pytest.approx(factors)
    assert [r.volume for r in found] == pytest.approx([20.0, 20.0, 10.0, 10.0, 10.0, 100.0])
    assert found[4].close is None and found[4].returns == 0.0 and found[0].returns is None
    assert found[2].returns == pytest.approx(0.0) and found[3].returns == pytest.approx(0.0)
    assert found[5].returns == pytest.approx(70.0 / (9.0 * last) - 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_adjusted_archive_equals_a_plain_loop(spark, scale):
    folder = data_dir(scale)
    found = {(r.ticker, r.date): r for r in jobs.adjust_archive_bars(spark, folder).collect()}
    series, latest = {}, {}
    for r in jobs.load_archive_bars(spark, folder).collect():
        series.setdefault(r.ticker, {})[r.date] = r
    for r in spark.read.parquet(f"{folder}/corporate_actions.parquet").collect():
        key = (r.ticker, r.ex_date, r.kind)
        if key not in latest or latest[key].fetched_at < r.fetched_at:
            latest[key] = r
    assert len(found) == sum(map(len, series.values()))
    for ticker, bars in series.items():
        events = {}
        for (name, ex_date, kind), r in latest.items():
            if name == ticker and ex_date <= max(bars) and r.value is not None and 0 < r.value < float("inf"):
                events.setdefault(ex_date, {})[kind] = r.value
        for date, bar in bars.items():
            price = volume = 1.0
            for ex_date, event in events.items():
                if ex_date > date:
                    known = [d for d, b in bars.items() if d < ex_date and b.close is not None]
                    before = bars[max(known)].close if known else 0.0
                    share = event["dividend"] / before if before > event.get("dividend", float("inf")) else 0.0
                    price *= (1 - share) / event.get("split", 1.0)
                    volume *= event.get("split", 1.0)
            row = found[ticker, date]
            assert row.close == (None if bar.close is None else pytest.approx(bar.close * price))
            assert row.volume == (None if bar.volume is None else pytest.approx(bar.volume * volume))
