"""Scalers from monthly summaries against the values themselves."""

import datetime as dt

import numpy as np

from tidemark.operators.scalers import monthly_summaries, scalers_by_month

INPUTS = ["a", "b", "none"]


def test_months_added_one_by_one_equal_one_pass_and_keep_their_ranks(spark):
    """Made-up daily values with gaps, one series long enough for the sketch to drop values."""
    pick, rows = np.random.default_rng(3), []
    for ticker, days in (("A", 9000), ("B", 70), ("C", 1)):
        for i in range(days):
            a = None if pick.random() < 0.3 else float(pick.integers(0, 5000))
            rows.append((ticker, dt.date(2000, 1, 20) + dt.timedelta(days=i), a, None if i < 40 else 7.0, None))
    features = spark.createDataFrame(rows, "ticker string, date date, a double, b double, none double").cache()
    whole = {tuple(r[:3]): r for r in scalers_by_month(monthly_summaries(features, inputs=INPUTS)).collect()}

    early = monthly_summaries(features.where("date < '2000-03-01'"), inputs=INPUTS).cache()
    late = monthly_summaries(features.where("date >= '2000-03-01' AND date < '2000-04-01'"), early, INPUTS)
    for row in scalers_by_month(early.unionByName(late)).collect():
        assert row == whole[tuple(row[:3])]

    values, checked = {}, 0
    for i, (ticker, date, *cells) in enumerate(rows):
        ends = i + 1 == len(rows) or rows[i + 1][0] != ticker or rows[i + 1][1].month != date.month
        for name, cell in zip(INPUTS, cells, strict=True):
            seen = values.setdefault((ticker, name), [])
            if cell is not None or seen:
                seen.append(seen[-1] if cell is None else cell)
            if not ends:
                continue
            row = whole.pop((ticker, date.replace(day=1), name))
            assert row.n == len(seen)
            if not seen:
                assert row[4:] == (None,) * 4
                continue
            checked += 1
            for p, v in zip((0.25, 0.5, 0.75), (row.q25, row.center, row.q75), strict=True):
                below, upto = sum(x < v for x in seen), sum(x <= v for x in seen)
                assert upto > below
                assert below + 1 <= p * len(seen) + 0.01 * len(seen) + 1 and upto >= p * len(seen) - 0.01 * len(seen) - 1
            assert row.scale == (row.q75 - row.q25 or 1.0)
    assert not whole and checked > 500
