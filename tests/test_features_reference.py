"""The feature jobs against their reference SQL on the sf0.01 tables."""

import pytest

from tests.helpers import assert_same_rows, data_dir, run_sql
from tidemark.plans import features as P
from tidemark.plans import features_sql as S

CASES = [
    ("daily_market_features", P.daily_market_features, S.DAILY_MARKET_FEATURES_SQL, ["ticker", "date"]),
    ("refresh_feature_table", P.refresh_feature_table, S.REFRESH_FEATURE_TABLE_SQL, ["ticker", "date"]),
    ("point_in_time_features", P.point_in_time_features, S.POINT_IN_TIME_FEATURES_SQL, ["ticker", "date"]),
    ("merge_sentiment_prices", P.merge_sentiment_prices_job, S.MERGE_SENTIMENT_PRICES_SQL, ["ticker", "date"]),
    ("price_returns", P.price_returns, S.PRICE_RETURNS_SQL, ["ticker", "date"]),
    ("volume_change", P.volume_change, S.VOLUME_CHANGE_SQL, ["ticker", "date"]),
    ("drop_first_bar", P.drop_first_bar, S.DROP_FIRST_BAR_SQL, ["ticker", "date"]),
    ("moving_averages", P.moving_averages, S.MOVING_AVERAGES_SQL, ["ticker", "date"]),
    ("rolling_volatility", P.rolling_volatility, S.ROLLING_VOLATILITY_SQL, ["ticker", "date"]),
    ("next_day_targets", P.next_day_targets, S.NEXT_DAY_TARGETS_SQL, ["ticker", "date"]),
    ("calendar_features", P.calendar_features, S.CALENDAR_FEATURES_SQL, ["ticker", "date"]),
    ("hl_spread", P.hl_spread, S.HL_SPREAD_SQL, ["ticker", "date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql, key):
    folder = data_dir(scale)
    actual = job(spark, folder).toPandas()
    expected = run_sql(sql, folder)
    assert_same_rows(actual, expected, key=key, rel=1e-9, abs_=1e-9)
