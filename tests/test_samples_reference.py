"""Sample-preparation jobs against their reference SQL."""

import pytest

from tests.helpers import assert_same_rows, data_dir, run_sql
from tidemark.plans import samples, samples_sql

CASES = [
    ("feature_matrix", samples.feature_matrix, samples_sql.FEATURE_MATRIX_SQL, ["ticker", "date"]),
    ("fill_features", samples.fill_features, samples_sql.FILL_FEATURES_SQL, ["ticker", "date"]),
    ("fit_robust_scaler", samples.fit_robust_scaler, samples_sql.FIT_ROBUST_SCALER_SQL, ["ticker", "feature"]),
    ("robust_scale", samples.robust_scale, samples_sql.ROBUST_SCALE_SQL, ["ticker", "date"]),
    ("make_sequences", samples.make_sequences, samples_sql.MAKE_SEQUENCES_SQL, ["ticker", "sample_pos"]),
    ("chronological_split", samples.chronological_split, samples_sql.CHRONOLOGICAL_SPLIT_SQL, ["ticker", "sample_pos"]),
    ("split_sizes", samples.split_sizes, samples_sql.SPLIT_SIZES_SQL, ["ticker"]),
    ("expanding_folds", samples.expanding_folds, samples_sql.EXPANDING_FOLDS_SQL, ["ticker", "fold"]),
    ("latest_sequence", samples.latest_sequence, samples_sql.LATEST_SEQUENCE_SQL, ["ticker"]),
    ("prepare_samples", samples.prepare_samples, samples_sql.PREPARE_SAMPLES_SQL, ["ticker", "sample_pos"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, job, sql, key):
    folder = data_dir(scale)
    actual = job(spark, folder).toPandas()
    expected = run_sql(sql, folder)
    assert_same_rows(actual, expected, key=key, rel=1e-9, abs_=1e-9)
