import pytest

from agrocube.plans import crops as K

from .oracle import check

CASES = [
    (K.crop_category_codes_job, K.CROP_CATEGORY_CODES_SQL),
    (K.crop_value_audit_job, K.CROP_VALUE_AUDIT_SQL),
    (K.crop_features_job, K.CROP_FEATURES_SQL),
    (K.crop_features_keyed_job, K.CROP_FEATURES_KEYED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    check(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    check(job(spark, odd), sql, odd)
