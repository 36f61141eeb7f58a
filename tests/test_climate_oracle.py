import pytest

from agrocube.plans import climate as C

from .oracle import check

CASES = [
    (C.climate_hourly_current_job, C.CLIMATE_HOURLY_CURRENT_SQL),
    (C.climate_monthly_means_job, C.CLIMATE_MONTHLY_MEANS_SQL),
    (C.annual_gdd_job, C.ANNUAL_GDD_SQL),
    (C.dropped_climate_lines_job, C.DROPPED_CLIMATE_LINES_SQL),
    (C.climate_features_job, C.CLIMATE_FEATURES_SQL),
    (C.climate_features_backfilled_job, C.CLIMATE_FEATURES_BACKFILLED_SQL),
    (C.climate_extra_cell_stats_job, C.CLIMATE_EXTRA_CELL_STATS_SQL),
    (C.climate_map_layers_job, C.CLIMATE_MAP_LAYERS_SQL),
    (C.climate_features_cell_scope_job, C.CLIMATE_FEATURES_CELL_SCOPE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    check(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:5], ids=[c[0].__name__ for c in CASES[:5]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    check(job(spark, odd), sql, odd)


def test_by_year_equals_whole_input_on_one_year(spark, sf001):
    # All readings fall in one calendar year, so per-year statistics are the whole-input ones.
    check(C.climate_features_by_year_job(spark, sf001), C.CLIMATE_FEATURES_SQL, sf001)
