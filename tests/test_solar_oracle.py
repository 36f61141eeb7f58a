import pytest

from agrocube.plans import solar as S

from .oracle import check

CASES = [
    (S.par_monthly_scan_job, S.PAR_MONTHLY_SCAN_SQL),
    (S.par_coarse_grid_job, S.PAR_COARSE_GRID_SQL),
    (S.daylength_table_job, S.DAYLENGTH_TABLE_SQL),
    (S.dli_cube_job, S.DLI_CUBE_SQL),
    (S.solar_features_job, S.SOLAR_FEATURES_SQL),
    (S.solar_map_layers_job, S.SOLAR_MAP_LAYERS_SQL),
    (S.light_suitability_map_job, S.LIGHT_SUITABILITY_MAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    check(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    check(job(spark, odd), sql, odd)


def test_flags_are_nested_and_peaks_unique(spark, sf001):
    from pyspark.sql import functions as F
    f = S.solar_features(S.dli_cube(S._coarse(spark, sf001)))
    assert f.filter((F.col("Suitable_High") > F.col("Suitable_Mid")) |
                    (F.col("Suitable_Mid") > F.col("Suitable_Low"))).count() == 0
    cells = f.groupBy("lat", "lon").agg(F.sum("Is_Peak_Month").alias("peaks"),
                                        F.count("DLI_value").alias("observed"))
    assert cells.filter((F.col("observed") > 0) & (F.col("peaks") != 1)).count() == 0
    assert cells.filter((F.col("observed") == 0) & (F.col("peaks") != 0)).count() == 0
    hours = f.agg(F.min("Daylight_hours"), F.max("Daylight_hours")).first()
    assert 0 <= hours[0] <= hours[1] <= 24
