"""Departures from normals, the crop calendar, unused survey records and per-year statistics."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from agrocube.plans import calendar, climate, departures, model

from .oracle import check

CASES = [(departures.climate_departures_job, departures.CLIMATE_DEPARTURES_SQL),
         (calendar.crop_calendar_job, calendar.CROP_CALENDAR_SQL)]


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, tables, job, sql):
    data_dir = request.getfixturevalue(tables)
    check(job(spark, data_dir), sql, data_dir)


def test_every_survey_record_is_used_or_has_a_reason(spark, sf0001):
    unused = model.crop_survey_rejects_job(spark, sf0001).cache()
    used = model._training(spark, sf0001)[0].select("survey_id").distinct()
    every = spark.read.parquet(f"{sf0001}/crop_survey.parquet").select("survey_id").distinct()
    assert unused.join(used, "survey_id").count() == 0
    assert unused.count() + used.count() == every.count()


def test_reasons_in_order(spark):
    visit = datetime(2025, 5, 3)
    survey = spark.createDataFrame(
        [(1, visit, None, 5.0, "x"), (2, visit, 50.0, float("nan"), "a"), (3, visit, 50.0, 5.0, "x"), (4, visit, 50.0, 5.0, None),
         (5, visit, 50.0, 5.0, "b"), (6, visit, 51.0, 5.0, "a"), (7, visit, 50.0, 5.0, " a"), (7, visit, 50.0, 5.0, " a")],
        "survey_id long, surveyed_at timestamp_ntz, lat double, lon double, crop_code string")
    matrix = spark.createDataFrame([(datetime(2025, 5, 1), 50.0, 5.0)], "time timestamp_ntz, lat double, lon double")
    crops = spark.createDataFrame([("a ",), ("b",)], "ecoportcode string")
    found = model.unused_records(survey, matrix, crops, spark.createDataFrame([("a",)], "ecoportcode string"))
    assert {r.survey_id: r.reason for r in found.collect()} == {
        1: "no_coordinates", 2: "no_coordinates", 3: "unknown_crop", 4: "unknown_crop", 5: "unusable_crop", 6: "no_features"}


def test_statistics_by_year_differ_between_years(spark):
    rows = [(datetime(year, month, 28), 50.0, 5.0, temp + month, 8.0, 8.0, 0.3, 0.3)
            for year, temp in ((2024, 0.0), (2025, 20.0)) for month in (1, 2)]
    grid = spark.createDataFrame(rows, "time timestamp_ntz, lat double, lon double, Temp double, SoilTemp_L1 double, "
                                       "SoilTemp_L2 double, SWVL1 double, SWVL2 double")
    anomalies = {by_year: [r[0] for r in climate.climate_features(grid, by_year=by_year).orderBy("time")
                           .select(F.round("Temp_Anomaly", 6)).collect()] for by_year in (False, True)}
    assert anomalies == {False: [-10.5, -9.5, 9.5, 10.5], True: [-0.5, 0.5, -0.5, 0.5]}
