"""Weather before visits, frosts, and areas read from the matrix stored by place."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from agrocube.operators.grid import Box
from agrocube.plans import extract, weather

from .oracle import check

CASES = [(weather.survey_weather_before_job, weather.SURVEY_WEATHER_BEFORE_SQL),
         (weather.frost_spells_job, weather.FROST_SPELLS_SQL),
         (extract.matrix_area_extract_job, extract.MATRIX_AREA_EXTRACT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    check(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES[:2], ids=[c[0].__name__ for c in CASES[:2]])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    check(job(spark, odd), sql, odd)


@pytest.mark.parametrize("days", [0, 1, 2, 3])
def test_short_periods_match_a_nested_loop(spark, days):
    start = dt.datetime(2025, 3, 1, 12)
    hours = [start + dt.timedelta(hours=6 * i) for i in range(20)]
    readings = [(t, 47.1, 5.2, member, 270.0 + i + member, 0.1) for i, t in enumerate(hours) for member in range(3)]
    visits = [(i, t + dt.timedelta(minutes=i % 2), 47.1 + 0.04, 5.2) for i, t in enumerate(hours)] + [(99, start, None, 5.2), (98, start, 47.1, 9.0)]
    found = weather.weather_before(
        spark.createDataFrame(visits, "survey_id long, surveyed_at timestamp_ntz, lat double, lon double"),
        spark.createDataFrame(readings, "valid_time timestamp_ntz, latitude double, longitude double, number long, t2m double, swvl2 double"), days)
    for row in found.collect():
        at = dict((v[0], v[1]) for v in visits)[row["survey_id"]]
        temps = [r[4] for r in readings if at - dt.timedelta(days=days) <= r[0] < at and row["survey_id"] < 98]
        assert row["readings"] == len(temps)
        assert (row["temp_max"] is None) if not temps else abs(row["temp_max"] + 273.15 - max(temps)) < 1e-9
        assert (row["temp_mean"] is None) if not temps else abs(row["temp_mean"] + 273.15 - sum(temps) / len(temps)) < 1e-9


def test_a_frost_may_cross_months_and_gaps(spark):
    # Made-up temperatures: a frost from December to February with a month without readings between.
    rows = [("2024-12-30", 274.0), ("2024-12-31", 270.0), ("2025-02-01", 265.0), ("2025-02-02", 273.15), ("2025-02-03", 273.0)]
    temps = spark.createDataFrame([(47.0, 5.0, *r) for r in rows], "lat double, lon double, day string, t2m double").select(
        "lat", "lon", F.col("day").cast("timestamp_ntz").alias("valid_time"), "t2m")
    found = sorted(weather.frost_spells(temps.repartition(4)).collect(), key=lambda r: r["started_at"])
    assert [(r["started_at"].date().isoformat(), r["ended_at"].date().isoformat(), r["hours"]) for r in found] == [
        ("2024-12-31", "2025-02-01", 2), ("2025-02-03", "2025-02-03", 1)]
    assert abs(found[0]["min_temp"] + 8.15) < 1e-9


def test_an_area_is_read_from_few_files(spark):
    cells = spark.range(40 * 40 * 3).selectExpr(
        "timestamp_ntz'2025-01-01' + make_interval(0, int(id % 3)) AS time", "470 + int(id / 3) % 40 AS i", "50 + int(id / 120) AS j", "id AS value"
    ).selectExpr("time", "i / 10D AS lat", "j / 10D AS lon", "value")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    extract.store_by_place(cells, path, rows_per_file=100)
    everywhere = Box(-90, 90, -180, 180)
    files = len(extract.files_of_area(spark, path, everywhere))
    assert files > 30 and extract.read_area(spark, path, everywhere).count() == cells.count()
    small = Box(48.0, 48.3, 6.0, 6.3)
    assert len(extract.files_of_area(spark, path, small)) <= files / 6
    rows = extract.read_area(spark, path, small).collect()
    assert len(rows) == 4 * 4 * 3 and rows == sorted(rows, key=lambda r: (r["lat"], r["lon"], r["time"]))
    left, right = (extract.read_area(spark, path, Box(48.0, 48.3, *lon)) for lon in ((6.0, 6.15), (6.15, 6.3)))
    assert sorted(left.union(right).collect()) == sorted(rows)
    assert extract.read_area(spark, path, Box(0, 1, 0, 1)).collect() == []
