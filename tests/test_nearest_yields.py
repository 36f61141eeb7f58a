"""Nearest places against a comparison of all pairs, and yield forecasts for unseen cells."""

import math
import tempfile

import numpy as np
from pyspark.sql import functions as F

from agrocube.operators.nearest import nearest_places
from agrocube.plans import matrix, model, yields
from agrocube.sources.grids import read_crop_survey


def _km(lat, lon, lats, lons):
    lat, lon, lats, lons = map(np.radians, (lat, lon, lats, lons))
    share = np.sin((lat - lats) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((lon - lons) / 2) ** 2
    return 2 * 6371.0 * np.arcsin(np.sqrt(np.minimum(1, share)))


def _brute(lat, lon, places):
    if not places or not (-90 <= lat <= 90 and -180 <= lon <= 180):
        return (None, None, None)
    away = _km(lat, lon, *np.array(places).T)
    near = [(*p, d) for p, d in zip(places, away) if d <= away.min() + 1e-6]
    return min(near)


def test_nearest_places_equal_brute_force(spark):
    # Made-up places: a dense block, a sparse scatter over the whole map with the poles and the date line, and an empty month.
    draw = np.random.default_rng(3)
    dense = [(round(47 + i / 10, 1), round(5 + j / 10, 1)) for i in range(30) for j in range(30) if (i // 5 + j // 5) % 3]
    wide = [(round(float(a), 1), round(float(o), 1)) for a, o in zip(draw.uniform(-90, 90, 300), draw.uniform(-180, 180, 300))]
    places = {1: dense, 2: wide + [(90.0, 0.0), (-90.0, 0.0), (10.0, 180.0), (10.0, -179.9)], 4: [(0.0, 0.0)]}
    near = [(float(a), float(o)) for a, o in zip(draw.uniform(46, 51, 150), draw.uniform(4, 9, 150))]
    far = [(float(a), float(o)) for a, o in zip(draw.uniform(-90, 90, 150), draw.uniform(-180, 180, 150))]
    special = [(47.75, 5.75), (48.0, 5.0), (90.0, 17.0), (-90.0, -180.0), (10.0, -180.0), (95.0, 5.0), (50.0, 181.0), (0.0, 180.0)]
    points = [(m, *p) for m in (1, 2, 3, 4) for p in near + far + special + special]
    found = nearest_places(spark.createDataFrame(points, "month int, lat double, lon double"),
                           spark.createDataFrame([(m, *p) for m, ps in places.items() for p in ps + ps[:9]], "month int, lat double, lon double"),
                           "month").collect()
    assert len(found) == len(set(points))
    for row in found:
        expected = _brute(row["lat"], row["lon"], places.get(row["month"], []))
        assert (row["cell_lat"], row["cell_lon"]) == expected[:2], (row, expected)
        assert row["distance_km"] is None if expected[2] is None else math.isclose(row["distance_km"], expected[2], abs_tol=1e-6)


def test_records_without_features_get_a_cell(spark, sf0001):
    found = model.survey_nearest_cell_job(spark, sf0001).collect()
    wanted = {r["survey_id"] for r in model.crop_survey_rejects_job(spark, sf0001).where("reason = 'no_features'").collect()}
    assert len(found) == len(wanted) > 0 and {r["survey_id"] for r in found} == wanted
    cells = {}
    for r in matrix.matrix_table(spark, sf0001).select(F.month("time").alias("m"), "lat", "lon").distinct().collect():
        cells.setdefault(r["m"], []).append((r["lat"], r["lon"]))
    places = {r["survey_id"]: r for r in read_crop_survey(spark, f"{sf0001}/crop_survey.parquet").collect()}
    for row in found:
        record = places[row["survey_id"]]
        assert (row["cell_lat"], row["cell_lon"]) == _brute(record["lat"], record["lon"], cells.get(record["surveyed_at"].month, []))[:2]


def test_yields_of_a_fold_do_not_reach_its_forecasts(spark, sf001):
    rows, names, _ = model._training(spark, sf001)
    survey = read_crop_survey(spark, f"{sf001}/crop_survey.parquet")
    folder = lambda: tempfile.mkdtemp(prefix="run-", dir="/tmp")
    before = yields.unseen_forecasts(rows, survey, names, folder(), trees=5)
    inside = before.where("fold = 2").select("survey_id", F.lit(True).alias("inside"))
    changed = survey.join(inside, "survey_id", "left").withColumn(
        "yield_t_ha", F.when(F.col("inside"), F.col("yield_t_ha") * 9).otherwise(F.col("yield_t_ha"))).select(*survey.columns)
    after = yields.unseen_forecasts(rows, changed, names, folder(), trees=5)
    first, second = ({(r["survey_id"], r["forecast_t_ha"]) for r in t.where("fold = 2").collect()} for t in (before, after))
    assert first == second and len(first) > 5
    assert before.count() == rows.select("survey_id").distinct().count() and before.where("forecast_t_ha < 0").isEmpty()
    none = yields.unseen_forecasts(rows, survey.withColumn("grown", F.lit(0)), names, folder(), trees=5)
    assert none.where("forecast_t_ha IS NOT NULL OR yield_t_ha IS NOT NULL").isEmpty() and none.count() == before.count()
