"""Published feature tables, and jobs that start from them or from a CSV catalogue."""

import tempfile

import pytest
from pyspark.sql import functions as F

from agrocube.plans import matrix, reports
from agrocube.plans.crops import crop_features_job
from agrocube.plans.publish import feature_tables_publish_job
from agrocube.sources.crops import scan_crop_csv

from .oracle import assert_same


@pytest.fixture
def setting(spark):
    """Sets session settings for one test."""
    names = []

    def put(name, value):
        names.append(name)
        spark.conf.set(name, value)
    yield put
    for name in names:
        spark.conf.unset(name)


def test_later_jobs_start_from_the_published_tables(spark, sf0001, setting):
    expected = reports.climate_grid_profile_job(spark, sf0001).toPandas()
    setting("spark.agrocube.features", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first, again = (sorted(feature_tables_publish_job(spark, sf0001).collect()) for _ in range(2))
    assert first == again and len(first) == 4
    # No raw tables are there to fall back to.
    nowhere = "/nowhere"
    assert_same(reports.climate_grid_profile_job(spark, nowhere).toPandas(), expected)
    joined = matrix.agro_climate_matrix_job(spark, nowhere)
    assert (joined.count(), len(joined.columns)) == next((r[1], r[2]) for r in first if r[0] == "agro_climate_matrix")
    assert matrix.matrix_null_audit_job(spark, nowhere).count() == 46


def test_catalogue_values_survive_the_csv_file(spark):
    # Made-up values that a careless reader would change.
    values = [" padded ", 'say "hi"', "a,b", "back\\slash\\", "\\", "007", "NA", "NULL", "é", "two\nlines", '"', "#note", None]
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/crops.csv"
    with open(path, "w", encoding="latin-1", newline="") as out:
        out.write("ECOPORTCODE,AUTH\n")
        for i, value in enumerate(values):
            out.write(f'{i},"{(value or "").replace(chr(34), chr(34) * 2)}"\n')
    rows = scan_crop_csv(spark, path).collect()
    assert [(r["ECOPORTCODE"], r["AUTH"]) for r in rows] == [(str(i), v) for i, v in enumerate(values)]


def test_crop_jobs_start_from_the_csv_file(spark, sf0001, setting):
    expected = crop_features_job(spark, sf0001).toPandas()
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/crops.csv"
    catalogue = spark.read.parquet(f"{sf0001}/crops_raw.parquet")
    catalogue.select(*[F.col(c).cast("string") for c in catalogue.columns]).toPandas().to_csv(
        path, index=False, encoding="latin-1", errors="replace")
    setting("spark.agrocube.crop_catalogue", path)
    assert_same(crop_features_job(spark, "/nowhere").toPandas(), expected)
