"""Validation of the crop presence model on cells it has not seen."""

import tempfile

import pytest
from pyspark.sql import functions as F

from agrocube.plans import model as M
from agrocube.plans.validation import cell_folds, validation_quality, validation_scores


@pytest.mark.parametrize("cells, folds", [(5, 5), (7, 5), (400, 5), (3, 5)])
def test_folds_are_even(spark, cells, folds):
    rows = spark.range(cells * 3).select((F.col("id") % cells / 10).alias("lat"), F.lit(5.0).alias("lon"))
    sizes = [r["count"] for r in cell_folds(rows, folds).groupBy("fold").count().collect()]
    assert sum(sizes) == cells and len(sizes) == min(cells, folds) and max(sizes) - min(sizes) <= 1


def test_labels_of_a_fold_do_not_reach_its_scores(spark, sf001):
    rows, names, _ = M._training(spark, sf001)
    before = validation_scores(rows, names, tempfile.mkdtemp(prefix="run-", dir="/tmp"), trees=5)
    turned = rows.join(cell_folds(rows), ["lat", "lon"]).withColumn(
        "grown", F.when(F.col("fold") == 2, 1 - F.col("grown")).otherwise(F.col("grown")).cast(rows.schema["grown"].dataType))
    after = validation_scores(turned.select(*rows.columns), names, tempfile.mkdtemp(prefix="run-", dir="/tmp"), trees=5)
    scores = [{(r["survey_id"], r["score"]) for r in t.where("fold = 2").collect()} for t in (before, after)]
    assert scores[0] == scores[1] and len(scores[0]) > 5
    assert before.count() == rows.select("survey_id").distinct().count()


def test_area_under_the_curve(spark):
    scored = spark.createDataFrame([(0, 0.9, 1), (0, 0.1, 0), (1, 0.2, 1), (1, 0.3, 0), (2, 0.5, 1), (2, None, 0)],
                                   "fold int, score double, grown int")
    areas = {r["fold"]: r["auc"] for r in validation_quality(scored, 3).collect()}
    assert areas[0] == 1 and areas[1] == 0 and areas[2] is None and 0 < areas[None] < 1


def test_learning_tasks_follow_the_rows(spark, monkeypatch):
    rows = spark.range(1000).select(F.col("id").alias("survey_id"), (F.col("id") % 7).alias("value"))
    few = M.learning_rows(rows, ["value"])
    assert few.rdd.getNumPartitions() == 1 and few.count() == 1000
    monkeypatch.setattr(M, "LEARNING_ROWS", 100)
    assert M.learning_rows(rows.where("id >= 0"), ["value"]).rdd.getNumPartitions() == 10
    assert M.learning_rows(rows.limit(0), ["value"]).isEmpty()
