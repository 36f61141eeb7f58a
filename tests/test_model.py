"""Crop presence model: importances form a distribution over the 90 inputs,
and the scores separate grown from not grown."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from agrocube.plans import model as M


def auc(labels, scores):
    """Area under the ROC curve by the rank-sum formula (ties get mean ranks)."""
    import pandas as pd
    ranks = pd.Series(scores).rank(method="average")
    pos = sum(1 for x in labels if x == 1)
    neg = len(labels) - pos
    return (ranks[[i for i, x in enumerate(labels) if x == 1]].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.fixture(scope="module")
def training(spark, sf001):
    return M._training(spark, sf001)


def test_importances(spark, training):
    rows, names, _ = training
    assert len(names) == 90 and len(set(names)) == 90
    imp = M.feature_importances(M.fit_presence_model(rows, names), names)
    assert imp.count() == 90
    total, low = imp.agg(F.sum("importance"), F.min("importance")).first()
    assert abs(total - 1.0) < 1e-6 and low >= 0


def test_scores_law(spark, training, sf001):
    rows, names, _ = training
    scores = M.presence_scores(M.fit_presence_model(rows, names), rows, names).toPandas()
    survey = pq.read_table(f"{sf001}/crop_survey.parquet").to_pandas()[["survey_id", "grown"]].drop_duplicates()
    merged = scores.merge(survey, on="survey_id")
    assert len(merged) == len(scores) == scores["survey_id"].nunique()
    assert scores["score"].between(0, 1).all()
    assert auc(list(merged["grown"]), list(merged["score"])) >= 0.70


def test_training_rows_use_half_up_cells(spark, training):
    rows, _, _ = training
    assert rows.filter(F.col("lat") * 10 != F.rint(F.col("lat") * 10)).count() == 0
