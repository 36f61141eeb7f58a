"""How well the crop presence model predicts places it has never seen.

The cells of the survey are split into folds, and each fold is scored by a model
that learned from the other folds only. A plain random split would let the model
recognise a cell from its neighbours in time and report too good a figure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.grid import small_side
from ..sources.sinks import stored
from .model import _training, fit_presence_model, learning_rows, presence_scores

FOLDS = 5
_BUCKETS = 1024


def cell_folds(rows: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``lat, lon, fold``: the distinct cells of ``rows`` dealt out evenly, in an order that looks random.

    Cells are numbered within hash buckets, and buckets are moved up by the
    sizes of those before, so only one row per bucket meets in a single task.
    """
    cells = (rows.select("lat", "lon").distinct().withColumn("draw", F.xxhash64("lat", "lon"))
             .withColumn("bucket", F.pmod("draw", F.lit(_BUCKETS))))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (cells.groupBy("bucket").agg(F.count("*").alias("n"))
             .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("draw", "lat", "lon"))
    return (cells.withColumn("place", place).join(F.broadcast(ahead), "bucket")
            .select("lat", "lon", ((F.col("ahead") + F.col("place") - 1) % folds).cast("int").alias("fold")))


def validation_scores(rows: DataFrame, feature_names: list[str], folder: str, folds: int = FOLDS, **kw) -> DataFrame:
    """``survey_id, fold, score, grown`` of every survey record in ``rows``, stored below ``folder``.

    The score is NULL where the other folds hold only one label. A fold's scores do
    not depend on its own labels: the rows are dealt to tasks and sorted by
    their content, which fixes the model's random draws.
    """
    dealt = stored(rows.join(small_side(cell_folds(rows, folds)), ["lat", "lon"]), f"{folder}/validation_rows")
    labels = {(r["fold"], r["grown"]) for r in dealt.select("fold", "grown").distinct().collect()}
    ordered = learning_rows(dealt, feature_names)
    parts = []
    for fold in range(folds):
        held = dealt.where(F.col("fold") == fold)
        if len({grown for other, grown in labels if other != fold and grown is not None}) < 2:
            scores = held.select("survey_id", F.lit(None).cast("double").alias("score")).distinct()
        else:
            learned = ordered.where((F.col("fold") != fold) & F.col("grown").isNotNull())
            scores = presence_scores(fit_presence_model(learned, feature_names, **kw), held, feature_names)
        parts.append(scores.withColumn("fold", F.lit(fold)))
    known = dealt.groupBy("survey_id").agg(F.max("grown").alias("grown"))
    scored = reduce(DataFrame.unionByName, parts).join(known, "survey_id")
    scored = stored(scored.select("survey_id", "fold", "score", "grown"), f"{folder}/validation_scores")
    ordered.unpersist()
    return scored


def validation_quality(scored: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``fold, auc``: the area under the ROC curve per fold, and over all rows where fold is NULL.

    The area is NULL where the scored rows do not hold both labels.
    """
    usable = scored.where("score IS NOT NULL").withColumn("label", F.col("grown").cast("double"))
    judge = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label")
    figures = []
    for fold in [*range(folds), None]:
        part = usable if fold is None else usable.where(F.col("fold") == fold)
        both = part.select("label").distinct().count() == 2
        figures.append((fold, judge.evaluate(part) if both else None))
    return scored.sparkSession.createDataFrame(figures, "fold int, auc double")


def crop_presence_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each survey record with a model trained on other cells; the areas under the curve are stored beside."""
    rows, names, out = _training(spark, data_dir)
    scored = validation_scores(rows, names, out)
    stored(validation_quality(scored), f"{out}/validation_quality")
    return scored.select("survey_id", "fold", "score")
