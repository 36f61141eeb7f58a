"""Forecast the yield of surveyed crops at places that the model has never seen.

The rows, features and folds are those of the crop presence model and its
validation; the forest learns tonnes per hectare from records with a known yield.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.grid import small_side
from ..sources.grids import read_crop_survey, table_path
from ..sources.sinks import stored
from .model import _training, learning_rows, prepare, presence_pipeline
from .validation import FOLDS, cell_folds


def known_yields(survey: DataFrame) -> DataFrame:
    """``survey_id, yield_t_ha`` of the records whose crop was grown and weighed."""
    known = (F.col("grown") == 1) & F.col("yield_t_ha").isNotNull() & ~F.isnan("yield_t_ha")
    return survey.where(known).select("survey_id", "yield_t_ha").dropDuplicates(["survey_id"])


def fit_yield_model(rows: DataFrame, feature_names: list[str], seed: int = 7, trees: int = 60, depth: int = 8) -> PipelineModel:
    """A forest that predicts ``yield_t_ha``. The order of ``rows``, as ``learning_rows`` gives it, fixes its random draws."""
    forest = RandomForestRegressor(labelCol="yield_t_ha", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed,
                                   subsamplingRate=0.8, featureSubsetStrategy="onethird", minInstancesPerNode=3)
    inputs = presence_pipeline(feature_names).getStages()[:-1]
    return Pipeline(stages=[*inputs, forest]).fit(prepare(rows, feature_names))


def forecast_yields(model: PipelineModel, rows: DataFrame, feature_names: list[str]) -> DataFrame:
    """``survey_id, forecast_t_ha``: the mean prediction over a record's rows, never below 0."""
    return (model.transform(prepare(rows, feature_names)).groupBy("survey_id")
            .agg(F.greatest(F.lit(0.0), F.avg("prediction")).alias("forecast_t_ha")))


def unseen_forecasts(rows: DataFrame, survey: DataFrame, feature_names: list[str], folder: str, folds: int = FOLDS, **kw) -> DataFrame:
    """``survey_id, fold, yield_t_ha, forecast_t_ha`` of every record in ``rows``, stored below ``folder``.

    Each fold of cells is forecast by a model of the other folds; the forecast is NULL if
    those hold no known yield.
    """
    dealt = stored(rows.join(small_side(cell_folds(rows, folds)), ["lat", "lon"]).join(known_yields(survey), "survey_id", "left"),
                   f"{folder}/yield_rows")
    ordered = learning_rows(dealt, feature_names)
    known = ordered.where("yield_t_ha IS NOT NULL")
    with_yields = {r["fold"] for r in known.select("fold").distinct().collect()}
    parts = []
    for fold in range(folds):
        held = dealt.where(F.col("fold") == fold)
        if with_yields - {fold}:
            parts.append(forecast_yields(fit_yield_model(known.where(F.col("fold") != fold), feature_names, **kw), held, feature_names))
        else:
            parts.append(held.select("survey_id", F.lit(None).cast("double").alias("forecast_t_ha")).distinct())
    facts = dealt.groupBy("survey_id").agg(F.first("fold").alias("fold"), F.first("yield_t_ha").alias("yield_t_ha"))
    forecasts = facts.join(reduce(DataFrame.unionByName, parts), "survey_id")
    forecasts = stored(forecasts.select("survey_id", "fold", "yield_t_ha", "forecast_t_ha"), f"{folder}/yield_forecasts")
    ordered.unpersist()
    return forecasts


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """One row: how many yields are known, their variance, and the mean squared error of their forecasts."""
    return forecasts.agg(F.count("yield_t_ha").alias("known"), F.var_pop("yield_t_ha").alias("variance"),
                         F.avg(F.pow(F.col("yield_t_ha") - F.col("forecast_t_ha"), 2)).alias("mean_squared_error"))


def crop_yield_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yields to expect at the surveyed places. The error is stored beside, and a model of all known yields for later forecasts."""
    rows, names, out = _training(spark, data_dir)
    forecasts = unseen_forecasts(rows, read_crop_survey(spark, table_path(data_dir, "crop_survey")), names, out)
    stored(forecast_error(forecasts), f"{out}/yield_error")
    known = learning_rows(spark.read.parquet(f"{out}/yield_rows").where("yield_t_ha IS NOT NULL"), names)
    if not known.isEmpty():
        fit_yield_model(known, names).write().overwrite().save(f"{out}/yield_model")
    known.unpersist()
    return forecasts
