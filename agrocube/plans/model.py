"""Crop presence model: is a crop grown at a place, given its climate, light
and the crop's requirements?

Training rows pair each distinct survey record with every agro-climate matrix
row of its cell and month and with its crop's features. The survey and the
matrix are joined on (time, lat, lon) - a shuffle of two tables that grow with
the grid - and the crop table (a fixed-size catalogue) is joined by code. A
random forest from Spark ML is fitted on the assembled vectors: its training
is distributed over partitions, its feature importances are non-negative and
sum to one, and it yields a probability per row for scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.coords import half_up_cell, month_start
from ..operators.grid import small_side
from ..operators.nearest import nearest_places
from ..session import path_exists, table_dir
from ..sources.crops import normalize_headers
from ..sources.grids import read_crop_survey, table_path
from ..sources.sinks import stored
from . import crops as crops_plan
from . import matrix as matrix_plan

MATRIX_FEATURES = [c for c in matrix_plan.MATRIX_COLUMNS if c not in ("time", "Solar_Regime")]
TEXT_FEATURES = ["dep", "depr"]
MISSING_VALUE = -9999.0
# Rows that a task learns from. Each task sends figures of every open tree node, so their number follows the rows.
LEARNING_ROWS = 20_000
# Why a survey record cannot be used, in the order in which the reasons are tried.
UNUSED_REASONS = ["no_coordinates", "unknown_crop", "unusable_crop", "no_features"]


def training_rows(survey: DataFrame, matrix: DataFrame, crops_keyed: DataFrame) -> DataFrame:
    """Distinct usable survey records joined to their cell-months and crops."""
    records = (survey.distinct()
               .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
               .select("survey_id", "grown",
                       month_start("surveyed_at").alias("time"),
                       half_up_cell("lat").alias("lat"), half_up_cell("lon").alias("lon"),
                       F.trim(F.col("crop_code")).alias("ecoportcode")))
    return (records.join(matrix.drop("Solar_Regime"), ["time", "lat", "lon"], "inner")
            .join(crops_keyed, "ecoportcode", "inner"))


def unused_records(survey: DataFrame, matrix: DataFrame, crops: DataFrame, crops_keyed: DataFrame) -> DataFrame:
    """Survey records without any training row, each with the first reason that applies.

    ``crops`` is the whole catalogue, ``crops_keyed`` the crops with usable features.
    """
    code = F.trim(F.col("ecoportcode")).alias("ecoportcode")
    usable = crops_keyed.select("ecoportcode").distinct().withColumn("usable", F.lit(True))
    codes = small_side(crops.select(code).distinct().withColumn("known", F.lit(True)).join(usable, "ecoportcode", "left"))
    cells = matrix.select("time", "lat", "lon").distinct().withColumn("covered", F.lit(True))
    located = ~(F.col("lat").isNull() | F.col("lon").isNull() | F.isnan("lat") | F.isnan("lon"))
    records = survey.select(
        "survey_id", located.alias("located"), month_start("surveyed_at").alias("time"),
        F.when(located, half_up_cell("lat")).alias("lat"), F.when(located, half_up_cell("lon")).alias("lon"),
        F.trim(F.col("crop_code")).alias("ecoportcode"))
    step = (F.when(~F.col("located"), 0).when(F.col("known").isNull(), 1).when(F.col("usable").isNull(), 2)
            .when(F.col("covered").isNull(), 3).otherwise(len(UNUSED_REASONS)))
    return (records.join(codes, "ecoportcode", "left").join(cells, ["time", "lat", "lon"], "left")
            .groupBy("survey_id").agg(F.min(step).alias("first"), F.max(step).alias("last"))
            .filter(F.col("last") < len(UNUSED_REASONS))
            .select("survey_id", F.element_at(F.array(*map(F.lit, UNUSED_REASONS)), F.col("first") + 1).alias("reason")))


def nearest_cells(survey: DataFrame, unused: DataFrame, matrix: DataFrame) -> DataFrame:
    """For each record that ``unused`` lists with the reason no_features, the nearest cell with features in its month.

    Records at one place and month are looked up together.
    """
    records = (unused.where("reason = 'no_features'").select("survey_id").join(survey, "survey_id")
               .select("survey_id", month_start("surveyed_at").alias("time"), "lat", "lon").dropDuplicates(["survey_id"])).checkpoint()
    return records.join(nearest_places(records, matrix, "time"), ["time", "lat", "lon"], "left").select(
        "survey_id", "cell_lat", "cell_lon", "distance_km")


def crop_feature_names(crops_keyed: DataFrame) -> list[str]:
    return [c for c in crops_keyed.columns if c != "ecoportcode"]


def presence_pipeline(feature_names: list[str], seed: int = 7, trees: int = 60, depth: int = 8) -> Pipeline:
    # Text columns are indexed by frequency and then used as plain numbers: the
    # arithmetic in the SQL stage drops the nominal metadata, so the forest does
    # not need one bin per distinct text however many texts there are.
    indexers = [StringIndexer(inputCol=c, outputCol=f"_idx_{c}", handleInvalid="keep") for c in TEXT_FEATURES]
    as_numbers = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"_idx_{c} + 0.0 AS _num_{c}" for c in TEXT_FEATURES) + " FROM __THIS__")
    inputs = [f"_num_{c}" if c in TEXT_FEATURES else c for c in feature_names]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth,
                                    seed=seed, subsamplingRate=0.8, featureSubsetStrategy="sqrt")
    return Pipeline(stages=[*indexers, as_numbers, assembler, forest])


def as_input(column: str) -> F.Column:
    """A numeric feature as the model takes it."""
    return F.coalesce(F.col(column).cast("double"), F.lit(MISSING_VALUE))


def prepare(rows: DataFrame, feature_names: list[str]) -> DataFrame:
    """Numeric features as doubles with NULL as a sentinel; text kept as text."""
    numeric = [c for c in feature_names if c not in TEXT_FEATURES]
    return rows.withColumns({
        **{c: as_input(c) for c in numeric},
        **{c: F.coalesce(F.col(c), F.lit("")) for c in TEXT_FEATURES},
        "label": F.col("grown").cast("double"),
    })


def learning_rows(rows: DataFrame, feature_names: list[str]) -> DataFrame:
    """``rows`` kept in tasks of about ``LEARNING_ROWS``, sorted by content, which fixes a forest's random draws.

    Models of parts of the rows filter them without dealing them again. Call ``unpersist`` on the result after the last one.
    """
    tasks = -(-rows.count() // LEARNING_ROWS) or 1
    return rows.repartition(tasks, "survey_id").sortWithinPartitions("survey_id", F.xxhash64(*feature_names)).persist()


def fit_presence_model(rows: DataFrame, feature_names: list[str], **kw) -> PipelineModel:
    return presence_pipeline(feature_names, **kw).fit(prepare(rows, feature_names))


def feature_importances(model: PipelineModel, feature_names: list[str]) -> DataFrame:
    """One row per feature with the forest's normalised importance."""
    spark = SparkSession.getActiveSession()
    values = model.stages[-1].featureImportances.toArray().tolist()
    schema = T.StructType([T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())])
    return spark.createDataFrame(list(zip(feature_names, [float(v) for v in values])), schema)


def presence_scores(model: PipelineModel, rows: DataFrame, feature_names: list[str]) -> DataFrame:
    """Mean predicted probability of grown per survey record."""
    scored = model.transform(prepare(rows, feature_names))
    return (scored.withColumn("_p", vector_to_array("probability")[1])
            .groupBy("survey_id").agg(F.avg("_p").alias("score")))


# --------------------------------------------------------------------------- jobs

def _training(spark: SparkSession, data_dir: str, matrix: DataFrame | None = None) -> tuple[DataFrame, list[str], str]:
    out = table_dir(spark, "crop_presence")
    matrix = matrix_plan.matrix_table(spark, data_dir) if matrix is None else matrix
    keyed = stored(crops_plan.crop_features(crops_plan._raw(spark, data_dir), keep_code=True),
                   f"{out}/crop_features_keyed")
    survey = read_crop_survey(spark, table_path(data_dir, "crop_survey"))
    rows = stored(training_rows(survey, matrix, keyed), f"{out}/training_rows")
    return rows, MATRIX_FEATURES + crop_feature_names(keyed), out


def kept_model(spark: SparkSession, rows: DataFrame, names: list[str], out: str) -> PipelineModel:
    """The model kept by an earlier run, or one fitted on ``rows`` and kept where there is none."""
    if not path_exists(spark, f"{out}/model"):
        fit_presence_model(rows, names).write().overwrite().save(f"{out}/model")
    return PipelineModel.load(f"{out}/model")


def crop_presence_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model, keep it for scoring and store the feature importances."""
    rows, names, out = _training(spark, data_dir)
    model = fit_presence_model(rows, names)
    model.write().overwrite().save(f"{out}/model")
    return stored(feature_importances(model, names), f"{out}/feature_importances")


def crop_presence_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the survey with the kept model."""
    rows, names, out = _training(spark, data_dir)
    return presence_scores(kept_model(spark, rows, names, out), rows, names)


def crop_survey_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey records that the model cannot learn from, so that lost training data is seen."""
    raw = crops_plan._raw(spark, data_dir)
    matrix = matrix_plan.matrix_table(spark, data_dir)
    survey = read_crop_survey(spark, table_path(data_dir, "crop_survey"))
    return unused_records(survey, matrix, normalize_headers(raw), crops_plan.crop_features(raw, keep_code=True))


def survey_nearest_cell_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest cell with features for survey records that have none at their own place, so that they can still be used."""
    raw = crops_plan._raw(spark, data_dir)
    matrix = matrix_plan.matrix_table(spark, data_dir).select("time", "lat", "lon").distinct().checkpoint()
    survey = read_crop_survey(spark, table_path(data_dir, "crop_survey"))
    unused = unused_records(survey, matrix, normalize_headers(raw), crops_plan.crop_features(raw, keep_code=True))
    return nearest_cells(survey, unused, matrix)
