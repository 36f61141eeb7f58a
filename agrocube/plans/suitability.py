"""The crops most likely to be grown in every cell and month.

Crops are never paired with cells as rows. Every test in the presence model's trees asks
about the place or about the crop, so each side is sent down the trees on its own and
keeps every leaf that its own answers allow. A crop and a place share exactly one leaf of
each tree, and multiplying the two tables of allowed leaves gives the scores of a whole
block of places against the catalogue. Only the best crops of a place leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import matrix as matrix_plan
from . import model as model_plan

KEYS = ["time", "lat", "lon"]
# Crops a task holds at once; a larger catalogue takes several passes.
CROPS_PER_PASS = 4096
_PLACES = 256


@dataclass
class Forest:
    """The nodes of all trees, each after its parent; roots are their own parents."""
    tree: np.ndarray
    parent: np.ndarray
    is_left: np.ndarray
    depth: np.ndarray
    feature: np.ndarray  # -1 in leaves
    threshold: np.ndarray
    chance: np.ndarray  # share of grown among the training rows of the node

    def leaves(self) -> np.ndarray:
        return np.flatnonzero(self.feature < 0)

    def allowed_leaves(self, inputs: np.ndarray, known: np.ndarray) -> np.ndarray:
        """Which leaves each row of ``inputs`` can end in when only its ``known`` features are given."""
        reached = np.ones((len(inputs), len(self.tree)), bool)
        for depth in range(1, int(self.depth.max()) + 1):
            nodes = np.flatnonzero(self.depth == depth)
            above = self.parent[nodes]
            asked = self.feature[above]
            agrees = (inputs[:, asked] <= self.threshold[above]) == self.is_left[nodes]
            reached[:, nodes] = reached[:, above] & (agrees | ~known[asked])
        return reached[:, self.leaves()]


def read_forest(spark: SparkSession, path: str) -> Forest:
    """The trees of a forest saved at ``path``. Their size is bounded by the model's depth and number of trees."""
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    place = {(n.treeID, n.id): i for i, n in enumerate(nodes)}
    parent, is_left, depth = np.arange(len(nodes)), np.zeros(len(nodes), bool), np.zeros(len(nodes), int)
    for i, n in enumerate(nodes):
        if n.leftChild >= 0:
            if n.split.numCategories != -1:
                raise ValueError("the model splits a feature by category, not by a threshold")
            for child, left in ((n.leftChild, True), (n.rightChild, False)):
                at = place[n.treeID, child]
                parent[at], is_left[at], depth[at] = i, left, depth[i] + 1
    inner = [n.leftChild >= 0 for n in nodes]
    return Forest(np.array([n.treeID for n in nodes]), parent, is_left, depth,
                  np.array([n.split.featureIndex if i else -1 for n, i in zip(nodes, inner)]),
                  np.array([n.split.leftCategoriesOrThreshold[0] if i else 0.0 for n, i in zip(nodes, inner)]),
                  np.array([n.impurityStats[1] / sum(n.impurityStats) for n in nodes]))


def _means(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Mean of each run of rows; ``sizes`` are the lengths of the runs."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]


def _best_crops(forest: Forest, codes: np.ndarray, crops: np.ndarray, known: np.ndarray, k: int) -> Callable:
    """Turns places (key columns and the features of their rows) into ranked crops; ``codes`` are in ascending order."""
    names, copies = np.unique(codes, return_counts=True)
    chance, tree = forest.chance[forest.leaves()], forest.tree[forest.leaves()]
    bounds = np.flatnonzero(np.diff(tree, prepend=-1, append=-1))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suits = forest.allowed_leaves(crops, ~known)
        for batch in batches:
            for start in range(0, batch.num_rows, _PLACES):
                places = batch.slice(start, _PLACES)
                rows = places.column(len(KEYS))
                sizes = rows.value_lengths().to_numpy()
                features = rows.flatten().flatten().to_numpy().reshape(int(sizes.sum()), -1)
                inputs = np.zeros((len(features), len(known)))
                inputs[:, known] = features
                offers = forest.allowed_leaves(inputs, known)
                scores = np.zeros((len(features), len(crops)))
                for a, b in zip(bounds[:-1], bounds[1:]):
                    scores += (offers[:, a:b] * chance[a:b]) @ suits[:, a:b].T.astype(float)
                scores = _means(_means(scores / (len(bounds) - 1), sizes).T, copies).T
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                each = pa.array(np.repeat(np.arange(len(best)), best.shape[1]))
                yield pa.record_batch(
                    [*[places.column(i).take(each) for i in range(len(KEYS))],
                     pa.array(np.tile(np.arange(1, best.shape[1] + 1, dtype=np.int32), len(best))),
                     pa.array(names[best.ravel()].tolist(), pa.string()), pa.array(np.take_along_axis(scores, best, 1).ravel())],
                    [*KEYS, "rank", "ecoportcode", "score"])

    return rank


def most_suitable_crops(model: PipelineModel, forest: Forest, matrix: DataFrame, crops_keyed: DataFrame, k: int = 10,
                        crops_per_pass: int = CROPS_PER_PASS) -> DataFrame:
    """The ``k`` crops with the highest score for each time, lat and lon of ``matrix``; all crops if there are fewer.

    ``forest`` holds the trees of the last stage of ``model``. The score of a key that several matrix rows share is
    their mean, and so is that of a code that several crops share. Equal scores rank by code. Missing features count
    as in training. Without crops or places the result is empty.
    """
    places = model_plan.MATRIX_FEATURES
    names = places + model_plan.crop_feature_names(crops_keyed)
    alone = crops_keyed.withColumns({c: F.lit(None) for c in [*places, "grown"]})
    encoded = PipelineModel(model.stages[:-1]).transform(model_plan.prepare(alone, names))
    crops = sorted(encoded.select("ecoportcode", vector_to_array("features")).collect())
    codes, inputs = np.array([c[0] for c in crops], object), np.array([c[1] for c in crops]).reshape(len(crops), len(names))
    known = np.arange(len(names)) < len(places)

    # Few rows share a key: only those whose coordinates round to the same cell.
    cells = matrix.groupBy(*KEYS).agg(F.collect_list(F.array(*[model_plan.as_input(c) for c in places])).alias("rows"))
    schema = "time timestamp_ntz, lat double, lon double, rank int, ecoportcode string, score double"
    firsts = np.unique(codes, return_index=True)[1][::crops_per_pass].tolist()
    if not firsts:
        return matrix.sparkSession.createDataFrame([], schema)
    if len(firsts) > 1:
        cells = cells.checkpoint()
    ranked = None
    for a, b in zip(firsts, [*firsts[1:], len(codes)]):
        part = cells.mapInArrow(_best_crops(forest, codes[a:b], inputs[a:b], known, k), schema)
        ranked = part if ranked is None else ranked.union(part)
    if len(firsts) > 1:
        order = Window.partitionBy(*KEYS).orderBy(F.desc("score"), "ecoportcode")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked


def crop_suitability_top_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten crops most likely to be grown in each cell and month, by the kept presence model."""
    matrix = matrix_plan.matrix_table(spark, data_dir).checkpoint()
    rows, names, out = model_plan._training(spark, data_dir, matrix)
    model = model_plan.kept_model(spark, rows, names, out)
    model.stages[-1].write().overwrite().save(f"{out}/forest")
    return most_suitable_crops(model, read_forest(spark, f"{out}/forest"), matrix, spark.read.parquet(f"{out}/crop_features_keyed"))
