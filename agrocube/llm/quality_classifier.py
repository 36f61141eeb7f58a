"""Score text quality by how well two compression dictionaries fit.

One zstandard dictionary is built from good labelled text, one from bad. Text
that resembles the good examples compresses better with the good dictionary.
The difference between the two compressed sizes, relative to their sum, is
calibrated to a probability on labelled text that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrocube.llm.columns import fold, passages, read_table, settled

WINDOW = 4096
# A row (score) for each text goes to 1 - this share at the extremes, never to 0 or 1.
_FLOOR = 1e-6


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the weights that turn compressed sizes into a probability."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scorer(self):
        """A function from text bytes to a score, for use inside one task."""
        coders = [_coder(self.good), _coder(self.bad)] if self.good and self.bad else []
        weights = np.array(self.weights)

        def score(text: bytes) -> float:
            value = 1 / (1 + np.exp(-np.clip(_features(text, coders) @ weights, -30, 30)))
            return float(np.clip(value, _FLOOR, 1 - _FLOOR))
        return score


def _coder(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False, write_dict_id=False)


def _windows(length: int) -> list[tuple[int, int]]:
    """Where each window starts and ends; a short rest joins the last one, as a few bytes alone say nothing."""
    cuts = [*range(0, length, WINDOW), length]
    if len(cuts) > 2 and cuts[-1] - cuts[-2] <= WINDOW // 4:
        del cuts[-2]
    return list(zip(cuts, cuts[1:]))


def _features(text: bytes, coders: list) -> np.ndarray:
    """Sizes over fixed windows, so that a long text cannot outgrow the dictionaries' influence."""
    if not coders or not text:
        return np.array([1.0, 0.0, 0.0, 0.0, 0.0])
    good, bad = (sum(len(c.compress(text[a:b])) for a, b in _windows(len(text))) for c in coders)
    rate = (good + bad) / (2 * len(text))
    return np.array([1.0, 20 * (bad - good) / (bad + good), rate, rate * rate, min(1.0, 200 / len(text))])


def _dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to select from: use it as it is
        return b"".join(samples)[:size]


def _calibrate(inputs: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a light penalty; each step is halved until the loss falls."""
    def loss(weights: np.ndarray) -> float:
        value = inputs @ weights
        return float((np.logaddexp(0, value) - labels * value).sum() + penalty / 2 * weights @ weights)

    weights = np.zeros(inputs.shape[1])
    for _ in range(200):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -500, 500)))
        slope = inputs.T @ (chance - labels) + penalty * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        # What a full step still promises to gain; next to nothing is left at the minimum.
        gain, before, share = float(slope @ step), loss(weights), 1.0
        if gain <= 1e-9 * max(1.0, before):
            return tuple(weights.tolist())
        while share > 1e-12 and loss(weights - share * step) > before - share * gain / 4:
            share /= 2
        weights = weights - share * step
    raise RuntimeError("the calibration of the quality scores does not converge")


def fit_quality_model(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                      max_windows: int = 1500, max_texts: int = 3000, dictionary_bytes: int = 112 << 10) -> QualityModel:
    """Fit on a bounded sample of ``labelled`` rows (label 1 good, 0 bad; others are ignored).

    The sample is chosen by a hash of the text, so it does not depend on the row
    order. Each dictionary sees ``max_windows`` windows of 4096 characters of its
    class; the calibration sees at most ``max_texts`` windows of other texts. With only
    one class present, every text gets that class's smoothed rate; without any labelled
    row (an empty table) it is one half. Repeated rows count as often as they occur.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (labelled.where(F.col(label_col).isin(0, 1))
            .select(F.col(label_col).cast("int").alias("label"), F.xxhash64(text).alias("key"), text.alias("text"))
            .select("label", "key", F.posexplode_outer(passages(F.col("text"), WINDOW)).alias("at", "text"))
            .select("label", "key", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("key", "at").alias("draw")))

    def sample(condition: Column, size: int) -> list[tuple[int, bytes]]:
        taken = rows.where(condition).orderBy("draw", "text").limit(size)
        return [(r["label"], r["text"].encode()) for r in taken.select("label", "text").collect()]

    for_dictionary = F.pmod("key", F.lit(2)) == 0
    good, bad = (_dictionary([t for _, t in part if t], dictionary_bytes) if part else b"" for part in
                 (sample(for_dictionary & (F.col("label") == label), max_windows) for label in (1, 0)))
    held = sample(~for_dictionary, max_texts)
    coders = [_coder(good), _coder(bad)] if good and bad else []
    labels = np.array([label for label, _ in held] + [0, 1], float)
    inputs = np.array([_features(t, coders) for _, t in held] + [_features(b"", [])] * 2)
    return QualityModel(good, bad, _calibrate(inputs, labels))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``: the probability that the whole text is good.

    Empty and null texts get the score of a text that says nothing either way.
    All other columns pass through; one already named ``score_col`` is replaced.
    """
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = model.scorer()
        for texts in batches:
            yield pa.array([score(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.float64())

    return docs.withColumn(score_col, F.arrow_udf(rate, "double")(F.col(text_col).cast("string")))


def labelled_documents(docs: DataFrame, labels: DataFrame, max_per_class: int = 3000) -> DataFrame:
    """Text and quality of labelled documents to learn from, none of them in the held-out fold.

    At most ``max_per_class`` labels of each class are drawn, by a hash of the id and
    before any text is read, so that the sample costs one scan of the documents.
    """
    known = labels.where(fold(F.col("doc_id"), 5) != 0).select(F.col("doc_id").alias("known_id"), "quality")
    draw = lambda label: known.where(F.col("quality") == label).orderBy(F.xxhash64("known_id"), "known_id").limit(max_per_class)
    drawn = F.broadcast(draw(1).union(draw(0)))
    return settled(docs.select("doc_id", "text").join(drawn, F.col("doc_id") == F.col("known_id")).select("text", "quality"),
                   "labelled_texts")


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality_model(labelled_documents(docs, read_table(spark, data_dir, "labels")))
    return score_quality(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
