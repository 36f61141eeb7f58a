"""Find documents that share most of their word sequences.

The similarity of two texts is the Jaccard similarity of their sets of five-word
shingles. MinHash LSH banding proposes candidates: each tree gives a document a
signature, and documents with equal signatures in a tree are near each other.
All signatures have the greatest length at which a pair at the threshold is still
found with the wanted probability. Every candidate pair is then verified on the
full shingle sets.

Texts with equal shingle sets are one class throughout, and pairs exist only as
cells of a matrix inside a task, never as rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrocube.llm.columns import read_table, settled, spread_join
from agrocube.llm.components import connected_components
from agrocube.llm.hashing import chain, mix, shingle_hashes, text_slices, word_hashes

LONGEST_PREFIX = 12
# Texts compared at once in a task, and shingles counted at once.
BLOCK = 512
_COLUMNS = 4096


def prefix_length(threshold: float, trees: int, recall: float) -> int:
    """The longest signature prefix that finds a pair at ``threshold`` with probability ``recall``."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - threshold ** length) ** trees < recall:
        length -= 1
    return length


def _sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each row, and the row offsets."""
    hashes, bounds = shingle_hashes(*word_hashes(texts), words)
    parts = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return (np.concatenate(parts) if parts else hashes), np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _set_keys(hashes: np.ndarray, bounds: np.ndarray) -> list[str]:
    """A 128-bit name for each row's set, the same for equal sets."""
    one, two = _sums(mix(hashes), bounds), _sums(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), bounds)
    return [f"{a:016x}{b:016x}" for a, b in zip(one.tolist(), two.tolist())]


def _signatures(docs: DataFrame, words: int, trees: int, depth: int) -> DataFrame:
    """``doc_id, text_key, buckets``: one bucket per tree, from the first ``depth`` values of its signature."""
    factors = np.random.default_rng(7).integers(1, 1 << 63, (trees, depth), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, 1):
                hashes, bounds = _sets(rows.column(1), words)
                full = np.diff(bounds) > 0
                starts = bounds[:-1][full]
                buckets = np.zeros((len(starts), trees), np.uint64)
                if len(starts):
                    product = np.empty_like(hashes)
                    for tree in range(trees):
                        prefix = np.full(len(starts), tree, np.uint64)
                        for factor in factors[tree]:
                            np.multiply(hashes, factor, out=product)
                            prefix = chain(prefix, np.minimum.reduceat(product, starts))
                        buckets[:, tree] = prefix
                sizes = np.concatenate([[0], np.cumsum(full * trees)]).astype(np.int32)
                yield pa.record_batch(
                    [rows.column(0), pa.array(_set_keys(hashes, bounds)),
                     pa.ListArray.from_arrays(pa.array(sizes), pa.array(buckets.ravel().view(np.int64)))],
                    ["doc_id", "text_key", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, text_key string, buckets array<long>")


def _linked(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sets reach ``threshold``, as a symmetric matrix without its diagonal."""
    sizes = np.array([len(s) for s in sets], np.float64)
    values, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    shared = seen > 1
    column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    # Each product is exact in float32; the comparison at the threshold needs float64.
    common = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(shared.sum()), _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        holds = np.zeros((len(sets), _COLUMNS), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        common += holds @ holds.T
    links = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-6
    np.fill_diagonal(links, False)
    return links


def _verify(table: pa.Table, threshold: float) -> pa.Table:
    """Links of each text within one comparison of two blocks, and the smallest text it is connected to there."""
    keys, first = np.unique(np.array(table["text_key"].to_pylist(), object), return_index=True)
    table = table.take(first)
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    blocks, copies = table["block"].to_numpy(), table["copies"].to_numpy()
    links = _linked(sets, threshold)
    if table["left_block"][0].as_py() != table["right_block"][0].as_py():
        links &= blocks[:, None] != blocks[None, :]
    root = np.arange(len(keys))
    while True:
        reached = np.minimum(root, np.where(links, root[None, :], len(keys)).min(axis=1))
        if (reached == root).all():
            break
        root = reached
    return pa.table({"text_key": pa.array(keys.tolist()), "links": (links @ copies).astype(np.int64),
                     "root": pa.array(keys[root].tolist())})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    threshold: float = 0.8, trees: int = 40, recall: float = 0.9999) -> DataFrame:
    """Which documents are near copies of each other.

    Returns one row per input row: ``doc_id``; ``class_id``, the smallest id among
    all documents connected by links; ``text_id``, the smallest id with the same
    shingles; ``n_links``, the number of other documents with a similarity of at
    least ``threshold``.

    Words are white-space separated, with A-Z lower-cased. A text of fewer than
    ``words`` words has one shingle; texts without words (null included) equal each
    other. Ids are integers; rows without one come back unlinked, each with null
    ids. Rows that repeat an id are compared by their texts like any others.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = settled(_signatures(texts, words, trees, prefix_length(threshold, trees, recall)), "signatures")
    classes = settled(signed.where(F.col("doc_id").isNotNull()).groupBy("text_key").agg(
        F.min("doc_id").alias("text_id"), F.count("*").alias("copies"), F.first("buckets").alias("buckets")), "text_classes")

    # Each text joins the smallest text of each of its buckets.
    bucketed = classes.select("text_key", F.explode("buckets").alias("bucket"))
    hubs = (bucketed.groupBy("bucket").agg(F.min("text_key").alias("hub"), F.count("*").alias("n"))
            .where("n > 1").select("bucket", "hub"))
    near = connected_components(spread_join(bucketed, hubs, ["bucket"], "text_key").select(
        F.col("text_key").alias("a"), F.col("hub").alias("b")))

    # Candidates are compared in blocks; a large component takes several tasks.
    sizes = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = (spread_join(near, sizes, ["component"], "node")
               .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
               .join(classes.select(F.col("text_key").alias("node"), "text_id", "copies"), "node"))

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, 0):
                hashes, bounds = _sets(rows.column(0), words)
                # A repeated id can bring in another text than the one meant.
                meant = np.array([a == b for a, b in zip(_set_keys(hashes, bounds), rows.column(1).to_pylist())], bool)
                sets = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
                yield pa.record_batch([*rows.columns[1:], sets],
                                      [*rows.schema.names[1:], "shingles"]).filter(pa.array(meant))

    wanted = members.select("text_id", F.col("node").alias("text_key"), "component", "block", "blocks", "copies")
    sets = (texts.join(wanted, F.col("doc_id") == F.col("text_id"))
            .select("text", "text_key", "component", "block", "blocks", "copies")
            .mapInArrow(shingle, "text_key string, component string, block long, blocks long, copies long, shingles binary"))
    compared = sets.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "text_key", "component", "block", "copies", "shingles",
        F.least("block", "other").alias("left_block"), F.greatest("block", "other").alias("right_block"))
    verified = settled(compared.groupBy("component", "left_block", "right_block").applyInArrow(
        lambda table: _verify(table, threshold), "text_key string, links long, root string"), "verified_links")

    groups = connected_components(verified.select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    links = verified.groupBy("text_key").agg(F.sum("links").alias("links"))
    named = (classes.select("text_key", "text_id", "copies").join(links, "text_key", "left")
             .join(groups.withColumnRenamed("node", "text_key"), "text_key", "left")
             .withColumn("component", F.coalesce("component", "text_key")))
    smallest = named.groupBy("component").agg(F.min("text_id").alias("class_id"))
    facts = spread_join(named, smallest, ["component"], "text_key").select(
        "text_key", "text_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = F.col("doc_id").isNotNull()
    return spread_join(signed.select("doc_id", "text_key"), facts, ["text_key"], "doc_id", "left").select(
        "doc_id", F.when(known, F.col("class_id")).alias("class_id"), F.when(known, F.col("text_id")).alias("text_id"),
        F.when(known, F.col("n_links")).otherwise(0).alias("n_links"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its class of near copies and how many documents are at least 80% similar to it."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
