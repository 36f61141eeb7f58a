"""Find documents whose texts are equal, by merging sorted runs of digests.

Every partition sorts its digests into a run. Runs then meet in rounds: in each
round the runs of a group of partitions are cut by the next digits of the
digest, every partition of the group receives one slice from each, and merges
them into one sorted run. A text that occurs a million times is one entry of
each run from the first round on, so no task ever sees its copies together, and
after the last round each partition owns one slice of all digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrocube.llm.columns import lower_ascii, read_table, settled, spread_join

_DIGIT_BITS = 4
_RUN = "node long, digest binary, n_bytes long, id long, copies long"


def _merge(digests: np.ndarray, sizes: np.ndarray, ids: np.ndarray, copies: np.ndarray, largest: bool):
    """One sorted run without repeats; equal digests of texts of different lengths stay apart."""
    words = digests.view(">u8").reshape(-1, 4)
    order = np.lexsort((sizes, words[:, 3], words[:, 2], words[:, 1], words[:, 0]))
    words, sizes = words[order], sizes[order]
    first = np.ones(len(order), bool)
    first[1:] = (words[1:] != words[:-1]).any(axis=1) | (sizes[1:] != sizes[:-1])
    starts = np.flatnonzero(first)
    best = np.maximum if largest else np.minimum
    return (digests[order][starts], sizes[starts], best.reduceat(ids[order], starts),
            np.add.reduceat(copies[order], starts))


def _exchange(table: pa.Table, nodes: np.ndarray, level: int, rounds: int, largest: bool) -> pa.Table:
    """Merge one partition's slices and address the next round's."""
    if not table.num_rows:
        return table.select(["digest", "n_bytes", "id", "copies"]).add_column(0, "node", pa.array([], pa.int64()))
    digests = np.frombuffer(b"".join(table["digest"].to_pylist()), "S32")
    run = _merge(digests, table["n_bytes"].to_numpy(), table["id"].to_numpy(), table["copies"].to_numpy(), largest)
    if level < rounds:
        lead = run[0].view(">u8").reshape(-1, 4)[:, 0].astype(np.uint64)
        digit = (lead >> np.uint64(64 - _DIGIT_BITS * (level + 1))).astype(np.int64) & ((1 << _DIGIT_BITS) - 1)
        shift = _DIGIT_BITS * level
        node = (nodes[0] & ~(((1 << _DIGIT_BITS) - 1) << shift)) | (digit << shift)
    else:
        node = np.full(len(run[0]), nodes[0])
    packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), len(run[0]), [None, pa.py_buffer(run[0].tobytes())])
    return pa.table({"node": node, "digest": packed.cast(pa.binary()), "n_bytes": run[1], "id": run[2], "copies": run[3]})


def merge_runs(digests: DataFrame, largest: bool = False) -> DataFrame:
    """One row per distinct (digest, n_bytes): the smallest (or largest) ``id`` and the number of ``copies``."""
    partitions = digests.rdd.getNumPartitions()
    rounds = 1
    while (1 << _DIGIT_BITS * rounds) < partitions:
        rounds += 1

    def sort_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            table = pa.Table.from_batches(rows)
            yield from _exchange(table, table["node"].to_numpy(), 0, rounds, largest).to_batches()

    runs = digests.select(F.spark_partition_id().cast("long").alias("node"), "digest", "n_bytes", "id",
                          F.lit(1).cast("long").alias("copies")).mapInArrow(sort_run, _RUN)

    def meeting(level: int):
        return lambda slices: _exchange(slices, slices["node"].to_numpy(), level, rounds, largest)

    for level in range(1, rounds + 1):
        runs = runs.groupBy("node").applyInArrow(meeting(level), _RUN)
    return runs.select("digest", "n_bytes", "id", "copies")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """Which document stands for each document's text.

    Texts are equal when they match after lower-casing A-Z; a null text counts
    as empty. Matches rest on the SHA-256 digest together with the length.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` with one row per
    input row. ``keep`` names the integer id that stays, "smallest" or
    "largest". Rows that repeat the kept id with the same text are all marked
    kept. A row without an id stays only where no equal text has one. An empty
    table gives an empty table; other columns are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    largest = keep == "largest"
    # Rows without an id lose against every other row.
    nobody = -(1 << 63) if largest else (1 << 63) - 1
    text = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    digests = settled(
        docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(nobody)).alias("id"), text.alias("text"))
        .select("id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").cast("long").alias("n_bytes")),
        "text_digests")
    groups = (merge_runs(digests, largest).where("copies > 1")
              .select("digest", "n_bytes", F.col("id").alias("best"), "copies"))
    named = lambda c: F.when(c != nobody, c)
    joined = spread_join(digests, groups, ["digest", "n_bytes"], "id", "left")
    best = F.coalesce("best", "id")
    return joined.select(
        named(F.col("id")).alias("doc_id"), named(best).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"), (F.col("id") == best).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the largest id among the documents with the same text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"), keep="largest")


EXACT_DUPLICATES_SQL = """
WITH digests AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM digests WINDOW same AS (PARTITION BY text_sha256)
"""
