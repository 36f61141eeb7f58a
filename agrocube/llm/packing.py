"""Pack tokenised documents into sequences of a fixed capacity.

Best-fit packing looks for the fullest sequence that still has room, one
document at a time. Documents of equal length are interchangeable, so the plan
is made on the histogram of lengths instead: its size depends on the capacity
only, not on the corpus. The documents then take the planned slots by their rank
among the documents of their length.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrocube.llm.columns import read_table, settled, shuffle_partitions
from agrocube.llm.hashing import text_slices
from agrocube.llm.wordpieces import word_tokenizer

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``counts[length]`` items of each length, longest first, each into the tightest gap.

    Returns rows (length, first_rank, n_items, per_sequence, first_sequence,
    offset): the items with ranks first_rank onward of that length fill
    consecutive sequences, ``per_sequence`` in a row from ``offset`` on.

    A sequence holds at most about sqrt(2 * capacity) different lengths, and each
    length splits at most two runs of equal sequences, which bounds the plan.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> runs (first sequence, how many)
    free: list[int] = []
    plan, sequences = [], 0

    def put(room: int, first: int, many: int) -> None:
        if room > 0 and many > 0:
            if not gaps[room]:
                bisect.insort(free, room)
            gaps[room].append((first, many))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect.bisect_left(free, length)
            if at < len(free):
                room = free[at]
                first, many = gaps[room].pop()
                if not gaps[room]:
                    free.pop(at)
            else:
                room = capacity
                first, many = sequences, -(-left // (capacity // length))
                sequences += many
            each = room // length
            full = min(many, left // each)
            if full:
                plan.append((length, rank, full * each, each, first, capacity - room))
                put(room - each * length, first, full)
            rank, left = rank + full * each, left - full * each
            rest = many - full
            if left and rest:
                plan.append((length, rank, left, left, first + full, capacity - room))
                put(room - left * length, first + full, 1)
                rank, left, full, rest = rank + left, 0, full + 1, rest - 1
            put(room, first + full, rest)
    return plan


def token_pieces(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Each document's tokens followed by ``end_id``, cut into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``. A null or empty text is
    one piece that holds ``end_id`` alone. ``tokenizer`` is the path of the
    tokenizer file on the executors; by default word_bpe_49k.json in TOKENIZER_DIR.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        for batch in batches:
            for rows in text_slices(batch, 1):
                tokens, bounds = words.encode(rows.column(1))
                out = []
                for row, name in enumerate(rows.column(0).to_pylist()):
                    ids = np.append(tokens[bounds[row]:bounds[row + 1]], end_id).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start:start + capacity]
                        out.append((name, piece, start, len(part), zlib.crc32(part.tobytes())))
                columns = list(zip(*out))
                yield pa.record_batch([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                                       *(pa.array(c, pa.int64()) for c in columns[2:])],
                                      ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(cut, _PIECES)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` that best-fit packing gives each.

    ``pieces`` needs a stable ``length`` column (1 to ``capacity``) and is read
    several times, so pass a stored table. Rows are interchangeable within a
    length: repeated rows simply take a slot each.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = spark.createDataFrame(
        best_fit_plan(counts, capacity) or [(0,) * 6],
        "slot_length long, first_rank long, n_items long, per_sequence long, first_sequence long, slot_offset long")
    # Many pieces share one length (all full ones do), so ranks are taken in
    # shares of each length and moved up by the sizes of the shares before.
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_partitions(spark)))
    dealt = pieces.withColumn("share", share)
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    shares = (dealt.groupBy("length", "share").agg(F.count("*").alias("n"))
              .select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")))
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("place", F.row_number().over(within)).join(shares, ["length", "share"])
              .withColumn("rank", F.col("ahead") + F.col("place") - 1).drop("share", "place", "ahead"))
    nth = F.col("rank") - F.col("first_rank")
    placed = ranked.join(F.broadcast(slots), (F.col("length") == F.col("slot_length")) & (nth >= 0) & (nth < F.col("n_items")))
    return placed.select(
        *pieces.columns, (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("slot_offset") + nth % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise and pack ``docs``; see :func:`token_pieces` and :func:`pack`."""
    return pack(settled(token_pieces(docs, tokenizer, id_col, text_col, capacity, end_id), "token_pieces"), capacity)


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document goes in the packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
