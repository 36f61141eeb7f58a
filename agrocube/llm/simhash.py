"""Find documents whose SimHash fingerprints differ in few bits.

Fingerprints within ``RADIUS`` bits of each other agree on at least two of six
parts, so every choice of two parts deals them into buckets that no link leaves.
Buckets that are too large are dealt again by the parts of their other bits; what
is then still too large is compared block by block.

A task compares its fingerprints bit-sliced: bit k of 64 fingerprints is one word
of plane k. Many distances grow at once in carry-save counters, and a block of
fingerprints is left as soon as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrocube.llm.columns import read_table, settled, spread_join
from agrocube.llm.components import connected_components
from agrocube.llm.hashing import LOWER, text_slices

WORDS = 4
RADIUS = 4
PARTS = 6
# Fingerprints compared with each other at once, and the largest bucket one task compares whole.
CHUNK = 1024
BUCKET = 8192
_LANES = np.uint64(0x0101010101010101)
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """The SimHash of a text's shingles of ``words`` words, repeats included; 0 without a word."""
    found = text.translate(LOWER.tobytes()).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(found) - words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
                          zip(starts[:last].tolist(), ends[min(words, len(found)) - 1:].tolist())), np.uint64, last)
    # Eight bits are counted at once, one in each byte of a word; 255 hashes cannot overflow a byte.
    runs = np.arange(0, last, 255)
    ones = np.stack([np.add.reduceat(hashes >> np.uint64(bit) & _LANES, runs).view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
                     for bit in range(8)], axis=1)
    return int(np.packbits(2 * ones > last, axis=1, bitorder="little").ravel().view(np.uint64)[0])


def fingerprints(text: Column) -> Column:
    """The fingerprint of each whole text as a long; null counts as empty."""
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [fingerprint(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
            yield pa.array(np.array(found, np.uint64).view(np.int64))
    return F.arrow_udf(sign, "long")(text.cast("string"))


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit plane k holds bit k of all values, 64 of them per word; the last word is filled up with zeros."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[:len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(np.uint64)


def near_pairs(left: np.ndarray, right: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Places (in ``left``, in ``right``) of all pairs of values that differ in at most ``radius`` bits (below 8)."""
    planes = _planes(right)
    rows, blocks = np.arange(len(left)), np.arange(planes.shape[1])
    ones, twos, fours, over = (np.zeros((len(rows), len(blocks)), np.uint64) for _ in range(4))
    # Adding 7 - radius beforehand makes the counters overflow exactly beyond the radius.
    for counter, bit in ((ones, 1), (twos, 2), (fours, 4)):
        if 7 - radius & bit:
            counter[:] = _ALL
    for bit in range(0, 64, 2):
        # A full adder takes two planes at once; its carry goes on to the next counter.
        a, b = (np.where(left[rows] >> np.uint64(k) & np.uint64(1), _ALL, np.uint64(0))[:, None] ^ planes[k, blocks] for k in (bit, bit + 1))
        half = a ^ b
        carry = (a & b) | (half & ones)
        ones ^= half
        more = twos & carry
        twos ^= carry
        over |= fours & more
        fours ^= more
        if bit % 8 == 6:
            far = over == _ALL
            keep_rows, keep_blocks = ~far.all(axis=1), ~far.all(axis=0)
            if keep_rows.mean() * keep_blocks.mean() < 0.75:
                rows, blocks = rows[keep_rows], blocks[keep_blocks]
                ones, twos, fours, over = (c[np.ix_(keep_rows, keep_blocks)] for c in (ones, twos, fours, over))
                if not len(rows):
                    break
    row, block = np.nonzero(over != _ALL)
    near = np.unpackbits((~over[row, block]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    pair, place = np.nonzero(near)
    one, two = rows[row[pair]], blocks[block[pair]] * 64 + place
    return one[two < len(right)], two[two < len(right)]


def _part_masks(bits: list[int]) -> list[int]:
    """For each choice of two of ``PARTS`` equal parts of ``bits``, the mask that holds both."""
    parts = [sum(1 << b for b in part.tolist()) for part in np.array_split(np.array(bits), PARTS)]
    return [a | b for a, b in combinations(parts, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _edges(groups: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for left, right in groups:
        one, two = near_pairs(left, right)
        one, two = left[one], right[two]
        apart = one != two
        one, two = one[apart], two[apart]
        # One edge from each value to the smallest it is connected to here: the other links of a dense group add nothing.
        values = np.unique(np.concatenate([one, two]))
        a, b, root = np.searchsorted(values, one), np.searchsorted(values, two), np.arange(len(values))
        while True:
            before = root.copy()
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
            root = root[root]
            if (root == before).all():
                break
        moved = root != np.arange(len(values))
        if moved.any():
            yield pa.record_batch([pa.array(values[moved].view(np.int64)), pa.array(values[root[moved]].view(np.int64))], ["a", "b"])


def _compare_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within buckets, whose rows arrive one bucket after another.

    Buckets with one member are skipped. Several small ones are compared together:
    what is found across them is as true a link as any.
    """
    def groups() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        buckets, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def ready(end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            edge = np.flatnonzero(np.diff(buckets[:end])) + 1
            starts, ends = np.concatenate([[0], edge]), np.concatenate([edge, [end]])
            many = ends - starts > 1
            starts, ends = starts[many], ends[many]
            at = 0
            while at < len(starts):
                stop = max(at + 1, int(np.searchsorted(np.cumsum(ends[at:] - starts[at:]), CHUNK, side="right")) + at)
                group = np.concatenate([values[a:b] for a, b in zip(starts[at:stop], ends[at:stop])])
                group = np.unique(group)
                for first in range(0, len(group), CHUNK):
                    for second in range(first, len(group), CHUNK):
                        yield group[first:first + CHUNK], group[second:second + CHUNK]
                at = stop

        for batch in batches:
            if batch.num_rows:
                buckets = np.concatenate([buckets, batch.column(0).to_numpy()])
                values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
                end = int(np.searchsorted(buckets, buckets[-1]))
                if end:
                    yield from ready(end)
                    buckets, values = buckets[end:], values[end:]
        if len(buckets):
            yield from ready(len(buckets))

    yield from _edges(groups())


def _compare_blocks(table: pa.Table) -> pa.Table:
    values, side = table["fp"].to_numpy().view(np.uint64), table["side"].to_numpy()
    left, right = values[side == 0], values[side == 1]
    alone = not len(right)
    right = left if alone else right
    tiles = ((left[a:a + CHUNK], right[b:b + CHUNK]) for a in range(0, len(left), CHUNK) for b in range(a if alone else 0, len(right), CHUNK))
    found = [pa.Table.from_batches([edges]) for edges in _edges(tiles)]
    return pa.concat_tables(found) if found else pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})


def _without_heavy(dealt: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Rows of buckets that one task can compare, and the rows of larger ones with their bucket's size."""
    heavy = settled(dealt.groupBy("bucket").agg(F.count("*").alias("members")).where(F.col("members") > BUCKET), name)
    return dealt.join(heavy, "bucket", "left_anti"), spread_join(dealt, heavy, ["bucket"], "fp")


def near_fingerprints(distinct: DataFrame) -> DataFrame:
    """Edges (``a``, ``b``) that connect all values of ``fp`` within the radius of each other.

    ``distinct`` holds each fingerprint once. Not every link is an edge, but all linked values are connected.
    """
    first = _part_masks(list(range(64)))
    rest = [_part_masks([b for b in range(64) if not mask >> b & 1]) for mask in first]
    deal = lambda masks, *salt: F.explode(F.transform(masks, lambda mask, i: F.struct(
        i.alias("part"), F.xxhash64(*salt, i, F.col("fp").bitwiseAND(mask)).alias("bucket"))))
    level = lambda masks: F.array(*[F.lit(_signed(m)).cast("long") for m in masks])

    dealt = distinct.select("fp", deal(level(first)).alias("dealt")).select("fp", "dealt.part", "dealt.bucket")
    light, heavy = _without_heavy(dealt, "heavy_buckets")
    again = (heavy.select("fp", F.element_at(F.array(*map(level, rest)), F.col("part") + 1).alias("masks"), F.col("bucket").alias("outer"))
             .select("fp", deal(F.col("masks"), F.col("outer")).alias("dealt")).select("fp", "dealt.part", "dealt.bucket"))
    lighter, crowded = _without_heavy(again, "crowded_buckets")

    dense = light.select("bucket", "fp").union(lighter.select("bucket", "fp"))
    edges = dense.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compare_sorted, "a long, b long")

    blocks = F.ceil(F.col("members") / BUCKET)
    own = F.pmod(F.xxhash64("fp"), blocks)
    pairs = (crowded.select("bucket", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other"))
             .select("bucket", "fp", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                     (F.col("own") > F.col("other")).cast("int").alias("side")))
    compared = pairs.groupBy("bucket", "one", "two").applyInArrow(_compare_blocks, "a long, b long")
    return edges.union(compared)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's fingerprint and the smallest id reachable over links of fingerprints.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) ``, component_id`` with one row
    per input row. Words are white-space separated, with A-Z lower-cased; a text of fewer
    than four words is one shingle, one without words (null too) has fingerprint zero.
    Rows without an id get a component like any other, null if none of it has an id.
    Repeated rows stay, an empty table gives an empty one, other columns are not read.
    """
    signed = settled(docs.select(F.col(id_col).cast("long").alias("doc_id"), fingerprints(F.col(text_col)).alias("fp")), "fingerprints")
    distinct = settled(signed.groupBy("fp").agg(F.min("doc_id").alias("least_id")), "distinct_fingerprints")
    groups = connected_components(near_fingerprints(distinct.select("fp")))
    named = distinct.join(groups, distinct.fp == groups.node, "left").select("fp", "least_id", F.coalesce("component", "fp").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    facts = spread_join(named, smallest, ["component"], "fp").select("fp", "component_id")
    return spread_join(signed, facts, ["fp"], "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its fingerprint and the group of near copies it belongs to."""
    return near_copies(read_table(spark, data_dir, "documents"))
