"""Score texts with a word-pair language model mixed by deleted interpolation.

The chance of a word is a mixture of three estimates: how often it followed the
word before it, how often it occurs at all, and an even share for every word.
How far the first can be trusted depends on how often the word before was seen,
so each range of that frequency has its own weights, learned by
expectation-maximisation on counts from which the text at hand is deleted.

The counts of a large corpus fit no single machine. Texts are therefore taken in
chunks: a chunk asks for the counts of its distinct words and pairs, the requests
of all chunks meet by hash range, where the counts are added up, and the totals
return to the chunk. A word found in every text is one entry per chunk, and
nothing is cut off or sampled. There are as many hash ranges as the size of the
corpus asks for, so that the work of a task stays the same however large it grows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrocube.llm.columns import fold, read_table, settled
from agrocube.llm.hashing import chain, mix, text_bytes, text_slices, word_hashes

# Text whose distinct words and pairs are asked for together, and text whose counts one hash range adds up.
CHUNK_BYTES = 8 << 20
RANGE_BYTES = 32 << 20
_END = mix(np.array([2], np.uint64))
_MESSAGE = "chunk string, bucket int, payload binary"


def _pack(values: np.ndarray) -> bytes:
    """Unsigned integers, byte by byte of all values, so that small ones compress to little."""
    return zstandard.compress(np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


@dataclass
class _Slice:
    """The tokens of some texts: each text's words and then one end."""

    words: np.ndarray
    pairs: np.ndarray
    firsts: np.ndarray  # where each text starts
    rows: np.ndarray    # the text each token belongs to

    @staticmethod
    def of(texts: pa.Array) -> _Slice:
        hashes, bounds = word_hashes(texts)
        texts_count = len(bounds) - 1
        rows = np.repeat(np.arange(texts_count), np.diff(bounds) + 1)
        words = np.full(len(rows), _END[0])
        inner = np.ones(len(rows), bool)
        inner[bounds[1:] + np.arange(texts_count)] = False
        words[inner] = hashes
        firsts = bounds[:-1] + np.arange(texts_count)
        before = np.concatenate([_END, words[:-1]])
        before[firsts] = _END[0]  # a text starts as if after another's end
        return _Slice(words, chain(before, words), firsts, rows)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct words and pairs in order, and where each token's word, then each token's pair, is among them."""
        return np.unique(np.concatenate([self.words, self.pairs]), return_inverse=True)


def _chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """The rows of a partition in named chunks, each in slices small enough to work on at once."""
    def named() -> Iterator[tuple[str, pa.RecordBatch]]:
        part, size = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch, 2):
                yield f"{part}-{size // chunk_bytes}", rows
                size += len(text_bytes(rows.column(2))[0])
    for name, slices in groupby(named(), key=lambda item: item[0]):
        yield name, (rows for _, rows in slices)


def _bucket_bounds(keys: np.ndarray, bits: int) -> np.ndarray:
    return np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))


def _message(rows: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
    names, buckets, payloads = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(names, pa.string()), pa.array(buckets, pa.int32()), pa.array(payloads, pa.binary())],
                           ["chunk", "bucket", "payload"])


def _add_up(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all parts in order, and the sum of each one's counts.

    Parts are taken in as they come and never all held: together they can be much larger than their distinct keys.
    """
    def merged(some: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([k for k, _ in some])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        firsts = np.flatnonzero(np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]]))
        return keys[firsts], np.add.reduceat(np.concatenate([c for _, c in some])[order], firsts) if len(firsts) else keys

    total, waiting, size = (np.zeros(0, np.uint64), np.zeros(0, np.uint64)), [], 0
    for part in parts:
        waiting.append(part)
        size += len(part[0])
        if size > len(total[0]):
            total, waiting, size = merged([total, *waiting]), [], 0
    return merged([total, *waiting])


def _pack_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    return _pack(np.concatenate([np.diff(keys, prepend=np.uint64(0)), counts]))


def _unpack_counts(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.split(_unpack(data), 2)
    return np.cumsum(steps, dtype=np.uint64), counts


def _ask(bits: int, chunk_bytes: int):
    """Each chunk's distinct keys and how often its learning texts hold them, cut by hash range."""
    def count(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens = _Slice.of(rows.column(2))
        keys, places = tokens.keys()
        learn = rows.column(1).to_numpy(zero_copy_only=False).astype(bool)[tokens.rows]
        return keys, np.bincount(places[np.concatenate([learn, learn])], minlength=len(keys)).astype(np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, slices in _chunks(batches, chunk_bytes):
            keys, counts = _add_up(count(rows) for rows in slices)
            cuts = _bucket_bounds(keys, bits)
            yield _message([(name, b, _pack_counts(keys[i:j], counts[i:j]))
                            for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i])
    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Add up the counts of one hash range and return to each chunk the totals of its keys, in its order."""
    requests = asked["payload"].to_pylist()
    keys, totals = _add_up(map(_unpack_counts, requests))
    replies = [_pack(totals[np.searchsorted(keys, _unpack_counts(request)[0])]) for request in requests]
    return asked.set_column(2, "payload", pa.array(replies, pa.binary()))


def _send_texts(chunk_bytes: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for name, slices in _chunks(batches, chunk_bytes):
            for number, rows in enumerate(slices):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                    writer.write_batch(rows)
                yield pa.record_batch([pa.array([name]), pa.array([number], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                      ["chunk", "number", "texts"])
    return send


def _own(tokens: _Slice, places: np.ndarray, keys: int) -> np.ndarray:
    """How often each token's key occurs in the token's own text."""
    _, inverse, counts = np.unique(tokens.rows * np.int64(keys) + places, return_inverse=True, return_counts=True)
    return counts[inverse]


def _level(values: np.ndarray) -> np.ndarray:
    """Counts on a logarithmic scale with eight steps per doubling; 0 for none."""
    return np.where(values > 0, np.rint(8 * np.log2(np.maximum(values, 1))) + 1, 0).astype(np.int64)


_COUNTED = ("doc_id array<long>, learned array<boolean>, sizes array<long>, words binary, pairs binary, "
            "cells array<long>, cell_counts array<long>, texts long, spread double")


def _count_chunk(replies: pa.Table, texts: pa.Table) -> pa.Table:
    """Put a chunk's texts and the totals of its keys together: a row of token counts for each slice."""
    slices, none = [], np.zeros(0, np.uint64)
    for data in texts.sort_by("number")["texts"].to_pylist():
        rows = pa.ipc.open_stream(data).read_all().combine_chunks()
        tokens = _Slice.of(rows["text"])
        own, places = tokens.keys()
        # The distinct keys and the places stand for the tokens from here on.
        slices.append((rows.drop_columns("text"), replace(tokens, words=none, pairs=none), own, places.astype(np.int32)))
    keys = np.unique(np.concatenate([none, *(own for _, _, own, _ in slices)]))
    totals = np.concatenate([none, *map(_unpack, replies.sort_by("bucket")["payload"].to_pylist())])
    if len(totals) != len(keys) or not slices:
        raise ValueError("the rows of a partition changed between two reads; pass a stored table")
    return pa.concat_tables([_count_tokens(rows, tokens, places, totals[np.searchsorted(keys, own)])
                             for rows, tokens, own, places in slices])


def _count_tokens(rows: pa.Table, tokens: _Slice, places: np.ndarray, totals: np.ndarray) -> pa.Table:
    """The counts of each token of a slice, in text order; ``totals`` are those of its distinct keys."""
    half = len(tokens.rows)
    words, pairs = totals[places[:half]], totals[places[half:]]
    learned = rows["learn"].to_numpy().astype(bool)
    # For the weights: counts as they would be had this text not been counted.
    own = learned[tokens.rows]
    others = words.astype(np.int64) - _own(tokens, places[:half], len(totals))
    context = np.concatenate([np.zeros(1, np.int64), others[:-1]])
    ends = np.int64(words[-1]) - own  # all texts end alike, so this is the number of other texts
    context[tokens.firsts] = ends[tokens.firsts]
    pair = pairs.astype(np.int64) - _own(tokens, places[half:], len(totals))
    cells, n = np.unique((_level(context) << 40 | _level(pair) << 20 | _level(others))[own], return_counts=True)
    spread = float((1 / words[own]).sum())
    one = lambda values, kind: pa.array([values], kind)
    return pa.table({
        "doc_id": one(rows["doc_id"].to_pylist(), pa.list_(pa.int64())), "learned": one(learned, pa.list_(pa.bool_())),
        "sizes": one(np.bincount(tokens.rows, minlength=len(learned)), pa.list_(pa.int64())),
        "words": one(_pack(words), pa.binary()), "pairs": one(_pack(pairs), pa.binary()),
        "cells": one(cells, pa.list_(pa.int64())), "cell_counts": one(n, pa.list_(pa.int64())),
        "texts": one(int(words[-1]), pa.int64()), "spread": one(spread, pa.float64())})


@dataclass(frozen=True)
class Mixture:
    """Weights of (pair, word, even) estimates for each range of the context's frequency."""

    weights: np.ndarray
    tokens: int
    words: int

    def estimates(self, context: np.ndarray, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
        return np.stack([pair / np.maximum(context, 1), word / max(self.tokens, 1), np.full(len(word), 1 / (self.words + 1))])

    def chance(self, context: np.ndarray, pair: np.ndarray, word: np.ndarray) -> np.ndarray:
        return (self.weights[_range(context)].T * self.estimates(context, pair, word)).sum(axis=0)


def _range(context: np.ndarray) -> np.ndarray:
    """0 for an unseen context, then one range per doubling."""
    return np.where(context > 0, np.floor(np.log2(np.maximum(context, 1))) + 1, 0).astype(np.int64)


def fit_mixture(context: np.ndarray, pair: np.ndarray, word: np.ndarray, times: np.ndarray, tokens: int, words: int,
                rounds: int = 100) -> Mixture:
    """Expectation-maximisation of the weights over held-out counts, each met ``times`` times."""
    ranges = 66
    weights = np.tile([0.4, 0.5, 0.1], (ranges, 1))
    weights[0] = [0.0, 0.8, 0.2]  # an unseen context says nothing
    model = Mixture(weights, tokens, words)
    estimates, group = model.estimates(context, pair, word), _range(context)
    for _ in range(rounds):
        share = weights[group].T * estimates
        share *= times / np.maximum(share.sum(axis=0), 1e-300)
        sums = np.stack([np.bincount(group, s, ranges) for s in share], axis=1)
        # A few imagined tokens keep rare ranges near the start and every weight above zero.
        sums = sums + 3 * np.where(np.arange(ranges)[:, None] == 0, [[0.0, 0.8, 0.2]], [[0.4, 0.5, 0.1]])
        new = sums / sums.sum(axis=1, keepdims=True)
        moved, weights = np.abs(new - weights).max(), new
        if moved < 1e-6:
            break
    return Mixture(weights, tokens, words)


def score_texts(docs: DataFrame, learn_col: str, id_col: str = "doc_id", text_col: str = "text",
                chunk_bytes: int = CHUNK_BYTES, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts where ``learn_col`` is true.

    Tokens are white-space separated words with A-Z lower-cased, then one end per
    text. Returns ``doc_id, learned, n_tokens, n_known`` (tokens seen in learning
    texts), ``train_tokens``, ``base_score`` (words alone, add-one smoothed) and ``score``.

    Null and empty texts consist of their end. Rows with a null ``learn_col`` are
    scored only. With no learning text every word is equally unlikely. Rows that
    repeat an id are scored, and learned from, one by one. An empty table gives an
    empty table. ``docs`` is read more than once and must come from stored files, so
    that all reads agree.

    A task holds the distinct words and pairs of ``chunk_bytes`` of text, or adds up
    the counts that stem from about ``range_bytes``; neither changes the result.
    Each chunk sends one message to each range, so for corpora of many terabytes
    raise both as far as the memory of the executors allows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(learn_col), F.lit(False)).alias("learn"), F.col(text_col).cast("string").alias("text"))
    text_size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(4, (text_size // range_bytes).bit_length())
    totals = rows.mapInArrow(_ask(bits, chunk_bytes), _MESSAGE).groupBy("bucket").applyInArrow(_answer, _MESSAGE)
    texts = rows.mapInArrow(_send_texts(chunk_bytes), "chunk string, number int, texts binary")
    counted = settled(totals.groupBy("chunk").cogroup(texts.groupBy("chunk")).applyInArrow(_count_chunk, _COUNTED),
                      "token_counts")

    # Every learning token adds one over its word's count, so each distinct word adds one.
    size = counted.agg(
        F.sum(F.aggregate(F.zip_with("sizes", "learned", lambda n, own: F.when(own, n).otherwise(0)), F.lit(0).cast("long"), lambda a, x: a + x)).alias("tokens"),
        F.sum("spread").alias("words")).first()
    tokens, words = size["tokens"] or 0, round(size["words"] or 0)
    # The cells are bounded by the logarithms of three counts, whatever the corpus.
    cells = (counted.select(F.explode(F.arrays_zip("cells", "cell_counts")).alias("x"))
             .groupBy(F.col("x.cells").alias("cell")).agg(F.sum("x.cell_counts").alias("n")).toPandas())
    cell = cells["cell"].to_numpy(np.int64)
    levels = [(cell >> shift) & ((1 << 20) - 1) for shift in (40, 20, 0)]
    context, pair, word = (np.where(x > 0, 2.0 ** ((x - 1) / 8), 0.0) for x in levels)
    model = fit_mixture(context, np.minimum(pair, context), word, cells["n"].to_numpy(float), tokens, words)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.array(row["sizes"])
                firsts = np.cumsum(sizes) - sizes
                word, pair = (_unpack(row[c]).astype(np.float64) for c in ("words", "pairs"))
                context = np.concatenate([[0.0], word[:-1]])
                context[firsts] = row["texts"]
                total = lambda values: np.add.reduceat(values, firsts)
                yield pa.record_batch({
                    "doc_id": pa.array(row["doc_id"], pa.int64()), "learned": pa.array(row["learned"]), "n_tokens": sizes,
                    "n_known": total((word > 0).astype(np.int64)), "train_tokens": np.full(len(sizes), tokens),
                    "base_score": total(np.log10((word + 1) / (tokens + words + 1))),
                    "score": total(np.log10(model.chance(context, pair, word)))})

    return counted.select("doc_id", "learned", "sizes", "words", "pairs", "texts").mapInArrow(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document's text is under a language model of the documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").withColumn("learn", fold(F.col("doc_id"), 7) != 2)
    return score_texts(docs, "learn").select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
