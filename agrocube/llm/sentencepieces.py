"""Encode and decode text with a SentencePiece vocabulary, many words at a time.

Words of equal length advance together, one character per step. At each step
the hashes of all substrings that end there are looked up among the sorted
hashes of the pieces, and a backpointer records which piece the best encoding
of the word so far ends with.

The vocabularies at hand are of the byte-pair kind, whose scores are merge ranks:
the best encoding is the one that merging yields, not the one with the largest
sum. It is still a shortest-path problem: an encoding is right exactly when each
neighbouring pair of pieces stays apart when merged on its own, and every prefix of
a word has one last piece for which that holds.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrocube.llm.columns import read_table, settled
from agrocube.llm.hashing import BASE, mix, powers, span_hashes, text_slices
from agrocube.llm.wordpieces import IdCache

SPACE = "▁"
# Text encoded at once, encoded words kept for reuse, and judged pairs of pieces kept: what bounds a worker's memory.
SLICE_BYTES = 512 << 10
CACHED_UNITS = 500_000
CACHED_PAIRS_BITS = 21
# Size of the table that tells most substrings that are no piece without a search.
_FILTER_BITS = 20


def _places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in sorted ``keys``; -1 if it doesn't."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1) if len(keys) else np.full(len(wanted), -1)


class PieceCoder:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.text = [model.id_to_piece(i) for i in every]
        self.bytes = {int(self.text[i][3:5], 16): i for i in every if model.is_byte(i)}
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.score = {self.text[i]: model.get_score(i) for i in plain}
        self.unknown = model.unk_id()
        codes = np.frombuffer("".join(self.text[i] for i in plain).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(self.text[i]) for i in plain])
        starts = np.concatenate([[0], ends[:-1]])
        hashes = span_hashes(codes, starts, ends)
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(plain)[order]
        self.longest = int((ends - starts).max())
        self.likely = np.zeros(1 << _FILTER_BITS, bool)
        self.likely[self.keys >> np.uint64(64 - _FILTER_BITS)] = True
        # Pieces never join two characters that stand side by side in none of them.
        inner = np.setdiff1d(np.arange(len(codes) - 1), ends - 1)
        self.joined = np.unique(codes[inner].astype(np.uint64) << np.uint64(32) | codes[inner + 1])
        # Judged pairs by their hash, each with its answer in the lowest bit; a new pair replaces the one in its place.
        self.judged = np.full(1 << CACHED_PAIRS_BITS, -1, np.int64)
        self.cache = IdCache(max_units=CACHED_UNITS)
        surface = [b"" if model.is_control(i) else bytes([int(self.text[i][3:5], 16)]) if model.is_byte(i)
                   else " ⁇ ".encode() if model.is_unknown(i) else self.text[i].replace(SPACE, " ").encode() for i in every]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.sizes = np.array([len(s) for s in surface])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` from its characters never joins across the boundary."""
        parts, edge = list(left + right), len(left)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return True
            if at == edge - 1:
                return False
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            edge -= at < edge

    def _compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each piece may follow the other; pairs worked out before are remembered."""
        pairs = left << 32 | right
        slots = mix(pairs) >> np.uint64(64 - CACHED_PAIRS_BITS)
        answers = self.judged[slots]
        new = np.flatnonzero(answers >> 1 != pairs)
        if len(new):
            unique, first, again = np.unique(pairs[new], return_index=True, return_inverse=True)
            apart = [self._stay_apart(self.text[p >> 32], self.text[p & 0xFFFFFFFF]) for p in unique.tolist()]
            found = unique << 1 | np.array(apart, np.int64)
            self.judged[slots[new[first]]] = found
            answers[new] = found[again]
        return (answers & 1).astype(bool)

    def _encode_equal(self, units: np.ndarray) -> list[np.ndarray]:
        """Piece ids of units (rows of code points) of one length."""
        many, length = units.shape
        prefix = np.zeros((many, length + 1), np.uint64)
        for at in range(length):
            prefix[:, at + 1] = prefix[:, at] * BASE + units[:, at] + np.uint64(1)
        shift = powers(self.longest + 1)
        last = np.full((many, length + 1), -1, np.int64)
        back = np.zeros((many, length + 1), np.int64)
        for end in range(1, length + 1):
            starts = np.arange(max(0, end - self.longest), end)
            hashes = mix(prefix[:, end, None] - prefix[:, starts] * shift[end - starts])
            row, column = np.nonzero(self.likely[hashes >> np.uint64(64 - _FILTER_BITS)])
            piece = _places(self.keys, hashes[row, column])
            row, column, piece = row[piece >= 0], column[piece >= 0], piece[piece >= 0]
            ids, start = self.ids[piece], starts[column]
            fits = start == 0
            inner = np.flatnonzero(~fits & (last[row, start] >= 0))
            fits[inner] = self._compatible(last[row[inner], start[inner]], ids[inner])
            last[row[fits], end], back[row[fits], end] = ids[fits], start[fits]
        # All units go back from their ends together, one piece per step.
        steps, at, row = [], np.full(many, length), np.arange(many)
        while len(row):
            steps.append((row, last[row, at]))
            at = back[row, at]
            row, at = row[at > 0], at[at > 0]
        rows, pieces = (np.concatenate(part[::-1]) for part in zip(*steps))
        order = np.argsort(rows, kind="stable")
        return np.split(pieces[order].astype(np.uint32), np.cumsum(np.bincount(rows, minlength=many))[:-1])

    def _encode_units(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(starts)
        lengths = ends - starts
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            for part in np.array_split(rows, min(len(rows), -(-len(rows) * int(length) // 100_000))):
                units = codes[starts[part][:, None] + np.arange(length)]
                if length == 1:
                    known = _places(self.keys, span_hashes(units.ravel(), np.arange(len(part)), np.arange(len(part)) + 1))
                    found = [np.array([self.ids[k]] if k >= 0 else self._spelled(chr(c)), np.uint32)
                             for k, c in zip(known.tolist(), units.ravel().tolist())]
                else:
                    found = self._encode_equal(units)
                for row, ids in zip(part.tolist(), found):
                    out[row] = ids
        return out

    def _spelled(self, character: str) -> list[int]:
        """A character that no piece holds: its UTF-8 bytes, or the unknown piece in a vocabulary without bytes."""
        return [self.bytes[b] for b in character.encode()] if self.bytes else [self.unknown]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        marked = [SPACE + t.replace(" ", SPACE) if t else "" for t in texts]
        codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in marked], dtype=np.int64)])
        if not len(codes):
            return [np.zeros(0, np.uint32) for _ in texts]
        cut = np.ones(len(codes), bool)
        cut[1:] = _places(self.joined, codes[:-1].astype(np.uint64) << np.uint64(32) | codes[1:]) < 0
        cut[bounds[:-1][bounds[:-1] < len(codes)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(codes))
        ids, offsets = self.cache.ids_of(span_hashes(codes, starts, ends),
                                         lambda new: self._encode_units(codes, starts[new], ends[new]))
        at = offsets[np.searchsorted(starts, bounds)]
        return [ids[a:b] for a, b in zip(at[:-1], at[1:])]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each list of ids. Bytes that form no character come back as U+FFFD."""
        out = []
        for pieces in ids:
            sizes = self.sizes[pieces]
            stops = np.cumsum(sizes)
            at = np.arange(stops[-1] if len(stops) else 0) + np.repeat(self.starts[pieces] - (stops - sizes), sizes)
            text = self.surface[at].tobytes().decode(errors="replace")
            out.append(text[1:] if text.startswith(" ") else text)
        return out


@lru_cache(maxsize=2)
def piece_coder(path: str) -> PieceCoder:
    return PieceCoder(path)


def _path(model: str | None) -> str:
    return model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_pieces(text: Column, model: str | None = None) -> Column:
    """The piece ids of each whole text, as an array; null and empty texts have none.

    ``model`` is the vocabulary's path on the executors, by default
    piece_bpe_32k.model in TOKENIZER_DIR. White space other than the space is kept as it is.
    """
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = piece_coder(_path(model))
        for texts in batches:
            # Each small run of rows is passed on at once, so that a worker never holds the ids of a whole batch.
            for rows in text_slices(pa.record_batch([texts], ["text"]), 0, SLICE_BYTES):
                found = coder.encode([t or "" for t in rows.column(0).to_pylist()])
                ends = np.concatenate([[0], np.cumsum([len(f) for f in found], dtype=np.int64)]).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).astype(np.int32)))
    return F.arrow_udf(encode, "array<int>")(text.cast("string"))


def decode_pieces(ids: Column, model: str | None = None) -> Column:
    """The text that an array of piece ids stands for; null and empty arrays give an empty text."""
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = piece_coder(_path(model))
        for lists in batches:
            for at in range(0, len(lists), 256):
                yield pa.array(coder.decode([np.array(x.values if x.is_valid else [], np.int64) for x in lists[at:at + 256]]), pa.string())
    return F.arrow_udf(decode, "string")(ids)


def piece_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as piece ids, and whether decoding them gives back its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", text.alias("text"), F.sha2(F.translate(text, SPACE, " "), 256).alias("text_sha256"))
    # Stored in between, so that encoding and decoding do not hold their workers' memory at the same time.
    coded = settled(docs.select("doc_id", "text_sha256", encode_pieces(F.col("text")).alias("piece_ids")), "piece_ids")
    return coded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                        (F.sha2(decode_pieces(F.col("piece_ids")), 256) == F.col("text_sha256")).alias("restored"))
