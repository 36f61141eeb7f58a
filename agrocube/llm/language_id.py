"""Identify the language of a text by parsing it with phrases of known texts.

Each language has a suffix automaton of labelled text, which recognises every
substring of that text. A new text is cut greedily into the longest phrases the
automaton knows; the language that needs the fewest phrases wins. The parse runs
over many stretches of text at once, one character of each per step, for all
languages together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrocube.llm.columns import fold, passages, read_table
from agrocube.llm.hashing import text_bytes, text_slices

STRETCH = 256
_SPACE = 32
# Lower-case ASCII letters and all bytes of other scripts stand for themselves; the rest separates words.
_FOLDED = np.full(256, _SPACE, np.uint8)
_FOLDED[97:123] = np.arange(97, 123)
_FOLDED[128:] = np.arange(128, 256)


def _folded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes of all rows with runs of separators reduced to one, and the row offsets."""
    raw, bounds = text_bytes(pc.utf8_lower(texts))
    data = _FOLDED[raw]
    keep = data != _SPACE
    keep[:-1] |= data[1:] != _SPACE
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def _automaton(data: bytes) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of ``data``; state 0 is the root."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in data:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = state
            at = link[at]
        if at >= 0:
            target = moves[at][c]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and moves[at].get(c) == target:
                    moves[at][c] = copy
                    at = link[at]
        last = state
    return moves


class PhraseParser:
    """Counts the phrases that texts need in each of several languages."""

    def __init__(self, samples: tuple[tuple[str, bytes], ...]):
        self.languages = [name for name, _ in samples]
        seen = sorted({c for _, data in samples for c in data} | {_SPACE})
        self.symbols = np.full(256, len(seen), np.int64)  # the last symbol is in no sample
        self.symbols[seen] = np.arange(len(seen))
        self.width = len(seen) + 1
        tables, self.roots, states = [], [], 0
        for _, data in samples:
            moves = _automaton(data)
            table = np.full((len(moves), self.width), -1, np.int32)
            rows = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
            table[rows, self.symbols[[c for m in moves for c in m]]] = [states + s for m in moves for s in m.values()]
            tables.append(table)
            self.roots.append(states)
            states += len(moves)
        self.table = np.concatenate(tables)
        # Where a new phrase that begins with a symbol leads; a symbol the sample lacks is a phrase of its own.
        self.opening = self.table[self.roots]
        self.opening = np.where(self.opening < 0, np.array(self.roots)[:, None], self.opening).T.astype(np.int32)
        self.table = self.table.ravel()
        # Pointing at a phrase costs about the logarithm of a sample's length: that of the longest one for
        # every language, or one with hardly any text would get its many short phrases for nothing.
        self.cost = np.log(max(2, max(len(data) for _, data in samples)))

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Phrases per row and language. Long texts are parsed in stretches, which adds the same to each language."""
        data, bounds = _folded(texts)
        out = np.zeros((len(texts), len(self.languages)))
        sizes = np.diff(bounds)
        parts = -(-sizes // STRETCH)
        rows = np.repeat(np.arange(len(sizes)), parts)
        if not len(rows):
            return out
        nth = np.arange(len(rows)) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = bounds[:-1][rows] + nth * STRETCH
        lengths = np.minimum(STRETCH, bounds[1:][rows] - starts)
        order = np.argsort(-lengths, kind="stable")
        starts, rows, lengths = starts[order], rows[order], lengths[order]
        symbols = self.symbols[data]
        state = np.tile(np.array(self.roots, np.int64), (len(rows), 1))
        count = np.ones(state.shape, np.int32)
        live = np.searchsorted(-lengths, -np.arange(STRETCH), side="left")  # stretches longer than each step
        for step in range(int(lengths[0])):
            n = live[step]
            c = symbols[starts[:n] + step]
            moved = self.table[state[:n] * self.width + c[:, None]]
            stuck = moved < 0
            count[:n] += stuck
            state[:n] = np.where(stuck, self.opening[c], moved)
        np.add.at(out, rows, count)
        return out

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language with the fewest phrases per row (the first by name of several) and its probability."""
        bits = self.phrases(texts) * self.cost
        best = bits.argmin(axis=1)
        chance = 1 / np.exp(np.clip(bits.min(axis=1, keepdims=True) - bits, -700, 0)).sum(axis=1)
        return [self.languages[i] for i in best], chance


@lru_cache(maxsize=1)
def _parser(packed: bytes, sizes: tuple[tuple[str, int], ...]) -> PhraseParser:
    data, at, samples = zlib.decompress(packed), 0, []
    for name, size in sizes:
        samples.append((name, data[at:at + size]))
        at += size
    return PhraseParser(tuple(samples))


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     sample_chars: int = 60_000) -> list[tuple[str, bytes]]:
    """Up to ``sample_chars`` characters of text per language, for :func:`identify_language`.

    Drawn in passages of 500 characters by a hash of their text, so the sample is
    bounded for each language and independent of row order. Rows without text or language are ignored.
    """
    passage = 500
    text = F.col(text_col)
    cut = (labelled.where(text.isNotNull() & (text != "") & F.col(lang_col).isNotNull())
           .select(F.col(lang_col).alias("lang"), F.explode(passages(text, passage)).alias("text")))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    drawn: dict[str, list[str]] = {}
    for row in cut.withColumn("nth", nth).where(F.col("nth") <= sample_chars // passage).collect():
        drawn.setdefault(row["lang"], []).append(row["text"])
    return [(name, _folded(pa.array([" ".join(drawn[name])]))[0].tobytes()) for name in sorted(drawn)]


def identify_language(docs: DataFrame, samples: list[tuple[str, bytes]], text_col: str = "text",
                      lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the language of each whole text and its probability.

    Null texts and texts without a letter get ``und`` and 0; so does everything
    when there are no samples. Repeated rows each get their result, an empty table
    gives an empty one. Columns already named like the two new ones are replaced.
    """
    packed = zlib.compress(b"".join(data for _, data in samples))
    sizes = tuple((name, len(data)) for name, data in samples)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = _parser(packed, sizes)
        for texts in batches:
            names, chances = [], []
            for rows in text_slices(pa.record_batch([texts], ["text"]), 0):
                found, chance = parser.predict(rows.column(0))
                names += found
                chances.append(chance)
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(np.concatenate(chances or [np.zeros(0)]))], ["lang", "score"])

    text = F.col(text_col).cast("string")
    spoken = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = F.arrow_udf(predict, "lang string, score double")(text) if samples else F.struct(
        F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    rows = docs.select(F.struct("*").alias("row"), found.alias("found"), spoken.alias("spoken"))
    own = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() not in (lang_col.lower(), score_col.lower())]
    return rows.select(*own, F.when(F.col("spoken"), F.col("found.lang")).otherwise("und").alias(lang_col),
                       F.when(F.col("spoken"), F.col("found.score")).otherwise(0.0).alias(score_col))


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    samples = language_samples(docs.where(fold(F.col("doc_id"), 5) != 0))
    return identify_language(docs.select("doc_id", "text"), samples).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "lang_pred", "score")
