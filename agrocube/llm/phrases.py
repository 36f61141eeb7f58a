"""Find the phrases of a corpus whose words belong together.

Counting goes over growing phrases. Each task keeps a weighted automaton of the
texts it has read: a state stands for a run of words from the start state, its weight
for how often that run occurs, and the states of runs one word longer are made from
the sorted pairs of a state and the word that follows. The states of all tasks are
united by their phrases and their weights summed. A run that holds a rare one cannot
be frequent, so each pass over the texts only follows runs whose parts are not rare.

The parts of a phrase are frequent phrases themselves: composing it from them is a
lookup of both in the united automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrocube.llm.columns import read_table, settled, spread_join
from agrocube.llm.hashing import LOWER, chain, span_hashes, text_bytes, text_slices, word_spans

LONGEST = 4
# Bits of the filter for frequent words and pairs; its size does not depend on the corpus.
FILTER_BITS = 1 << 27
# Text that one automaton takes in, and rows sent on at once.
SLICE_BYTES = 8 << 20
ROWS_AT_ONCE = 1 << 16
# Runs are counted by this many bits of their keys; those that share them pass or fail together.
_KEY_BITS = (1 << 40) - 1
_BITMAP = 1 << 15
_BREAK = np.zeros(256, bool)
_BREAK[[10, 11, 12, 13, *b".,;:!?"]] = True
_OUTSIDE = _BREAK.copy()
_OUTSIDE[[9, 32]] = True


class PhraseAutomaton:
    """Weighted automaton of the runs of words in some texts, within pieces of text and languages."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        raw, starts, ends = word_spans(texts, _OUTSIDE)
        raw, sizes, row = LOWER[raw], ends - starts, np.searchsorted(text_bytes(texts)[1], starts, side="right") - 1
        coded = languages.dictionary_encode()
        names, edges = text_bytes(coded.dictionary)
        self.languages, self.language = coded.dictionary, coded.indices.to_numpy()[row]
        # Equal words of one language have equal keys in every task.
        self.keys = chain(span_hashes(names, edges[:-1], edges[1:])[self.language], span_hashes(raw, starts, ends))
        # Both numbers only grow, so neighbouring words of one piece are those with equal sums.
        piece = np.cumsum(_BREAK[raw])[starts] + row
        self.joined = np.append(piece[1:] == piece[:-1], False)[:len(starts)]
        # The words alone, one space after each: every run of words is a stretch of this text.
        self.starts, self.ends = np.cumsum(sizes + 1) - sizes - 1, np.cumsum(sizes + 1) - 1
        self.text = np.full(int((sizes + 1).sum()), 32, np.uint8)
        inside = raw[~_OUTSIDE[raw]]
        self.text[np.arange(len(inside)) + np.repeat(np.arange(len(sizes)), sizes)] = inside

    def frequent(self, filters: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For runs of 1, 2, ... words from each word on: their keys, and whether they and all runs in them pass the filters.

        There is one filter for each length; the last entry, one word longer, has only its parts checked.
        """
        keys, live, out = self.keys, np.ones(len(self.keys), bool), []
        for length, bits in enumerate(filters, 1):
            live = live & _passes(bits, keys)
            out.append((keys, live))
            keys = chain(keys, np.append(self.keys[length:], np.zeros(length, np.uint64))[:len(keys)])
            live = live & np.append(live[1:], False)[:len(keys)] & self.joined
        return [*out, (keys, live)]

    def states(self, longest: int, live: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of 1 to ``longest`` words: length, where each distinct run first occurs, weight.

        ``live`` tells for each length whether the run from a word on counts; of longer runs, all parts of the last length must.
        """
        words, first, label, weight = np.unique(self.keys, return_index=True, return_inverse=True, return_counts=True)
        yield 1, first, weight
        at, state = np.arange(len(label)), label
        for length in range(2, longest + 1):
            known = min(length, len(live))
            goes_on = live[known - 1][at + length - known]
            at, state = at[goes_on], state[goes_on]
            _, first, state, weight = np.unique(state * len(words) + label[at + length - 1], return_index=True,
                                                return_inverse=True, return_counts=True)
            yield length, at[first], weight

    def rows(self, length: int, first: np.ndarray, weight: np.ndarray) -> pa.RecordBatch:
        """Language, text, number of words, weight and key of the first word of each given run."""
        starts, ends = self.starts[first], self.ends[first + length - 1]
        stops = np.cumsum(ends - starts)
        stretch = self.text[np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - (stops - (ends - starts)), ends - starts)]
        text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.append(0, stops).astype(np.int64)), pa.py_buffer(stretch.tobytes()))
        return pa.record_batch([self.languages.take(pa.array(self.language[first])), text.cast(pa.string()),
                                pa.array(np.full(len(first), length, np.int32)), pa.array(weight.astype(np.int64)),
                                pa.array(self.keys[first].view(np.int64))], ["lang", "phrase", "size", "f", "key"])


_RUNS = "lang string, phrase string, size int, f long, key long"


def _automata(texts: DataFrame, read, schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, 1, SLICE_BYTES):
                for out in read(PhraseAutomaton(rows.column(1), rows.column(0))):
                    yield from (out.slice(at, ROWS_AT_ONCE) for at in range(0, out.num_rows, ROWS_AT_ONCE))
    return texts.mapInArrow(run, schema)


def _key_filter(keys: DataFrame) -> np.ndarray:
    """A bit for the key of every row, possibly shared with other keys: what it leaves out is surely not there."""
    place = F.col("key").bitwiseAND(FILTER_BITS - 1) + 1
    maps = keys.groupBy(F.bitmap_bucket_number(place).alias("nth")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((FILTER_BITS // _BITMAP, _BITMAP // 8), np.uint8)
    for row in maps.collect():
        out[row["nth"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(FILTER_BITS - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def phrase_counts(docs: DataFrame, least: int = 30, longest: int = LONGEST, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, phrase, size, f``: every phrase of up to ``longest`` words that occurs ``least`` times in its language.

    A row without a phrase holds the number of all words of its language.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))

    def words(part: PhraseAutomaton) -> Iterator[pa.RecordBatch]:
        _, first, weight = next(part.states(1, []))
        yield part.rows(1, first, weight)
        total = np.bincount(part.language, minlength=len(part.languages))
        yield pa.record_batch([part.languages, pa.nulls(len(total), pa.string()), pa.array(np.zeros(len(total), np.int32)),
                               pa.array(total), pa.nulls(len(total), pa.int64())], ["lang", "phrase", "size", "f", "key"])

    united = lambda rows: rows.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f"), F.first("key").alias("key"))
    frequent_words = settled(united(_automata(texts, words, _RUNS)).where((F.col("f") >= least) | F.col("phrase").isNull()), "frequent_words")
    filters = [_key_filter(frequent_words.where("phrase IS NOT NULL"))]

    def runs(part: PhraseAutomaton) -> Iterator[pa.RecordBatch]:
        keys, live = part.frequent(filters)[-1]
        keys, weight = np.unique(keys[live] & np.uint64(_KEY_BITS), return_counts=True)
        yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(weight.astype(np.int64))], ["key", "f"])

    for _ in range(2, longest):
        counted = _automata(texts, runs, "key long, f long").groupBy("key").agg(F.sum("f").alias("f"))
        filters.append(_key_filter(counted.where(F.col("f") >= least)))

    def phrases(part: PhraseAutomaton) -> Iterator[pa.RecordBatch]:
        live = [live for _, live in part.frequent(filters)]
        for length, first, weight in part.states(longest, live):
            if length > 1:
                yield part.rows(length, first, weight)

    longer = settled(united(_automata(texts, phrases, _RUNS)).where(F.col("f") >= least), "frequent_phrases")
    return frequent_words.union(longer).drop("key")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, longest: int = LONGEST, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose parts occur together most exclusively.

    Returns ``lang, rank, phrase, a, l, r, n, score``: how often the phrase, its first part
    and its other part occur, the number of words of the language, and the score
    2,000,000 a / (l + r), rounded down, at the cut where it is lowest. Phrases that
    mostly occur within one longer phrase are left out.

    Words are separated by spaces and tabs, with A-Z lower-cased; phrases do not cross line ends
    or any of ``.,;:!?``. Texts without a language are one of their own, ``und``; null and
    empty texts have no words, repeated rows count as often as they occur, and other
    columns are not read. An empty table gives an empty one.
    """
    counts = phrase_counts(docs, least, longest, text_col, lang_col)
    known = counts.where("phrase IS NOT NULL").select("lang", "phrase", "f")
    found = counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"))
    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns({
        "first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")})
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = spread_join(cuts, known.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)), ["lang", part], "phrase")
    score = F.expr("(CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(19, 0))) div (CAST(l AS DECIMAL(19, 0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), many -> transform(sequence(1, size - many + 1), "
                   "at -> array_join(slice(split(phrase, ' '), at, many), ' '))))")
    covers = (found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(covers, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 80 * a")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    ranked = kept.withColumn("rank", place.cast("long")).where(F.col("rank") <= top)
    words = counts.where("phrase IS NULL").select("lang", F.col("f").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
