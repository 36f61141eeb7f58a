"""Rank all documents of a corpus for each of a set of queries.

The index groups documents by their normaliser, which depends on their length. In
such a stratum a term's contribution depends on how often it occurs and on nothing
else, so each contribution is worked out once. A stratum's greatest contributions
bound every score in it: strata are visited in the order of their bounds, and left
out for the queries whose best documents so far lie above them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrocube.llm.columns import read_table, settled
from agrocube.llm.hashing import LOWER, span_hashes, text_bytes, text_slices, word_spans

# Queries ranked in one pass over the index, and documents of a stratum scored at once.
QUERIES_AT_ONCE = 1000
DOCUMENTS_AT_ONCE = 2000
# Terms are runs of ASCII letters and digits and of all other scripts.
_OUTSIDE = np.ones(256, bool)
_OUTSIDE[128:] = _OUTSIDE[48:58] = _OUTSIDE[65:91] = _OUTSIDE[97:123] = False


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of all rows, with A-Z lower-cased, and the len + 1 offsets of each row's terms."""
    raw, starts, ends = word_spans(texts, _OUTSIDE)
    return span_hashes(LOWER[raw], starts, ends), np.searchsorted(starts, text_bytes(texts)[1])


def _postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Each document's number of terms, and which of the sorted ``terms`` it holds how often."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, 1):
                hashes, bounds = term_hashes(rows.column(1))
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                known = terms[at] == hashes
                owner = np.repeat(np.arange(rows.num_rows), np.diff(bounds))[known]
                held, times = np.unique(owner * len(terms) + at[known], return_counts=True)
                ends = np.searchsorted(held, np.arange(rows.num_rows + 1) * len(terms)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v.astype(np.int32))) for v in (held % len(terms), times)]
                yield pa.record_batch([rows.column(0), pa.array(np.diff(bounds)), *lists], ["doc_id", "n", "terms", "times"])
    return docs.mapInArrow(read, "doc_id long, n long, terms array<int>, times array<int>")


class StratumRanker:
    """The ``top`` best documents of each query among the strata seen so far.

    ``pairs`` holds (term, query, weight) of every term of every query, sorted by term.
    """

    def __init__(self, pairs: np.ndarray, queries: int, top: int):
        self.term, self.query, self.weight = pairs
        self.queries, self.top = queries, top
        self.least = np.ones(queries, np.int64)  # what a document needs to be listed
        self.best = np.zeros((3, 0), np.int64)  # query, score, document

    def _sums(self, row: np.ndarray, term: np.ndarray, impact: np.ndarray, rows: int, active: np.ndarray) -> np.ndarray:
        """Scores of ``rows`` rows for each query; inactive ones stay 0. Below 2**53 the sums are exact."""
        live = active[self.query]
        terms, queries, weights = self.term[live], self.query[live], self.weight[live]
        first, last = np.searchsorted(terms, term), np.searchsorted(terms, term, side="right")
        many = last - first
        pair = np.arange(many.sum()) + np.repeat(first - (np.cumsum(many) - many), many)
        cell = np.repeat(row, many) * self.queries + queries[pair]
        return np.bincount(cell, np.repeat(impact, many) * weights[pair], rows * self.queries).reshape(rows, -1).astype(np.int64)

    def add(self, doc: np.ndarray, m: np.ndarray, bounds: np.ndarray, term: np.ndarray, times: np.ndarray) -> None:
        """Take in documents sorted by ``m``, with their postings in rows given by ``bounds``."""
        row = np.repeat(np.arange(len(doc)), np.diff(bounds))
        cuts = np.flatnonzero(np.diff(m)) + 1
        starts = np.unique(np.concatenate([[0], cuts, np.arange(0, len(doc), DOCUMENTS_AT_ONCE)]).astype(np.int64))
        ends = np.append(starts[1:], len(doc))
        stratum = np.searchsorted(starts, row, side="right") - 1
        # One impact for each number of occurrences within a stratum.
        most = int(times.max(initial=0)) + 1
        case, which = np.unique(stratum * most + times, return_inverse=True)
        often = case % most
        impact = ((1_000_000_000 * often) // (1000 * often + 20 * m[starts[case // most]]))[which]

        every = int(self.term.max(initial=0)) + 1
        group, at = np.unique(stratum * every + term, return_inverse=True)
        highest = np.zeros(len(group), np.int64)
        np.maximum.at(highest, at, impact)
        bound = self._sums(group // every, group % every, highest, len(starts), np.ones(self.queries, bool))
        for s in np.argsort(-bound.max(axis=1, initial=0), kind="stable").tolist():
            active = bound[s] >= self.least
            if not active.any():
                continue
            a, b = bounds[starts[s]], bounds[ends[s]]
            scores = self._sums(row[a:b] - starts[s], term[a:b], impact[a:b], int(ends[s] - starts[s]), active)
            found, query = np.nonzero(scores >= self.least)
            self._keep(query, scores[found, query], doc[starts[s] + found])

    def _keep(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        if not len(query):
            return
        query, score, doc = np.concatenate([self.best, np.stack([query, score, doc])], axis=1)
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.least[query[place == self.top - 1]] = score[place == self.top - 1]
        self.best = np.stack([query, score, doc])[:, place < self.top]


def _rank(index: DataFrame, pairs: np.ndarray, queries: int, top: int) -> DataFrame:
    """The best documents of every query within each partition of the index."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranker = StratumRanker(pairs, queries, top)
        for batch in batches:
            if batch.num_rows:
                doc, m, terms, times = batch.columns
                ranker.add(doc.to_numpy(), m.to_numpy(), np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy(), dtype=np.int64)]),
                           terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64))
        yield pa.record_batch([pa.array(c) for c in ranker.best], ["query", "score", "doc_id"])
    return index.select("doc_id", "m", "terms", "times").mapInArrow(search, "query long, score long, doc_id long")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``top`` documents of ``docs`` for each query: ``item_id, rank, doc_id, score``.

    Terms weigh more the fewer documents hold them; a document's score grows with their
    occurrences and falls with its length. Equal scores rank by document id. Queries
    without a known term have no rows. Rows that repeat a query id are one query, those
    that repeat a document id are documents of their own. Rows without a document id count
    in the statistics but are not listed; queries without an id are ignored, like null texts.

    Queries are taken ``QUERIES_AT_ONCE`` at a time, so that what a task holds does not
    depend on their number. Terms are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    wanted = queries.where(F.col(query_id_col).isNotNull()).select(F.col(query_id_col).alias("item_id"), F.col(query_text_col).alias("text"))
    runs = -(-wanted.select("item_id").distinct().count() // QUERIES_AT_ONCE)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ranked = [_rank_run(texts, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(runs)) == run), top) for run in range(runs)]
    schema = f"item_id {dict(wanted.dtypes)['item_id']}, rank int, doc_id long, score long"
    return reduce(DataFrame.union, ranked) if ranked else spark.createDataFrame([], schema)


def _rank_run(texts: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    spark = texts.sparkSession
    rows = queries.select("item_id", "text").collect()
    names = sorted({r["item_id"] for r in rows})
    place = {name: i for i, name in enumerate(names)}
    hashes, bounds = term_hashes(pa.array([r["text"] for r in rows], pa.string()))
    owner = np.repeat([place[r["item_id"]] for r in rows], np.diff(bounds)).astype(np.int64)
    # A term no document holds keeps the table from being empty.
    terms, term = np.unique(np.append(hashes, np.uint64(0)), return_inverse=True)
    pairs = np.unique(np.stack([term[:-1], owner]), axis=1)

    postings = settled(_postings(texts, terms), "term_postings")
    total = postings.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = np.zeros(len(terms))
    for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * total["docs"] + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    m = F.expr(f"50 + (50 * n * {total['docs']}L) div {max(1, total['terms'])}L")
    index = (postings.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0)).withColumn("m", m)
             .repartitionByRange("m", F.xxhash64("doc_id")).sortWithinPartitions("m"))
    best = _rank(index, np.stack([*pairs, weights[pairs[0]]]), len(names), top)
    # Ranked in shares first, so that no task gets the lists of all partitions for one query.
    place = lambda *by: F.row_number().over(Window.partitionBy("query", *by).orderBy(F.desc("score"), "doc_id"))
    shares = best.withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(64))).withColumn("rank", place("share")).where(F.col("rank") <= top)
    named = spark.createDataFrame([(i, name) for i, name in enumerate(names)], f"query long, item_id {dict(queries.dtypes)['item_id']}")
    return (shares.withColumn("rank", place()).where(F.col("rank") <= top).join(F.broadcast(named), "query")
            .select("item_id", "rank", "doc_id", "score"))


def ranked_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


RANKED_SEARCH_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY ALL),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
occurrences AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM occurrences, totals GROUP BY term, docs
), wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
    FROM wanted JOIN weights USING (term) JOIN occurrences USING (term) JOIN lengths USING (doc_id), totals GROUP BY ALL
)
SELECT item_id, (row_number() OVER best)::INT AS rank, doc_id, score FROM scores WHERE score > 0
WINDOW best AS (PARTITION BY item_id ORDER BY score DESC, doc_id) QUALIFY rank <= 50
"""
