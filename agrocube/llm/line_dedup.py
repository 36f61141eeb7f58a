"""Drop lines that other documents hold already.

Navigation bars, licence notices and passages pasted into many pages are lines
that occur in several documents. Each such line stays only in the document with
the smallest id that holds it; everything else keeps its place in its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrocube.llm.columns import SPACES, lower_ascii, read_table, spread_join


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10) -> DataFrame:
    """``docs`` without lines that a document with a smaller id holds too.

    Two lines are equal when they match after stripping white space at both
    ends and lower-casing A-Z. Only lines of at least ``min_chars`` characters
    (after stripping) count. Repeats within one document stay in the document
    that keeps the line.

    Returns all columns of ``docs`` with the text shortened, plus ``n_lines``
    (before dropping) and ``n_dropped``; input columns of these two names are
    replaced. A null or empty text is one empty line and comes back empty. Rows
    that repeat an id count as one document. Rows without an id count as one
    document that comes after all others. An empty table gives an empty table.
    """
    keys = (docs.select(F.col(id_col).alias("id"), F.posexplode(_lines(F.col(text_col))).alias("pos", "line"))
            .select("id", "pos", F.btrim("line", F.lit(SPACES)).alias("line"))
            .where(F.char_length("line") >= min_chars)
            .select("id", "pos", lower_ascii(F.col("line")).alias("line"))
            # Two 64-bit hashes with different seeds: no false match at any corpus size.
            .select("id", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2")))
    shared = (keys.groupBy("h1", "h2")
              .agg(F.min("id").alias("keeper"), F.max("id").alias("last"), F.count_if(F.col("id").isNull()).alias("unnamed"))
              .where((F.col("keeper") < F.col("last")) | ((F.col("unnamed") > 0) & F.col("keeper").isNotNull()))
              .select("h1", "h2", "keeper"))
    # A line can stand in a large part of all documents, so its rows are dealt out.
    dropped = (spread_join(keys, shared, ["h1", "h2"], "id")
               .where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy(F.col("id").alias("drop_id")).agg(F.collect_set("pos").alias("drop_at")))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), _lines(F.col(text_col)).alias("lines"))
    joined = rows.join(dropped, F.col("id").eqNullSafe(F.col("drop_id")), "left")
    # Set difference, then lookup by position: linear in the number of lines.
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drop_at")),
                       lambda at: F.get("lines", at))
    gone = F.size("lines") - F.size(kept)
    text = F.when(F.col("drop_at").isNull(), F.array_join("lines", "\n")).otherwise(F.array_join(kept, "\n"))
    count = F.when(F.col("drop_at").isNull(), 0).otherwise(gone)
    own = [text.alias(c) if c == text_col else F.col("row").getField(c).alias(c)
           for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return joined.select(*own, F.size("lines").cast("long").alias("n_lines"), count.cast("long").alias("n_dropped"))


def shared_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many went because another document holds them, and a checksum of what stayed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


SHARED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS pos, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, min(doc_id) AS keeper FROM keyed WHERE length(key) >= 10
    GROUP BY key HAVING count(DISTINCT doc_id) >= 2
), marked AS (
    SELECT k.*, s.key IS NOT NULL AND k.doc_id <> s.keeper AS gone FROM keyed k LEFT JOIN shared s USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
