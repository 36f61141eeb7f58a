"""From raw documents to packed training sequences, in five stages.

Every stage gets the documents that the one before it kept, as a stored table,
and returns documents with the same columns; the last one returns the packed
pieces. ``run`` applies them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrocube.llm.columns import read_table, settled
from agrocube.llm.line_dedup import drop_shared_lines
from agrocube.llm.near_dedup import near_duplicates
from agrocube.llm.packing import pack_documents
from agrocube.llm.personal_data import redact_documents
from agrocube.llm.quality_classifier import fit_quality_model, labelled_documents, score_quality

# Documents below this quality score go.
LOWEST_QUALITY = 0.3


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``n_chars``, where there is such a column, brought up to date."""
    return docs.select(*(F.char_length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in columns))


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text resembles the labelled bad examples."""
    model = fit_quality_model(labelled_documents(docs, read_table(spark, data_dir, "labels")))
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("score") >= LOWEST_QUALITY).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller id holds too."""
    return _recounted(drop_shared_lines(docs), docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share most of their five-word sequences, keep the one with the smallest id.

    Rows that share an id stay or go together; rows without an id stay.
    """
    extra = near_duplicates(docs).where("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    return _recounted(redact_documents(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and give each piece its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate join", keep_one_of_near_copies),
    ("personal data", redact_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
