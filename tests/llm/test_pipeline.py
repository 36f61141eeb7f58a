"""The corpus pipeline, stage by stage and as a whole, on small made-up tables with odd rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STORY = " ".join(f"The {i}th traveller told story number {i * 7 % 31}." for i in range(60))
SHARED = "This notice stands at the end of every page."


def good(i):
    return " ".join(f"Visitor {i} walked along road {i * k % 97} and saw house {k} there." for k in range(1, 25))


# Made up for the test: good and junk texts, near copies, a shared line, made-up personal data, nulls and a repeated id.
ROWS = ([(i, good(i), "en", "web", None) for i in range(40)] + [(100 + i, "@#$ zzq {0} ## x{0}x //// ".format(i * 13 % 71) * 30, "en", "web", 5) for i in range(40)]
        + [(201, STORY, "en", "a", 1), (202, STORY + " End.", "en", "a", 1), (203, f"{good(203)}\n{SHARED}", None, None, 1),
           (204, f"{good(204)}\n{SHARED}\nwrite to some.one@example.com", "en", "a", None),
           (300, None, None, None, None), (301, "", "en", "a", 0), (302, good(302), "en", "a", 1), (302, good(303), "en", "a", 1)])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, 0) for i in range(40)] + [(100 + i, 0, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["quality classifier"](spark, docs, tables)
    assert kept.columns == docs.columns and not [i for i in ids(kept) if 100 <= i < 140]
    assert set(range(40)) | {201, 202, 203, 204, 302} <= set(ids(kept))

    lines = stages["line dedup"](spark, docs, tables)
    texts = {r["doc_id"]: r for r in lines.collect()}
    assert lines.columns == docs.columns and lines.count() == len(ROWS)
    assert SHARED in texts[203]["text"] and SHARED not in texts[204]["text"]
    assert texts[204]["n_chars"] == len(texts[204]["text"])

    apart = stages["near-duplicate join"](spark, docs.where("doc_id >= 200"), tables)
    # The empty text and the null one are equal.
    assert apart.columns == docs.columns and ids(apart) == [201, 203, 204, 300, 302, 302]

    redacted = {r["doc_id"]: r["text"] for r in stages["personal data"](spark, docs, tables).collect()}
    assert redacted[204].endswith("write to <email>") and redacted[300] is None and redacted[1] == good(1)

    packed = stages["best-fit packing"](spark, docs, tables)
    assert set(ids(packed)) == {r[0] for r in ROWS} and packed.where(F.col("length") > 4096).isEmpty()


def test_whole_pipeline(spark, tables):
    found = set(ids(corpus_pipeline.run(spark, tables)))
    assert set(range(40)) | {201, 203, 204, 302} <= found and not found & {202, *range(100, 140)}


def test_pipeline_on_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
