"""Corpus operators against brute force, on small made-up texts that include odd rows."""

import collections
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from agrocube.llm import (columns, exact_dedup, language_id, language_model, line_dedup, near_dedup, packing, personal_data,
                          quality_classifier, quality_rules, sentencepieces, wordpieces)
from agrocube.llm.components import connected_components

SCHEMA = "doc_id long, text string, n_lines int, score string, `row` int, lang string"
STORY = " ".join(f"word{i * 7 % 101} and{i}" for i in range(60))
# Made up for the test: nulls, empty and repeated texts, ties, clashing column names.
ROWS = [
    (1, STORY, 0, "x", 1, "en"), (2, STORY.upper(), 0, None, 2, "en"), (3, STORY.replace("and3 ", "or3 "), 0, "x", 3, None),
    (4, None, None, None, None, None), (5, "", 0, "", 0, "en"), (6, " \t\n ", 0, "x", 0, "de"),
    (7, "A shared line of text\nonly here, in seven\n  a SHARED line of text ", 0, "x", 1, "en"),
    (8, "a shared line of text\nand this one is mine", 0, "x", 1, "en"), (8, "a shared line of text\nand this one is mine", 0, "x", 1, "en"),
    (9, "tail " * 5000, 0, "x", 1, "de"), (None, "a shared line of text", 0, "x", 1, "fr"), (10, "é日本 😀", 0, "x", 1, "de"),
]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "docs.parquet")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_every_operator_takes_an_empty_table(docs):
    none = docs.where("doc_id < 0")
    labelled = docs.select("text", F.lit(1).alias("quality"))
    model = quality_classifier.fit_quality_model(labelled.where("false"))
    for result in (line_dedup.drop_shared_lines(none), exact_dedup.exact_duplicates(none), packing.pack_documents(none),
                   quality_classifier.score_quality(none, model), quality_rules.judge_quality(none),
                   language_id.identify_language(none, []), personal_data.find_personal_data(none),
                   near_dedup.near_duplicates(none), none.select(sentencepieces.encode_pieces(F.col("text"))),
                   language_model.score_texts(none.withColumn("learn", F.lit(True)), "learn")):
        assert result.collect() == []


def test_shared_lines_stay_in_the_first_document(docs):
    out = line_dedup.drop_shared_lines(docs)
    assert out.columns == ["doc_id", "text", "score", "row", "lang", "n_lines", "n_dropped"]
    found = {(r["doc_id"], r["text"], r["n_dropped"]) for r in out.collect()}
    assert (7, ROWS[6][1], 0) in found and (8, "and this one is mine", 1) in found and (None, "", 1) in found
    assert (2, "", 1) in found and (4, "", 0) in found and out.count() == len(ROWS)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates(docs, keep):
    groups = collections.defaultdict(list)
    for row in ROWS:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or "")].append(row[0])
    pick = min if keep == "smallest" else max
    expected = sorted((str(i), str(pick([x for x in ids if x is not None], default=None)), len(ids)) for ids in groups.values() for i in ids)
    rows = exact_dedup.exact_duplicates(docs.repartition(5), keep=keep).collect()
    assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"]) for r in rows) == expected


def test_runs_merge_over_several_rounds(spark):
    rows = spark.range(3000, numPartitions=40).select("id", F.concat(F.lit("t"), F.col("id") % 700).alias("text"))
    out = exact_dedup.exact_duplicates(rows, "id").collect()
    assert all(r["keep_id"] == r["doc_id"] % 700 for r in out) and len(out) == 3000


def test_best_fit_plan_equals_one_item_at_a_time():
    rng = np.random.default_rng(3)
    for capacity in (10, 64):
        counts = {int(n): int(rng.integers(1, 30)) for n in rng.integers(1, capacity + 1, 12)}
        free = []
        for length in sorted(counts, reverse=True):
            for _ in range(counts[length]):
                room = min((r for r in free if r >= length), default=None)
                if room is not None:
                    free.remove(room)
                free.append((capacity if room is None else room) - length)
        used = collections.defaultdict(list)
        for length, first, n, each, sequence, offset in packing.best_fit_plan(counts, capacity):
            for k in range(n):
                used[sequence + k // each].append((offset + k % each * length, length))
        assert len(used) == len(free)
        for slots in used.values():
            end = 0
            for offset, length in sorted(slots):
                assert offset == end
                end += length
            assert end <= capacity


def test_packed_tokens_are_those_of_the_tokenizer(docs):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for doc_id, text, *_ in ROWS:
        ids = np.array(coder.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected += [(str(doc_id), i, zlib.crc32(ids[i:i + 4096].tobytes())) for i in range(0, len(ids), 4096)]
    out = packing.pack_documents(docs).collect()
    assert sorted((str(r["doc_id"]), r["start"], r["ids_crc32"]) for r in out) == sorted(expected)


def test_words_that_differ_in_case_have_their_own_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coder = wordpieces.WordTokenizer(path)
    for text in ("<|endoftext|> Word", "<|ENDOFTEXT|> word", "<|endoftext|> <|EndOfText|>"):
        ids, _ = coder.encode(pa.array([text]))
        assert ids.tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids


def test_text_measures_match_a_plain_count(docs):
    def expected(text):
        found = words(text)
        runs = list(zip(found, found[1:], found[2:]))
        often = collections.Counter(runs)
        return len(found), len({i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)})
    rows = quality_rules.text_measures(docs).collect()
    assert sorted((r["n_words"], r["n_repeat_words"]) for r in rows) == sorted(expected(row[1]) for row in ROWS)


def test_votes_find_the_unreliable_rule():
    good, bad = [1, 1, 1], [0, 0, 1]
    model = quality_rules.fit_votes([(good, 900), (bad, 80), ([1, 1, 0], 20), ([None] * 3, 5)], 3)
    assert model.probability(good) > 0.9 > 0.1 > model.probability(bad)


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")


def test_quality_scores_on_held_out_labels(corpus):
    docs, labels = corpus
    model = quality_classifier.fit_quality_model(quality_classifier.labelled_documents(docs, labels))
    held = docs.join(labels.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0), "doc_id")
    rows = quality_classifier.score_quality(held, model).select("quality", "score").collect()
    assert sum((r["score"] >= 0.3) == r["quality"] for r in rows) >= 0.93 * len(rows)


def test_quality_fit_converges_on_every_sample():
    # Made-up compression figures, some as extreme as a two-byte text gives.
    rng = np.random.default_rng(11)
    for _ in range(20):
        labels = np.repeat([1.0, 0.0], 3000)
        margin = np.where(labels == 1, 1.2, -1.2) + rng.normal(0, 0.4, 6000)
        rate = rng.uniform(0.2, 0.6, 6000)
        rate[rng.integers(0, 6000, 3)] = 6.5
        inputs = np.column_stack([np.ones(6000), margin, rate, rate * rate, rng.uniform(0, 1, 6000)])
        weights = np.array(quality_classifier._calibrate(inputs, labels))
        kept = inputs @ weights >= np.log(0.3 / 0.7)
        assert kept[labels == 1].mean() > 0.95 and kept[labels == 0].mean() < 0.05


def test_short_rest_joins_the_last_window(spark):
    size = quality_classifier.WINDOW
    assert quality_classifier._windows(size + 2) == [(0, size + 2)]
    assert quality_classifier._windows(2 * size) == [(0, size), (size, 2 * size)]
    for length in (0, 1, 10, 12, 13, 25):
        cut = spark.range(1).select(columns.passages(F.lit("😀b\nd" * 9).substr(1, length), 10).alias("cut")).first()["cut"]
        assert "".join(cut) == ("😀b\nd" * 9)[:length] and len(cut) == -(-length // 10) - (length % 10 in (1, 2) and length > 10)


def test_language_with_hardly_any_text_takes_nothing():
    known = [("de", b"der die das und ist nicht ein eine auf mit " * 9), ("en", b"the word and this is not one of them that " * 9)]
    texts = pa.array(["das ist ein wort", "this is not the one", "ok that is one of them", "nicht auf der"])
    names, _ = language_id.PhraseParser(tuple(known)).predict(texts)
    assert names == ["de", "en", "en", "de"] == language_id.PhraseParser((*known, ("xx", b"ok"))).predict(texts)[0]


def test_languages_on_held_out_documents(corpus):
    docs, _ = corpus
    held = F.col("doc_id") % 5 == 0
    samples = language_id.language_samples(docs.where(~held))
    rows = language_id.identify_language(docs.where(held), samples).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows)


def test_texts_without_letters_have_no_language(docs):
    rows = language_id.identify_language(docs, [("de", b"der die das"), ("en", b"the word and")]).collect()
    found = {r["doc_id"]: r["lang_pred"] for r in rows}
    assert found[4] == found[5] == found[6] == "und" and found[1] == "en" and len(rows) == len(ROWS)


def test_word_chances_sum_to_one():
    model = language_model.fit_mixture(*(np.array(x, float) for x in ([4, 4, 0], [3, 1, 0], [5, 2, 1], [3, 1, 2])), 8, 3)
    # After a word seen four times: three known words and one for everything unknown.
    chances = model.chance(np.full(4, 4.0), np.array([3, 1, 0, 0.0]), np.array([5, 2, 1, 0.0]))
    assert abs(chances.sum() - 1) < 1e-9 and (chances > 0).all()


def test_base_score_and_known_tokens(docs):
    rows = language_model.score_texts(docs.withColumn("learn", F.col("doc_id") != 10), "learn").collect()
    learned = [[w.lower() for w in words(t)] + [0] for i, t, *_ in ROWS if i not in (10, None)]
    counts = collections.Counter(w for text in learned for w in text)
    total = sum(counts.values())
    tail = next(r for r in rows if r["doc_id"] == 10)
    assert tail["train_tokens"] == total and (tail["n_tokens"], tail["n_known"]) == (3, 1)
    expected = 2 * np.log10(1 / (total + len(counts) + 1)) + np.log10((counts[0] + 1) / (total + len(counts) + 1))
    assert abs(tail["base_score"] - expected) < 1e-9 and len(rows) == len(ROWS)


def test_near_duplicates_and_links(docs):
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs).collect()}
    assert [found[i]["class_id"] for i in (1, 2, 3)] == [1, 1, 1] and found[1]["n_links"] == 2
    assert found[3]["text_id"] == 3 and found[2]["text_id"] == 1 and found[7]["n_links"] == 0
    assert found[5]["class_id"] == 4 and found[None]["class_id"] is None


def test_links_at_exactly_the_threshold(spark):
    rng = np.random.default_rng(5)
    for k in rng.integers(1, 300, 200).tolist():
        # 4k shared values of 5k in all, then one value more that only one set has.
        both, left = np.arange(4 * k, dtype=np.uint64), int(rng.integers(0, k + 1))
        one, two = np.append(both, np.arange(5000, 5000 + left)), np.append(both, np.arange(9000, 9000 + k - left))
        assert near_dedup._linked([one.astype(np.uint64), two.astype(np.uint64)], 0.8)[0, 1]
        assert not near_dedup._linked([one.astype(np.uint64), np.append(two, 9999).astype(np.uint64)], 0.8)[0, 1]
    # 12 shared five-word runs of 15 in all, and 12 of 16.
    near, far = (" ".join(f"{name}{i}" for i in range(16)) for name in "ab")
    docs = spark.createDataFrame([(1, f"{near} w"), (2, f"{near} x y"), (3, f"{far} w"), (4, f"{far} x y z")], "doc_id long, text string")
    assert {r["doc_id"]: r["n_links"] for r in near_dedup.near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 0, 4: 0}


def test_components_of_a_long_path(spark):
    edges = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.sql("SELECT 100L, 101L"))
    assert {(r["node"], r["component"]) for r in connected_components(edges).collect()} == (
        {(i, 0) for i in range(61)} | {(100, 100), (101, 100)})


def test_context_finds_numbers_without_their_prefix(spark):
    # Made-up phone numbers and addresses.
    rows = [(i, f"please call +1 (555) 555-{1000 + i} today") for i in range(30)] + [
        (100, "please call 555 123 4567 today, not 12 34 or a@b.c_d@e.ff"), (101, None), (102, "1.2.3.400 and 0001.2.3.4")]
    found = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["kind"], s["value"], s["strict"]) for s in found[100]] == [
        ("phone", "555 123 4567", False), ("email", "a@b.c", True), ("email", "_d@e.ff", True)]
    assert found[101] == [] and [s["value"] for s in found[102]] == ["0001.2.3.4"]


def test_context_finds_numbers_however_many_lack_their_prefix(spark):
    # Made-up phone numbers and dates; a few phone numbers stand where mostly dates do.
    for bare in (30, 90):
        texts = ([f"call +1 (555) 555-{1000 + i}" for i in range(30)] + [f"call 555 123 {1000 + i}" for i in range(bare)]
                 + [f"since +1 (555) 777-{1000 + i}" for i in range(6)]
                 + [f"since {1900 + i}-{m}-{d}" for i in range(20) for m in (10, 11) for d in (12, 25, 28)])
        rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
        found = {s["value"] for r in rows for s in r["spans"] if not s["strict"]}
        assert found == {f"555 123 {1000 + i}" for i in range(bare)}


def test_redaction_keeps_every_row(docs, spark):
    text = "ß mail x.y@example.com now"
    more = docs.union(spark.createDataFrame([(None, text, 0, "x", 1, "en")] * 2, SCHEMA))
    texts = [r["text"] for r in personal_data.redact_documents(more).collect()]
    assert texts.count("ß mail <email> now") == 2 and len(texts) == len(ROWS) + 2 and texts.count(None) == 1


def test_redaction_covers_all_of_overlapping_spans(spark):
    # A made-up address that runs into a made-up card number.
    docs = spark.createDataFrame([(1, "pay a@b.com-4111 1111 1111 1111 now, 1.2.3.4")], "doc_id long, text string")
    assert personal_data.redact_documents(docs).first()["text"] == "pay <email> now, <ip>"
    spans = F.expr("array(named_struct('kind', 'card', 'start', 1L, 'end', 6L), named_struct('kind', 'phone', 'start', 2L, 'end', 4L))")
    assert docs.select(personal_data.redact(F.lit("a12345b"), spans).alias("text")).first()["text"] == "a<card>b"


@pytest.mark.parametrize("text", ["a" * 120_000, " " * 120_000, "=" * 7])
def test_long_runs_of_one_character(text):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coder = sentencepieces.piece_coder(path)
    ids, = coder.encode([text])
    assert ids.tolist() == SentencePieceProcessor(model_file=path).encode(text) and coder.decode([ids]) == [text]


def test_pieces_equal_the_library_and_decode_back(docs):
    from sentencepiece import SentencePieceProcessor

    coder = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = docs.select("text", sentencepieces.encode_pieces(F.col("text")).alias("ids"))
    for row in coded.withColumn("back", sentencepieces.decode_pieces(F.col("ids"))).collect():
        assert row["ids"] == coder.encode(row["text"] or "") and row["back"] == (row["text"] or "")


def test_links_of_a_chain_compared_in_small_blocks(spark, monkeypatch):
    # Made-up texts, each a little longer than the one before: neighbours are near copies, the ends share little.
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[:n]) for n in range(20, 400, 5)] + [" ".join(words[:n] + ["end"]) for n in range(20, 400, 7)] + [" ".join(words[:60])] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    links = [{j for j, b in enumerate(sets) if 5 * len(a & b) >= 4 * len(a | b)} for a in sets]
    smallest = list(range(len(sets)))
    for _ in sets:
        smallest = [min(smallest[j] for j in near) for near in links]
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    found = {r["doc_id"]: (r["n_links"], r["class_id"]) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: (len(near) - 1, smallest[i]) for i, near in enumerate(links)}
