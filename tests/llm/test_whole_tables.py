"""Corpus operators against plain Python over a whole table with nulls, repeated texts and odd characters."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrocube.llm import language_model, line_dedup, near_dedup, personal_data, quality_rules

SPACES = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def test_text_likelihood(spark, odd, texts):
    tokens = {i: [*words(lower(t)), None] for i, t in texts.items()}
    learned = {i for i in tokens if zlib.crc32(str(i).encode()) % 7 != 2}
    pairs_of = {i: list(zip([None, *t], t)) for i, t in tokens.items()}
    word_counts = collections.Counter(w for i in learned for w in tokens[i])
    pair_counts = collections.Counter(p for i in learned for p in pairs_of[i])
    total, distinct = sum(word_counts.values()), len(word_counts)

    # The weights are learned from counts without the text at hand, rounded to eighths of a doubling.
    level = lambda n: 2 ** (round(8 * math.log2(n)) / 8) if n else 0.0
    held = collections.Counter()
    for i in learned:
        own_words, own_pairs = collections.Counter(tokens[i]), collections.Counter(pairs_of[i])
        for before, word in pairs_of[i]:
            held[word_counts[before] - own_words[before], pair_counts[before, word] - own_pairs[before, word],
                 word_counts[word] - own_words[word]] += 1
    cells = np.array([[level(n) for n in cell] for cell in held])
    model = language_model.fit_mixture(cells[:, 0], np.minimum(cells[:, 1], cells[:, 0]), cells[:, 2],
                                       np.array(list(held.values()), float), total, distinct)

    found = language_model.text_likelihood_job(spark, odd).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(texts)
    for row in found:
        i = row["doc_id"]
        seen = [word_counts[w] for w in tokens[i]]
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (
            i not in learned, len(seen), sum(c > 0 for c in seen), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((c + 1) / (total + distinct + 1)) for c in seen), rel=1e-9)
        counts = np.array([(word_counts[a], pair_counts[a, b], word_counts[b]) for a, b in pairs_of[i]], float).T
        assert row["score"] == pytest.approx(np.log10(model.chance(*counts)).sum(), rel=1e-6)


def test_text_measures(spark, odd, texts):
    found = {r["doc_id"]: r for r in quality_rules.quality_rules_job(spark, odd).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        row, every = found[i], words(text)
        runs = list(zip(every, every[1:], every[2:]))
        often = collections.Counter(runs)
        lines = [line for line in text.split("\n") if words(line)]
        repeated = len({at + k for at, run in enumerate(runs) if often[run] > 1 for k in range(3)})
        failed = len(every) < 50 or 100 * repeated > 50 * len(every)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"], row["base_failed"]) == (
            len(every), sum(map(len, every)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and row["kept"])


def test_shared_lines(spark, odd, texts):
    key = lambda line: lower(line.strip(SPACES))
    holders = collections.defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    expected = {}
    for i, text in texts.items():
        lines = text.split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == i]
        expected[i] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    found = line_dedup.shared_lines_job(spark, odd).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in found} == expected and len(found) == len(texts)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_by_form(spark, odd, texts):
    digits = lambda value: re.sub("[^0-9]", "", value)
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    found = {r["doc_id"]: r for r in personal_data.personal_data_job(spark, odd).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        spans = [(m.start(), rank, m.end(), kind) for rank, (kind, (form, valid)) in enumerate(forms.items())
                 for m in re.finditer(form, text) if valid(m[0])]
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
        assert found[i]["base_sha256"] == digest(",".join(listed))
        assert [found[i][f"n_{kind}"] for kind in forms] == [sum(s[3] == kind for s in spans) for kind in forms]
        assert set(listed) <= set(found[i]["spans"].split(","))


def test_near_duplicates(spark, odd, texts):
    runs = {}
    for i, text in texts.items():
        every = words(lower(text))
        runs[i] = {tuple(every[k:k + 5]) for k in range(max(len(every) - 4, 1))}
    holders = collections.defaultdict(list)
    for i, own in runs.items():
        for run in own:
            holders[run].append(i)
    links = {}
    for i, own in runs.items():
        common = collections.Counter(j for run in own for j in holders[run])
        links[i] = {j for j, n in common.items() if j != i and 5 * n >= 4 * (len(own) + len(runs[j]) - n)}
    smallest = {i: i for i in texts}
    while True:
        reached = {i: min([smallest[i], *(smallest[j] for j in near)]) for i, near in links.items()}
        if reached == smallest:
            break
        smallest = reached
    found = near_dedup.near_duplicates_job(spark, odd).collect()
    assert {r["doc_id"]: (r["n_links"], r["class_id"]) for r in found} == {i: (len(links[i]), smallest[i]) for i in texts}


def test_text_likelihood_does_not_depend_on_the_chunks(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("learn", F.col("doc_id") % 7 != 2)
    rows = lambda **sizes: {r["doc_id"]: r for r in language_model.score_texts(docs, "learn", **sizes).collect()}
    whole = rows()
    # Small batches, so that there are many chunks of many slices each, and hash ranges that hold few words.
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 20)
    try:
        parts = rows(chunk_bytes=300_000, range_bytes=10_000)
    finally:
        spark.conf.set(setting, before)
    assert parts.keys() == whole.keys()
    for i, row in parts.items():
        assert row[:5] == whole[i][:5] and row[5:] == pytest.approx(whole[i][5:], rel=1e-9)
