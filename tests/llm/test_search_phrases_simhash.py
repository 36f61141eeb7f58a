"""Ranked search, phrase mining and SimHash groups against brute force, on made-up texts and the test tables."""

import collections
import math
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from agrocube.llm import phrases, search, simhash

from ..oracle import duck

lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_search(docs, queries, top):
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    held = [(i, collections.Counter(terms(t))) for i, t in docs]
    full = sum(1 for _, c in held if c)
    words, df = sum(sum(c.values()) for _, c in held), collections.Counter(t for _, c in held for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in held:
            m = 50 + 50 * sum(c.values()) * full // words
            score = sum(math.floor(1000 * math.log((2 * full + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_search_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    # Made up for the test: skewed words, ties, empty and null texts, other scripts.
    pool = [f"w{i}" for i in range(40)] + ["Été", "日本", "x-y", "A"]
    text = lambda: " ".join(rng.choice(pool, int(rng.integers(1, 40)), p=(p := 1 / np.arange(1, len(pool) + 1)) / p.sum()))
    docs = [(i, text()) for i in range(400)] + [(i, f"same w3 words w{i % 3}") for i in range(400, 460)] + [(500, None), (501, ""), (502, " -. ")]
    queries = [(i, text()) for i in range(12)] + [(20, None), (21, "unseen"), (22, "w3 W3 w3")]
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 6)
    monkeypatch.setattr(search, "DOCUMENTS_AT_ONCE", 16)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("x")).repartition(5)
    found = search.rank_documents(table, spark.createDataFrame(queries, "item_id int, text string"), top=7)
    assert sorted(map(tuple, found.collect())) == brute_search(docs, queries, 7)
    assert search.rank_documents(table.limit(0), spark.createDataFrame(queries, "item_id int, text string")).collect() == []
    assert search.rank_documents(table, spark.createDataFrame([], "item_id int, text string")).collect() == []


def brute_phrases(rows, least, top):
    f, n = collections.Counter(), collections.Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    longer = collections.defaultdict(int)
    for (lang, *words), a in found.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                longer[(lang, *words[i:i + k])] = max(a, longer[(lang, *words[i:i + k])])
    by_lang = collections.defaultdict(list)
    for p, a in found.items():
        score, _, l, r = min((2_000_000 * a // (f[p[:k + 1]] + f[(p[0], *p[k + 1:])]), k, f[p[:k + 1]], f[(p[0], *p[k + 1:])]) for k in range(1, len(p) - 1))
        if 100 * longer[p] < 80 * a:
            by_lang[p[0]].append((-score, -a, " ".join(p[1:]).encode(), l, r))
    return sorted((lang, rank, p.decode(), -a, l, r, n[lang], -score) for lang, all_ in by_lang.items()
                  for rank, (score, a, p, l, r) in enumerate(sorted(all_)[:top], 1))


def test_phrases_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(6)
    # Made up for the test: words that go together, breaks of every kind, repeated and missing rows.
    pool = ["new york", "New  York", "big\tapple pie", "a b c d", "x", "y", "é", "z.", "q\n", "r, s", "¿no?"]
    rows = [(" ".join(rng.choice(pool, int(rng.integers(0, 30)))), [None, "en", "und", "fr"][i % 4]) for i in range(300)]
    rows += [rows[0]] * 20 + [(None, "en"), (None, None), ("", "de"), ("word" * 5000, "de")]
    monkeypatch.setattr(phrases, "SLICE_BYTES", 3000)
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit(1)).repartition(3)
    found = phrases.collocations(docs, least=8, top=25)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_phrases(rows, 8, 25)
    assert phrases.collocations(docs.limit(0)).collect() == []


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", lower(text).encode())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, radius=4):
    unique = np.unique(np.array(values, np.uint64))
    root = np.arange(len(unique))
    near = np.bitwise_count(unique[:, None] ^ unique[None, :]) <= radius
    while True:
        reached = np.where(near, root[None, :], len(unique)).min(axis=1)
        if (reached == root).all():
            return dict(zip(unique.tolist(), root.tolist()))
        root = reached


def test_near_pairs_equal_all_distances():
    rng = np.random.default_rng(1)
    left = rng.integers(0, 1 << 63, 700, dtype=np.uint64)
    right = np.concatenate([left[:600], rng.integers(0, 1 << 63, 50, dtype=np.uint64), np.zeros(3, np.uint64)])
    for k in range(6):
        right[100 * k:600] ^= np.uint64(1) << rng.integers(0, 64, 600 - 100 * k).astype(np.uint64)
    for radius in (0, 4, 7):
        expected = np.nonzero(np.bitwise_count(left[:, None] ^ right[None, :]) <= radius)
        assert set(zip(*simhash.near_pairs(left, right, radius))) == set(zip(*expected))


def test_blocks_link_values_in_either_order(monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 2)
    values = np.random.default_rng(3).integers(0, 1 << 63, 9, dtype=np.uint64)
    near = values ^ np.uint64(0b111)
    links = {frozenset(pair) for pair in zip(values.tolist(), near.tolist())}

    def linked(left, right):
        table = pa.table({"fp": np.concatenate([left, right]).view(np.int64), "side": [0] * len(left) + [1] * len(right)})
        return {frozenset(edge.values()) for edge in simhash._compare_blocks(table).to_pylist()}

    assert linked(values, near) == linked(near, values) == links
    assert linked(np.concatenate([values, near[::-1]]), near[:0]) == links


@pytest.mark.parametrize("bucket", [8192, 40])
def test_simhash_groups_equal_brute_force(spark, monkeypatch, bucket):
    # Small buckets make every way of dealing them again take part.
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = np.random.default_rng(2)
    base = " ".join(f"word{i}" for i in range(120))
    change = lambda: " ".join(w if rng.random() > 0.03 else f"new{rng.integers(99)}" for w in base.split())
    texts = [change() for _ in range(250)] + [base, base.upper(), None, "", " \n ", "a", "a b c", "A  B\tC", "é " * 9] + [f"own text {i} of its own" for i in range(60)]
    docs = spark.createDataFrame([(1000 - i, t, "x") for i, t in enumerate(texts)] + [(None, base, "x"), (1000, texts[0], "x")], "doc_id long, text string, fp string")
    rows = simhash.near_copies(docs.repartition(4)).collect()
    prints = [brute_fingerprint(t) for t in texts]
    group = components(prints)
    least = {}
    for i, p in enumerate(prints):
        least[group[p]] = min(1000 - i, least.get(group[p], 1000))
    expected = [(1000 - i, f"{p:016x}", least[group[p]]) for i, p in enumerate(prints)]
    expected += [(None, *expected[250][1:]), expected[0]]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, expected))
    assert simhash.near_copies(docs.limit(0)).collect() == []


def test_search_equals_its_sql(spark, sf0001):
    found = search.ranked_search_job(spark, sf0001)
    expected = duck(search.RANKED_SEARCH_SQL, sf0001)
    assert sorted(map(tuple, found.collect())) == sorted(expected.itertuples(index=False, name=None))
