"""Judge text quality by rules that vote, weighted by how reliable each turns out to be.

Requiring every rule to pass loses good text to the weakest rule. Here each rule
votes good, votes bad or abstains. Expectation-maximisation over the vote
patterns of the whole corpus estimates how often each rule says "good" of good
text and "bad" of bad text, without any labels, and every document gets the
probability that it is good given its votes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrocube.llm.columns import SPACES, UPPER, read_table, settled

SYMBOLS = "#*$%&|<>"
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good_max`` of a measure, bad from ``bad_min`` on, and abstains between."""

    name: str
    measure: str
    good_max: float
    bad_min: float


# Each kind of bad text should move at least two rules: agreement is what tells
# a reliable rule from an unreliable one. Measures are SQL expressions over the columns of text_measures.
RULES = (
    Rule("symbols", "n_symbols / n_words", 0.02, 0.1),
    Rule("repeated_words", "n_repeat_words / n_words", 0.2, 0.5),
    Rule("repeated_lines", "n_dup_lines / n_text_lines", 0.1, 0.3),
    Rule("capitals", "n_capitals / word_chars", 0.1, 0.3),
    Rule("exclamations", "n_exclamations / n_words", 0.05, 0.2),
    Rule("marks", "n_marks / word_chars", 0.06, 0.1),
    Rule("digits", "n_digits / word_chars", 0.1, 0.3),
    Rule("long_words", "word_chars / n_words", 9.0, 14.0),
)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times inside ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column, count: Column) -> Column:
    """Words that lie in a run of three words found at least twice in the text.

    Each run's hash is packed with its position into one number; after sorting,
    equal runs are neighbours. The position takes only the bits it needs.
    """
    bits = F.length(F.bin(count))

    def covered(at: Column) -> Column:
        return F.aggregate(
            F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))).cast("long")),
            F.lit(0).cast("long"), lambda total, x: total + x)

    def positions(runs: Column, width: Column) -> Column:
        run = lambda x: F.call_function("shiftright", x, width)
        twice = F.filter(runs, lambda x, i: (run(x) == run(F.get(runs, i + 1))) | (run(x) == run(F.get(runs, i - 1))))
        return F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), width) - 1)))

    def hashes(width: Column) -> Column:
        return F.sort_array(F.transform(
            F.sequence(F.lit(0), count - 3),
            lambda i: F.call_function("shiftleft", F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), width)
            .bitwiseOR(i.cast("long"))))

    found = _let(bits, lambda width: _let(hashes(width), lambda runs: _let(positions(runs, width), covered)))
    return F.when(count >= 4, found).otherwise(F.lit(0).cast("long"))


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text: words, characters in words, symbols, repeated lines and words, and more.

    Words are runs of characters other than white space (U+0020, U+0009 to
    U+000D). A null text has no words. ``n_dup_lines`` counts lines with a word
    that equal an earlier line; ``n_repeat_words`` the words in three-word runs
    that occur at least twice, the first occurrence included.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    left = lambda characters: F.char_length(F.translate("text", characters, ""))
    length = F.char_length("text")
    words = F.split(F.btrim("text", F.lit(SPACES)), r"[\x20\x09-\x0D]+", -1)
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    counts = _let(words, lambda w: _let(F.when(F.get(w, F.lit(0)) == "", 0).otherwise(F.size(w)), lambda n: F.struct(
        n.cast("long").alias("n_words"), _repeat_words(w, n).alias("n_repeat_words"))))
    by_line = _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_text_lines"),
                                             (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return (docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
            .select("doc_id", counts.alias("words"), by_line.alias("lines"),
                    left(SPACES).cast("long").alias("word_chars"),
                    (length - left(SYMBOLS)).cast("long").alias("n_symbols"),
                    (length - left(UPPER)).cast("long").alias("n_capitals"),
                    (length - left("0123456789")).cast("long").alias("n_digits"),
                    (length - left("!")).cast("long").alias("n_exclamations"),
                    (length - left(MARKS)).cast("long").alias("n_marks"))
            .select("doc_id", "words.*", "lines.*", "word_chars", "n_symbols", "n_capitals", "n_digits", "n_exclamations",
                    "n_marks"))


def vote(rule: Rule) -> Column:
    """1 for good, 0 for bad, null to abstain; a text without words gets no votes."""
    measure = F.expr(f"CASE WHEN n_words > 0 THEN {rule.measure} END")
    return F.when(measure <= rule.good_max, 1).when(measure >= rule.bad_min, 0)


@dataclass(frozen=True)
class VoteModel:
    """Share of good text, and per rule the chance of a "good" vote on good and on bad text."""

    prior: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def probability(self, votes: list[int | None]) -> float:
        odds = math.log(self.prior / (1 - self.prior))
        for v, good, bad in zip(votes, self.on_good, self.on_bad):
            if v is not None:
                odds += math.log(good / bad) if v else math.log((1 - good) / (1 - bad))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, odds))))


def fit_votes(patterns: list[tuple[list[int | None], int]], rules: int, rounds: int = 200) -> VoteModel:
    """Expectation-maximisation over (votes, number of documents) pairs.

    Starts from rules that are seldom wrong about good text. Counts are smoothed
    so that no rule is ever taken as infallible.
    """
    model = VoteModel(0.8, (0.95,) * rules, (0.6,) * rules)
    for _ in range(rounds):
        total = good_total = 0.0
        good, bad = [[1.9, 2.0] for _ in range(rules)], [[1.2, 2.0] for _ in range(rules)]
        for votes, n in patterns:
            p = model.probability(votes)
            total, good_total = total + n, good_total + n * p
            for j, v in enumerate(votes):
                if v is not None:
                    good[j][0] += n * p * v
                    good[j][1] += n * p
                    bad[j][0] += n * (1 - p) * v
                    bad[j][1] += n * (1 - p)
        new = VoteModel((good_total + 1.6) / (total + 2), tuple(a / b for a, b in good), tuple(a / b for a, b in bad))
        moved = max(abs(a - b) for a, b in zip((new.prior, *new.on_good, *new.on_bad), (model.prior, *model.on_good, *model.on_bad)))
        model = new
        if moved < 1e-7:
            break
    return model


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES, threshold: float = 0.5) -> DataFrame:
    """The measures of every text, the ``quality`` probability its votes give, and ``good`` (at least ``threshold``).

    The model is fitted on the counts of distinct vote patterns over all rows (at
    most 3 to the number of rules). A text without words has no votes and gets
    the overall share of good text. An empty table gives an empty table.
    """
    measures = settled(text_measures(docs, id_col, text_col), "text_measures")
    votes = [vote(rule).alias(f"vote_{rule.name}") for rule in rules]
    names = [f"vote_{rule.name}" for rule in rules]
    seen = measures.select(*votes).groupBy(*names).agg(F.count("*").alias("n")).collect()
    model = fit_votes([([row[name] for name in names], row["n"]) for row in seen], len(rules))
    odds = F.lit(math.log(model.prior / (1 - model.prior)))
    for name, good, bad in zip(names, model.on_good, model.on_bad):
        odds = odds + F.when(F.col(name) == 1, math.log(good / bad)).when(F.col(name) == 0, math.log((1 - good) / (1 - bad))).otherwise(0.0)
    return (measures.select("*", *votes).withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("good", F.col("quality") >= threshold))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line counts of every document, two hard limits, and whether the rules' weighted votes keep it."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (judge_quality(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "quality"))
