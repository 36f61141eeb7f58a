"""Find personal data by its form, then by the company it keeps.

E-mail addresses, IP addresses, card numbers and phone numbers with a strict
form are found everywhere. These seeds show in which contexts such data stands
("call ... now"). Contexts whose known instances are nearly all of one kind then
vouch for looser candidates of that kind, such as a phone number without its
country code, which vouch for further contexts in turn.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrocube.llm.columns import SPACES, read_table, settled

KINDS = ("email", "ip", "card", "phone")

# A match starts where its run of characters starts, so that a long run without
# a match is read once and not from each of its characters.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(](?:at|AT|@)[\])]\x20?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9A-Za-z])(?<![0-9][\x20-])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![\x20-]?[0-9]|[A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+.])(?<!\+[0-9]\x20)\(?[0-9]{2,5}\)?(?:[\x20/-][0-9]{2,5}){1,4}(?![0-9A-Za-z])",
}
# A character that every strict match of a kind holds: texts without it are not searched.
_NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}


@dataclass(frozen=True)
class Trust:
    """How sure a context must be: its share of trusted values, how many of them, and how many rounds to spread.

    ``doubt`` is what a value not yet trusted counts against a context, where a
    trusted value of another kind counts 1. It is small, as most numbers of a
    telling context may lack the strict form, but not 0: a few phone numbers among
    many dates must not vouch for the dates.
    """

    share: float = 0.9
    values: int = 5
    rounds: int = 2
    doubt: float = 0.02


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        small = lambda part: (F.char_length(F.ltrim(part, F.lit("0"))) <= 3) & (F.coalesce(F.ltrim(part, F.lit("0")).try_cast("int"), F.lit(0)) <= 255)
        return F.forall(F.split(value, r"\.", -1), small)
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """All matches with their place in code points and the words around them.

    ``split`` and ``regexp_extract_all`` cut at the same places, so the lengths
    of the gaps and matches before a match add up to its start.
    """
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<kind:string,start:bigint,end:bigint,value:string,before:string,after:string,strict:boolean>>")
    parts = F.transform(found, lambda value, i: F.struct(value.alias("value"), i.alias("i")))

    def add(gaps: Column) -> Column:
        def step(state: Column, part: Column) -> Column:
            gap, value = F.get(gaps, part["i"]), part["value"]
            start = state["at"] + F.char_length(gap)
            end = start + F.char_length(value)
            span = F.struct(
                F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"),
                F.lower(F.substring_index(F.rtrim(F.right(gap, F.lit(40)), F.lit(SPACES)), " ", -1)).alias("before"),
                F.lower(F.substring_index(F.ltrim(F.left(F.get(gaps, part["i"] + 1), F.lit(40)), F.lit(SPACES)), " ", 1)).alias("after"),
                F.lit(strict).alias("strict"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))
        return F.aggregate(parts, F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans")), step)["spans"]

    spans = F.get(F.transform(F.array(gaps), add), F.lit(0))
    if strict:
        spans = F.filter(spans, lambda span: _valid(kind, span["value"]))
        needed = F.contains(text, F.lit(_NEEDED[kind])) if _NEEDED[kind] else text.rlike("[0-9]{2}|[0-9][ -][0-9]")
    else:
        needed = text.rlike(pattern)
    return F.when(needed, spans).otherwise(empty)


def _spread(spans: DataFrame, trust: Trust) -> DataFrame:
    """Loose values (kind, value) that trusted contexts vouch for."""
    seen = spans.select("kind", "value", "strict", F.explode(F.array(
        F.concat(F.lit("< "), F.col("before")), F.concat(F.lit("> "), F.col("after")))).alias("context"))
    # One edge per context and value, however often the pair occurs.
    edges = settled(seen.where(F.char_length("context") > 2).groupBy("kind", "context", "value")
                    .agg(F.max(F.col("strict").cast("double")).alias("seed")), "context_edges")
    known = edges.where("seed = 0").select("kind", "value").distinct().withColumn("belief", F.lit(0.0))
    for _ in range(trust.rounds):
        # Seeds count in full, loose values by what the last round believed of them.
        weighed = edges.join(known, ["kind", "value"], "left").withColumn("weight", F.greatest("seed", F.coalesce("belief", F.lit(0.0))))
        # Loose values are judged against seeds of every kind: a context that all kinds share says nothing.
        everyone = weighed.groupBy("context").agg(
            F.sum(F.col("weight") + trust.doubt * (1 - F.col("weight"))).alias("all_values"))
        contexts = (weighed.groupBy("kind", "context").agg(F.sum("weight").alias("trusted"))
                    .join(everyone, "context").where((F.col("trusted") >= trust.values) & (F.col("trusted") >= trust.share * F.col("all_values")))
                    .select("kind", "context", (F.col("trusted") / F.col("all_values")).alias("share")))
        known = settled(edges.where("seed = 0").join(contexts, ["kind", "context"])
                        .groupBy("kind", "value").agg(F.max("share").alias("belief")), "vouched_values")
    return known.where(F.col("belief") >= trust.share).select("kind", "value")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", trust: Trust = Trust()) -> DataFrame:
    """``doc_id`` and ``spans`` of personal data in each whole text, one row per input row.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive),
    ``value`` and ``strict`` (found by its form alone). Spans are ordered by start,
    then by kind in the order of ``KINDS``; spans of different kinds may overlap. A
    null or empty text has none. Rows that share an id are searched one by one. An
    empty table gives an empty table.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    strict = F.concat(*(_matches(F.col("text"), kind, STRICT[kind], True) for kind in KINDS))
    loose = F.concat(*(_matches(F.col("text"), kind, LOOSE[kind], False) for kind in KINDS))
    found = (docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
             .select("doc_id", strict.alias("strict"), loose.alias("loose"))
             # A candidate that touches a strict match is the same thing seen twice.
             .select("doc_id", "strict", F.filter("loose", lambda x: ~F.exists(
                 F.col("strict"), lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]))).alias("loose")))
    found = settled(found.withColumn("row", F.monotonically_increasing_id()), "data_candidates")
    vouched = _spread(found.select(F.explode(F.concat("strict", "loose")).alias("span")).select("span.*"), trust)
    added = (found.where(F.size("loose") > 0).select("row", F.explode("loose").alias("span"))
             .select("row", "span", F.col("span.kind").alias("kind"), F.col("span.value").alias("value"))
             .join(vouched, ["kind", "value"]).groupBy("row").agg(F.collect_list("span").alias("added")))
    order = F.array(*map(F.lit, KINDS))
    every = F.concat("strict", F.coalesce("added", F.filter("strict", lambda x: F.lit(False))))
    ranked = F.array_sort(F.transform(every, lambda x: F.struct(
        x["start"].alias("start"), F.array_position(order, x["kind"]).alias("rank"), x["end"].alias("end"),
        x["kind"].alias("kind"), x["value"].alias("value"), x["strict"].alias("strict"))))
    return found.join(added, "row", "left").select("doc_id", F.transform(ranked, lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"),
        x["strict"].alias("strict"))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans are replaced as one, by the first one's kind."""
    def step(state: Column, span: Column) -> Column:
        part = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        new = F.struct(span["end"].alias("at"), F.concat(state["out"], part, F.lit("<"), span["kind"], F.lit(">")).alias("out"))
        longer = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
        return F.when(span["start"] >= state["at"], new).otherwise(longer)

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), F.char_length(text)))
    return F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), step, finish)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how much personal data of each kind stands in it, and where."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    strict = F.filter("spans", lambda x: x["strict"])
    count = lambda kind: F.size(F.filter("spans", lambda x: x["strict"] & (x["kind"] == kind))).cast("long")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS),
                        F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def redact_documents(docs: DataFrame, text_col: str = "text", trust: Trust = Trust()) -> DataFrame:
    """``docs`` with the personal data in their texts replaced by its kind, such as ``<email>``.

    All rows and columns stay; a null text stays null. Texts are recognised by
    their content, so ids may be missing or repeated.
    """
    key = F.struct(F.xxhash64(text_col), F.xxhash64(F.lit(1), text_col), F.char_length(text_col))
    spans = (find_personal_data(docs.select(key.alias("key"), text_col), "key", text_col, trust)
             .where(F.size("spans") > 0).dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("key"), "spans"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key")).join(spans, "key", "left")
    text = F.col("row").getField(text_col)
    return rows.select(*(F.when(F.col("spans").isNull(), text).otherwise(redact(text, F.col("spans"))).alias(c)
                         if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns))
