"""Find personal data by patterns, and terms that give its owner away by co-occurrence.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Each distinct
value is a protected entity. A term that keeps standing near one entity and hardly anywhere
else reveals it even where the value itself is masked. The corpus tells how strongly: of all
contexts with the term, the share that mention the entity. Contexts count once however often
they are copied. Terms beyond the thresholds are spans of kind ``term``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.line_dedup import computed
from marquee.operators.graph import materialize

# Kinds in the order in which spans with one start are listed. A possessive quantifier (++)
# finds the same text as a greedy one here, and needs no stack for long runs. Matches of
# e-mail and IP addresses start where a run of their characters does.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# What a text must contain for a pattern to be tried at all.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}

# Characters on either side of a value that are its context.
CONTEXT = 40
# Words on either side of a term that are its context, about as long.
CONTEXT_WORDS = 6
# A term is disclosing from this share of its contexts on, and in this many at least.
DISCLOSURE, LEAST_CONTEXTS = 0.5, 3
# Common words are ruled out by one in so many documents.
FIRST_LOOK = 16
_TERM = r"[\p{L}\p{N}]{3,}+"


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    d = F.reverse(F.transform(F.split(digits, ""), lambda x: x.cast("int")))
    doubled = F.transform(d, lambda x, i: F.when(i % 2 == 0, x).otherwise(F.when(x > 4, 2 * x - 9).otherwise(2 * x)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        # More than three digits after leading zeros are above 255.
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _placed(kind: str, values: Column, between: Column) -> Column:
    """Structs (start, kind, value) of matches, from them and the texts between them."""
    # The sum runs over pairs, so it is linear in the matches only if it carries the end along.
    steps = F.arrays_zip(F.slice(between, 1, F.size(values)).alias("gap"), values.alias("value"))
    none = F.array().cast("array<struct<start:int,kind:int,value:string>>")
    start = F.struct(F.lit(0).alias("end"), none.alias("found"))

    def add(acc: Column, step: Column) -> Column:
        at = acc["end"] + F.length(step["gap"])
        one = F.struct(at.alias("start"), F.lit(list(PATTERNS).index(kind)).alias("kind"), step["value"].alias("value"))
        found = F.when(_valid(kind, step["value"]), F.concat(acc["found"], F.array(one))).otherwise(acc["found"])
        return F.struct((at + F.length(step["value"])).alias("end"), found.alias("found"))

    return F.aggregate(steps, start, add, lambda acc: acc["found"])


def base_spans(docs: DataFrame) -> DataFrame:
    """doc_id, text (null: empty) and ``base``: structs (start, kind, value) in order.

    ``start`` counts code points from 0, ``kind`` is the position in PATTERNS.
    """
    out = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for kind, pattern in PATTERNS.items():
        there = F.col("text").contains(_NEEDS[kind]) if kind in _NEEDS else F.lit(True)
        out = computed(out, f"_{kind}_text", F.when(there, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
    for kind, pattern in PATTERNS.items():
        values = F.col(f"_{kind}_text")
        out = out.withColumn(f"_{kind}", F.when(F.size(values) > 0, _placed(kind, values, F.split("text", pattern, -1))))
    empty = F.array().cast("array<struct<start:int,kind:int,value:string>>")
    every = F.concat(*[F.coalesce(f"_{kind}", empty) for kind in PATTERNS])
    return computed(out, "base", F.array_sort(every)).select("doc_id", "text", "base")


def _shares(docs: DataFrame, linked: DataFrame) -> DataFrame:
    """(term, share): ``both`` of each linked term by the number of contexts in which it stands in ``docs``."""
    words = computed(docs.select("text"), "w", F.regexp_extract_all(F.lower("text"), F.lit(_TERM), F.lit(0))).select("w")
    near = [k for k in range(-CONTEXT_WORDS, CONTEXT_WORDS + 1) if k]
    placed = F.transform("w", lambda x, i: F.struct(x.alias("term"), F.xxhash64(*[F.get("w", i + F.lit(k)) for k in near]).alias("context")))
    words = words.select(F.explode(placed).alias("x")).select("x.term", "x.context")
    spread = words.join(linked, "term").distinct().groupBy("term", "both").agg(F.count("*").alias("n"))
    return spread.select("term", (F.col("both") / F.greatest("n", "both")).alias("share"))


def disclosing_terms(found: DataFrame, docs: DataFrame | None = None) -> DataFrame:
    """Terms that reveal a protected entity, with ``share``, the strength of the link.

    ``found`` is the output of ``base_spans``. Given the documents it was made from as well,
    their texts are read without looking for spans again.
    """
    docs = found if docs is None else docs
    near = found.filter(F.size("base") > 0).select("text", F.explode("base").alias("b"))
    begin = F.greatest(F.col("b.start") - CONTEXT, F.lit(0))
    before = F.substring("text", begin + 1, F.col("b.start") - begin)
    after = F.substring("text", F.col("b.start") + F.length("b.value") + 1, F.lit(CONTEXT))
    # The words at the outer ends may be cut; they are left out.
    context = F.concat(F.regexp_replace(before, r"^\S*+", ""), F.lit(" "), F.regexp_replace(after, r"\S++$", ""))
    contexts = near.select(F.xxhash64("b.kind", "b.value").alias("entity"), context.alias("context")).distinct()
    terms = contexts.select("entity", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("context"), F.lit(_TERM), F.lit(0)))).alias("term"))
    linked = terms.groupBy("entity", "term").agg(F.count("*").alias("both")).filter(F.col("both") >= LEAST_CONTEXTS)
    linked = materialize(linked.groupBy("term").agg(F.max("both").alias("both")), "linked")
    # More documents can only lower a share. Most linked terms are common words, which a few documents
    # rule out for good, so that their contexts need not be listed over the whole corpus.
    few = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_LOOK)) == 0)
    common = _shares(few, linked).filter(F.col("share") < DISCLOSURE)
    rare = materialize(linked.join(common, "term", "left_anti"), "rare")
    return _shares(docs, rare).filter(F.col("share") >= DISCLOSURE)


def find(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, text, base (see ``base_spans``) and terms (structs start, length).

    Null texts are empty. Terms that lie within a pattern's match are listed as well.
    """
    found = base_spans(docs)
    risky = materialize(disclosing_terms(found, docs), "risky")
    if risky.isEmpty():
        return found.withColumn("terms", F.array().cast("array<struct<start:int,length:int>>"))
    pattern = F.lit(_TERM)
    words = docs.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), pattern, F.lit(0)))).alias("term"))
    # Stored, so that its size is known before the join: while few documents have such terms, no text is shuffled.
    hits = materialize(words.join(risky, "term").groupBy("doc_id").agg(F.collect_set("term").alias("risky")), "hits")
    joined = found.join(hits, "doc_id", "left")
    # Places of the terms: the text is cut at every word, and only risky words are kept.
    values, gaps = F.regexp_extract_all("text", pattern, F.lit(0)), F.split("text", _TERM, -1)
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("found"))

    def add(acc: Column, step: Column) -> Column:
        at = acc["end"] + F.length(step["gap"])
        one = F.array(F.struct(at.alias("start"), F.length(step["value"]).alias("length")))
        kept = F.when(F.array_contains("risky", F.lower(step["value"])), F.concat(acc["found"], one)).otherwise(acc["found"])
        return F.struct((at + F.length(step["value"])).alias("end"), kept.alias("found"))

    steps = F.arrays_zip(F.slice(gaps, 1, F.size(values)).alias("gap"), values.alias("value"))
    places = F.aggregate(steps, start, add, lambda acc: acc["found"])
    none = F.array().cast("array<struct<start:int,length:int>>")
    return joined.withColumn("terms", F.when(F.col("risky").isNotNull(), places).otherwise(none)).drop("risky")


def listed(found: DataFrame) -> DataFrame:
    """Counts by kind, and the spans as kind:start:end in order of start, then kind."""
    names = F.array(*map(F.lit, PATTERNS), F.lit("term"))
    base = F.transform("base", lambda b: F.struct(b["start"], b["kind"], (b["start"] + F.length(b["value"])).alias("end")))
    terms = F.transform("terms", lambda t: F.struct(t["start"], F.lit(len(PATTERNS)).alias("kind"), (t["start"] + t["length"]).alias("end")))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(k: int) -> Column:
        return F.size(F.filter("base", lambda b: b["kind"] == k)).cast("long")

    counts = [count(k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.array_sort(F.concat(base, terms))).alias("spans"))


def mask(found: DataFrame) -> DataFrame:
    """doc_id and text with each value generalised to its kind and each disclosing term removed.

    Takes the output of ``find``. Where spans overlap, the one that starts first is masked
    and the others with it.
    """
    names = F.array(*[F.lit(f"<{kind}>") for kind in PATTERNS])
    base = F.transform("base", lambda b: F.struct(b["start"], (b["start"] + F.length(b["value"])).alias("end"), F.get(names, b["kind"]).alias("mark")))
    terms = F.transform("terms", lambda t: F.struct(t["start"], (t["start"] + t["length"]).alias("end"), F.lit("").alias("mark")))
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))

    def add(acc: Column, s: Column) -> Column:
        apart = s["start"] >= acc["end"]
        more = F.concat(acc["text"], F.substring("text", acc["end"] + 1, s["start"] - acc["end"]), s["mark"])
        return F.struct(F.greatest(acc["end"], s["end"]).alias("end"), F.when(apart, more).otherwise(acc["text"]).alias("text"))

    whole = F.aggregate(F.array_sort(F.concat(base, terms)), start, add, lambda acc: F.concat(acc["text"], F.substring("text", acc["end"] + 1, F.length("text"))))
    return found.select("doc_id", whole.alias("text"))
