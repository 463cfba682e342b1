"""Remove passages that an earlier document, or an earlier part of the same one, already has.

A passage is a run of ``min_words`` words. Each of its occurrences is compared with the first
one in the corpus, wherever it stands in its text and whatever surrounds it, and a word goes if
a later occurrence covers it. The first occurrence stays.

Listing every run of every text would cost a row per word, so most of them are ruled out
before. Words whose hash ends in zeros are anchors, and the few words from an anchor on are its
fingerprint. Every copy of a passage holds the same ones, so a passage can only occur twice if
all its fingerprints do. That leaves the regions around copied text, and stretches without an
anchor for as long as a passage, which nothing rules out. The runs of a region are cut into
groups by their hashes. Groups that an earlier place has are copies as a whole, and only the
others are compared run by run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.graph import discard, materialize

# The default deletes what repeats for at least fifty words.
MIN_WORDS = 50
# Words of a fingerprint.
PRINT_WORDS = 8
# Words whose hash has these bits at zero are anchors.
ANCHOR_BITS = 0b111
# Runs whose hash has these bits at zero begin a group.
GROUP_BITS = 0b1111


def word_hashes(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(r"\S++"), F.lit(0)), lambda x: F.xxhash64(x))


def _identified(docs: DataFrame) -> DataFrame:
    """``row`` tells texts apart that share a doc_id."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))


def fingerprints(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(print, row, k, before, after): the k-th anchor of a text and the places of those next to it.

    A stretch in which a passage fits between two anchors counts as one without a fingerprint.
    Places are numbers of words from 0. The first anchor follows place -1, and the last one
    comes before the first place that is too near the end for a fingerprint.
    """
    n = min(PRINT_WORDS, min_words)
    longest = min_words - n + 1
    hashed = computed(_identified(docs), "w", word_hashes(F.col("text"))).select("row", "w").filter(F.size("w") >= min_words)
    end = F.size("w") - n + 1
    anchor = lambda i: F.get("w", i).bitwiseAND(ANCHOR_BITS) == 0
    placed = computed(hashed, "a", F.concat(F.array(F.lit(-1)), F.filter(F.sequence(F.lit(0), end - 1), anchor), F.array(end)))
    stretch = F.transform("a", lambda x, i: F.when(F.get("a", i + 1) - x > longest, F.array(x, x + 1)).otherwise(F.array(x)))
    placed = computed(placed, "p", F.flatten(stretch))

    def one(x: Column, i: Column) -> Column:
        text = F.when(anchor(x), F.xxhash64(*[F.get("w", x + j) for j in range(n)]))
        return F.struct(text.alias("print"), i.alias("k"), F.get("p", i - 1).alias("before"), F.get("p", i + 1).alias("after"))

    each = placed.select("row", F.explode(F.transform("p", one)).alias("x")).select("x.print", "row", "x.k", "x.before", "x.after")
    return each.filter("before is not null and after is not null")


def regions(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(row, doc_id, start, w): word hashes of the stretches in which no fingerprint is unique."""
    prints = materialize(fingerprints(docs, min_words), "fingerprints")
    # Stored, so that a very common fingerprint can be spread over tasks in the join.
    common = materialize(prints.groupBy("print").agg(F.count("*").alias("n")).filter("n > 1").select("print"), "common")
    met = prints.join(common, "print").unionByName(prints.filter("print is null")).groupBy("row").agg(F.array_sort(F.collect_set(F.struct("k", "before", "after"))).alias("m"))
    met = materialize(met, "met")
    discard(prints)
    discard(common)
    first = F.filter("m", lambda x, i: F.coalesce(F.get("m", i - 1)["k"] != x["k"] - 1, F.lit(True)))
    last = F.filter("m", lambda x, i: F.coalesce(F.get("m", i + 1)["k"] != x["k"] + 1, F.lit(True)))
    # From the word after the last unique fingerprint to the last word before the next one ends.
    n = min(PRINT_WORDS, min_words)
    spans = F.zip_with(first, last, lambda a, b: F.struct((a["before"] + 1).alias("start"), (b["after"] + n - 1).alias("end")))
    spans = computed(met, "spans", F.filter(spans, lambda s: s["end"] - s["start"] >= min_words)).filter(F.size("spans") > 0)
    texts = _identified(docs).join(spans.select("row", "spans"), "row")
    hashed = computed(texts, "all", word_hashes(F.col("text"))).select("row", "doc_id", "all", F.explode("spans").alias("s"))
    return hashed.select("row", "doc_id", F.col("s.start").alias("start"), F.slice("all", F.col("s.start") + 1, F.col("s.end") - F.col("s.start")).alias("w"))


def groups_of_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(row, doc_id, start, runs, content): hashes of the runs that start from a place on."""
    # Hashes of 2, 4, 8 ... words; two of the longest cover a passage.
    found, n = regions(docs, min_words), 1
    while n < min_words:
        step = min(n, min_words - n)
        pairs = F.transform(F.sequence(F.lit(0), F.size("v") - 1 - step), lambda i: F.xxhash64(F.get("v", i), F.get("v", i + F.lit(step))))
        found = computed(found.withColumnRenamed("w", "v"), "w", pairs).drop("v")
        n += step
    inner = F.filter(F.sequence(F.lit(0), F.size("w") - 1), lambda i: (i > 0) & (F.get("w", i).bitwiseAND(GROUP_BITS) == 0))
    found = computed(found, "cuts", F.concat(F.array(F.lit(0)), inner, F.array(F.size("w"))))

    def group(k: Column) -> Column:
        at, end = F.get("cuts", k), F.get("cuts", k + 1)
        return F.struct((F.col("start") + at).alias("start"), F.transform(F.sequence(at, end - 1), lambda i: F.get("w", i)).alias("runs"))

    each = found.select("row", "doc_id", F.explode(F.transform(F.sequence(F.lit(0), F.size("cuts") - 2), group)).alias("g"))
    return each.select("row", "doc_id", "g.start", "g.runs", F.xxhash64("g.runs").alias("content"))


def repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(row, spans): structs (start, end) of words, without the one at ``end``, that an earlier place has."""
    # Also in one text, a passage doesn't overlap with the one it repeats.
    above = (F.col("p.doc_id") == F.col("doc_id")) & (F.col("p.start") + min_words <= F.col("start"))
    earlier = F.coalesce((F.col("p.doc_id") < F.col("doc_id")) | above, F.lit(False))

    def with_first(found: DataFrame, key: str) -> DataFrame:
        first = found.groupBy(key).agg(F.min(F.struct("doc_id", "start")).alias("p"), F.count("*").alias("n")).filter("n > 1").select(key, "p")
        return found.join(materialize(first, "first"), key, "left")

    groups = materialize(groups_of_runs(docs, min_words), "groups")
    told = materialize(with_first(groups, "content").select("row", "doc_id", "start", F.size("runs").alias("n"), F.when(~earlier, F.col("runs")).alias("runs")), "told")
    discard(groups)
    single = told.filter("runs is not null").select("row", "doc_id", "start", F.posexplode("runs").alias("i", "run"))
    single = single.select("row", "doc_id", (F.col("start") + F.col("i")).alias("start"), "run")
    later = with_first(single, "run").filter(earlier).select("row", "start", F.lit(1).alias("n"))
    found = told.filter("runs is null").select("row", "start", "n").unionByName(later)
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("n") + (min_words - 1)).alias("end"))))
    spans = materialize(found.groupBy("row").agg(spans.alias("spans")), "spans")
    discard(told)
    return spans


def computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is worked out once per row, also where later steps use it often.

    The optimizer copies the expression of a plain column into each place that uses it, even
    into functions that run per array element. It doesn't do so with a generated column.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def deduplicate(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All columns of ``docs``, with repeated passages deleted from ``text``, and n_deleted_words.

    Earlier means a smaller integer ``doc_id``, or further up in the same text. Equal rows are
    one document to this order, and both keep what they share. Null and empty texts stay as
    they are. What is left of a text keeps its characters and order.
    A column ``n_deleted_words`` that ``docs`` already has is replaced.
    """
    found = repeats(docs.select("doc_id", "text").filter("doc_id is not null and text is not null"), min_words)
    marked = docs.withColumn("_row", F.xxhash64("doc_id", "text")).join(found.toDF("_row", "_spans"), "_row", "left")

    # Spans that touch are one. A later start has a later end.
    starts = F.filter("_spans", lambda x, i: F.coalesce(F.get("_spans", i - 1)["end"] < x["start"], F.lit(True)))
    ends = F.filter("_spans", lambda x, i: F.coalesce(F.get("_spans", i + 1)["start"] > x["end"], F.lit(True)))
    marked = computed(marked, "_runs", F.zip_with(starts, ends, lambda a, b: F.struct(a["start"].alias("s"), b["end"].alias("e"))))
    marked = computed(marked, "_words", F.when(F.col("_runs").isNotNull(), F.regexp_extract_all("text", F.lit(r"\s*+\S++\s*+"), F.lit(0))))
    kept = F.transform(
        F.sequence(F.lit(0), F.size("_runs")),
        lambda i: _joined(F.coalesce(F.get("_runs", i - 1)["e"], F.lit(0)), F.coalesce(F.get("_runs", i)["s"], F.size("_words"))),
    )
    deleted = F.aggregate("_runs", F.lit(0), lambda total, r: total + r["e"] - r["s"])
    changed = F.col("_runs").isNotNull()
    left = F.struct(F.when(changed, F.array_join(kept, "")).otherwise(F.col("text")).alias("text"), F.when(changed, deleted).otherwise(0).cast("long").alias("n"))
    marked = computed(marked, "_left", left)
    return marked.select(*[F.col("_left.text") if c == "text" else F.col(c) for c in docs.columns if c != "n_deleted_words"], F.col("_left.n").alias("n_deleted_words"))


def _joined(start: Column, end: Column) -> Column:
    """Words start..end-1 as text."""
    return F.array_join(F.slice("_words", start + 1, end - start), "")
