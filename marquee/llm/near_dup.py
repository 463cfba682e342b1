"""Near-duplicate documents by MinHash with tensored banding.

A document is its set of distinct word shingles. Two documents are linked when the Jaccard
similarity of their sets reaches a threshold, and linked documents form groups.

Locality-sensitive hashing needs many tables to miss no similar pair, and each table needs
a key of several minhashes. Here two small collections of T short keys each are computed,
and table (i, j) uses key i of the first with key j of the second: T * T tables from 2 * T
keys. A pair meets in some table when it shares a key in both collections, so documents
whose keys in the first collection are all unique never enter the tables. A first key that very many
documents share is one table by itself: split by the second keys, it would list each of them in T
tables, and they would still be crowded.

Documents with equal sets are one from the start. In every table a pivot gathers the
documents similar to it, so a large group of copies costs one comparison per member and
round. When pivots find nothing more, documents that still share a table but no group are told
apart by what sets them off from the words they have in common (``candidates``), so no pair that
meets in a table is left out, and a crowd of documents a little below the threshold does not cost
a comparison of each with each. Links count only after a comparison of the full sets.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import WordHashes, grams, mix, slices, texts
from marquee.operators.graph import discard, link_components, materialize

SHINGLE_WORDS = 5
# Keys per collection and minhashes per key. A pair shares no table with a probability of
# 0.0007 at similarity 0.8 and 0.00002 at 0.85; at 0.5 it shares one with 0.22.
KEYS, KEY_HASHES = 20, 5
# A key that more documents share is one table by itself.
CROWD = 40
# Pairs whose minhashes agree in few places are not compared in full. A pair just similar
# enough is left out by that with at most this probability.
MISSED = 0.0001


def shingle_set(hashes: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct n-word shingles; with fewer words, of the whole sequence."""
    return np.unique(grams(hashes, min(n, len(hashes)))) if len(hashes) else hashes


def _sets(batches, doc_id: str, text: str):
    words = WordHashes()
    for batch in (part for whole in batches for part in slices(whole, text)):
        ids = batch.column(doc_id).to_pylist()
        for i, body in zip(ids, texts(batch, text), strict=True):
            yield i, shingle_set(words.array(body.lower().split()))


def signatures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, its keys, and a byte of each minhash.

    Null and empty texts have size 0 and no keys.
    """
    # Shingle hashes are scrambled already, so that a product with an odd number puts them in a new order.
    factors = np.random.default_rng(7).integers(0, 2**64, (2 * KEYS * KEY_HASHES, 1), dtype=np.uint64) | np.uint64(1)

    def run(batches):
        rows = []
        for i, found in _sets(batches, doc_id, text):
            if len(found):
                parts = [(found[k : k + 1024] * factors).min(axis=1) for k in range(0, len(found), 1024)]
                least = np.minimum.reduce(parts)
                keys = grams(least, KEY_HASHES)[::KEY_HASHES].view(np.int64)
                digest = int(found.sum().view(np.int64)), int(mix(found).sum().view(np.int64))
                rows.append((i, len(found), *digest, keys, least.astype(np.uint8).view(np.int8)))
            else:
                rows.append((i, 0, 0, 0, [], []))
            if len(rows) == 2000:
                yield _signed(rows)
                rows = []
        yield _signed(rows)

    return docs.select(doc_id, text).mapInArrow(run, "doc_id long, n_shingles long, sum1 long, sum2 long, keys array<long>, least array<byte>")


def _signed(rows) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 6
    kinds = [pa.int64()] * 4 + [pa.list_(pa.int64()), pa.list_(pa.int8())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["doc_id", "n_shingles", "sum1", "sum2", "keys", "least"])


def tables(sets: DataFrame) -> DataFrame:
    """(table, doc_id) for every table in which the document may meet another one."""
    first = F.transform(F.slice("keys", 1, KEYS), lambda key, i: F.xxhash64(i, key))
    second = F.transform(F.slice("keys", KEYS + 1, KEYS), lambda key, i: F.xxhash64(i, key))
    keys = sets.select("doc_id", F.explode(first).alias("one"))
    shared = keys.groupBy("one").agg(F.count("*").alias("n")).filter("n > 1")
    keys = materialize(keys.join(shared, "one"), "keys")
    met = keys.filter(F.col("n") <= CROWD).join(sets.select("doc_id", second.alias("other")), "doc_id")
    entries = met.select("doc_id", F.explode(F.transform("other", lambda x: F.xxhash64("one", x))).alias("table"))
    entries = materialize(entries, "tables")
    used = entries.groupBy("table").agg(F.count("*").alias("n")).filter("n > 1").select("table")
    crowded = keys.filter(F.col("n") > CROWD).select("one", "doc_id")
    several = materialize(entries.join(used, "table").union(crowded), "tables")
    discard(entries)
    discard(keys)
    return several


def least_agreeing(percent: int) -> int:
    """The most agreeing minhashes to ask for without missing more than MISSED of the pairs."""
    n, p, below = 2 * KEYS * KEY_HASHES, percent / 100, 0.0
    for k in range(n):
        below += math.comb(n, k) * p**k * (1 - p) ** (n - k)
        if below > MISSED:
            return k
    return n


def confirm(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    agreeing = F.size(F.filter(F.zip_with("least_a", "least_b", lambda x, y: x == y), lambda same: same))
    common = F.size(F.array_intersect("set_a", "set_b")).cast("long")
    one = full.select(F.col("doc_id").alias("a"), F.col("least").alias("least_a"), F.col("shingles").alias("set_a"))
    two = full.select(F.col("doc_id").alias("b"), F.col("least").alias("least_b"), F.col("shingles").alias("set_b"))
    likely = (
        pairs.join(one.drop("set_a"), "a").join(two.drop("set_b"), "b").filter(agreeing >= least_agreeing(percent)).select("a", "b")
    )
    both = likely.join(one.drop("least_a"), "a").join(two.drop("least_b"), "b")
    return both.filter(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def candidates(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all similar documents of different components in a cluster.

    ``members`` holds (doc_id, component, cluster). The centre of a cluster is the set of
    shingles that most members have, and each member is described by its difference from
    it: what it adds and what it lacks. Two sets differ by exactly as much as their
    differences from the centre do, so similar documents either both lie near the centre
    or share a part of those differences.

    * Documents near the centre are all similar to the one nearest to it, and only that
      one is paired with them.
    * Others share one of the rarest elements of their differences, early enough in the
      order of rarity to leave room for the rest that they must share. Members that
      differ from the centre in ways of their own therefore meet nobody.
    """
    over, under = 100 + percent, 100 - percent
    sets = members.join(full.select("doc_id", "shingles"), "doc_id")
    total = members.groupBy("cluster").agg(F.count("*").alias("members"))
    counts = sets.select("cluster", F.explode("shingles").alias("s")).groupBy("cluster", "s").agg(F.count("*").alias("n"))
    counts = materialize(counts.filter("n > 1").join(total, "cluster"), "counts")
    # At most twice as long as the cluster's average set.
    centre = counts.filter("2 * n > members").groupBy("cluster").agg(F.collect_list("s").alias("centre"))

    common = F.coalesce("centre", F.array().cast("array<long>"))
    apart = F.concat(F.array_except("shingles", common), F.array_except(common, "shingles"))
    apart = sets.join(centre, "cluster", "left").select(
        "cluster", "component", "doc_id", F.size("shingles").cast("long").alias("size"), apart.alias("apart")
    )
    # a and b are similar when over * (elements in one difference only) <= under * (size_a + size_b),
    # or far_a + far_b <= 2 * over * (elements in both differences).
    apart = materialize(apart.withColumn("far", over * F.size("apart") - under * F.col("size")), "apart")
    nearest = apart.groupBy("cluster").agg(F.min(F.struct("far", "doc_id", "component")).alias("p")).filter("p.far <= 0")
    near = apart.join(nearest, "cluster").filter("component <> p.component and far + p.far <= 0")
    near = near.select(F.col("p.doc_id").alias("a"), F.col("doc_id").alias("b"))

    own = ["cluster", "component", "doc_id", "size", "far"]
    rarity = counts.select("cluster", "s", F.least("n", F.col("members") - F.col("n")).alias("n"))
    each = apart.select(*own, F.xxhash64("apart").alias("text"), F.explode("apart").alias("s")).join(rarity, ["cluster", "s"], "left")
    order = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "s"))).alias("apart")
    # An element shared by two similar sets comes after at most this many that only one has.
    first = F.slice("apart", F.lit(1), F.expr(f"int(size * {under} div {percent}) + 1"))
    rare = each.groupBy(*own, "text").agg(order).select(*own, F.size("apart").alias("left"), F.posexplode(first).alias("i", "e"))
    rare = rare.filter("e.n > 1").select(*own, "e.s", (F.col("left") - F.col("i")).alias("left"))
    rare = materialize(rare, "rare")
    pairs = rare.alias("x").join(rare.alias("y"), ["cluster", "s"]).filter(
        "x.component < y.component and 100 * least(x.size, y.size) >= "
        f"{percent} * greatest(x.size, y.size) and {2 * over} * least(x.left, y.left) >= x.far + y.far"
    )
    return near.unionByName(pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))).distinct()


def groups(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest document reachable over links.

    Documents are linked when 100 * common shingles >= ``percent`` * shingles in either.
    ``doc_id`` must be an integer; rows that repeat an id are one document per distinct
    text. Texts without words have no links.
    """
    signed = materialize(signatures(docs, doc_id, text), "signed")
    same = ["n_shingles", "sum1", "sum2"]
    sets = signed.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.first("keys").alias("keys"), F.first("least").alias("least"))
    sets = materialize(sets, "sets")
    entries = tables(sets)

    # Full sets of the documents that share a table with another one.
    wanted = entries.select("doc_id").distinct().join(sets, "doc_id")

    def full_sets(batches):
        words = WordHashes()
        for batch in (part for whole in batches for part in slices(whole, "text")):
            found = [shingle_set(words.array(x.lower().split())).view(np.int64) for x in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "least", "shingles"])

    bodies = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    full = wanted.select("doc_id", "least").join(bodies, "doc_id").select("doc_id", "least", "text")
    full = full.mapInArrow(full_sets, "doc_id long, least array<byte>, shingles array<long>")
    # Dealt by document once, so that no round moves the sets again.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    full = full.repartition(parts, "doc_id").persist(StorageLevel.DISK_ONLY)

    alone = materialize(wanted.select("doc_id", F.col("doc_id").alias("component")), "labels")
    label, links, live = alone, None, entries
    for turn in itertools.count():
        # A member of the first group in each table, another one each round, against the rest.
        # Tables that hold a single group are done and take no part in later rounds.
        labelled = live.join(label, "doc_id")
        pivot = F.min(F.struct("component", F.xxhash64("doc_id", F.lit(turn)), "doc_id")).alias("p")
        open_ = labelled.groupBy("table").agg(pivot, F.max("component").alias("hi")).filter("p.component < hi").select("table", "p")
        rest = materialize(labelled.join(open_, "table"), "live")
        if turn:
            discard(live)
        live = rest.select("table", "doc_id")
        met = rest.select(F.col("p.doc_id").alias("a"), F.col("doc_id").alias("b"), "component", "p")
        new = materialize(confirm(met.filter("component <> p.component").select("a", "b").distinct(), full, percent), "links")
        if new.isEmpty():
            break
        links = new if links is None else links.unionByName(new)
        label = _relabel(alone, links)

    # Documents that share a table, directly or through others, form a cluster.
    clusters = link_components(met.select("a", "b")).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    rest = materialize(candidates(materialize(clusters.join(label, "doc_id"), "clusters"), full, percent), "candidates")
    new = materialize(confirm(rest, full, percent), "links")
    if not new.isEmpty():
        label = _relabel(alone, new if links is None else links.unionByName(new))
    full.unpersist()
    found = sets.select("doc_id", *same).join(label, "doc_id").drop("doc_id")
    own = sets.select(*same, F.col("doc_id").alias("own"))
    return signed.join(own, same, "left").join(found, same, "left").select("doc_id", "n_shingles", F.coalesce("component", "own", "doc_id").alias("component_id"))


def _relabel(alone: DataFrame, links: DataFrame) -> DataFrame:
    found = link_components(links).withColumnRenamed("node", "doc_id")
    joined = alone.drop("component").join(found, "doc_id", "left")
    return materialize(joined.select("doc_id", F.coalesce("component", "doc_id").alias("component")), "labels")
