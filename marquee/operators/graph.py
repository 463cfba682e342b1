"""Graph algorithms on a bipartite person-title graph, as iterated DataFrame joins.

The co-star graph links two people who share a title. Its edges are never listed:
every step moves values from people to their titles and back with two joins and two
aggregates, so a title with a very long cast costs one row per cast member instead of
one per pair. Aggregates combine per partition before shuffling, so neither a crowded
title nor a person in many titles lands on a single task whole.

Each round's state is written as a table under the cluster's shared checkpoint folder
and read back. That cuts the lineage (a lost executor costs one round, not the whole
history), and the re-read table carries its real size, so the optimizer's size
estimates do not compound from round to round as they would through ``checkpoint()``.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import delete_dir, made_dirs, run_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def discard(df: DataFrame) -> None:
    """Delete a table made by ``materialize`` that no later step reads."""
    files = df.inputFiles()
    if files:
        root = files[0].rsplit("/", 1)[0]
        label = root.rsplit("/", 1)[1]
        for path in [p for p in made_dirs() if p.endswith("/" + label)]:
            delete_dir(df.sparkSession, path)


def link_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable from each node over ``links`` (a, b).

    Alternates two steps until nothing changes: every node hands the smallest node of its
    neighbourhood first to its larger neighbours, then to its smaller ones. The links shrink
    to one star per component in a number of rounds that grows with the logarithm of the
    component's size, also for long chains. Nodes without links to others are left out.
    """
    def hand_over(pairs: DataFrame) -> DataFrame:
        """Each (u, v) with the smallest node m near u."""
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return pairs.join(least, "u")

    links = links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, before = materialize(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = hand_over(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = hand_over(large)
        small = near.filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(near.select("u", F.col("m").alias("v")))
        new = materialize(small.distinct(), "links")
        now = tuple(new.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        discard(links)
        links = new
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """(person, component) where component is the smallest person id in the component.

    ``edges`` holds distinct (person, item) rows; two people are linked when they share an
    item. Each person is linked to the smallest person of each item, which connects the
    same people with one link per row.
    """
    edges = materialize(edges, "edges")
    first = edges.groupBy("item").agg(F.min("person").alias("a"))
    found = link_components(edges.join(first, "item").select("a", F.col("person").alias("b")))
    return (
        edges.select("person").distinct().join(found.withColumnRenamed("node", "person"), "person", "left")
        .select("person", F.coalesce("component", "person").alias("component"))
    )


def hops_from(edges: DataFrame, source) -> DataFrame:
    """(person, hops): the least number of co-star links from ``source`` to each reachable person."""
    spark = edges.sparkSession
    visited = spark.createDataFrame([(source, 0)], "person bigint, hops int")
    frontier = visited.select("person")
    seen_items = spark.createDataFrame([], "item bigint")
    for h in itertools.count(1):
        items = edges.join(frontier, "person").select("item").distinct().join(seen_items, "item", "left_anti")
        items = materialize(items, "bfs")
        if items.limit(1).count() == 0:
            break
        seen_items = seen_items.unionByName(items)
        people = edges.join(items, "item").select("person").distinct().join(visited.select("person"), "person", "left_anti")
        people = materialize(people, "bfs")
        if people.limit(1).count() == 0:
            break
        visited = materialize(visited.unionByName(people.withColumn("hops", F.lit(h))), "bfs")
        seen_items = materialize(seen_items, "bfs")
        frontier = people
    return visited


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """PageRank of people in the co-star graph weighted by the number of shared items.

    With S_t the sum of rank/W over the people of item t, the weighted inflow of person p
    is sum over p's items of (S_t - rank(p)/W(p)), where W is a person's total link weight.
    People without links spread their rank evenly, as in the usual dangling-node rule. They all
    have one rank, which follows from their number, and every other rank starts from it.

    Links count the same in both directions, so Chebyshev's iteration applies: each round moves
    beyond the plain step by a factor known beforehand, which takes about a third of the rounds.
    Iterates until a plain step changes the ranks by less than ``tol`` in sum. The edges are kept
    by person and by item, so rounds shuffle sums only.
    """
    spark = edges.sparkSession
    size = edges.groupBy("item").agg(F.count(F.lit(1)).alias("d"))
    people = (
        edges.join(size, "item")
        .groupBy("person")
        .agg(F.sum(F.col("d") - 1).alias("w"), F.count(F.lit(1)).alias("k"))
    )
    people = materialize(people, "pagerank")
    n, alone = people.agg(F.count(F.lit(1)), F.count_if(F.col("w") == 0)).first()
    if n == 0:
        return people.select("person", F.lit(0.0).alias("rank"))
    least = (1 - damping) / (n - damping * alone)
    unlinked = people.filter("w = 0").select("person", F.lit(least).alias("rank"))
    if n == alone:
        return unlinked
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_person, by_item = (edges.repartition(parts, key).persist() for key in ("person", "item"))
    ranks = people.filter("w > 0").select("person", "w", "k", F.lit(1.0 / n).alias("rank"), F.lit(0.0).alias("before"))
    held, factor = None, 1.0
    for done in itertools.count(1):
        c = ranks.select("person", (F.col("rank") / F.col("w")).alias("c"))
        s_item = by_person.join(c, "person").groupBy("item").agg(F.sum("c").alias("s"))
        inflow = by_item.join(s_item, "item").groupBy("person").agg(F.sum("s").alias("s"))
        step = F.lit(least) + F.lit(damping) * (F.col("s") - F.col("k") * F.col("rank") / F.col("w"))
        new = ranks.join(inflow, "person").select("person", "w", "k", "rank", "before", step.alias("step"))
        beyond = F.col("before") + F.lit(factor) * (F.col("step") - F.col("before"))
        new = materialize(new.select("person", "w", "k", "rank", "step", beyond.alias("next")), "pagerank")
        delta = new.agg(F.sum(F.abs(F.col("step") - F.col("rank")))).first()[0]
        if held is not None:
            discard(held)
        held, ranks = new, new.select("person", "w", "k", F.col("next").alias("rank"), F.col("rank").alias("before"))
        if delta < tol:
            break
        factor = 1 / (1 - damping**2 * (factor / 4 if done > 1 else 1 / 2))
    by_person.unpersist()
    by_item.unpersist()
    return new.select("person", F.col("step").alias("rank")).unionByName(unlinked)
