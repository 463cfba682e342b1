"""The trie of conversations that begin alike, with what a shared prefix cache saves.

A node stands for a distinct sequence of first turns. The trie is peeled from its deepest
nodes: conversations that end at a depth join the nodes that are left there, each node gets
its figures, its last turn is stripped, and what becomes equal is grouped again one level
further up. So nodes are found and added up in one pass, and a level is a grouped sum that
tasks combine before they shuffle: a first turn that most conversations share moves as
one row per task.
"""

from __future__ import annotations

import hashlib
import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.graph import discard, materialize
from marquee.session import run_dir

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def _node(path: Column) -> Column:
    return F.md5(F.array_join(path, "").cast("binary"))


def _paths(turns: DataFrame, known: DataFrame | None) -> DataFrame:
    """(conv_id, path, sizes): digests of every conversation's turns in order, and their text's bytes."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    step = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    steps = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), step.alias("step"), F.octet_length(text).cast("long").alias("size")).alias("t"))
    paths = steps.filter("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))
    paths = paths.select("conv_id", F.col("t.step").alias("path"), F.col("t.size").alias("sizes"))
    if known is None:
        return paths
    silent = known.select("conv_id").filter("conv_id is not null").distinct().join(paths, "conv_id", "left_anti")
    return paths.unionByName(silent.selectExpr("conv_id", "cast(array() as array<string>) path", "cast(array() as array<bigint>) sizes"))


def _joined_ids(batches):
    """SHA-256 of each node's ids, which come in order; only the running hash is kept."""
    node, running = None, None

    def done():
        return pa.RecordBatch.from_arrays([pa.array([node], pa.string()), pa.array([running.hexdigest()])], names=["node", "ends_sha256"])

    for batch in batches:
        rows = zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
        for name, group in itertools.groupby(rows, key=lambda r: r[0]):
            ids = ",".join(str(i) for _, i in group).encode()
            if name == node:
                running.update(b"," + ids)
                continue
            if node is not None:
                yield done()
            node, running = name, hashlib.sha256(ids)
    if node is not None:
        yield done()


def _single_file(nodes: DataFrame, low: int, high: int) -> int:
    """The least depth from ``low`` on down to which no two nodes at ``high`` become one."""
    count = nodes.count()
    depth = low
    while depth < high and nodes.select(F.slice("path", 1, depth)).distinct().count() < count:
        low, depth = depth + 1, (depth + 1 + high) // 2
    while low < depth:
        middle = (low + depth) // 2
        if nodes.select(F.slice("path", 1, middle)).distinct().count() < count:
            low = middle + 1
        else:
            depth = middle
    return depth


def _above(nodes: DataFrame, top: int, depth: int) -> DataFrame:
    """The nodes at ``depth``, and those above them up to ``top``, which have one child each."""
    rows = nodes.withColumn("depth", F.explode(F.sequence(F.lit(top).cast("long"), F.lit(depth).cast("long"))))
    path = F.slice("path", F.lit(1), F.col("depth").cast("int"))
    once = F.aggregate(F.slice("sizes", F.greatest("depth", F.lit(1)).cast("int"), (depth + 1 - F.col("depth")).cast("int")), F.lit(0).cast("long"), lambda x, y: x + y)
    return rows.select(
        *[F.when(F.col("depth") == top, F.slice(c, 1, top)).alias(c) for c in ("path", "sizes")],
        "conv_id",
        "depth",
        "n_convs",
        F.when(F.col("depth") == depth, F.col("n_children")).otherwise(1).alias("n_children"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * once).alias("saved_tokens"),
        _node(path).alias("node"),
        F.when(F.col("depth") > 0, _node(F.slice("path", F.lit(1), F.greatest(F.col("depth") - 1, F.lit(0)).cast("int")))).alias("parent"),
    )


def build(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    Columns, all long but the last: conv_id, the smallest conversation that starts with the
    node; depth; parent_conv_id, the parent's conv_id (null at the root); n_convs, how many start
    with it; n_children; n_leaves, nodes without children at or below it; saved_tokens, the
    text bytes that need no second reading if each node at or below it is read once; ends_sha256,
    a hash of the comma-joined ids of conversations that end here.

    Turns are ordered by their number, null first, then by role and a hash of the text; a repeated
    row is a further turn. A null role or text is empty. ``known`` may list further conversations
    by conv_id; those without turns end at the root. Rows without a conv_id take no part, and no
    conversation at all gives no node. There is one job per level, but levels at which no conversation
    ends and no nodes meet take one job together, so a few very long conversations cost little.
    The digests of one conversation's turns must fit into a row.
    """
    spark = turns.sparkSession
    paths = materialize(_paths(turns, known), "paths")
    ended = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("sizes").alias("sizes"))
    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    none = [F.lit(0).cast("long").alias(c) for c in figures[1:]]
    ended = materialize(ended.select("path", "sizes", "conv_id", "n_convs", *none), "ended")

    lengths = [r[0] for r in ended.select(F.size("path")).distinct().collect()]
    levels, left, depth = run_dir(spark, "levels"), None, max(lengths, default=0)
    while depth >= 0:
        rows = ended.filter(F.size("path") == depth)
        rows = rows if left is None else rows.unionByName(left)
        nodes = rows.groupBy("path").agg(F.any_value("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in figures])
        top, end = depth, max((x for x in lengths if x < depth), default=0)
        if end < depth - 1:
            nodes = materialize(nodes, "nodes")
            top = _single_file(nodes, end + 1, depth)
        _above(nodes, top, depth).write.parquet(f"{levels}/{depth}")
        one = F.lit(1).cast("long").alias("n_children")
        stripped = [F.slice(c, F.lit(1), F.lit(max(0, top - 1))).alias(c) for c in ("path", "sizes")]
        left = spark.read.parquet(f"{levels}/{depth}").filter(F.col("depth") == top)
        left = left.select(*stripped, "conv_id", "n_convs", one, "n_leaves", "saved_tokens")
        depth = top - 1

    nodes = spark.read.parquet(f"{levels}/*").drop("path", "sizes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ids = paths.select(_node(F.col("path")).alias("node"), "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
    ends = ids.mapInArrow(_joined_ids, "node string, ends_sha256 string")
    discard(ended)
    return (
        nodes.join(parents, "parent", "left")
        .join(ends, "node", "left")
        .select("conv_id", "depth", "parent_conv_id", *figures, F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"))
    )
