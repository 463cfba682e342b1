"""Mine hard negatives: rows of another label that are close to an anchor, but not too close.

Closeness is the inner product, and the search is exact. Vectors get one more component that
brings them all to the same length; then a large inner product is a small distance, which a
cover tree can search. Every node of the tree stands for rows within its covering radius, so
the distance to its centre bounds their inner products from both sides.

The first level of the tree is spread over the cluster: rows go to the nearest of a few
centres, and large cells are cut into blocks of bounded size. A task holds one block, builds
the levels below it and searches them for the anchors that are sent there. An anchor looks
into its own cell first, and then only into cells that can still improve what it found.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.graph import materialize

BLOCK_ROWS = 2048
LEAF_ROWS = 32
# Centres are chosen among all rows by a hash of their id; their number is bounded, as tasks hold them all.
MOST_CENTRES = 1024
# Anchors that meet a block in one task.
ANCHORS_AT_ONCE = 20_000

LEAST, MOST = -(2**62), 2**62


def _matrix(column, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width))
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False) if len(column) else np.empty(0)
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(column)
    return out


class CoverTree:
    """Rows by inner product. Each node offers its children's centres, which are rows themselves."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.square = norms.max(initial=0)
        self.points = np.column_stack([vectors, np.sqrt(self.square - norms)])
        self.root = self._grow(np.arange(len(vectors)))

    def _grow(self, rows: np.ndarray):
        """(centres, those with rows below them, their covering radii, their nodes) over ``rows``."""
        radius = 0.0
        if len(rows) > LEAF_ROWS:
            products = self.points[rows] @ self.points[rows].T
            apart = np.sqrt(np.maximum(0, 2 * (self.square - products)))
            radius = apart[0].max() / 2
        if not radius:
            return rows, np.empty(0, np.int64), np.empty(0), []
        centres, inner, radii, children, left = [], [], [], [], np.arange(len(rows))
        while len(left):
            away = apart[left[0], left]
            away[0] = 0
            inside = away <= radius
            below = left[inside][1:]
            if len(below):
                inner.append(len(centres))
                radii.append(away[inside].max())
                children.append(self._grow(rows[below]))
            centres.append(rows[left[0]])
            left = left[~inside]
        return np.array(centres), np.array(inner, np.int64), np.array(radii), children

    def search(self, query: np.ndarray, windows: np.ndarray, k: int, allowed: np.ndarray, ids: np.ndarray):
        """(window, row, score) of the first ``k`` allowed rows in each window (least, most) of scores."""
        least, most = windows[:, 0].copy(), windows[:, 1]
        length = query @ query + self.square
        rows, scores = np.empty(0, np.int64), np.empty(0)
        queue, number = [(-math.inf, 0, self.root)], 0
        while queue:
            bound, _, (centres, inner, radii, children) = heapq.heappop(queue)
            if -bound < least.min():
                break
            found = self.vectors[centres] @ query
            take = allowed[centres] & (found >= least.min()) & (found <= most.max())
            if take.any():
                rows, scores = np.append(rows, centres[take]), np.append(scores, found[take])
                order = np.lexsort((ids[rows], -scores))
                rows, scores = rows[order], scores[order]
                begin = np.searchsorted(-scores, -most)
                keep = np.zeros(len(rows), bool)
                for i, at in enumerate(begin):
                    keep[at : at + k] = True
                    if at + k <= len(rows):
                        least[i] = max(least[i], scores[at + k - 1])
                rows, scores = rows[keep], scores[keep]
            away = np.sqrt(np.maximum(0, length - 2 * found[inner]))
            slack = 1e-9 * length + 0.5
            upper = (length - np.maximum(0, away - radii) ** 2) / 2 + slack
            lower = (length - (away + radii) ** 2) / 2 - slack
            useful = ((upper[:, None] >= least) & (lower[:, None] <= most)).any(axis=1)
            for i in np.flatnonzero(useful):
                number += 1
                heapq.heappush(queue, (-upper[i], number, children[i]))
        for i, (low, high) in enumerate(windows):
            inside = np.flatnonzero((scores >= low) & (scores <= high))[:k]
            for row, score in zip(rows[inside], scores[inside], strict=True):
                yield i, row, int(score)


class Index:
    """Rows (id, label, vector) in blocks around centres."""

    def __init__(self, rows: DataFrame):
        rows = materialize(rows, "vectors")
        count, self.width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
        chosen = rows.orderBy(F.xxhash64("id"), "id").limit(min(MOST_CENTRES, count // BLOCK_ROWS + 1)).select("vector")
        self.centres = centres = _matrix(chosen.toArrow().column(0), self.width)
        width = self.width

        def assign(batches):
            for batch in batches:
                vectors = _matrix(batch.column("vector"), width)
                square = (vectors**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * vectors @ centres.T
                cell = square.argmin(1) if len(vectors) else np.empty(0, np.int64)
                away = np.sqrt(np.maximum(0, square[np.arange(len(cell)), cell]))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell, pa.int32()), pa.array(away, pa.float64())], names=[*batch.schema.names, "cell", "away"]
                )

        schema = "id long, label string, vector array<double>, cell int, away double"
        self.rows = materialize(rows.select("id", "label", "vector").mapInArrow(assign, schema), "cells")
        self.cells = {r.cell: (r.radius, -(-r.n // BLOCK_ROWS)) for r in self.rows.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("n")).collect()}

    def _visit(self, asked: DataFrame, k: int, alike: bool, home: bool, parts: int) -> DataFrame:
        """What the anchors' own cells hold, or all other cells that their windows reach."""
        centres, cells, width = self.centres, self.cells, self.width
        radii = np.array([cells.get(i, (-1, 0))[0] for i in range(len(centres))])

        def route(batches):
            for batch in batches:
                vectors = _matrix(batch.column("vector"), width)
                score = vectors @ centres.T
                near = ((centres**2).sum(1) - 2 * score).argmin(1) if len(vectors) else []
                at, to, slot = [], [], []
                reach = np.sqrt((vectors**2).sum(1))[:, None] * radii * (1 + 1e-9) + 0.5
                for i, windows in enumerate(batch.column("windows").to_pylist()):
                    own = np.arange(len(centres)) == near[i]
                    meets = np.zeros(len(centres), bool)
                    for w in windows:
                        meets |= (score[i] + reach[i] >= w["least"]) & (score[i] - reach[i] <= w["most"])
                    for cell in np.flatnonzero(meets & (own == home) & (radii >= 0)):
                        for block in range(cells[cell][1]):
                            at.append(i)
                            to.append(cell)
                            slot.append(block)
                sent = batch.take(pa.array(at, pa.int64()))
                yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(to, pa.int32()), pa.array(slot, pa.int32())], names=[*sent.schema.names, "cell", "block"])

        def search(held: pa.Table, sent: pa.Table) -> pa.Table:
            found = []
            if held.num_rows and sent.num_rows:
                tree = CoverTree(_matrix(held.column("vector"), width))
                ids, labels = held.column("id").to_numpy(), np.array(held.column("label").to_pylist(), object)
                queries = _matrix(sent.column("vector"), width)
                for anchor, label, query, windows in zip(sent.column("id").to_pylist(), sent.column("label").to_pylist(), queries, sent.column("windows").to_pylist(), strict=True):
                    allowed = ((labels == label) == alike) & (ids != anchor)
                    ranges = np.array([(w["least"], w["most"]) for w in windows], float)
                    found += [(anchor, i, int(ids[row]), score) for i, row, score in tree.search(query, ranges, k, allowed, ids)]
            columns = list(zip(*found, strict=True)) or [[]] * 4
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["anchor", "window", "id", "score"])

        place = "cell int, block int"
        sent = asked.mapInArrow(route, f"id long, label string, vector array<double>, windows array<struct<least:long,most:long>>, {place}")
        sent = sent.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
        blocks = F.element_at(F.create_map(*[F.lit(x) for cell, (_, n) in cells.items() for x in (cell, n)]), F.col("cell")) if cells else F.lit(1)
        held = self.rows.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        held = held.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("part", F.col("part").cast("long"))
        by = ["cell", "block", "part"]
        return held.groupBy(*by).cogroup(sent.groupBy(*by)).applyInArrow(search, "anchor long, window int, id long, score long")

    def nearest(self, asked: DataFrame, k: int, alike: bool) -> DataFrame:
        """(anchor, window, id, score, rank): the first ``k`` rows in each of an anchor's windows,
        among rows of its own label if ``alike``, else among all others."""
        best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")

        def first(found: DataFrame) -> DataFrame:
            return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

        parts = asked.count() // ANCHORS_AT_ONCE + 1
        near = materialize(first(self._visit(asked, k, alike, True, parts)), "near")
        full = near.filter(F.col("rank") == k).groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("window", "score"))).alias("full"))
        raised = F.transform("windows", lambda w, i: F.struct(F.coalesce(F.try_element_at("full", i), w["least"]).alias("least"), w["most"].alias("most")))
        asked = asked.join(full.withColumnRenamed("anchor", "id"), "id", "left").select("id", "label", "vector", raised.alias("windows"))
        return materialize(first(near.drop("rank").unionByName(self._visit(asked, k, alike, False, parts))), "nearest")


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` and ``anchors`` hold vec_id, label and embedding. Components are multiplied by
    ``scale`` and rounded down, and a score is the integer inner product with the anchor. An
    anchor's positives are the ``positives`` rows of its label with the highest scores. For each
    of them, the ``negatives`` highest rows of other labels follow whose score lies between
    ``low`` and ``high`` percent of the positive's. Ties go to the smaller vec_id.

    Rows without vec_id, label or embedding, or with a null or non-finite component, take no part.
    Shorter vectors are filled up with zeros. Of anchors that share an id one is taken; other rows
    that do count each, but never for the anchor with the same id. Scores are exact up to 2**53.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("e"))
        whole = F.forall("e", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return df.dropna().filter(whole).select("id", "label", F.transform("e", lambda x: F.floor(x * scale).cast("double")).alias("vector"))

    index = Index(usable(rows))
    every = F.array(F.struct(F.lit(LEAST).alias("least"), F.lit(MOST).alias("most")))
    one = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    asked = materialize(one, "anchors")
    close = index.nearest(asked.withColumn("windows", every), positives, alike=True)
    # A negative positive score leaves no room between its own percentages.
    ranked = F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("close")
    close = close.filter("score >= 0").groupBy("anchor").agg(ranked).withColumnRenamed("anchor", "id")
    close = materialize(close, "positives")
    window = F.expr(f"transform(close, p -> struct((p.score * {low} + 99) div 100 as least, p.score * {high} div 100 as most))")
    far = index.nearest(asked.join(close.select("id", window.alias("windows")), "id"), negatives, alike=False)
    found = far.join(close.withColumnRenamed("id", "anchor"), "anchor").withColumn("p", F.element_at("close", F.col("window") + 1))
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("p.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("p.score").alias("positive_score"), F.col("score").alias("negative_score")
    )
