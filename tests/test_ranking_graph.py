"""Ranks, graph algorithms, pairs and MinHash against brute-force versions on built inputs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from marquee.operators.graph import connected_components, hops_from, pagerank
from marquee.plans.pairs import co_occurrence


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "person bigint, item bigint")


# A made-up bipartite graph: people 1..40, titles 100..114, one long title, one loner.
EDGES = sorted({(p, t) for t in range(100, 115) for p in random.Random(t).sample(range(1, 40), 3)} | {(p, 200) for p in range(1, 25)} | {(40, 300)})


def _py_costar():
    by_item = defaultdict(set)
    for p, t in EDGES:
        by_item[t].add(p)
    adj = defaultdict(Counter)
    people = {p for p, _ in EDGES}
    for ps in by_item.values():
        for a, b in combinations(sorted(ps), 2):
            adj[a][b] += 1
            adj[b][a] += 1
    return people, adj


def test_components_and_hops(spark):
    people, adj = _py_costar()
    comp = {r["person"]: r["component"] for r in connected_components(_edges(spark, EDGES)).collect()}
    for p in people:
        seen, todo = {p}, [p]
        while todo:
            x = todo.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        assert comp[p] == min(seen)
    hops = {r["person"]: r["hops"] for r in hops_from(_edges(spark, EDGES), 1).collect()}
    dist, frontier = {1: 0}, [1]
    while frontier:
        nxt = []
        for x in frontier:
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    nxt.append(y)
        frontier = nxt
    assert hops == dist


def test_pagerank_fixed_point(spark):
    people, adj = _py_costar()
    ids = sorted(people)
    n = len(ids)
    ix = {p: i for i, p in enumerate(ids)}
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n)
        dangling = sum(r[ix[p]] for p in ids if not adj[p])
        for q in ids:
            w = sum(adj[q].values())
            for p, c in adj[q].items():
                new[ix[p]] += 0.85 * r[ix[q]] * c / w
        new += 0.85 * dangling / n
        r = new
    got = {row["person"]: row["rank"] for row in pagerank(_edges(spark, EDGES)).collect()}
    for p in ids:
        assert abs(got[p] - r[ix[p]]) <= 1e-6 * r[ix[p]]


def test_pagerank_takes_few_rounds(spark, monkeypatch):
    from marquee.operators import graph

    written = []
    keep = graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df, label: written.append(label) or keep(df, label))
    # A chain of people, which plain steps take over a hundred rounds to settle.
    ranks = pagerank(_edges(spark, [(i + j, i) for i in range(12) for j in (0, 1)] + [(99, 99)]))
    assert abs(sum(r["rank"] for r in ranks.collect()) - 1) < 1e-9
    assert len(written) < 70


def test_co_occurrence_matches_pairs(spark):
    people, adj = _py_costar()
    t = spark.createDataFrame(EDGES, "person bigint, movie_id bigint")
    got = {(r["a"], r["b"]): r["movies"] for r in co_occurrence(t.withColumnRenamed("person", "a"), t.withColumnRenamed("person", "b"), "a", "b", 2, True).collect()}
    expected = {(a, b): c for a in adj for b, c in adj[a].items() if a < b and c >= 2}
    assert got == expected


def test_previous_in_group_matches_sorted_python(spark):
    from marquee.operators.sequence import previous_in_group

    rnd = random.Random(5)
    # Made-up rows: one group holds most of them, keys repeat, ties broken by id.
    rows = [(g, rnd.randint(0, 50), i) for i, g in enumerate(["hot"] * 400 + ["a"] * 30 + ["b"])]
    df = spark.createDataFrame(rows, "g string, t long, id long")
    got = {r["id"]: (r["position"], r["prev_id"]) for r in previous_in_group(df, ["g"], "t", ["id"], tiebreak=["id"], buckets=8).collect()}
    by_group = defaultdict(list)
    for g, t, i in rows:
        by_group[g].append((t, i))
    for g, items in by_group.items():
        items.sort()
        for pos, (t, i) in enumerate(items, start=1):
            assert got[i] == (pos, items[pos - 2][1] if pos > 1 else None)


def test_a_long_chain_is_one_component(spark):
    from marquee.operators.graph import connected_components

    edges = spark.createDataFrame([(p, t) for t in range(150) for p in (t, t + 1)] + [(900, 900)], "person long, item long")
    got = {r.person: r.component for r in connected_components(edges).collect()}
    assert got == {p: 0 for p in range(151)} | {900: 900}
