"""Laws of the estimating and learning jobs, checked against exact computations."""

import math
import os
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marquee.plans import approx
from marquee.plans.analytics import _keyword_ids, _movies
from marquee.plans.current import current_cast


def test_minhash_pairs_are_exact_and_complete(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    sets = defaultdict(set)
    for r in current_cast(spark, root).filter("id is not null").select("movie_id", "id").collect():
        sets[r["movie_id"]].add(r["id"])
    big = {m: s for m, s in sets.items() if len(s) >= 5}
    truth = {}
    for a, b in combinations(sorted(big), 2):
        j = len(big[a] & big[b]) / len(big[a] | big[b])
        if j >= 0.8:
            truth[(a, b)] = j
    got = {(r["movie_a"], r["movie_b"]): r["jaccard"] for r in approx.similar_cast_minhash(spark, root).collect()}
    assert all(k in truth and abs(v - truth[k]) < 1e-12 for k, v in got.items())
    assert len(got) >= 0.95 * len(truth)


def test_distinct_and_quantile_estimates(spark, small):
    est = {r["release_year"]: r["actors"] for r in approx.approx_distinct_cast_per_year(spark, small).collect()}
    cast = current_cast(spark, small).filter("id is not null").select("movie_id", "id")
    from marquee.plans.analytics import current_movies_typed

    m = current_movies_typed(spark, small).filter("release_date is not null").select("movie_id", F.year("release_date").alias("y"))
    exact = {r["y"]: r["n"] for r in cast.join(m, "movie_id").groupBy("y").agg(F.count_distinct("id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[y] - exact[y]) <= 0.05 * exact[y] for y in exact)
    for r in approx.approx_runtime_quantiles_by_genre(spark, small).collect():
        runtimes = [
            x["runtime"]
            for x in _movies(spark, small).filter("runtime > 0").select("runtime", F.transform("genres", lambda e: e["name"]).alias("g")).collect()
            if x["g"] and r["genre"] in x["g"]
        ]
        n = len(runtimes)
        assert n == r["movies"]
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert v in runtimes
            assert sum(x < v for x in runtimes) <= q * n + 0.01 * n
            assert sum(x <= v for x in runtimes) >= q * n - 0.01 * n


def test_sample_is_seeded_and_unique(spark, small):
    a = approx.stratified_movie_sample(spark, small).collect()
    b = approx.stratified_movie_sample(spark, small).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    ids = [r["movie_id"] for r in a]
    assert len(ids) == len(set(ids))
