"""Estimates for dashboards over large volumes: sketches, a seeded sample and MinHash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.analytics import _genre_names, _keyword_ids, _movies, current_movies_typed
from marquee.plans.current import current_cast

# HyperLogLog++ relative standard deviation; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_cast_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct actors per release year, from a HyperLogLog++ sketch per year."""
    cast = current_cast(spark, root).filter(F.col("id").isNotNull()).select("movie_id", "id")
    m = current_movies_typed(spark, root).filter(F.col("release_date").isNotNull()).select(
        "movie_id", F.year("release_date").alias("release_year")
    )
    return cast.join(m, "movie_id").groupBy("release_year").agg(F.approx_count_distinct("id", DISTINCT_RSD).alias("actors"))


def approx_runtime_quantiles_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Runtime quartiles per genre from one pass of mergeable quantile sketches."""
    m = _movies(spark, root).filter(F.col("runtime") > 0)
    g = _genre_names(m, ["movie_id", "runtime"])
    q = F.percentile_approx("runtime", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return g.groupBy("genre").agg(F.count(F.lit(1)).alias("movies"), q.alias("q")).select(
        "genre", "movies", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")
    )


def approx_top_keywords(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k keywords listed by the most current titles.

    Counting runs as a map-side-combined aggregate (memory per task is bounded by the
    keywords it sees, and spills beyond that), and the top k are taken with a per-task
    top-k before one small merge. The counts are exact, so they meet any error bound.
    """
    kw = _keyword_ids(_movies(spark, root), ["movie_id"])
    counts = kw.groupBy("keyword_id").agg(F.count(F.lit(1)).alias("movies_estimate"))
    return counts.orderBy(F.desc("movies_estimate"), "keyword_id").limit(k)


SAMPLE_SEED = 42
SAMPLE_FRACTION = 0.1


def seeded_draw(key, seed: int) -> F.Column:
    """A uniform draw in [0, 1) fixed by (key, seed): independent of partitioning and reruns."""
    h = F.xxhash64(key, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def stratified_movie_sample(spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED) -> DataFrame:
    """Each current title kept independently with probability ``fraction``, so every
    original_language stratum (NULL included) is sampled at that rate."""
    m = current_movies_typed(spark, root)
    return m.filter(seeded_draw(F.col("movie_id"), seed) < fraction).select(
        "movie_id", "title", "original_language", "release_date", "revenue"
    )


MINHASH_BANDS = 16
MINHASH_ROWS = 4
MERSENNE = (1 << 61) - 1


def similar_cast_minhash(spark: SparkSession, root: str, threshold: float = 0.8, min_size: int = 5) -> DataFrame:
    """Pairs of current titles whose casts have Jaccard similarity of at least ``threshold``.

    Each cast set gets a MinHash signature of bands x rows hash minima; titles that agree
    on every row of some band become candidates (probability 1-(1-J^r)^b, about 0.9998
    at J = 0.8). Candidates are then checked with the exact Jaccard of their sets, so
    every reported pair truly qualifies.
    """
    cast = current_cast(spark, root).filter(F.col("id").isNotNull()).select("movie_id", "id").distinct()
    sets = cast.groupBy("movie_id").agg(F.array_sort(F.collect_list("id")).alias("ids")).filter(F.size("ids") >= min_size)
    n_hash = MINHASH_BANDS * MINHASH_ROWS
    seeds = F.array(*[F.lit(i) for i in range(n_hash)])
    # Hash i of person x is xxhash64(x, i); the signature keeps the minimum over the set.
    sig = sets.select(
        "movie_id",
        F.transform(seeds, lambda i: F.array_min(F.transform("ids", lambda x: F.xxhash64(x, i)))).alias("sig"),
    )
    bands = sig.select(
        "movie_id",
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(MINHASH_BANDS - 1)),
                lambda b: F.xxhash64(F.slice("sig", b * MINHASH_ROWS + 1, MINHASH_ROWS)),
            )
        ).alias("band", "bucket"),
    )
    a = bands.select(F.col("movie_id").alias("movie_a"), "band", "bucket")
    b = bands.select(F.col("movie_id").alias("movie_b"), "band", "bucket")
    cand = a.join(b, ["band", "bucket"]).filter(F.col("movie_a") < F.col("movie_b")).select("movie_a", "movie_b").distinct()
    sa = sets.select(F.col("movie_id").alias("movie_a"), F.col("ids").alias("ia"))
    sb = sets.select(F.col("movie_id").alias("movie_b"), F.col("ids").alias("ib"))
    exact = cand.join(sa, "movie_a").join(sb, "movie_b").select(
        "movie_a",
        "movie_b",
        (F.size(F.array_intersect("ia", "ib")) / F.size(F.array_union("ia", "ib"))).alias("jaccard"),
    )
    return exact.filter(F.col("jaccard") >= threshold)
