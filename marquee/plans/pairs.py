"""Co-occurrence pairs: co-stars, actor-director teams and keyword pairs.

Pairs are formed by a self-join on the title id, which lists the pairs of each title.
Before the join, items that cannot reach the threshold are removed exactly: a pair that
shares at least t titles needs each of its members in at least t titles. Pair counts
then combine per partition before their shuffle. A title with a very long list is one
hot join key; adaptive execution splits such a skewed partition across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.analytics import _keyword_ids, _movies
from marquee.plans.current import current_cast, current_crew


def frequent(pairs: DataFrame, who: str, at_least: int) -> DataFrame:
    """Rows of (who, movie_id) whose ``who`` occurs in at least ``at_least`` titles."""
    keep = pairs.groupBy(who).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= at_least).select(who)
    return pairs.join(keep, who, "left_semi")


def co_occurrence(left: DataFrame, right: DataFrame, a: str, b: str, at_least: int, ordered: bool) -> DataFrame:
    """(a, b, movies): pairs found together in at least ``at_least`` titles."""
    l_ = frequent(left, a, at_least)
    r_ = frequent(right, b, at_least)
    j = l_.join(r_, "movie_id")
    if ordered:
        j = j.filter(F.col(a) < F.col(b))
    return j.groupBy(a, b).agg(F.count(F.lit(1)).alias("movies")).filter(F.col("movies") >= at_least)


def _cast_titles(spark, root) -> DataFrame:
    return current_cast(spark, root).filter(F.col("id").isNotNull()).select(F.col("id").alias("person"), "movie_id").distinct()


def costar_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Actors appearing together in at least three current titles."""
    t = _cast_titles(spark, root)
    return co_occurrence(
        t.withColumnRenamed("person", "person_a"), t.withColumnRenamed("person", "person_b"), "person_a", "person_b", 3, True
    )


def actor_director_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Actor and director pairs sharing at least two current titles."""
    actors = _cast_titles(spark, root).withColumnRenamed("person", "actor_id")
    directors = (
        current_crew(spark, root)
        .filter((F.col("job") == "Director") & F.col("id").isNotNull())
        .select(F.col("id").alias("director_id"), "movie_id")
        .distinct()
    )
    return co_occurrence(actors, directors, "actor_id", "director_id", 2, False)


def keyword_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Keyword pairs listed together in at least five current titles, with their lift."""
    movies = _movies(spark, root)
    n = movies.count()
    k = _keyword_ids(movies, ["movie_id"])
    pairs = co_occurrence(k.withColumnRenamed("keyword_id", "keyword_a"), k.withColumnRenamed("keyword_id", "keyword_b"), "keyword_a", "keyword_b", 5, True)
    counts = k.groupBy("keyword_id").agg(F.count(F.lit(1)).alias("m"))
    ca = counts.select(F.col("keyword_id").alias("keyword_a"), F.col("m").alias("ma"))
    cb = counts.select(F.col("keyword_id").alias("keyword_b"), F.col("m").alias("mb"))
    return (
        pairs.join(ca, "keyword_a")
        .join(cb, "keyword_b")
        .select("keyword_a", "keyword_b", "movies", (F.col("movies") * F.lit(float(n)) / (F.col("ma") * F.col("mb"))).alias("lift"))
    )
