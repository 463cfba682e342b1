"""The co-star graph of current titles: components, separation and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import title_key
from marquee.operators.graph import connected_components, hops_from, materialize, pagerank
from marquee.plans.current import current_cast, current_crew


def costar_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (person, item=title) rows of the current cast with a known person id."""
    cast = current_cast(spark, root).filter(F.col("id").isNotNull())
    return cast.select(F.col("id").alias("person"), F.col("movie_id").alias("item")).distinct()


def costar_components(spark: SparkSession, root: str) -> DataFrame:
    comp = connected_components(costar_edges(spark, root))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("person").alias("person_id"), F.col("component").alias("component_id"), "component_size"
    )


def most_credited(edges: DataFrame):
    """The person with the most distinct titles, ties to the smallest id."""
    top = edges.groupBy("person").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "person").limit(1).first()
    return None if top is None else top["person"]


def collaboration_distance(spark: SparkSession, root: str) -> DataFrame:
    edges = materialize(costar_edges(spark, root), "edges")
    source = most_credited(edges)
    if source is None:
        return spark.createDataFrame([], "person_id bigint, hops int")
    return hops_from(edges, source).select(F.col("person").alias("person_id"), F.col("hops").cast("int"))


def person_pagerank(spark: SparkSession, root: str) -> DataFrame:
    edges = materialize(costar_edges(spark, root), "edges")
    return pagerank(edges).select(F.col("person").alias("person_id"), "rank")


def merge_duplicate_people(spark: SparkSession, root: str) -> DataFrame:
    """People recorded under several ids, each mapped to the smallest id of the group.

    Two ids are one person when a title credits both under the same name, whatever its case,
    spacing or Unicode composition.
    """
    credits = [df(spark, root).select("movie_id", "id", "name") for df in (current_cast, current_crew)]
    spelled = credits[0].unionByName(credits[1]).dropna(subset=["id", "name"]).distinct()
    named = spelled.withColumn("name", title_key(F.col("name"))).filter("name <> ''").distinct()
    named = materialize(named, "names")
    shared = named.groupBy("movie_id", "name").agg(F.count_distinct("id").alias("ids")).filter("ids > 1").drop("ids")
    item = F.struct("movie_id", "name").alias("item")
    groups = connected_components(named.join(shared, ["movie_id", "name"]).select(F.col("id").cast("bigint").alias("person"), item))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").select(F.col("person").alias("person_id"), F.col("component").alias("canonical_id"), "group_size")
