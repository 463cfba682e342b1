"""The current catalogue as a star schema: titles, people and lookup tables, with one table for
each way in which titles refer to them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.graph import materialize
from marquee.plans.analytics import catalog, catalog_elements, people_dimension
from marquee.plans.current import current_cast, current_crew, latest_movie_rows, typed_current, typed_with_lists
from marquee.session import run_dir
from marquee.sources.tables import publish, read_table

LOOKUPS = {"genre": "genres", "keyword": "keywords", "company": "companies", "country": "countries", "language": "languages"}


def publish_star(spark: SparkSession, bronze_root: str, out: str) -> DataFrame:
    """Write the fourteen tables to ``out``, replacing earlier ones; return their sizes.

    Credits whose title has no metadata are left out and counted as ``unresolved``, so that
    every reference in a published table is found in the table it refers to.
    """
    rows = materialize(latest_movie_rows(spark, bronze_root), "current")
    lists = typed_with_lists(rows)
    names, listed = materialize(catalog(lists), "catalog"), materialize(catalog_elements(lists).drop("name").distinct(), "listed")
    tables = {"movies": typed_current(rows), "people": people_dimension(spark, bronze_root)}
    for kind, name in LOOKUPS.items():
        own = F.col("kind") == kind
        tables[name] = names.filter(own).drop("kind")
        tables[f"movie_{name}"] = listed.filter(own).select("movie_id", "code")

    unresolved = {}
    titles = rows.select(F.col("id").alias("movie_id"))
    for name, credits, columns in [("movie_cast", current_cast, []), ("movie_crew", current_crew, ["job"])]:
        credits = credits(spark, bronze_root).filter("id is not null").select("movie_id", F.col("id").alias("person_id"), *columns)
        credits = materialize(credits.distinct(), name)
        tables[name] = credits.join(titles, "movie_id", "left_semi")
        unresolved[name] = credits.join(titles, "movie_id", "left_anti")

    def size(name: str, path: str) -> DataFrame:
        left_out = unresolved[name].select(F.lit(1).alias("out")) if name in unresolved else spark.range(0).select(F.lit(1).alias("out"))
        both = read_table(spark, path).select(F.lit(0).alias("out")).unionByName(left_out)
        return both.agg(F.lit(name).alias("table_name"), F.count_if(F.col("out") == 0).alias("row_count"), F.count_if(F.col("out") == 1).alias("unresolved"))

    return reduce(DataFrame.unionByName, [size(*x) for x in publish(tables, out).items()])


def publish_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Publish the star schema to a new folder and report the size of each table."""
    return publish_star(spark, root, run_dir(spark, "star"))
