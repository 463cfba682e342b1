"""Data-quality reports on bronze: repeats, orphans, title and name disagreements, key collisions.

Each report aggregates before it joins, so the title re-sent in every batch reaches a
join as one row, and every aggregate combines per partition before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import loose_key, strip_ws
from marquee.operators.normalize import normalize
from marquee.plans.movies import CAST, CREW
from marquee.sources import bronze


def repeats_per_key(df: DataFrame, key: str, label: str) -> DataFrame:
    """Per key with exact repeats (all columns equal, NULLs equal): rows, distinct rows, repeats."""
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(F.col(key).alias("movie_id")).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.select(
        F.lit(label).alias("table_name"),
        "movie_id",
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeats"),
    ).filter(F.col("repeats") > 0)


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return repeats_per_key(bronze.credits(spark, root), "movie_id", "credits").unionByName(
        repeats_per_key(bronze.movies(spark, root), "id", "movies")
    )


def _deliveries(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("movie_id")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("event_time").alias("last_event_time")
    )


def orphan_credits(spark: SparkSession, root: str) -> DataFrame:
    """Credits titles never delivered as movies."""
    movie_ids = bronze.movies(spark, root).select(F.col("id").alias("movie_id")).distinct()
    return _deliveries(bronze.credits(spark, root), "movie_id").join(movie_ids, "movie_id", "left_anti")


def movies_without_credits(spark: SparkSession, root: str) -> DataFrame:
    """Movie titles that have no credits delivery at all."""
    credit_ids = bronze.credits(spark, root).select("movie_id").distinct()
    return _deliveries(bronze.movies(spark, root), "id").join(credit_ids, "movie_id", "left_anti")


def title_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (movie_id, credits title, movies title) whose trimmed, lower-cased forms differ."""
    c = bronze.credits(spark, root).filter(F.col("title").isNotNull()).select("movie_id", F.col("title").alias("credits_title")).distinct()
    m = bronze.movies(spark, root).filter(F.col("title").isNotNull()).select(F.col("id").alias("movie_id"), F.col("title").alias("movies_title")).distinct()
    diff = F.lower(strip_ws(F.col("credits_title"))) != F.lower(strip_ws(F.col("movies_title")))
    return c.join(m, "movie_id").filter(diff).select("movie_id", "credits_title", "movies_title")


def all_credit_elements(spark: SparkSession, root: str) -> DataFrame:
    """Every cast and crew element of every credits delivery, with its role."""
    cr = bronze.credits(spark, root)
    cast = normalize(cr, CAST).select("movie_id", "credit_id", "id", "name", F.lit("cast").alias("role"))
    crew = normalize(cr, CREW).select("movie_id", "credit_id", "id", "name", F.lit("crew").alias("role"))
    return cast.unionByName(crew)


def person_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Person ids sent under more than one exact spelling, and whether the spellings still
    differ after NFC, trimming and lower-casing."""
    els = all_credit_elements(spark, root).filter(F.col("id").isNotNull() & F.col("name").isNotNull())
    spellings = els.select("id", "name").distinct().withColumn("loose", loose_key(F.col("name")))
    g = spellings.groupBy("id").agg(
        F.array_sort(F.collect_list("name")).alias("names"), F.count_distinct("loose").alias("_forms")
    )
    return g.select(
        F.col("id").alias("person_id"), "names", F.size("names").alias("n_names"), (F.col("_forms") > 1).alias("still_conflicting")
    ).filter(F.col("n_names") >= 2)


def credit_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Credit ids used with more than one (title, person, role)."""
    els = all_credit_elements(spark, root).filter(F.col("credit_id").isNotNull())
    g = els.groupBy("credit_id").agg(
        F.count_distinct(F.struct("movie_id", "id", "role")).alias("combinations"), F.count(F.lit(1)).alias("elements")
    )
    return g.filter(F.col("combinations") > 1)


# Expected-result SQL (DuckDB, bronze tables registered as views under their names).
ORPHAN_CREDITS_SQL = """
select movie_id, count(*) as deliveries, max(event_time) as last_event_time
from bronze_credits
where movie_id not in (select id from bronze_movies)
group by movie_id
"""

MOVIES_WITHOUT_CREDITS_SQL = """
select id as movie_id, count(*) as deliveries, max(event_time) as last_event_time
from bronze_movies
where id not in (select movie_id from bronze_credits)
group by id
"""

DUPLICATE_DELIVERIES_SQL = """
select 'credits' as table_name, movie_id, sum(n)::bigint as rows, count(*) as distinct_rows,
       (sum(n) - count(*))::bigint as repeats
from (select movie_id, count(*) as n from bronze_credits group by movie_id, title, "cast", crew, event_time)
group by movie_id having sum(n) > count(*)
union all
select 'movies', id, sum(n)::bigint, count(*), (sum(n) - count(*))::bigint
from (select id, count(*) as n from bronze_movies
      group by id, title, budget, homepage, original_language, original_title, overview, popularity,
               release_date, revenue, runtime, status, tagline, vote_average, vote_count, genres,
               keywords, production_companies, production_countries, spoken_languages, event_time)
group by id having sum(n) > count(*)
"""

TITLE_MISMATCHES_SQL = """
select distinct c.movie_id, c.title as credits_title, m.title as movies_title
from bronze_credits c join bronze_movies m on c.movie_id = m.id
where c.title is not null and m.title is not null
  and lower(trim(c.title)) <> lower(trim(m.title))
"""
