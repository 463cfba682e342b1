"""Bronze to silver: the eight silver tables, the full refresh, its checks and previews.

Every silver table is a narrow plan over the bronze scan (Project -> Generate ->
Project), so a refresh has no shuffle and its parallelism is the number of bronze
files. Profiling rides along with each write as observed metrics, so a refresh costs
one job per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.casts import to_strict_date
from marquee.operators.normalize import normalize
from marquee.operators.profile import missing_rows, profile, profile_table
from marquee.plans.movies import (
    BRONZE_CREDITS,
    BRONZE_MOVIES,
    CAST,
    CREW,
    MOVIES,
    SILVER_SCHEMAS,
    SILVER_SPECS,
    SPECS_BY_NAME,
)
from marquee.session import run_dir
from marquee.sources import bronze
from marquee.sources.tables import publish_profiled, read_table, verify, write_table


def bronze_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {BRONZE_CREDITS: bronze.credits(spark, root), BRONZE_MOVIES: bronze.movies(spark, root)}


def silver_frames(spark: SparkSession, bronze_root: str, specs=SILVER_SPECS) -> dict[str, DataFrame]:
    """Lazy DataFrames of the silver tables built from all of bronze."""
    src = bronze_tables(spark, bronze_root)
    return {s.name: normalize(src[s.source], s) for s in specs}


def build(spark: SparkSession, bronze_root: str, name: str) -> DataFrame:
    """One silver table from bronze, not yet written."""
    spec = SPECS_BY_NAME[name]
    return normalize(bronze_tables(spark, bronze_root)[spec.source], spec)


def publish_one(spark: SparkSession, bronze_root: str, name: str, silver_root: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite silver table ``name`` under ``silver_root`` and return it read back."""
    path = f"{silver_root.rstrip('/')}/{name}"
    write_table(build(spark, bronze_root, name), path, fmt)
    return read_table(spark, path, fmt)


def refresh(spark: SparkSession, bronze_root: str, silver_root: str, specs=SILVER_SPECS, fmt: str = "parquet") -> DataFrame:
    """Rebuild every silver table from all of bronze, overwriting ``silver_root/name``.

    Returns (table_name, column_name, null_count, empty_count) for every column of every
    table, gathered while writing. Nothing is filled or dropped. An empty bronze gives
    empty, correctly typed tables. A rerun rewrites every table, so it also repairs a
    run that stopped part-way.
    """
    reports = publish_profiled(silver_frames(spark, bronze_root, specs), silver_root, fmt)
    return profile_table(spark, reports)


# Queries over a folder holding the bronze tables.


def silver_cast(spark: SparkSession, bronze_root: str) -> DataFrame:
    """One row per acting credit: the cast array exploded, fields flattened, text unchanged."""
    return publish_one(spark, bronze_root, "cast", run_dir(spark, "silver"))


def silver_crew(spark: SparkSession, bronze_root: str) -> DataFrame:
    """One row per crew credit."""
    return publish_one(spark, bronze_root, "crew", run_dir(spark, "silver"))


def silver_movies(spark: SparkSession, bronze_root: str) -> DataFrame:
    """One typed row per movie delivery, without the JSON arrays."""
    return publish_one(spark, bronze_root, "movies", run_dir(spark, "silver"))


def silver_genres(spark: SparkSession, bronze_root: str) -> DataFrame:
    return publish_one(spark, bronze_root, "genres", run_dir(spark, "silver"))


def silver_keywords(spark: SparkSession, bronze_root: str) -> DataFrame:
    return publish_one(spark, bronze_root, "keywords", run_dir(spark, "silver"))


def silver_production_companies(spark: SparkSession, bronze_root: str) -> DataFrame:
    return publish_one(spark, bronze_root, "production_companies", run_dir(spark, "silver"))


def silver_production_countries(spark: SparkSession, bronze_root: str) -> DataFrame:
    return publish_one(spark, bronze_root, "production_countries", run_dir(spark, "silver"))


def silver_spoken_languages(spark: SparkSession, bronze_root: str) -> DataFrame:
    return publish_one(spark, bronze_root, "spoken_languages", run_dir(spark, "silver"))


def refresh_silver(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Full refresh of the eight silver tables into a new folder, with the missing-value report."""
    return refresh(spark, bronze_root, run_dir(spark, "silver"))


def verify_silver_tables(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Refresh, then report each stored table's row count and whether its schema is right."""
    root = run_dir(spark, "silver")
    publish_profiled(silver_frames(spark, bronze_root), root)
    return verify(spark, root, SILVER_SCHEMAS)


def profile_credits_missing(spark: SparkSession, bronze_root: str) -> DataFrame:
    """NULL and empty-string counts of every cast and crew column, one aggregate per table."""
    parts = []
    for spec in (CAST, CREW):
        parts.append(profile(build(spark, bronze_root, spec.name)).select(F.lit(spec.name).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1])


def cast_rows_missing_character(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Cast rows whose character is NULL or '' (white space counts as present)."""
    return missing_rows(build(spark, bronze_root, "cast"), "character")


def crew_rows_missing_job(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Crew rows whose job is NULL or ''."""
    return missing_rows(build(spark, bronze_root, "crew"), "job")


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given so the preview repeats.
    An ordered limit runs as a per-partition top-n, never a full sort."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def preview_movies(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Five movie deliveries, lowest id first, then earliest event_time."""
    df = bronze.movies(spark, bronze_root).select("id", "title", "event_time")
    return preview(df, 5, ["id", "event_time"])


def invalid_release_dates(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Deliveries whose release_date text is present but is no valid yyyy-MM-dd date."""
    m = bronze.movies(spark, bronze_root)
    strict = to_strict_date(F.col("release_date"), m.schema["release_date"].dataType)
    return m.filter(F.col("release_date").isNotNull() & strict.isNull()).select("id", "event_time", "release_date")


def movies_with_year(spark: SparkSession, bronze_root: str) -> DataFrame:
    return build(spark, bronze_root, "movies").withColumn("release_year", F.year("release_date"))


YEAR_SPREAD = 8


def publish_by_year(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite the table with one folder per release_year, NULL years in their own folder.

    Rows are hashed on (release_year, a spread of 8 per year) before writing, so each task
    writes few folders while a crowded year is still split over several tasks. Readers
    that filter on release_year list only the matching folders.
    """
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(YEAR_SPREAD))
    write_table(df.repartition("release_year", spread), path, fmt, partition_by=["release_year"])


def silver_movies_by_year(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Silver movies plus release_year, stored partitioned by release year and read back."""
    path = f"{run_dir(spark, 'silver')}/movies_by_year"
    df = movies_with_year(spark, bronze_root)
    publish_by_year(df, path)
    schema = T.StructType(SILVER_SCHEMAS["movies"].fields + [T.StructField("release_year", T.IntegerType())])
    return spark.read.schema(schema).parquet(path)


NUMERIC_RANGES = {
    "budget": (0.0, None),
    "revenue": (0.0, None),
    "popularity": (0.0, None),
    "runtime": (0.0, None),
    "vote_average": (0.0, 10.0),
    "vote_count": (0.0, None),
}


def numeric_ranges(df: DataFrame, ranges: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Per numeric column: non-NULL, zero and negative counts, min and max, and values outside
    the allowed [low, high] range. One aggregate over the table."""
    aggs, rows = [], []
    for i, (name, (low, high)) in enumerate(ranges.items()):
        c = F.col(name).cast("double")
        bad = F.lit(False)
        if low is not None:
            bad = bad | (c < F.lit(low))
        if high is not None:
            bad = bad | (c > F.lit(high))
        aggs += [
            F.count(c).alias(f"nn{i}"),
            F.count_if(c == 0).alias(f"z{i}"),
            F.count_if(c < 0).alias(f"neg{i}"),
            F.min(c).alias(f"lo{i}"),
            F.max(c).alias(f"hi{i}"),
            F.count_if(c.isNotNull() & bad).alias(f"oor{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"nn{i}").alias("non_null"),
                F.col(f"z{i}").alias("zero"),
                F.col(f"neg{i}").alias("negative"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
                F.col(f"oor{i}").alias("out_of_range"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def silver_movies_numeric_ranges(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Range check of the typed numeric movie fields."""
    return numeric_ranges(build(spark, bronze_root, "movies"), NUMERIC_RANGES)


# Expected-result SQL (DuckDB, bronze tables registered as views under their names) stating
# what silver_movies returns; tests compare the Spark job with it.
SILVER_MOVIES_SQL = """
select cast(id as varchar) as movie_id, title, cast(budget as double) as budget, homepage,
       original_language, original_title, overview, cast(popularity as float) as popularity,
       case when regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            then cast(try_strptime(release_date, '%Y-%m-%d') as date) end as release_date,
       cast(revenue as double) as revenue,
       case when runtime > -2147483649 and runtime < 2147483648 and not isnan(runtime)
            then cast(trunc(runtime) as integer) end as runtime,
       status, tagline, cast(vote_average as float) as vote_average,
       case when vote_count between -2147483648 and 2147483647 then cast(vote_count as integer) end as vote_count
from bronze_movies
"""

INVALID_RELEASE_DATES_SQL = """
select id, event_time, release_date
from bronze_movies
where release_date is not null
  and (not regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       or try_strptime(release_date, '%Y-%m-%d') is null)
"""
