"""Current state of the catalogue: the latest delivery of every title.

``current_movies`` / ``current_cast`` / ``current_crew`` are the upserted views that the
analytic jobs build on. A delivery replaces the stored one only when it is later, and
the latest delivery wins even when its lists are empty or broken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.casts import convert
from marquee.functions.json import elements
from marquee.operators.latest import latest_per_key
from marquee.operators.normalize import normalize
from marquee.plans.movies import CAST, CREW, ID_NAME_ELEMENT, JSON_COLUMNS, BRONZE_MOVIES
from marquee.session import run_dir
from marquee.sources import bronze
from marquee.sources.tables import read_table, write_table

CURRENT_MOVIE_CONVERSIONS = [
    ("id", "movie_id", None),
    ("title", "title", None),
    ("budget", "budget", "double"),
    ("release_date", "release_date", "date"),
    ("revenue", "revenue", "double"),
    ("runtime", "runtime", "int"),
    ("popularity", "popularity", "float"),
    ("vote_average", "vote_average", "float"),
    ("vote_count", "vote_count", "int"),
    ("status", "status", None),
    ("original_language", "original_language", None),
    ("event_time", "event_time", None),
]


def latest_movie_rows(spark: SparkSession, bronze_root: str) -> DataFrame:
    """The latest bronze movie delivery per id, every column as stored."""
    return latest_per_key(bronze.movies(spark, bronze_root), "id")


def latest_credit_rows(spark: SparkSession, bronze_root: str) -> DataFrame:
    """The latest bronze credits delivery per movie_id, every column as stored."""
    return latest_per_key(bronze.credits(spark, bronze_root), "movie_id")


def typed_current(rows: DataFrame) -> DataFrame:
    """Current movie rows with the silver conversions and the id kept as bigint."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    return rows.select(*[convert(F.col(s), types[s], to).alias(n) for s, n, to in CURRENT_MOVIE_CONVERSIONS])


def typed_with_lists(rows: DataFrame) -> DataFrame:
    """Typed current movies plus their current JSON lists parsed as arrays of structs, and
    the overview, homepage and keywords text needed by later jobs."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    cols = [convert(F.col(s), types[s], to).alias(n) for s, n, to in CURRENT_MOVIE_CONVERSIONS]
    lists = [elements(F.col(c), el).alias(c) for c, el in JSON_COLUMNS[BRONZE_MOVIES].items()]
    return rows.select(*cols, "overview", "homepage", *lists)


def latest_scalar_rows(spark: SparkSession, bronze_root: str) -> DataFrame:
    """The latest movie delivery per id, only the scalar columns the typed view needs, so
    the long JSON cells are neither read nor carried through the aggregate."""
    cols = [s for s, _, _ in CURRENT_MOVIE_CONVERSIONS]
    return latest_per_key(bronze.movies(spark, bronze_root).select(*cols), "id")


def current_movies(spark: SparkSession, bronze_root: str) -> DataFrame:
    """One row per title from its latest delivery, typed as silver movies with a bigint id."""
    return typed_current(latest_scalar_rows(spark, bronze_root))


def current_cast(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Cast of each title as of its latest credits delivery."""
    deliveries = bronze.credits(spark, bronze_root).drop("crew")
    return normalize(latest_per_key(deliveries, "movie_id"), CAST)


def current_crew(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Crew of each title as of its latest credits delivery."""
    return normalize(latest_credit_rows(spark, bronze_root), CREW)


def list_elements(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """One row per element of a parsed list column, with the kept columns."""
    return df.select(*keep, F.inline(F.col(column)))


def id_to_int(c):
    return convert(c, ID_NAME_ELEMENT["id"].dataType, "int")


def stored_current(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write a current table under the shared folder and return it read back."""
    path = f"{run_dir(spark, 'current')}/{label}"
    write_table(df, path)
    return read_table(spark, path)
