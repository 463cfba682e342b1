"""Bronze scans: every file under a table's folder, read as one DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.movies import BRONZE_CREDITS, BRONZE_MOVIES, LANDING_CSV


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``root/name.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """All Parquet part files under ``path``. Filters and column choices made later on the
    returned DataFrame are pushed into the scan by Catalyst."""
    return spark.read.parquet(path)


def credits(spark: SparkSession, root: str) -> DataFrame:
    return read_bronze(spark, table_path(root, BRONZE_CREDITS))


def movies(spark: SparkSession, root: str) -> DataFrame:
    return read_bronze(spark, table_path(root, BRONZE_MOVIES))


def landing(spark: SparkSession, root: str) -> DataFrame:
    return read_bronze(spark, table_path(root, LANDING_CSV))
