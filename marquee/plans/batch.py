"""The daily run: land received CSV files into bronze, then refresh silver.

Landing overwrites bronze by default, so a retried run starts from the same bronze and
publishes the same silver tables. Everything runs in one Spark application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.movies import BRONZE_CREDITS, BRONZE_MOVIES, SILVER_SCHEMAS, SILVER_SPECS
from marquee.plans.silver import refresh
from marquee.session import run_dir
from marquee.sources import bronze
from marquee.sources.csv_landing import ROWS_PER_FILE, land, rejected, split_records
from marquee.sources.tables import verify


def run_batch(
    spark: SparkSession,
    landing: DataFrame,
    bronze_root: str,
    silver_root: str,
    specs=SILVER_SPECS,
    fmt: str = "parquet",
    mode: str = "overwrite",
    rows_per_file: int | None = ROWS_PER_FILE,
) -> DataFrame:
    """Land both sources, rebuild silver from that bronze, and report what was published.

    Returns (table_name, row_count, schema_ok) for each silver table read back from storage.
    """
    land(spark, landing, "movies", bronze.table_path(bronze_root, BRONZE_MOVIES), mode, rows_per_file)
    land(spark, landing, "credits", bronze.table_path(bronze_root, BRONZE_CREDITS), mode, rows_per_file)
    refresh(spark, bronze_root, silver_root, specs, fmt)
    return verify(spark, silver_root, {s.name: SILVER_SCHEMAS[s.name] for s in specs}, fmt)


def land_movies_csv(spark: SparkSession, root: str) -> DataFrame:
    """Received movie CSV files as typed bronze movie rows, landed and read back."""
    out = run_dir(spark, "bronze")
    return land(spark, bronze.landing(spark, root), "movies", bronze.table_path(out, BRONZE_MOVIES))


def land_credits_csv(spark: SparkSession, root: str) -> DataFrame:
    """Received credits CSV files as bronze credits rows, landed and read back."""
    out = run_dir(spark, "bronze")
    return land(spark, bronze.landing(spark, root), "credits", bronze.table_path(out, BRONZE_CREDITS))


def csv_malformed_records(spark: SparkSession, root: str) -> DataFrame:
    """Records the landing rejects, per received file."""
    return rejected(split_records(bronze.landing(spark, root)))


def daily_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """The daily entry point over the received files under ``root``."""
    run = run_dir(spark, "daily")
    return run_batch(spark, bronze.landing(spark, root), f"{run}/bronze", f"{run}/silver")
