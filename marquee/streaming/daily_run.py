"""The daily job from files to silver: work only on what has arrived since the last run.

Every silver row comes from one bronze row, so new files add rows and change none. Each batch of
new files is landed in bronze and turned into one new part of every silver table; stored parts
are not touched. All parts of a run are released together when its last batch is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.normalize import normalize
from marquee.plans.movies import SILVER_SCHEMAS, SILVER_SPECS
from marquee.sources.bronze import table_path
from marquee.sources.csv_landing import SOURCE_SCHEMAS
from marquee.sources.releases import numbered, read_released, release, released_parts
from marquee.sources.tables import write_table
from marquee.streaming.csv_folder import TABLES, each_new_batch, land_files

BRONZE_SCHEMAS = {table: SOURCE_SCHEMAS[source] for source, table in TABLES.items()}


def run_daily(spark: SparkSession, folder: str, out: str, files_per_batch: int = 1000) -> DataFrame:
    """Bring the silver tables in ``out``/silver up to date with the CSV files in ``folder``.

    ``folder`` and ``out``/bronze are as for ``ingest_csv_folder``. Returns (table_name,
    row_count, added) for every silver table: its rows, and those that this run added. A run
    without new files changes nothing; one that follows a stop completes what was begun.
    Read a table with ``silver_table``.
    """
    bronze, silver = f"{out}/bronze", f"{out}/silver"

    def each(batch: DataFrame, batch_id: int) -> None:
        rows = {}
        land_files(batch, bronze, batch_id)
        for table, schema in BRONZE_SCHEMAS.items():
            rows[table] = spark.read.schema(schema).parquet(f"{table_path(bronze, table)}/batch_id={batch_id}")
        for spec in SILVER_SPECS:
            write_table(normalize(rows[spec.source], spec), f"{silver}/{spec.name}/part={batch_id}")

    before = released_parts(spark, silver)
    each_new_batch(spark, folder, f"{out}/checkpoint", each, files_per_batch)
    parts = numbered(spark, f"{silver}/{SILVER_SPECS[-1].name}", "part=")
    release(spark, silver, parts)

    report = None
    for name in SILVER_SCHEMAS:
        every = silver_table(spark, out, name).agg(F.count("*").alias("row_count"))
        new = read_released(spark, silver, name, SILVER_SCHEMAS[name], [p for p in parts if p not in before]).agg(F.count("*").alias("added"))
        row = every.select(F.lit(name).alias("table_name"), "row_count", F.lit(new.first()[0]).cast("long").alias("added"))
        report = row if report is None else report.unionByName(row)
    return report


def silver_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A silver table as of the last complete run."""
    return read_released(spark, f"{out}/silver", name, SILVER_SCHEMAS[name])
