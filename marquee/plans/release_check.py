"""What a batch of received files would change in silver, told before it replaces bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.compare import compare_tables
from marquee.plans.movies import BRONZE_CREDITS, BRONZE_MOVIES
from marquee.plans.silver import silver_frames
from marquee.session import run_dir
from marquee.sources import bronze
from marquee.sources.csv_landing import land


def compare_silver_releases(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each silver table that would stay, disappear and appear if the received files
    replaced bronze. The files are landed in a folder of their own; bronze is only read."""
    trial = run_dir(spark, "trial")
    for source, table in (("movies", BRONZE_MOVIES), ("credits", BRONZE_CREDITS)):
        land(spark, bronze.landing(spark, root), source, bronze.table_path(trial, table))
    old, new = silver_frames(spark, root), silver_frames(spark, trial)
    return compare_tables({name: (old[name], new[name]) for name in old})
