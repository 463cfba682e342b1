"""Data-quality profiles over time: one small row per table, day and column.

Counts add up and sketches of distinct values merge, so the profile of any period comes from
the stored rows, in whatever order they were written, and no data is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans.json_checks import TABLE_LABELS
from marquee.session import run_dir
from marquee.sources import bronze

# 2 to this power registers per sketch: a standard error of 0.8%, in at most 16 KB.
SKETCH_BITS = 14

COUNTS = ("row_count", "null_count", "empty_count")


def daily_profile(df: DataFrame, time: str = "event_time") -> DataFrame:
    """(day, column_name, row_count, null_count, empty_count, distinct_values) of every column.

    ``day`` is the date of ``time`` in the session's time zone; rows without a time have the
    day NULL. ``distinct_values`` is a sketch of the non-NULL values.
    """
    day = F.to_date(F.col(time)).alias("day")
    # Sketches leave out empty text, so they get a hash of each value.
    hashes, aggs, rows = [], [F.count("*").alias("row_count")], []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        hashes += [F.when(c.isNotNull(), F.xxhash64(c)).alias(f"h{i}"), (c == "" if isinstance(f.dataType, T.StringType) else F.lit(False)).alias(f"e{i}")]
        aggs += [
            F.count_if(F.col(f"h{i}").isNull()).alias(f"n{i}"),
            F.count_if(f"e{i}").alias(f"m{i}"),
            F.hll_sketch_agg(f"h{i}", SKETCH_BITS).alias(f"s{i}"),
        ]
        values = {"column_name": F.lit(f.name), "row_count": F.col("row_count"), "null_count": F.col(f"n{i}"), "empty_count": F.col(f"m{i}"), "distinct_values": F.col(f"s{i}")}
        rows.append(F.struct(*[v.alias(k) for k, v in values.items()]))
    return df.select(day, *hashes).groupBy("day").agg(*aggs).select("day", F.inline(F.array(*rows)))


def add_profile(rows: DataFrame, table_name: str, folder: str, batch: int | str, time: str = "event_time") -> None:
    """Store the profile of new ``rows`` of a table. Days that are stored already get more rows,
    which readers add up. Storing the same batch again replaces what it wrote before."""
    daily_profile(rows, time).coalesce(1).write.mode("overwrite").parquet(f"{folder}/table_name={table_name}/batch={batch}")


def profile_by(spark: SparkSession, folder: str, unit: str = "month") -> DataFrame:
    """Stored profiles combined by ``unit`` (day, week, month, quarter or year), whose first day
    gives its name. ``distinct_count`` is an estimate; the other counts are exact."""
    period = F.to_date(F.date_trunc(unit, "day")).alias(unit)
    merged = spark.read.parquet(folder).groupBy("table_name", period, "column_name")
    return merged.agg(*[F.sum(c).alias(c) for c in COUNTS], F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias("distinct_count"))


def bronze_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Monthly profiles of both bronze tables, from profiles stored by day."""
    folder = run_dir(spark, "profiles")
    for table, label in TABLE_LABELS.items():
        add_profile(bronze.read_bronze(spark, bronze.table_path(root, table)), label, folder, 0)
    return profile_by(spark, folder)
