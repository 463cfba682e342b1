"""Keep the version history of titles as a stored table and merge new deliveries into it.

A delivery only affects versions from its own time on. So per title, versions that ended before
the earliest new delivery stay as they are; the one that was running then and all deliveries
since are put in order anew. That closes, splits or reopens versions as needed, whatever order
batches come in, and reads no older deliveries.

The table is stored in buckets of titles. A merge writes the buckets that it touches as new parts
and then releases them in one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans.history import SCD_TRACKED, versions
from marquee.plans.movies import BRONZE_MOVIES_SCHEMA
from marquee.sources.releases import numbered, read_released, release, released_parts

BUCKETS = 32
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        *[BRONZE_MOVIES_SCHEMA[c] for c in SCD_TRACKED],
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def merge_versions(history: DataFrame, deliveries: DataFrame, new: DataFrame) -> DataFrame:
    """``history`` as it is after the deliveries ``new``; ``deliveries`` holds old and new ones."""
    since = new.groupBy("id").agg(F.min("event_time").alias("since"))
    placed = history.join(since.withColumnRenamed("id", "movie_id"), "movie_id", "left")
    kept = placed.filter("since is null or valid_to < since").drop("since")
    running = placed.filter("valid_from < since and (valid_to is null or valid_to >= since)")
    running = running.select(F.col("movie_id").alias("id"), F.col("valid_from").alias("event_time"), *SCD_TRACKED)
    later = deliveries.join(since, "id").filter("event_time >= since").select("id", "event_time", *SCD_TRACKED)
    return kept.unionByName(versions(later.unionByName(running), SCD_TRACKED))


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    """The history under ``root`` as of its last complete merge."""
    return read_released(spark, root, "history", HISTORY_SCHEMA)


def update_history(spark: SparkSession, root: str, deliveries: DataFrame, new: DataFrame) -> DataFrame:
    """Merge ``new`` movie deliveries into the history stored under ``root`` and return it.

    ``deliveries`` is bronze, which has the new ones already. Merging a batch twice changes nothing.
    """
    touched = [r[0] for r in new.select(_bucket("id")).distinct().collect()]
    if not touched:
        return stored_history(spark, root)
    parts = released_parts(spark, root)
    old = read_released(spark, root, "history", HISTORY_SCHEMA, [p for p in parts if p % BUCKETS in touched])
    merged = merge_versions(old, deliveries, new)
    run = max(numbered(spark, f"{root}/history", "part="), default=-1) // BUCKETS + 1
    merged = merged.withColumn("part", run * BUCKETS + _bucket("movie_id"))
    merged.repartition("part").write.mode("append").partitionBy("part").parquet(f"{root}/history")
    release(spark, root, sorted([p for p in parts if p % BUCKETS not in touched] + [run * BUCKETS + b for b in touched]))
    return stored_history(spark, root)
