"""As-of join: attach to each row the latest record of the same key that was known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest(df: DataFrame, records: DataFrame, key: str, time: str, values: list[str], known_at: str = "known_at", chunk: str = "hour") -> DataFrame:
    """``df`` with ``known_at`` and ``values`` of the record with the greatest ``time`` that is not
    after the row's own; NULL where there is none.

    Both tables have ``key`` and ``time``. Of records at one time, the one with the greatest
    values counts, compared in their order with NULL lowest. Every row of ``df`` comes back once.
    Each key is worked on in chunks of time, and a small table carries the last record of a chunk
    to later ones. So a key with a large share of all rows is spread over many tasks.
    """
    known = records.groupBy(key, time).agg(F.max(F.struct(*values)).alias("_v"))
    known = known.select(key, time, F.struct(F.col(time).alias("at"), "_v").alias("_known"))
    both = df.withColumn("_is_row", F.lit(1)).unionByName(known.withColumn("_is_row", F.lit(0)), allowMissingColumns=True)
    both = both.withColumn("_chunk", F.date_trunc(chunk, time))
    so_far = Window.partitionBy(key, "_chunk").orderBy(time, "_is_row").rowsBetween(Window.unboundedPreceding, 0)
    rows = both.withColumn("_here", F.last("_known", ignorenulls=True).over(so_far)).filter("_is_row = 1")

    ends = both.groupBy(key, "_chunk").agg(F.max("_known").alias("_end"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_chunk", F.last("_end", ignorenulls=True).over(earlier).alias("_before")).filter("_before is not null")
    found = F.coalesce("_here", "_before")
    out = [found["at"].alias(known_at), *[found["_v"][v].alias(v) for v in values]]
    return rows.join(carried, [key, "_chunk"], "left").select(*df.columns, *out)
