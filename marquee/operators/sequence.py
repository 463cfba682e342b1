"""Position and previous row within a group, without sorting a whole group in one task.

A window over ``partitionBy(group)`` sorts every row of a group in one task, which a
group holding a large share of the rows cannot afford. Here rows are first cut into
ranges of the ordering key (cut points from an approximate quantile sketch, so only a
few numbers reach the driver). Each (group, range) is sorted on its own. A small
table with one row per non-empty (group, range) supplies how many rows come before the
range and which row ends the previous range, so positions and previous rows are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranges(df: DataFrame, key: str, buckets: int, relative_error: float = 0.001) -> F.Column:
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted({float(x) for x in df.approxQuantile(key, probs, relative_error)})
    v = F.col(key)
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < v)) if cuts else F.lit(0)


def previous_in_group(
    df: DataFrame,
    group_cols: list[str],
    key: str,
    carry: list[str],
    tiebreak: list[str] | None = None,
    buckets: int = 32,
    prefix: str = "prev_",
) -> DataFrame:
    """Adds ``position`` (1-based, in (key, *tiebreak) order within the group) and
    ``prev_<c>`` for each carried column, taken from the row just before (NULL for the
    first). ``key`` must be numeric and not NULL."""
    tiebreak = tiebreak or []
    order = [key, *tiebreak, *[c for c in carry if c not in tiebreak and c != key]]
    staged = df.withColumn("_range", _ranges(df, key, buckets).cast("int"))
    keys = [*group_cols, "_range"]
    w = Window.partitionBy(*keys).orderBy(*order)
    staged = staged.withColumn("_local", F.row_number().over(w))
    for c in carry:
        staged = staged.withColumn(f"{prefix}{c}", F.lag(c).over(w))
    ends = staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct(*[F.col(c) for c in order])).alias("_end")
    )
    ends = ends.select(*keys, "_n", *[F.col("_end").getField(c).alias(f"_end_{i}") for i, c in enumerate(carry)])
    wg = Window.partitionBy(*group_cols).orderBy("_range")
    offsets = ends.select(
        *keys,
        F.coalesce(F.sum("_n").over(wg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        *[F.lag(f"_end_{i}").over(wg).alias(f"_before_{i}") for i in range(len(carry))],
    )
    out = staged.join(offsets, keys).withColumn("position", (F.col("_offset") + F.col("_local")).cast("int"))
    for i, c in enumerate(carry):
        out = out.withColumn(f"{prefix}{c}", F.when(F.col("_local") == 1, F.col(f"_before_{i}")).otherwise(F.col(f"{prefix}{c}")))
    return out.drop("_range", "_local", "_offset", *[f"_before_{i}" for i in range(len(carry))])
