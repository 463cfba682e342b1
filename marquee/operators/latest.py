"""Current state: the latest delivery per key.

Picking the latest row is an aggregate (max of a struct led by the ordering column), not
a window. Aggregates combine inside each map task before the shuffle, so a key that is
re-sent in every batch reaches the exchange as one row per task instead of all its
deliveries; a window would sort every delivery of that key in a single task. Ties on
the ordering column are broken by the rest of the row, so the choice is repeatable.

Spark has to sort rows that hold text before it can aggregate them. Earlier deliveries are
therefore dropped first, by the greatest ordering value of each key, which needs no sort: a
task sorts a part of the latest rows only, and never all long cells of its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: str = "event_time") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` value; columns unchanged."""
    newest = df.groupBy(F.col(key).alias("_key")).agg(F.max(order).alias("_newest")).hint("shuffle_hash")
    late = df.join(newest, F.col(key).eqNullSafe(F.col("_key")) & F.col(order).eqNullSafe(F.col("_newest")))
    rest = [c for c in df.columns if c not in (key, order)]
    packed = F.struct(F.col(order), *[F.col(f"`{c}`") for c in rest]).alias("r")
    best = late.groupBy(key).agg(F.max(packed).alias("r"))
    return best.select(*[F.col(key) if c == key else F.col(f"r.`{c}`").alias(c) for c in df.columns])


def upsert_latest(current: DataFrame, deliveries: DataFrame, key: str, order: str = "event_time") -> DataFrame:
    """Merge new deliveries into a current table: a delivery replaces the stored row only
    when it is later. Gives the same table as rebuilding from all deliveries."""
    return latest_per_key(current.unionByName(deliveries.select(*current.columns)), key, order)
