"""Compare tables by their contents: which rows stay, disappear and appear."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of all columns of a row. Rows have one digest if every value is equal; NULLs are
    equal to each other, and so are 0.0 and -0.0. The names of the columns count as well."""
    values = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.FractionalType):
            c = c + F.lit(0).cast(f.dataType)
        elif isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        values.append(F.struct(F.lit(f.name), c.alias("v")).alias(f"c{i}"))
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256))


def compare_tables(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """(table_name, unchanged, removed, added) for each named (old, new) pair of tables.

    The order of rows does not matter, but copies count: of a row that is there m times before
    and n times after, min(m, n) are unchanged. A changed cell is one row removed and one
    added. Only digests are shuffled, and copies are added up before that. Empty tables give zeros.
    """
    spark = next(iter(pairs.values()))[0].sparkSession
    sides = None
    for name, both in pairs.items():
        for is_new, df in enumerate(both):
            rows = df.select(F.lit(name).alias("table_name"), row_digest(df).alias("digest"), F.lit(1 - is_new).alias("old"), F.lit(is_new).alias("new"))
            sides = rows if sides is None else sides.unionByName(rows)
    counts = sides.groupBy("table_name", "digest").agg(F.sum("old").alias("m"), F.sum("new").alias("n"))
    kept = F.least("m", "n")
    every = spark.createDataFrame([(name, 0, 0, 0) for name in pairs], "table_name string, unchanged long, removed long, added long")
    shares = counts.select("table_name", kept.alias("unchanged"), (F.col("m") - kept).alias("removed"), (F.col("n") - kept).alias("added"))
    return every.unionByName(shares).groupBy("table_name").agg(*[F.sum(c).alias(c) for c in ("unchanged", "removed", "added")])
