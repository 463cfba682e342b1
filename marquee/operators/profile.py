"""Missing-value profiling: NULL and empty-string counts of every column in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("null_count", T.LongType(), False),
        T.StructField("empty_count", T.LongType(), False),
    ]
)


def _count_exprs(df: DataFrame) -> list[Column]:
    exprs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        exprs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(f.dataType, T.StringType):
            exprs.append(F.count_if(c == F.lit("")).alias(f"e{i}"))
    return exprs


def profile(df: DataFrame) -> DataFrame:
    """One row per column: (column_name, null_count, empty_count), from a single aggregate.

    The aggregate combines per partition before its one-row exchange, so the cost is a
    single scan however many columns there are. An empty input reports zeros.
    """
    counts = df.agg(*_count_exprs(df))
    rows = []
    for i, f in enumerate(df.schema.fields):
        empty = F.col(f"e{i}") if isinstance(f.dataType, T.StringType) else F.lit(0).cast("bigint")
        rows.append(F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("null_count"), empty.alias("empty_count")))
    return counts.select(F.inline(F.array(*rows)))


def observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Attach the profile counts to ``df`` so they are gathered by whatever action runs it next."""
    obs = Observation(name)
    return df.observe(obs, *_count_exprs(df)), obs


def observation_rows(df_schema: T.StructType, metrics: dict) -> list[tuple[str, int, int]]:
    """(column_name, null_count, empty_count) rows from an observation's metrics."""
    rows = []
    for i, f in enumerate(df_schema.fields):
        n = int(metrics.get(f"n{i}") or 0)
        e = int(metrics.get(f"e{i}") or 0) if isinstance(f.dataType, T.StringType) else 0
        rows.append((f.name, n, e))
    return rows


def missing_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL or '', with ``missing`` saying which."""
    c = F.col(column)
    return df.filter(c.isNull() | (c == F.lit(""))).withColumn(
        "missing", F.when(c.isNull(), F.lit("null")).otherwise(F.lit("empty"))
    )


def profile_table(spark: SparkSession, reports: list[tuple[str, list[tuple[str, int, int]]]]) -> DataFrame:
    """A (table_name, column_name, null_count, empty_count) DataFrame from gathered counts."""
    data = [(t, c, n, e) for t, rows in reports for c, n, e in rows]
    return spark.createDataFrame(data, "table_name string, column_name string, null_count bigint, empty_count bigint")
