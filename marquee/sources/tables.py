"""Silver storage: full-overwrite writes, publishing a table set, reading back, verifying.

``fmt`` is handed to Spark unchanged: ``parquet`` (the default) or ``delta`` where the
Delta connector is on the classpath. A Parquet overwrite is not atomic: a write that
fails part-way leaves the table folder empty or partial, and the recovery is to run
the refresh again from bronze, which rebuilds every table completely.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.profile import observation_rows, observed


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: Iterable[str] | None = None,
    rows_per_file: int | None = None,
) -> None:
    """Write ``df`` to ``path``, replacing its contents by default."""
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if rows_per_file:
        w = w.option("maxRecordsPerFile", int(rows_per_file))
    w.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def publish(tables: dict[str, DataFrame], root: str, fmt: str = "parquet") -> dict[str, str]:
    """Write each named table to ``root/name``; returns the paths."""
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{root.rstrip('/')}/{name}"
        write_table(df, paths[name], fmt)
    return paths


def publish_profiled(
    tables: dict[str, DataFrame], root: str, fmt: str = "parquet"
) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Publish the tables and count NULLs and empty strings of every column during the
    same write job, with no extra scan. Returns per table its (column, nulls, empties)."""
    reports = []
    for name, df in tables.items():
        watched, obs = observed(df, f"profile_{name}")
        write_table(watched, f"{root.rstrip('/')}/{name}", fmt)
        reports.append((name, observation_rows(df.schema, obs.get)))
    return reports


def same_columns(actual: T.StructType, expected: T.StructType) -> bool:
    """Names, order and types equal; nullability is not compared (files store all as nullable)."""
    return [(f.name, f.dataType) for f in actual.fields] == [(f.name, f.dataType) for f in expected.fields]


VERIFY_SCHEMA = "table_name string, row_count bigint, schema_ok boolean"


def verify(spark: SparkSession, root: str, expected: dict[str, T.StructType], fmt: str = "parquet") -> DataFrame:
    """One row per expected table: rows stored and whether the stored schema matches.

    A missing table gives a NULL count and ``schema_ok`` false. The counts form one
    lazy union, so they run as a single job when the report is used.
    """
    parts = []
    for name, schema in expected.items():
        try:
            stored = read_table(spark, f"{root.rstrip('/')}/{name}", fmt)
        except AnalysisException:
            parts.append(spark.createDataFrame([(name, None, False)], VERIFY_SCHEMA))
            continue
        ok = same_columns(stored.schema, schema)
        parts.append(
            stored.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.col("row_count"), F.lit(ok).alias("schema_ok")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
