"""Publish several tables together.

New data of every table is written as a numbered part, which no reader looks at yet. A release
is one small file that lists the parts that belong to it, and it appears in a single step. So
readers see all tables as they were before a run or all as they are after it, and a run that
stops half-way leaves them on the old set.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _store(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    store, target = _store(spark, path)
    return store.exists(target)


def numbered(spark: SparkSession, folder: str, prefix: str = "") -> list[int]:
    """Numbers of the files or folders in ``folder`` that are named ``prefix`` and a number."""
    store, target = _store(spark, folder)
    names = [x.getPath().getName() for x in store.listStatus(target)] if store.exists(target) else []
    return sorted(int(n.removeprefix(prefix)) for n in names if n.startswith(prefix) and n.removeprefix(prefix).isdigit())


def released_parts(spark: SparkSession, root: str) -> list[int]:
    """Parts of the latest release under ``root``; none before the first one."""
    numbers = numbered(spark, f"{root}/releases")
    return json.loads(spark.read.text(f"{root}/releases/{numbers[-1]}").first()[0]) if numbers else []


def release(spark: SparkSession, root: str, parts: list[int]) -> None:
    """Make ``parts`` what readers see from now on."""
    if parts == released_parts(spark, root):
        return
    number = max(numbered(spark, f"{root}/releases"), default=0) + 1
    store, draft = _store(spark, f"{root}/releases/_{number}")
    out = store.create(draft, True)
    out.write(json.dumps(parts).encode())
    out.close()
    if not store.rename(draft, _store(spark, f"{root}/releases/{number}")[1]):
        raise RuntimeError(f"release {number} exists already: another run publishes to {root}")


def read_released(spark: SparkSession, root: str, table: str, schema: T.StructType, parts: list[int] | None = None) -> DataFrame:
    """``table`` as of the latest release, or the given parts of it."""
    parts = released_parts(spark, root) if parts is None else parts
    if not parts:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(schema).option("basePath", f"{root}/{table}")
    return stored.parquet(*[f"{root}/{table}/part={n}" for n in parts]).select(*[F.col(c) for c in schema.names])
