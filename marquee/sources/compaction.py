"""Rewrite many small files as few files ordered by a key, so that readers of some keys open few."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.graph import materialize
from marquee.session import delete_dir, run_dir
from marquee.sources.releases import numbered, read_released, release

ROWS_PER_FILE = 10_000


def _file_number(name: str) -> F.Column:
    """Spark numbers files by the partition they hold."""
    return F.regexp_extract(name, r"^part-(\d+)", 1).cast("int")


def _first_rows(df: DataFrame, key: list[F.Column], rows_per_file: int) -> DataFrame:
    """(cuts): an array of the keys with which each file but the first one begins.

    ``key`` tells all rows apart. Keys alone are sorted, and stored as ranges. A key's place is
    then its place in its range plus the keys of the ranges before it, so no task sorts them all.
    """
    spark = df.sparkSession
    ranges = run_dir(spark, "sorted")
    df.select(F.struct(*key).alias("key")).repartitionByRange("key").sortWithinPartitions("key").write.parquet(ranges)
    placed = spark.read.parquet(ranges).select("key", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # One row per shuffle partition, which is also what is broadcast.
    sizes = placed.groupBy("_file").agg(F.count("*").alias("_n"))
    before = Window.orderBy(_file_number("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_row")
    first = placed.join(F.broadcast(starts), "_file").filter((place > 0) & (place % rows_per_file == 0))
    cuts = materialize(first.agg(F.array_sort(F.collect_list("key")).alias("cuts")), "cuts")
    delete_dir(spark, ranges)
    return cuts


def write_in_order(df: DataFrame, path: str, order: list[str], rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df``, which is read from files, as files of exactly ``rows_per_file`` rows (the last
    may have fewer), ordered by ``order`` within and across them.

    The keys are sorted first, to find where each file begins. Whole rows are shuffled once, to
    their file. The files are compressed more than usual, as they are meant to stay.
    """
    files = max(1, -(-df.count() // rows_per_file))
    whole = df.coalesce(1)
    if files > 1:
        # Rows with equal keys are told apart by where they are stored.
        key = [*map(F.col, order), F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
        cuts = F.broadcast(_first_rows(df, key, rows_per_file))
        # Binary search for the number of files that begin at or before the row.
        steps = F.array(*[F.lit(1 << k) for k in reversed(range(files.bit_length()))])
        keyed = df.select("*", F.struct(*key).alias("_key")).join(cuts)
        number = F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get("cuts", n + step - 1) <= F.col("_key"), n + step).otherwise(n))
        whole = keyed.select(*df.columns, number.alias("_number")).repartitionById(files, "_number")
    whole.sortWithinPartitions(*order).select(*df.columns).write.parquet(path, compression="zstd")


def compact(spark: SparkSession, root: str, table: str, schema: T.StructType, order: list[str], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the released rows of ``root``/``table`` in order and release the new files alone.

    ``root`` holds this one table (see ``releases``). Readers see the old files until the new ones
    are complete, so a stop half-way changes nothing for them. Old files stay for readers that
    have begun. Returns the compacted table.
    """
    part = max(numbered(spark, f"{root}/{table}", "part="), default=0) + 1
    write_in_order(read_released(spark, root, table, schema), f"{root}/{table}/part={part}", order, rows_per_file)
    release(spark, root, [part])
    return spark.read.schema(schema).parquet(f"{root}/{table}/part={part}")


def file_ranges(rows: DataFrame, key: str) -> DataFrame:
    """(file_number, row_count, first_id, last_id) of every file that ``rows`` are read from."""
    files = rows.select((_file_number("_metadata.file_name") + 1).alias("file_number"), F.col(key).alias("id")).groupBy("file_number")
    return files.agg(F.count("*").alias("row_count"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
