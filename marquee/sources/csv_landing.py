"""Landing received CSV files as bronze Parquet.

Each received file is one row of the landing table, holding the whole file text. A
file is the unit of work: records may span lines inside quoted fields, so a file
cannot be split, and Spark spreads the files over tasks. Inside a task, Python's
``csv`` module only cuts a file into records of text fields; binding fields to
columns by header name, typing and writing are Spark expressions and writers.

Rules: a leading byte-order mark is removed; quoted fields may hold commas, doubled
quotes and line breaks; CRLF and LF both end records; blank lines are skipped; a
record whose field count differs from the header's is rejected (``field_count``), as
is a record left open by a file cut short (``unterminated``). An empty field is NULL.
"""

from __future__ import annotations

import sys

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans.movies import BRONZE_CREDITS_SCHEMA, BRONZE_MOVIES_SCHEMA
from marquee.sources.tables import write_table

# Python workers may not have this package installed: ship the functions they run by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOM = "\ufeff"
MAX_FIELD = 2**31 - 1
END = "\x1eend of file\x1e"

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("record_number", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("field_count", T.IntegerType()),
        T.StructField("expected_count", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)

# Default number of rows in one landed bronze file.
ROWS_PER_FILE = 500


def split_file(body: str) -> tuple[list[str] | None, list[tuple[int, str, list[str] | None]]]:
    """Cut one CSV file into (header, [(record_number, status, fields)]).

    ``status`` is ``ok``, ``field_count`` or ``unterminated``; record numbers start at
    1 after the header and count records, not lines.
    """
    csv.field_size_limit(MAX_FIELD)
    if body.startswith(BOM):
        body = body[1:]
    # A last line of our own is a record by itself unless a quoted field is still open there.
    reader = csv.reader(io.StringIO(f"{body}\n{END}", newline=""))
    header = None
    records = []
    number = 0
    for rec in reader:
        if not rec:
            continue
        if rec == [END]:
            return header, records
        if header is None:
            header = rec
            continue
        number += 1
        records.append((number, "ok" if len(rec) == len(header) else "field_count", rec))
    # The file was cut inside a quoted field: its last record is left open.
    if records:
        records[-1] = (records[-1][0], "unterminated", None)
    else:
        header = None
    return header, records


def _split_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in RECORD_SCHEMA.fields]
    for pdf in batches:
        out = []
        for file_id, source, received_at, body in zip(pdf["file_id"], pdf["source"], pdf["received_at"], pdf["body"]):
            header, records = split_file(body or "")
            expected = len(header) if header is not None else None
            for number, status, fields in records:
                count = len(fields) if fields is not None else None
                out.append((file_id, source, received_at, number, status, count, expected, header, fields))
        yield pd.DataFrame(out, columns=cols)


def split_records(landing: DataFrame) -> DataFrame:
    """One row per CSV record of every landed file, with its header, fields and status."""
    files = landing.select("file_id", "source", "received_at", "body")
    return files.mapInPandas(_split_batches, RECORD_SCHEMA)


def bind(records: DataFrame, schema: T.StructType, stamp: str = "event_time") -> DataFrame:
    """Accepted records as typed columns of ``schema``, matched by header name.

    Columns absent from the header are NULL, unknown header names are ignored, and the
    ``stamp`` column takes the file's arrival time.
    """
    ok = records.filter(F.col("status") == "ok")
    cols = []
    for f in schema.fields:
        if f.name == stamp:
            cols.append(F.col("received_at").cast(f.dataType).alias(f.name))
            continue
        pos = F.array_position(F.col("header"), F.lit(f.name))
        text = F.when(pos > 0, F.nullif(F.element_at(F.col("fields"), pos.cast("int")), F.lit("")))
        if isinstance(f.dataType, T.StringType):
            cols.append(text.alias(f.name))
        else:
            cols.append(text.try_cast(f.dataType).alias(f.name))
    return ok.select(*cols)


def rejected(records: DataFrame) -> DataFrame:
    """Records the landing rejects: (file_id, record_number, reason, field_count, expected_count)."""
    return records.filter(F.col("status") != "ok").select(
        "file_id",
        "record_number",
        F.col("status").alias("reason"),
        F.when(F.col("status") == "field_count", F.col("field_count")).cast("int").alias("field_count"),
        F.col("expected_count"),
    )


SOURCE_SCHEMAS = {"movies": BRONZE_MOVIES_SCHEMA, "credits": BRONZE_CREDITS_SCHEMA}


def parse_source(landing: DataFrame, source: str) -> DataFrame:
    """Typed bronze rows of one source (``movies`` or ``credits``) from the landing table."""
    records = split_records(landing.filter(F.col("source") == source))
    return bind(records, SOURCE_SCHEMAS[source])


def land(
    spark: SparkSession,
    landing: DataFrame,
    source: str,
    path: str,
    mode: str = "overwrite",
    rows_per_file: int | None = ROWS_PER_FILE,
) -> DataFrame:
    """Write the accepted records of ``source`` to bronze Parquet at ``path`` and return
    the landed table read back. Overwrite is the default, so a retry is safe; pass
    ``mode="append"`` to add a batch to what is there."""
    write_table(parse_source(landing, source), path, "parquet", mode=mode, rows_per_file=rows_per_file)
    return spark.read.schema(SOURCE_SCHEMAS[source]).parquet(path)
