"""Read one CSV file that is too large for a single task.

Spark gives each task a byte range of the file, cut at line ends. But a line end can lie inside
a quoted field, so a range alone does not tell where its records begin. What it does tell is how
it ends, once for a start between records and once for a start inside quotes. These pairs are a
few bytes for each range; going through them in order gives every range its true start. Then all
tasks cut their ranges into records, and only records that cross a border are put together.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.csv_landing import BOM, MAX_FIELD, ROWS_PER_FILE, SOURCE_SCHEMAS, bind
from marquee.sources.tables import write_table

# Python workers may not have this package installed: ship the functions they run by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The rest of a quoted field with the text after it, up to the next comma; whole fields; an opening quote.
_CLOSING = re.compile(r'[^"]*+(?:""[^"]*+)*+"[^,]*+')
_FIELDS = re.compile(r'(?:,(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+))*+')


def ends_open(line: str, is_open: bool) -> bool:
    """Whether a quoted field is open after ``line``, if one was (or was not) before it."""
    if '"' not in line:
        return is_open
    if is_open:
        rest = _CLOSING.match(line)
        if not rest:
            return True
        line = line[rest.end() :]
    else:
        line = "," + line
    return _FIELDS.match(line).end() < len(line)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(range, end after a start between records, end after a start inside quotes)."""
    ends: dict[int, tuple[bool, bool]] = {}
    for batch in batches:
        for at, line in zip(batch.column("range").to_pylist(), batch.column("value").to_pylist(), strict=True):
            outside, inside = ends.get(at, (False, True))
            after = ends_open(line, outside)
            ends[at] = (after, after if outside == inside else ends_open(line, inside))
    columns = [pa.array(ends, pa.int64()), *(pa.array([e[i] for e in ends.values()], pa.bool_()) for i in (0, 1))]
    yield pa.RecordBatch.from_arrays(columns, names=["range", "outside", "inside"])


def _records(starts: dict[int, bool]):
    """Cut ranges into records, without the file's first one, which is its header. A piece of a
    record that goes on in another range has ``first`` false if it is not its beginning,
    ``last`` false if it is not its end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, is_open, first, header, held, out = None, False, True, False, [], []

        def flush():
            columns = list(zip(*out, strict=True)) or [[]] * 4
            kinds = [pa.int64(), pa.bool_(), pa.bool_(), pa.string()]
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["range", "first", "last", "text"])

        for batch in batches:
            for place, line in zip(batch.column("range").to_pylist(), batch.column("value").to_pylist(), strict=True):
                if place != at:
                    if held:
                        out.append((at, first, False, "\n".join(held)))
                    at, is_open, held = place, starts[place], []
                    first, header = not is_open, at == 0
                held.append(line)
                is_open = ends_open(line, is_open)
                if not is_open:
                    if not header:
                        out.append((at, first, True, "\n".join(held)))
                    header = header and not line.strip("\r")
                    first, held = True, []
            yield flush()
        if held:
            out.append((at, first, False, "\n".join(held)))
        yield flush()

    return run


def _fields(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(MAX_FIELD)
        for batch in batches:
            status, fields = [], []
            for text, last in zip(batch.column("text").to_pylist(), batch.column("last").to_pylist(), strict=True):
                for record in csv.reader(io.StringIO(text, newline="")) if last else [None]:
                    if record is None or record:
                        status.append("unterminated" if record is None else "ok" if len(record) == count else "field_count")
                        fields.append(record)
            yield pa.RecordBatch.from_arrays([pa.array(status, pa.string()), pa.array(fields, pa.list_(pa.string()))], names=["status", "fields"])

    return run


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(status, header, fields) of every record of the CSV file at ``path``.

    The rules are those of received files: fields may hold quoted commas, doubled quotes and line
    breaks, CRLF and LF both end records, a byte-order mark is skipped and blank lines too.
    ``status`` is ``ok``, ``field_count`` or, if the file ends inside quotes, ``unterminated``.
    """
    # Every row knows the start of its byte range; ranges are as large as spark.sql.files.maxPartitionBytes.
    lines = spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_block_start").alias("range"), "value")
    starts, is_open = {}, False
    for at, outside, inside in sorted(map(tuple, lines.mapInArrow(_summaries, "range long, outside boolean, inside boolean").collect())):
        starts[at], is_open = is_open, inside if is_open else outside
    pieces = lines.mapInArrow(_records(starts), "range long, first boolean, last boolean, text string")

    # A record that crosses borders is known by the range where it begins.
    crossing = pieces.filter("not first or not last")
    tails = {r.range for r in crossing.filter("first").select("range").collect()}
    owner, begun = {}, None
    for at in sorted(starts):
        owner[at] = begun
        begun = at if at in tails else begun
    if tails:
        known = spark.createDataFrame(list(owner.items()), "range long, begin long")
        parts = crossing.join(known, "range").withColumn("begin", F.when(F.col("first"), F.col("range")).otherwise(F.col("begin")))
        text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("range", "text"))), lambda p: p["text"]), "\n")
        joined = parts.groupBy("begin").agg(F.bool_or("last").alias("last"), text.alias("text"))
        whole = pieces.filter("first and last").select("last", "text").unionByName(joined.select("last", "text"))
    else:
        whole = pieces.select("last", "text")

    header = _header(lines)
    found = whole.mapInArrow(_fields(len(header)), "status string, fields array<string>")
    return found.select("status", F.lit(header).cast("array<string>").alias("header"), "fields")


def _header(lines: DataFrame) -> list[str]:
    """The fields of the file's first record."""
    text, is_open = "", False
    for row in lines.filter("range = 0").toLocalIterator():
        text += row.value + "\n"
        is_open = ends_open(row.value, is_open)
        if not is_open and text.strip("\r\n"):
            break
    return next(filter(None, csv.reader(io.StringIO(text.removeprefix(BOM), newline=""))), [])


def load_export(spark: SparkSession, path: str, source: str, out: str) -> DataFrame:
    """Load the export of ``source`` (movies or credits) at ``path`` into the bronze table ``out``.

    Replaces the table, stamps every row with the time of this run, and returns the table. Records
    that are cut short or have too few or too many fields are left out.
    """
    schema = SOURCE_SCHEMAS[source]
    rows = bind(read_records(spark, path).withColumn("received_at", F.current_timestamp()), schema)
    write_table(rows, out, rows_per_file=ROWS_PER_FILE)
    return spark.read.schema(schema).parquet(out)
