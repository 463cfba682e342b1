"""Land CSV files from a storage folder, each file once.

The folder is read as a stream of whole files, whose checkpoint remembers what has been
landed. Every micro-batch writes under its own number, so one that is repeated after a
stop replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.graph import discard, materialize
from marquee.plans.movies import BRONZE_CREDITS, BRONZE_MOVIES
from marquee.sources.bronze import table_path
from marquee.sources.csv_landing import ROWS_PER_FILE, SOURCE_SCHEMAS, bind, rejected, split_records
from marquee.sources.releases import exists
from marquee.sources.tables import write_table
from marquee.streaming.jobs import ANY_AGE, run_available

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
LOG_SCHEMA = "file_id bigint, source string, accepted bigint, rejected bigint"
TABLES = {"movies": BRONZE_MOVIES, "credits": BRONZE_CREDITS}


def received(files: DataFrame) -> DataFrame:
    """(file_id, source, received_at, body): the source is the name of the file's folder, its
    id the last number in the file's name."""
    return files.select(
        F.regexp_extract("path", r"(\d+)[^/\d]*$", 1).try_cast("bigint").alias("file_id"),
        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("source"),
        F.col("modificationTime").alias("received_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("body"),
    )


def land_files(batch: DataFrame, out: str, batch_id: int) -> None:
    """Write a batch of files as bronze rows, rejected records and log entries; the log comes last."""
    files = received(batch)
    records = materialize(split_records(files), "records")
    for source, table in TABLES.items():
        rows = bind(records.filter(F.col("source") == source), SOURCE_SCHEMAS[source])
        write_table(rows, f"{table_path(out, table)}/batch_id={batch_id}", rows_per_file=ROWS_PER_FILE)
    write_table(rejected(records), f"{out}/rejected/batch_id={batch_id}")
    ok = F.col("status") == "ok"
    counts = records.groupBy("file_id", "source").agg(F.count_if(ok).alias("accepted"), F.count_if(~ok).alias("rejected"))
    log = files.select("file_id", "source").join(counts, ["file_id", "source"], "left").fillna(0, ["accepted", "rejected"])
    write_table(log, f"{out}/log/batch_id={batch_id}")
    discard(records)


def each_new_batch(spark: SparkSession, folder: str, checkpoint: str, work, files_per_batch: int = 1000) -> None:
    """Call ``work(files, batch_id)`` for the files in ``folder``/movies and ``folder``/credits
    that ``checkpoint`` does not know yet. A folder that does not exist holds no files."""
    found = [f"{folder}/{source}" for source in TABLES if exists(spark, f"{folder}/{source}")]
    if found:
        stream = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
        stream = stream.option("maxFileAge", ANY_AGE).load(f"{folder}/{{movies,credits}}")
        run_available(stream.writeStream.foreachBatch(work), checkpoint)


def ingest_csv_folder(spark: SparkSession, folder: str, out: str, files_per_batch: int = 1000) -> DataFrame:
    """Land the new files in ``folder``/movies and ``folder``/credits; return the log of all files.

    ``out`` receives bronze_movies.parquet and bronze_credits.parquet, stamped with each
    file's time of arrival, the table ``rejected`` (file_id, record_number, reason, field
    counts) and the table ``log`` (file_id, source, accepted and rejected records). Call it
    again with the same ``out`` to land what has arrived since.
    """
    each_new_batch(spark, folder, f"{out}/checkpoint", lambda batch, batch_id: land_files(batch, out, batch_id), files_per_batch)
    if not exists(spark, f"{out}/log"):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(f"{out}/log").select("file_id", "source", "accepted", "rejected")
