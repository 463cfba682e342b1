"""Streaming versions of the silver and current-state jobs.

Bronze tables are read with ``readStream`` as files arrive. Every job keeps its progress
in a checkpoint under the shared folder and runs with ``trigger(availableNow=True)``:
it processes what has arrived, in as many micro-batches as the source limits give, and
stops. Writes made from ``foreachBatch`` go to a folder named by the micro-batch id in
overwrite mode, so a batch that is replayed after a restart replaces its own output
instead of adding it twice. A job given the ``work`` folder of an earlier run goes on where
that run stopped; without one it starts anew in a new folder. Late rows are processed like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.latest import latest_per_key
from marquee.operators.normalize import normalize
from marquee.plans.current import typed_current
from marquee.plans.movies import (
    BRONZE_CREDITS,
    BRONZE_CREDITS_SCHEMA,
    BRONZE_MOVIES,
    BRONZE_MOVIES_SCHEMA,
    CAST,
    CREW,
    GENRES,
    KEYWORDS,
    MOVIES,
    PRODUCTION_COMPANIES,
    PRODUCTION_COUNTRIES,
    SPOKEN_LANGUAGES,
)
from marquee.session import run_dir
from marquee.sources.bronze import table_path
from marquee.sources.tables import write_table

FILES_PER_TRIGGER = 8
# By default, Spark skips files over a week older than the newest one it has read.
ANY_AGE = "36500d"


def _status(spark: SparkSession, path: str):
    """Hadoop file status of ``path``, or None when it does not exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def _is_directory(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def read_stream(spark: SparkSession, path: str, schema, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Bronze files under ``path`` as a stream, a bounded number of files per micro-batch.

    A table stored as a single file is watched through its folder, filtered to its name."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).option("maxFileAge", ANY_AGE)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def run_available(writer, checkpoint: str) -> None:
    """Process everything that has arrived, then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Idempotent append: the micro-batch's rows replace any earlier attempt of the same batch."""
    write_table(df, f"{table}/batch_id={batch_id}")


def read_appended(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(table).select(*columns)


def stream_to_silver(spark: SparkSession, source: DataFrame, specs, out_root: str, checkpoint: str) -> None:
    """Parse every arriving bronze row into the given silver tables, all in step per batch."""

    def each(batch: DataFrame, batch_id: int) -> None:
        for spec in specs:
            append_batch(normalize(batch, spec), f"{out_root}/{spec.name}", batch_id)

    run_available(source.writeStream.foreachBatch(each), checkpoint)


def stream_credits_to_silver(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Keep silver cast and crew up to date from streamed bronze credits; returns the cast table."""
    work = work or run_dir(spark, "stream")
    src = read_stream(spark, table_path(root, BRONZE_CREDITS), BRONZE_CREDITS_SCHEMA)
    stream_to_silver(spark, src, [CAST, CREW], f"{work}/silver", f"{work}/checkpoint")
    return read_appended(spark, f"{work}/silver/cast", CAST.output_names)


MOVIE_SPECS = [MOVIES, GENRES, KEYWORDS, PRODUCTION_COMPANIES, PRODUCTION_COUNTRIES, SPOKEN_LANGUAGES]


def stream_movies_to_silver(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Append typed movies and their five child tables from streamed bronze movies; returns movies."""
    work = work or run_dir(spark, "stream")
    src = read_stream(spark, table_path(root, BRONZE_MOVIES), BRONZE_MOVIES_SCHEMA)
    stream_to_silver(spark, src, MOVIE_SPECS, f"{work}/silver", f"{work}/checkpoint")
    return read_appended(spark, f"{work}/silver/movies", MOVIES.output_names)


def fingerprint(df: DataFrame) -> F.Column:
    """SHA-256 of the whole row as JSON: NULL and '' differ, and two rows get the same
    value only when all their columns are equal. JSON cuts times to milliseconds, so they
    enter as microseconds."""
    values = [(F.unix_micros(f"`{c}`") if kind == "timestamp" else F.col(f"`{c}`")).alias(c) for c, kind in df.dtypes]
    return F.sha2(F.to_json(F.struct(*values)), 256)


def stream_dedup_deliveries(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Drop exact repeats of movie deliveries as they stream in.

    The deduplication state holds one 32-byte fingerprint per distinct row, not the rows,
    and has no watermark: a late original is never mistaken for a repeat, and a repeat
    is recognised however late it comes. Output goes to a file sink, which commits each
    batch once.
    """
    work = work or run_dir(spark, "stream")
    src = read_stream(spark, table_path(root, BRONZE_MOVIES), BRONZE_MOVIES_SCHEMA)
    cols = src.columns
    deduped = src.withColumn("_fp", fingerprint(src)).dropDuplicates(["_fp"]).select(*cols)
    out = f"{work}/deduped"
    run_available(deduped.writeStream.format("parquet").option("path", out).outputMode("append"), f"{work}/checkpoint")
    return spark.read.schema(BRONZE_MOVIES_SCHEMA).parquet(out)


def _deliveries_stream(spark: SparkSession, root: str) -> DataFrame:
    c = read_stream(spark, table_path(root, BRONZE_CREDITS), BRONZE_CREDITS_SCHEMA).select(
        F.lit("credits").alias("source"), F.col("movie_id"), "event_time"
    )
    m = read_stream(spark, table_path(root, BRONZE_MOVIES), BRONZE_MOVIES_SCHEMA).select(
        F.lit("movies").alias("source"), F.col("id").alias("movie_id"), "event_time"
    )
    return c.unionByName(m)


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Per (source, UTC hour, title) delivery counts of one micro-batch."""
    w = F.window("event_time", "1 hour")
    return batch.groupBy("source", w.alias("w"), "movie_id").agg(F.count(F.lit(1)).alias("n")).select(
        "source", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "movie_id", "n"
    )


def stream_hourly_delivery_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Deliveries and distinct titles per source and UTC hour, counting every row however late.

    Each micro-batch adds its per-(source, hour, title) counts to a partials table; the
    result folds the partials, so distinct titles are exact across batches and a
    replayed batch replaces its own partials.
    """
    work = work or run_dir(spark, "stream")
    partials = f"{work}/hourly_partials"

    def each(batch: DataFrame, batch_id: int) -> None:
        append_batch(hourly_partials(batch), partials, batch_id)

    run_available(_deliveries_stream(spark, root).writeStream.foreachBatch(each), f"{work}/checkpoint")
    p = spark.read.parquet(partials)
    per_title = p.groupBy("source", "window_start", "window_end", "movie_id").agg(F.sum("n").alias("n"))
    return per_title.groupBy("source", "window_start", "window_end").agg(
        F.sum("n").cast("bigint").alias("deliveries"), F.count(F.lit(1)).alias("titles")
    )


WATERMARK_DELAY = "2 days"


def stream_watermarked_counts(spark: SparkSession, root: str, work: str | None = None, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Hourly delivery counts per source with an event-time watermark.

    Rows more than ``delay`` behind the latest event time seen are dropped, and an hour's
    count is emitted once the watermark passes its end, so the state holds only open
    hours. Hours still open when the input ends are not emitted yet.
    """
    work = work or run_dir(spark, "stream")
    s = _deliveries_stream(spark, root).withWatermark("event_time", delay)
    w = F.window("event_time", "1 hour")
    counts = s.groupBy("source", w.alias("w")).agg(F.count(F.lit(1)).alias("deliveries")).select(
        "source", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "deliveries"
    )
    out = f"{work}/watermarked"
    run_available(counts.writeStream.format("parquet").option("path", out).outputMode("append"), f"{work}/checkpoint")
    return spark.read.schema("source string, window_start timestamp, window_end timestamp, deliveries bigint").parquet(out)


def stream_current_movies(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Merge each micro-batch of movie deliveries into a current table, latest event time winning.

    Versions of the table are written per batch id, and a one-row pointer names the last
    complete version; it is written after the version, so a stop between the two leaves
    the previous version current and the replayed batch rewrites the same version.
    """
    work = work or run_dir(spark, "stream")
    table, pointer = f"{work}/current", f"{work}/current_pointer"

    def latest_version(below: int | None = None):
        """The last complete version, or the last one below a number."""
        if _status(spark, pointer) is None:
            return None
        done = spark.read.parquet(pointer)
        return (done if below is None else done.filter(F.col("v") < below)).agg(F.max("v")).first()[0]

    def each(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch builds on the version before it, as it did the first time.
        prev = latest_version(below=batch_id)
        merged = latest_per_key(batch, "id")
        if prev is not None:
            merged = latest_per_key(spark.read.schema(BRONZE_MOVIES_SCHEMA).parquet(f"{table}/v={prev}").unionByName(merged), "id")
        write_table(merged, f"{table}/v={batch_id}")
        write_table(spark.createDataFrame([(True,)], "complete boolean"), f"{pointer}/v={batch_id}")

    src = read_stream(spark, table_path(root, BRONZE_MOVIES), BRONZE_MOVIES_SCHEMA)
    run_available(src.writeStream.foreachBatch(each), f"{work}/checkpoint")
    version = latest_version()
    if version is None:
        empty = spark.createDataFrame([], BRONZE_MOVIES_SCHEMA)
        return typed_current(empty)
    return typed_current(spark.read.schema(BRONZE_MOVIES_SCHEMA).parquet(f"{table}/v={version}"))


def stream_title_readiness(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """When each title was complete: the first time that both its credits and its metadata were there.

    Each micro-batch adds its earliest time per source and title. The result takes the
    earliest of all, so it depends neither on the order of rows nor on batches, and a late
    row corrects the times given before.
    """
    work = work or run_dir(spark, "stream")
    firsts = f"{work}/first_times"

    def each(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch.groupBy("source", "movie_id").agg(F.min("event_time").alias("event_time")), firsts, batch_id)

    run_available(_deliveries_stream(spark, root).writeStream.foreachBatch(each), f"{work}/checkpoint")
    source = F.col("source")
    times = spark.read.schema("source string, movie_id bigint, event_time timestamp").parquet(firsts).groupBy("movie_id").agg(
        F.min(F.when(source == "credits", F.col("event_time"))).alias("credits_at"),
        F.min(F.when(source == "movies", F.col("event_time"))).alias("movies_at"),
    )
    return times.dropna().withColumn("ready_at", F.greatest("credits_at", "movies_at"))
