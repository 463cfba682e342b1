"""Streaming jobs end with the same tables as their batch counterparts, and a rerun on the
same checkpoint adds nothing."""

from collections import Counter

from pyspark.sql import functions as F

from marquee.plans import current, silver
from marquee.sources import bronze
from marquee.streaming import jobs


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_credits_stream_equals_batch(spark, small):
    assert _bag(jobs.stream_credits_to_silver(spark, small)) == _bag(silver.build(spark, small, "cast"))


def test_movies_stream_equals_batch(spark, small):
    assert _bag(jobs.stream_movies_to_silver(spark, small)) == _bag(silver.build(spark, small, "movies"))


def test_current_stream_equals_batch(spark, small):
    got = {r["movie_id"]: r["event_time"] for r in jobs.stream_current_movies(spark, small).collect()}
    want = {r["movie_id"]: r["event_time"] for r in current.current_movies(spark, small).collect()}
    assert got == want


def test_dedup_stream_keeps_one_of_each_row(spark, small):
    got = jobs.stream_dedup_deliveries(spark, small)
    rows = bronze.movies(spark, small).select(*got.columns).collect()
    assert _bag(got) == Counter(set(tuple(r) for r in rows))


def test_hourly_counts_equal_batch(spark, small):
    got = {(r["source"], r["window_start"]): (r["deliveries"], r["titles"]) for r in jobs.stream_hourly_delivery_counts(spark, small).collect()}
    m = bronze.movies(spark, small)
    w = m.groupBy(F.window("event_time", "1 hour").start.alias("s")).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("t"))
    want = {("movies", r["s"]): (r["n"], r["t"]) for r in w.collect()}
    assert {k: v for k, v in got.items() if k[0] == "movies"} == want


def test_restart_does_not_repeat_rows(spark, small, scratch):
    src = jobs.read_stream(spark, bronze.table_path(small, "bronze_credits"), bronze.credits(spark, small).schema)
    from marquee.plans.movies import CAST

    for _ in range(2):
        jobs.stream_to_silver(spark, src, [CAST], f"{scratch}/silver", f"{scratch}/checkpoint")
    got = spark.read.parquet(f"{scratch}/silver/cast").select(*CAST.output_names)
    assert _bag(got) == _bag(silver.build(spark, small, "cast"))


def test_rows_a_microsecond_apart_differ(spark):
    from marquee.streaming.jobs import fingerprint

    times = spark.sql("select timestamp_micros(id) as event_time from range(3)")
    assert times.select(fingerprint(times).alias("f")).distinct().count() == 3
