"""Comparing, profiling, compacting and erasing in stored tables, against plain Python."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marquee.operators.asof import join_latest
from marquee.operators.compare import compare_tables
from marquee.plans import history, profile_history, release_check
from marquee.plans.batch import daily_batch_run
from marquee.plans.erasure import people_in, without_people
from marquee.plans.movies import BRONZE_CREDITS_SCHEMA
from marquee.plans.silver import silver_frames
from marquee.sources import bronze
from marquee.sources import compaction
from marquee.sources.compaction import compact, file_ranges
from marquee.sources.releases import read_released, release


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return str(Path(data_dir, request.param))


def test_copies_and_single_cells_count(spark):
    kind = "a string, b string, x double, t timestamp"
    t = datetime(2026, 1, 1, 0, 0, 0, 5)
    old = [("1", None, 0.0, t), ("1", None, 0.0, t), (None, "1", 1.5, None), ("gone", "", None, t)]
    new = [("1", None, -0.0, t), ("1", None, 0.0, t.replace(microsecond=6)), ("1", None, 1.5, None), ("gone", None, None, t)]
    pairs = {
        "one": (spark.createDataFrame(old, kind), spark.createDataFrame(new, kind)),
        "same": (spark.createDataFrame(old, kind), spark.createDataFrame(old[::-1], kind)),
        "none": (spark.createDataFrame([], kind), spark.createDataFrame([], kind)),
    }
    got = {r.table_name: tuple(r)[1:] for r in compare_tables(pairs).collect()}
    assert got == {"one": (1, 3, 3), "same": (4, 0, 0), "none": (0, 0, 0)}


def test_releases_add_up(spark, folder):
    got = {r.table_name: r for r in release_check.compare_silver_releases(spark, folder).collect()}
    new = {r.table_name: r.row_count for r in daily_batch_run(spark, folder).collect()}
    assert {k: r.unchanged + r.added for k, r in got.items()} == new
    for name, old in silver_frames(spark, folder).items():
        assert got[name].unchanged + got[name].removed == old.count()


def test_months_come_from_daily_profiles(spark, folder):
    got = {(r.table_name, str(r.month), r.column_name): r for r in profile_history.bronze_profile_history(spark, folder).collect()}
    want = 0
    for name, df in (("credits", bronze.credits(spark, folder)), ("movies", bronze.movies(spark, folder))):
        months = {}
        for r in df.collect():
            months.setdefault(r.event_time.strftime("%Y-%m-01"), []).append(r)
        for month, rows in months.items():
            for c in df.columns:
                values, r = [x[c] for x in rows], got[name, month, c]
                assert (r.row_count, r.null_count, r.empty_count) == (len(rows), values.count(None), values.count(""))
                distinct = len(set(values) - {None})
                assert abs(r.distinct_count - distinct) <= 0.05 * distinct
                want += 1
    assert len(got) == want


def test_batches_of_one_day_add_up(spark, scratch):
    rows = spark.range(100).select(F.lit(datetime(2026, 3, 1)).alias("event_time"), "id", F.lit("").alias("text"))
    for batch, part in enumerate([rows.filter("id < 60"), rows.filter("id >= 40"), rows.filter("id >= 40")]):
        profile_history.add_profile(part, "t", scratch, min(batch, 1))
    got = {r.column_name: tuple(r)[3:] for r in profile_history.profile_by(spark, scratch, "day").collect()}
    assert got == {"event_time": (120, 0, 0, 1), "id": (120, 0, 0, 100), "text": (120, 0, 120, 1)}


@pytest.mark.parametrize("rows_per_file", [100, 10_000])
def test_compacted_files_are_full_and_in_order(spark, folder, scratch, rows_per_file):
    rows = bronze.credits(spark, folder)
    rows.write.option("maxRecordsPerFile", 50).parquet(f"{scratch}/credits/part=1")
    release(spark, scratch, [1])
    new = compact(spark, scratch, "credits", BRONZE_CREDITS_SCHEMA, ["movie_id", "event_time"], rows_per_file)
    files = file_ranges(new, "movie_id").orderBy("file_number").collect()
    n = rows.count()
    assert [f.file_number for f in files] == list(range(1, -(-n // rows_per_file) + 1))
    assert all(f.row_count == rows_per_file for f in files[:-1]) and sum(f.row_count for f in files) == n
    assert all(a.last_id <= b.first_id for a, b in zip(files, files[1:], strict=False))
    now = read_released(spark, scratch, "credits", BRONZE_CREDITS_SCHEMA)
    assert now.exceptAll(rows).isEmpty() and now.count() == n


def test_only_keys_are_sorted_before_rows_are_placed(spark, scratch, monkeypatch):
    """Thirty equal deliveries of one title fill several files, and no JSON cell is stored on the way."""
    t, stored = datetime(2026, 1, 1), []
    rows = [(7, "A", "[]", "[]", t)] * 30 + [(i, None, None, f"[{i}]", t) for i in range(12)]
    spark.createDataFrame(rows, BRONZE_CREDITS_SCHEMA).write.option("maxRecordsPerFile", 4).parquet(f"{scratch}/credits/part=1")
    release(spark, scratch, [1])
    delete = compaction.delete_dir
    monkeypatch.setattr(compaction, "delete_dir", lambda s, path: (stored.append(s.read.parquet(path).schema.simpleString()), delete(s, path)))
    new = compact(spark, scratch, "credits", BRONZE_CREDITS_SCHEMA, ["movie_id", "event_time"], 5)
    assert [r.row_count for r in file_ranges(new, "movie_id").orderBy("file_number").collect()] == [5] * 8 + [2]
    assert Counter(map(tuple, new.collect())) == Counter(rows)
    assert stored and not any("crew" in s for s in stored)


def test_people_are_listed_without_a_digest_for_each(spark):
    rows = spark.createDataFrame([('[{"id": 1}, {"id": "1"}, {"id": "2.0"}, 3]',), ('{"id": 4}',), ("[",)], "cast string")
    found = people_in(rows, "cast")
    assert {int(r.person_id) for r in found.collect() if r.person_id is not None} == {1, 2, 4}
    top = found._jdf.queryExecution().optimizedPlan().toString().splitlines()[:2]
    assert not any("sha2" in line for line in top)


def latest(records, row):
    """The record known at the time of a credits row, by looking at all of its title."""
    low = float("-inf")
    before = [r for r in records.get(row.movie_id, []) if r.event_time <= row.event_time]
    order = lambda r: (r.event_time, *(low if v is None else v for v in (r.vote_count, r.popularity)))
    best = max(before, key=order, default=None)
    return (row.movie_id, row.event_time, *((best.event_time, best.vote_count, best.popularity) if best else (None,) * 3))


def test_only_earlier_metadata_is_known(spark, folder):
    records = {}
    for r in bronze.movies(spark, folder).select("id", "event_time", "vote_count", "popularity").collect():
        records.setdefault(r.id, []).append(r)
    want = Counter(latest(records, r) for r in bronze.credits(spark, folder).select("movie_id", "event_time").collect())
    assert Counter(map(tuple, history.credits_point_in_time(spark, folder).collect())) == want


def test_rows_without_a_key_stay(spark):
    rows = spark.createDataFrame([(None, datetime(2026, 1, 2)), (1, None)], "k long, t timestamp")
    records = spark.createDataFrame([(1, datetime(2026, 1, 1), 5)], "k long, t timestamp, v long")
    assert [tuple(r)[2:] for r in join_latest(rows, records, "k", "t", ["v"]).collect()] == [(None, None)] * 2


def test_people_are_erased_from_json(spark):
    # Made-up cells: id as number, as quoted number and as a bare object; then others that stay.
    cells = {
        '[{"id": 50, "name": "A"}, {"id": 7,  "name": "B", "x": [1.5, null]}, {"id": "50"}]': [{"id": 7, "name": "B", "x": [1.5, None]}],
        '{"id": 50}': [],
        '[{"id": 50.5}, null, 50, {"id": "050"}]': [{"id": 50.5}, None, 50],
    }
    exact = ['[ {"id": 5} ]', '{"id": 500}', "[]", '["50"]']
    broken = ['[{"id": 50}', "", None, "50", "null", '[{"id": 50}] x']
    texts = [*cells, *exact, *broken] * 2
    df = spark.createDataFrame([(i, "t", c, "[]", None) for i, c in enumerate(texts)], BRONZE_CREDITS_SCHEMA)
    people = spark.createDataFrame([(50,), (50,), (8,)], "person_id long")
    once = without_people(df, people)
    got = [r["cast"] for r in once.orderBy("movie_id").collect()]
    assert [json.loads(x) for x in got[: len(cells)]] == list(cells.values())
    assert got[len(cells) : len(texts) // 2] == [*exact, *[None] * len(broken)]
    assert got[: len(texts) // 2] == got[len(texts) // 2 :]
    assert sorted(map(str, without_people(once, people).collect())) == sorted(map(str, once.collect()))


def test_long_cells_are_joined_once_and_not_sorted(spark):
    # Made-up cells. A person may be in one cell of a row only, and either cell may be missing.
    named, spaced = '[{"id": 50}]', '[ {"id": 5} ]'
    cells = [(named, spaced), (spaced, named), (named, None), (None, named), (named, named), (None, None), (named, spaced)]
    df = spark.createDataFrame([(i, "t", *c, None) for i, c in enumerate(cells)], BRONZE_CREDITS_SCHEMA)
    out = without_people(df, spark.createDataFrame([(50,), (None,)], "person_id long"))
    want = [tuple("[]" if c == named else c for c in pair) for pair in cells]
    assert [(r["cast"], r["crew"]) for r in out.orderBy("movie_id").collect()] == want
    plan = out._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin [_cell" in plan and "SortMergeJoin [_cell" not in plan
