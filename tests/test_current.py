"""Current state and history against plain-Python versions over the same rows."""

from collections import defaultdict

from pyspark.sql import functions as F

from marquee.operators.latest import latest_per_key, upsert_latest
from marquee.plans import current, history
from marquee.sources import bronze


def test_latest_per_key_matches_python(spark, small):
    rows = bronze.movies(spark, small).select("id", "event_time", "vote_count").collect()
    best = {}
    for r in rows:
        if r["id"] not in best or r["event_time"] > best[r["id"]]:
            best[r["id"]] = r["event_time"]
    got = {r["movie_id"]: r["event_time"] for r in current.current_movies(spark, small).collect()}
    assert got == best


def test_merge_equals_rebuild(spark, small):
    m = bronze.movies(spark, small)
    early = m.filter(F.col("event_time") < "2026-04-01")
    late = m.filter(F.col("event_time") >= "2026-04-01")
    merged = upsert_latest(latest_per_key(early, "id"), late, "id")
    full = latest_per_key(m, "id")
    assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def test_current_cast_uses_latest_delivery_only(spark, small):
    latest = current.latest_credit_rows(spark, small).select("movie_id", "event_time")
    cast = current.current_cast(spark, small)
    assert cast.join(latest, "movie_id", "left_anti").count() == 0
    n_titles = cast.select("movie_id").distinct().count()
    assert n_titles <= latest.count()


def test_change_log_matches_python(spark, small):
    rows = bronze.movies(spark, small).select("id", "event_time", *history.CHANGE_TRACKED).distinct().collect()
    by_id = defaultdict(list)
    for r in rows:
        by_id[r["id"]].append(r)
    expected = set()
    for i, rs in by_id.items():
        rs.sort(key=lambda r: r["event_time"])
        if len({r["event_time"] for r in rs}) != len(rs):
            continue
        for prev, cur in zip(rs, rs[1:]):
            for f in history.CHANGE_TRACKED:
                if prev[f] != cur[f]:
                    expected.add((i, cur["event_time"], f))
    got = {(r["movie_id"], r["event_time"], r["field_name"]) for r in history.movie_change_log(spark, small).collect()}
    tied = {i for i, rs in by_id.items() if len({r["event_time"] for r in rs}) != len(rs)}
    assert {g for g in got if g[0] not in tied} == expected


def test_scd2_intervals_chain(spark, small):
    h = history.movie_history_scd2(spark, small)
    assert h.groupBy("movie_id").agg(F.sum(F.col("is_current").cast("int")).alias("c")).filter("c != 1").count() == 0
    assert h.filter("valid_to is not null and valid_to <= valid_from").count() == 0


def test_earlier_deliveries_go_before_any_sort(spark, small):
    plan = current.latest_credit_rows(spark, small)._jdf.queryExecution().sparkPlan().toString()
    # Printed from the result down to the scans: the join that drops them lies below each sort aggregate.
    lines = plan.splitlines()
    join = next(i for i, line in enumerate(lines) if "ShuffledHashJoin" in line)
    assert not [line for line in lines[join:] if "SortAggregate" in line]


def test_missing_keys_and_times_have_a_latest_row(spark):
    rows = [(None, None, "a"), (None, 2, "b"), (1, None, "c"), (1, None, "d"), (2, 3, "e"), (2, 3, "e"), (2, 1, "f")]
    df = spark.createDataFrame(rows, "k int, event_time int, v string")
    assert set(map(tuple, latest_per_key(df, "k").collect())) == {(None, 2, "b"), (1, None, "d"), (2, 3, "e")}
