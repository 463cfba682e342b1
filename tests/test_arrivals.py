"""Landing from folders, resumed streams and jobs over successive deliveries, on small rows made up here."""

from datetime import date, datetime
from pathlib import Path

from marquee.plans.graph import merge_duplicate_people
from marquee.plans.history import weekly_vote_gains
from marquee.plans.movies import BRONZE_CREDITS_SCHEMA, BRONZE_MOVIES_SCHEMA
from marquee.streaming import jobs
from marquee.streaming.csv_folder import ingest_csv_folder


def save(spark, root, table, schema, rows, mode="append"):
    rows = [tuple(row.get(c) for c in schema.names) for row in rows]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(f"{root}/{table}.parquet")


def movies(spark, root, *rows):
    save(spark, root, "bronze_movies", BRONZE_MOVIES_SCHEMA, [{"id": i, "vote_count": v, "event_time": t} for i, v, t in rows])


def credits(spark, root, *rows):
    save(spark, root, "bronze_credits", BRONZE_CREDITS_SCHEMA, [{"movie_id": i, "cast": c, "crew": w, "event_time": t} for i, c, w, t in rows])


def test_each_file_is_landed_once(spark, scratch):
    head = "movie_id,title,cast,crew\n"
    files = {"credits/1": head + '1,"a ""b""",[],[]\n2,x\n', "credits/2": head, "movies/3": "id,title\n7,seven\n8,eight"}
    for name, body in files.items():
        Path(scratch, "in", name).parent.mkdir(parents=True, exist_ok=True)
        Path(scratch, "in", name).write_text(body)
    want = {(1, "credits", 1, 1), (2, "credits", 0, 0), (3, "movies", 2, 0)}
    for _ in range(2):
        assert sorted(map(tuple, ingest_csv_folder(spark, f"{scratch}/in", f"{scratch}/out").collect())) == sorted(want)
    Path(scratch, "in/movies/4").write_text("title,id\nnine,9\n")
    assert sorted(map(tuple, ingest_csv_folder(spark, f"{scratch}/in", f"{scratch}/out").collect())) == sorted(want | {(4, "movies", 1, 0)})
    landed = spark.read.parquet(f"{scratch}/out/bronze_movies.parquet")
    assert sorted((r.id, r.title) for r in landed.collect()) == [(7, "seven"), (8, "eight"), (9, "nine")]
    assert landed.filter("event_time is null").isEmpty()
    assert [(r.file_id, r.record_number) for r in spark.read.parquet(f"{scratch}/out/rejected").collect()] == [(1, 2)]


def test_streams_go_on_in_their_folder(spark, scratch):
    root, early, late = f"{scratch}/in", datetime(2026, 1, 1), datetime(2026, 5, 1)
    movies(spark, root, (1, 5, late), (2, 5, late))
    credits(spark, root, (1, "[]", "[]", late), (3, "[]", "[]", early))
    first = jobs.stream_title_readiness(spark, root, f"{scratch}/ready").collect()
    assert [tuple(r) for r in first] == [(1, late, late, late)]
    assert jobs.stream_current_movies(spark, root, f"{scratch}/current").count() == 2
    movies(spark, root, (1, 5, early), (3, 6, late))
    again = jobs.stream_title_readiness(spark, root, f"{scratch}/ready").collect()
    assert sorted(tuple(r) for r in again) == [(1, late, early, late), (3, early, late, late)]
    assert {r.movie_id: r.event_time for r in jobs.stream_current_movies(spark, root, f"{scratch}/current").collect()} == {1: late, 2: late, 3: late}
    # A stop before the last micro-batch was confirmed repeats it.
    for name in ("ready", "current"):
        last = max(Path(scratch, name, "checkpoint/commits").glob("[0-9]*"), key=lambda p: int(p.name))
        last.unlink()
        last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    assert sorted(map(tuple, jobs.stream_title_readiness(spark, root, f"{scratch}/ready").collect())) == sorted(map(tuple, again))
    assert jobs.stream_current_movies(spark, root, f"{scratch}/current").count() == 3


def test_weekly_gains_skip_weeks_without_rows(spark, scratch):
    monday, sunday = datetime(2026, 1, 5), datetime(2026, 1, 4, 23, 59)
    rows = [(i, 10, sunday) for i in range(12)] + [(i, 10 + min(i, 9), monday) for i in range(12)]
    movies(spark, scratch, *rows, (1, 11, monday), (5, None, monday), (0, 30, datetime(2026, 2, 1)), (99, 7, monday))
    got = {(r.week_start, r.movie_id): (r.rank, r.votes, r.previous_votes, r.gained) for r in weekly_vote_gains(spark, scratch).collect()}
    want = {(date(2026, 1, 5), i): (1 if i >= 9 else 12 - i, 10 + min(i, 9), 10, min(i, 9)) for i in range(2, 12)}
    assert got == want | {(date(2026, 1, 26), 0): (1, 30, 10, 20)}


def test_people_are_merged_over_titles(spark, scratch):
    def people(*pairs):
        return "[" + ",".join(f'{{"id": {i}, "name": "{name}"}}' for i, name in pairs) + "]"

    t = datetime(2026, 1, 1)
    credits(spark, scratch, (1, people((5, "Ana  Li"), (6, "Bo")), people((4, " ana li")), t), (2, people((5, "Zé")), people((9, "ZÉ"), (7, " "), (8, " ")), t), (3, people((11, "Bo")), None, t))
    got = sorted(tuple(r) for r in merge_duplicate_people(spark, scratch).collect())
    assert got == [(4, 4, 3), (5, 4, 3), (9, 4, 3)]
