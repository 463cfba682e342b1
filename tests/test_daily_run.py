"""The daily job from CSV files to silver tables, on small files made up here."""

from pathlib import Path

from marquee.plans import silver
from marquee.plans.movies import SILVER_SCHEMAS
from marquee.sources import releases
from marquee.streaming import daily_run

CAST = '"[{""id"": 7, ""name"": ""Ana""}, {""id"": 8, ""name"": ""Bo""}]"'


def put(folder, name, text):
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def report(df):
    return {r.table_name: (r.row_count, r.added) for r in df.collect()}


def stored(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*.parquet")}


def test_runs_add_only_new_files(spark, scratch):
    files, out = f"{scratch}/in", f"{scratch}/out"
    assert report(daily_run.run_daily(spark, files, out)) == {name: (0, 0) for name in SILVER_SCHEMAS}
    put(files, "credits/1", f"movie_id,title,cast,crew\n1,one,{CAST},[]\n1,one\n")
    first = report(daily_run.run_daily(spark, files, out))
    assert first == {name: (0, 0) for name in SILVER_SCHEMAS} | {"cast": (2, 2)}
    before = stored(f"{out}/silver")

    put(files, "credits/2", f"title,movie_id,cast,crew\ntwo,2,{CAST},\n")
    put(files, "movies/3", 'id,title,genres\n5,five,"[{""id"": 1, ""name"": ""Drama""}]"\n')
    second = report(daily_run.run_daily(spark, files, out, files_per_batch=1))
    assert {k: v for k, v in second.items() if v != (0, 0)} == {"cast": (4, 2), "movies": (1, 1), "genres": (1, 1)}
    after = stored(f"{out}/silver")
    assert before.items() <= after.items()

    assert report(daily_run.run_daily(spark, files, out)) == {k: (n, 0) for k, (n, _) in second.items()}
    assert stored(f"{out}/silver") == after
    # The same tables as a full refresh of all bronze rows.
    for name, rebuilt in silver.silver_frames(spark, f"{out}/bronze").items():
        assert sorted(map(str, daily_run.silver_table(spark, out, name).collect())) == sorted(map(str, rebuilt.collect()))


def test_a_stop_leaves_readers_on_the_old_set(spark, scratch, monkeypatch):
    files, out = f"{scratch}/in", f"{scratch}/out"
    put(files, "credits/1", f"movie_id,title,cast,crew\n1,one,{CAST},{CAST}\n")
    daily_run.run_daily(spark, files, out)
    put(files, "credits/2", f"movie_id,title,cast,crew\n2,two,{CAST},{CAST}\n")

    def stop(*_):
        raise RuntimeError("stopped before the release")

    monkeypatch.setattr(daily_run, "release", stop)
    try:
        daily_run.run_daily(spark, files, out)
    except RuntimeError:
        pass
    assert [daily_run.silver_table(spark, out, t).count() for t in ("cast", "crew")] == [2, 2]
    monkeypatch.setattr(daily_run, "release", releases.release)
    got = report(daily_run.run_daily(spark, files, out))
    assert (got["cast"], got["crew"]) == ((4, 2), (4, 2))
