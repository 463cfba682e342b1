"""Merging deliveries into a stored history, in any order of batches; rows are made up here."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from marquee.plans.history import SCD_TRACKED
from marquee.plans.history_merge import stored_history, update_history
from marquee.plans.movies import BRONZE_MOVIES_SCHEMA


def rebuilt(rows):
    """(id, votes, from, to) of all versions, from all deliveries in order of time."""
    out = []
    for i in {r[0] for r in rows}:
        own = sorted((t, v) for j, v, t in rows if j == i)
        opened = [x for k, x in enumerate(own) if k == 0 or x[1] != own[k - 1][1]]
        ends = [t for t, _ in opened[1:]] + [None]
        out += [(i, v, t, end) for (t, v), end in zip(opened, ends)]
    return sorted(map(str, out))


def test_any_order_of_batches_gives_the_full_history(spark, scratch):
    rng = random.Random(2)
    start = datetime(2026, 1, 1)
    times = rng.sample(range(500), 60)
    rows = [(rng.randrange(4), rng.randrange(3), start + timedelta(hours=h)) for h in times]
    lots = [rows[:25], rows[25:26], rows[20:45], [], rows[45:]]

    def frame(part):
        return spark.createDataFrame([tuple({"id": i, "vote_count": v, "event_time": t}.get(c) for c in BRONZE_MOVIES_SCHEMA.names) for i, v, t in part], BRONZE_MOVIES_SCHEMA)

    seen = []
    for lot in lots:
        seen = sorted({*seen, *lot})
        got = update_history(spark, scratch, frame(seen), frame(lot))
        assert sorted(str((r.movie_id, r.vote_count, r.valid_from, r.valid_to)) for r in got.collect()) == rebuilt(seen)
    assert got.filter("is_current <> (valid_to is null)").isEmpty()
    assert got.columns == ["movie_id", *SCD_TRACKED, "valid_from", "valid_to", "is_current"]

    # A new title leaves the stored files of others alone.
    before = {p: p.stat().st_mtime_ns for p in Path(scratch).rglob("*.parquet")}
    new = [(99, 1, start)]
    update_history(spark, scratch, frame(seen + new), frame(new))
    assert before.items() <= {p: p.stat().st_mtime_ns for p in Path(scratch).rglob("*.parquet")}.items()
    assert stored_history(spark, scratch).filter("movie_id = 99").count() == 1
