"""Spark jobs against expected-result SQL run by DuckDB over the same Parquet tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from marquee.plans import quality, silver



def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _duck(small, sql):
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in ("bronze_credits", "bronze_movies", "landing_csv"):
        con.execute(f"create view {t} as select * from read_parquet('{os.path.join(small, t)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize(
    "job, sql",
    [
        (lambda s, r: silver.build(s, r, "movies"), silver.SILVER_MOVIES_SQL),
        (silver.invalid_release_dates, silver.INVALID_RELEASE_DATES_SQL),
        (quality.orphan_credits, quality.ORPHAN_CREDITS_SQL),
        (quality.movies_without_credits, quality.MOVIES_WITHOUT_CREDITS_SQL),
        (quality.duplicate_deliveries, quality.DUPLICATE_DELIVERIES_SQL),
        (quality.title_mismatches, quality.TITLE_MISMATCHES_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_equals_expected_sql(spark, data_dir, job, sql, folder):
    root = os.path.join(data_dir, folder)
    got = _bag(job(spark, root).collect())
    expected = _bag(_duck(root, sql))
    assert got == expected
