"""Silver tables against a plain-Python reading of the same bronze rows."""

import json
import math
import os
from collections import Counter

import pytest

from marquee.plans import silver
from marquee.plans.movies import SILVER_SCHEMAS
from marquee.sources import bronze
from marquee.sources.tables import same_columns


def py_elements(cell, fields, types):
    """Silver element rules in Python: arrays give object elements, a bare object is one element,
    a null element is one all-NULL element; bad cells give nothing."""
    if cell is None:
        return []
    try:
        v = json.loads(cell)
    except ValueError:
        return []
    if isinstance(v, dict):
        v = [v]
    if not isinstance(v, list):
        return []
    if any(x is not None and not isinstance(x, dict) for x in v):
        return []
    out = []
    for x in v:
        if x is None:
            out.append(tuple(None for _ in fields))
            continue
        row = []
        for f, t in zip(fields, types):
            val = x.get(f)
            if t == "long":
                row.append(val if isinstance(val, int) and not isinstance(val, bool) else None)
            else:
                row.append(val if isinstance(val, str) else (json.dumps(val) if isinstance(val, (int, float)) and not isinstance(val, bool) else None))
        out.append(tuple(row))
    return out


CAST_FIELDS = (["cast_id", "character", "credit_id", "gender", "id", "name"], ["long", "str", "str", "long", "long", "str"])
GENRE_FIELDS = (["id", "name"], ["long", "str"])


def test_cast_matches_python(spark, small):
    rows = bronze.credits(spark, small).select("movie_id", "title", "cast").collect()
    expected = Counter()
    for r in rows:
        for el in py_elements(r["cast"], *CAST_FIELDS):
            expected[(r["movie_id"], r["title"], *el)] += 1
    got = Counter(tuple(r) for r in silver.build(spark, small, "cast").collect())
    assert got == expected


def test_genres_matches_python(spark, small):
    rows = bronze.movies(spark, small).select("id", "genres").collect()
    expected = Counter()
    for r in rows:
        for i, n in py_elements(r["genres"], *GENRE_FIELDS):
            i = i if i is not None and -(2**31) <= i < 2**31 else None
            expected[(str(r["id"]), i, n)] += 1
    got = Counter(tuple(r) for r in silver.build(spark, small, "genres").collect())
    assert got == expected


def test_refresh_publishes_typed_tables_and_reruns_identically(spark, small, scratch):
    report = silver.refresh(spark, small, scratch)
    first = {name: sorted(map(tuple, spark.read.parquet(f"{scratch}/{name}").collect()), key=repr) for name in SILVER_SCHEMAS}
    for name, schema in SILVER_SCHEMAS.items():
        assert same_columns(spark.read.parquet(f"{scratch}/{name}").schema, schema)
    rep = {(r["table_name"], r["column_name"]): (r["null_count"], r["empty_count"]) for r in report.collect()}
    assert len(rep) == sum(len(s.fields) for s in SILVER_SCHEMAS.values())
    cast = spark.read.parquet(f"{scratch}/cast")
    assert rep[("cast", "character")] == (cast.filter("character is null").count(), cast.filter("character = ''").count())
    assert rep[("movies", "budget")][1] == 0
    silver.refresh(spark, small, scratch)
    again = {name: sorted(map(tuple, spark.read.parquet(f"{scratch}/{name}").collect()), key=repr) for name in SILVER_SCHEMAS}
    assert again == first


def test_empty_bronze_gives_empty_typed_tables(spark, small, scratch):
    from marquee.plans.movies import BRONZE_CREDITS, BRONZE_MOVIES

    root = os.path.join(scratch, "bronze")
    for name in (BRONZE_CREDITS, BRONZE_MOVIES):
        bronze.read_bronze(spark, bronze.table_path(small, name)).limit(0).write.parquet(bronze.table_path(root, name))
    out = os.path.join(scratch, "silver")
    report = silver.refresh(spark, root, out)
    assert all(r["null_count"] == 0 and r["empty_count"] == 0 for r in report.collect())
    for name, schema in SILVER_SCHEMAS.items():
        df = spark.read.parquet(f"{out}/{name}")
        assert df.count() == 0 and same_columns(df.schema, schema)


def test_verify_reports_missing_table(spark, small, scratch):
    from marquee.sources.tables import verify

    silver.refresh(spark, small, scratch)
    expected = dict(SILVER_SCHEMAS)
    expected["absent"] = SILVER_SCHEMAS["genres"]
    got = {r["table_name"]: (r["row_count"], r["schema_ok"]) for r in verify(spark, scratch, expected).collect()}
    assert got["absent"] == (None, False)
    assert all(ok for name, (n, ok) in got.items() if name != "absent")


def test_movies_by_year_prunes_folders(spark, small):
    df = silver.silver_movies_by_year(spark, small)
    assert df.count() == silver.build(spark, small, "movies").count()
    some = df.filter("release_year between 2000 and 2009")
    assert some.filter("year(release_date) not between 2000 and 2009 or release_date is null").count() == 0
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_movies_plan_has_no_shuffle(spark, small):
    plan = silver.build(spark, small, "genres")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
