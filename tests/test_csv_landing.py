"""CSV landing: records cut correctly, bound by header name, bad records rejected."""

import datetime as dt

from marquee.sources.csv_landing import bind, rejected, split_file, split_records
from marquee.plans.movies import BRONZE_MOVIES_SCHEMA

BODY = 'id,genres,overview\n1,"[{""id"": 1, ""name"": ""a""}]","first line,\nsecond line"\n2,[],\n'


def test_split_quoted_fields_and_line_breaks():
    header, records = split_file(BODY)
    assert header == ["id", "genres", "overview"]
    assert records == [
        (1, "ok", ["1", '[{"id": 1, "name": "a"}]', "first line,\nsecond line"]),
        (2, "ok", ["2", "[]", ""]),
    ]


def test_split_bom_crlf_bad_counts_and_cut_file():
    body = "﻿a,b\r\n1,2\r\n3,4,5\r\n6\r\n7,\"open"
    header, records = split_file(body)
    assert header == ["a", "b"]
    assert records == [(1, "ok", ["1", "2"]), (2, "field_count", ["3", "4", "5"]), (3, "field_count", ["6"]), (4, "unterminated", None)]


def _landing(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, source string, file_name string, received_at timestamp, body string")


def test_bind_by_header_name_in_any_order(spark):
    t = dt.datetime(2026, 1, 2, 3, 4, 5)
    files = [
        (1, "movies", "movies/a.csv", t, "id,title,runtime,budget\n7,Hi,98.0,1200000\n8,,,\n"),
        (2, "movies", "movies/b.csv", t, "budget,zzz,id\n5,x,9\n1,2\n"),
    ]
    recs = split_records(_landing(spark, files))
    rows = sorted(bind(recs, BRONZE_MOVIES_SCHEMA).collect(), key=lambda r: r["id"])
    assert [(r["id"], r["title"], r["runtime"], r["budget"], r["event_time"]) for r in rows] == [
        (7, "Hi", 98.0, 1200000, t),
        (8, None, None, None, t),
        (9, None, None, 5, t),
    ]
    assert bind(recs, BRONZE_MOVIES_SCHEMA).columns == [f.name for f in BRONZE_MOVIES_SCHEMA.fields]
    bad = [tuple(r) for r in rejected(recs).collect()]
    assert bad == [(2, 2, "field_count", 2, 3)]


def test_landing_writes_at_most_500_rows_per_file(spark, scratch):
    import glob
    import pyarrow.parquet as pq

    from marquee.sources.csv_landing import land

    body = "id,title\n" + "".join(f"{i},t{i}\n" for i in range(1201))
    t = dt.datetime(2026, 1, 2)
    out = land(spark, _landing(spark, [(1, "movies", "m.csv", t, body)]).coalesce(1), "movies", f"{scratch}/m")
    assert out.count() == 1201
    sizes = sorted(pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{scratch}/m/*.parquet"))
    assert sizes == [201, 500, 500]
    again = land(spark, _landing(spark, [(1, "movies", "m.csv", t, body)]), "movies", f"{scratch}/m")
    assert again.count() == 1201
    twice = land(spark, _landing(spark, [(1, "movies", "m.csv", t, body)]), "movies", f"{scratch}/m", mode="append")
    assert twice.count() == 2402


def test_stray_quote_keeps_the_records_after_it():
    # Made-up records; the quote stands for inches.
    header, records = split_file('id,name\n1,5" disk\n2,b\n')
    assert [(status, fields) for _, status, fields in records] == [("ok", ["1", '5" disk']), ("ok", ["2", "b"])]
    _, cut = split_file('id,name\n1,a\n2,"b')
    assert [status for _, status, _ in cut] == ["ok", "unterminated"]
