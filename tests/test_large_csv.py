"""One CSV file read by many tasks, wherever it is divided; all records are made up here."""

from pathlib import Path

import pytest

from marquee.sources.csv_landing import split_file
from marquee.sources.large_csv import load_export, read_records

BODY = (
    '﻿id,title,overview\r\n1,plain,x\n2,"two\nlines, ""quoted""","a\n\n\nb"\r\n3,5" disk,"c"\n\n4,too few\n'
    + "".join(f'{i},"{i % 7 * "long "}""","{i % 5 * chr(10)}é"\n' for i in range(5, 60))
    + '60,"","'
    + 300 * "x\n"
    + '"\n61,last,"'
)


@pytest.mark.parametrize("size", [7, 64, 301, 1 << 20])
@pytest.mark.parametrize("end", ["", 'open\n', '"\n'])
def test_division_never_matters(spark, scratch, size, end):
    path = Path(scratch, "big.csv")
    path.write_text(BODY + end, newline="")
    header, records = split_file(BODY + end)
    spark.conf.set("spark.sql.files.maxPartitionBytes", max(size, (len(BODY) + 10) // 150))
    try:
        got = read_records(spark, str(path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {tuple(r.header) for r in got} == {tuple(header)}
    assert sorted((r.status, r.fields) for r in got if r.fields) == sorted((s, f) for _, s, f in records if f)
    assert [r.status for r in got if r.fields is None] == [s for _, s, f in records if f is None]


def test_an_export_becomes_bronze(spark, scratch):
    Path(scratch, "all.csv").write_text('runtime,id,title\n98.5,7," a ""b"" "\n,8,\n9,9\n')
    got = load_export(spark, f"{scratch}/all.csv", "movies", f"{scratch}/bronze")
    assert sorted((r.id, r.title, r.runtime) for r in got.collect()) == [(7, ' a "b" ', 98.5), (8, None, None)]
    assert got.filter("event_time is null").isEmpty()
    Path(scratch, "none.csv").write_text("")
    assert load_export(spark, f"{scratch}/none.csv", "movies", f"{scratch}/empty").count() == 0
