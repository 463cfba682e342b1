"""Typed bronze cells hold what the silver tables take from the JSON text."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marquee.plans.silver import build
from marquee.plans.typed import typed_bronze, with_typed_cells


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_elements_equal_silver(spark, data_dir, folder):
    root = str(Path(data_dir, folder))
    rows = typed_bronze(spark, root)
    for name in ("cast", "crew"):
        want = build(spark, root, name)
        got = rows.select("movie_id", "title", F.inline(name)).select(*want.columns)
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_cells_without_elements(spark):
    # Made-up cells: an empty array, a null element, then cells that hold no elements.
    cells = ["[]", "[null]", "null", "", "[1]", '[{"id": 1', None]
    rows = spark.createDataFrame([(i, c, '{"order": 1}') for i, c in enumerate(cells)], "movie_id int, crew string, cast string")
    got = with_typed_cells(rows, "bronze_credits").orderBy("movie_id").collect()
    assert [r.crew for r in got] == [[], [None], None, None, None, None, None]
    assert {r.cast[0]["order"] for r in got} == {1}
