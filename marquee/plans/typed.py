"""Bronze with its JSON cells as typed nested values, so that later jobs need not parse them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.json import elements
from marquee.plans.movies import BRONZE_CREDITS, CAST_ELEMENT, JSON_COLUMNS
from marquee.session import run_dir
from marquee.sources import bronze
from marquee.sources.tables import write_table

# Cast elements keep their place in the credits as well.
ELEMENTS = {table: dict(columns) for table, columns in JSON_COLUMNS.items()}
ELEMENTS[BRONZE_CREDITS]["cast"] = T.StructType([*CAST_ELEMENT.fields, T.StructField("order", T.LongType())])


def with_typed_cells(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` of a bronze table, each JSON column as an array of its elements.

    Cells are read as for the silver tables. One that gives no elements is NULL, unless it is an
    empty array.
    """
    return rows.withColumns({name: elements(F.col(name), element) for name, element in ELEMENTS[table].items()})


def typed_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Write both bronze tables with typed cells; returns the credits."""
    out = run_dir(spark, "typed")
    for table in ELEMENTS:
        write_table(with_typed_cells(bronze.read_bronze(spark, bronze.table_path(root, table)), table), bronze.table_path(out, table))
    return bronze.credits(spark, out)
