"""Erase people from the stored credits, raw JSON included, and rebuild what comes from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.json import as_variant
from marquee.operators.normalize import normalize
from marquee.plans.movies import BRONZE_CREDITS, CAST, CREW
from marquee.sources import bronze
from marquee.sources.tables import write_table

CELLS = ("cast", "crew")
# Ids are compared as numbers, whether sent as a number or as quoted text.
_NUMBER = "decimal(38, 9)"
_ID = f"try_cast(try_variant_get(e, '$.id', 'string') as {_NUMBER})"
# Ids of all elements, read without a copy of each element.
_IDS = "coalesce(try_variant_get(v, '$', 'array<struct<id: string>>'), array(try_variant_get(v, '$', 'struct<id: string>'))).id"
_ITEMS = "coalesce(try_variant_get(_v, '$', 'array<variant>'), array(_v))"


def _digest(cell: str | Column) -> Column:
    return F.unhex(F.sha2(cell, 256))


def people_in(rows: DataFrame, cell: str, key: Column | None = None) -> DataFrame:
    """(_cell, person_id): the people that each JSON cell names, once per cell.

    ``_cell`` is the cell's digest, or ``key`` of its row.
    """
    key = _digest(cell) if key is None else key
    # Generated columns are worked out once per cell, not once per person.
    parsed = rows.select(F.explode(F.array(F.struct(key.alias("_cell"), as_variant(F.col(cell)).alias("v")))).alias("c")).select("c._cell", "c.v")
    return parsed.select("_cell", F.explode(F.array_distinct(F.expr(_IDS))).alias("id")).select("_cell", F.col("id").try_cast(_NUMBER).alias("person_id"))


def without_people(credits: DataFrame, people: DataFrame) -> DataFrame:
    """``credits`` without the cast and crew elements of ``people`` (person_id).

    Other elements keep their order, keys and values, and cells without these people their exact
    text. A bare object counts as an array of one. A cell that is not one valid JSON array or
    object cannot be searched, so it becomes NULL. No row is dropped, and erasing again changes
    nothing.
    """
    asked = people.select(F.col("person_id").cast(_NUMBER)).distinct()
    both = _digest(F.concat_ws(",", *[F.coalesce(F.sha2(cell, 256), F.lit("")) for cell in CELLS]))
    named = [people_in(credits, cell, both).withColumn("_in", F.lit(cell)) for cell in CELLS]
    gone = [F.collect_set(F.when(F.col("_in") == cell, F.col("person_id"))).alias(f"_gone_{cell}") for cell in CELLS]
    found = reduce(DataFrame.union, named).join(asked, "person_id").groupBy("_cell").agg(*gone)
    # A hash join holds the short lists of ids. A sort would hold or spill all the long texts.
    out = credits.withColumn("_cell", both).join(found.hint("shuffle_hash"), "_cell", "left")
    for cell in CELLS:
        # Parsed after the join, so that only the text is shuffled.
        out = out.select("*", F.explode(F.array(as_variant(F.col(cell)))).alias("_v"))
        left = F.to_json(F.expr(f"filter({_ITEMS}, e -> not coalesce(array_contains(_gone_{cell}, {_ID}), false))"))
        searched = F.col("_v").isNotNull() & F.col(cell).rlike(r"^\s*[\[{]")
        kept = F.when(searched, F.when(F.size(f"_gone_{cell}") > 0, left).otherwise(F.col(cell)))
        out = out.withColumn(cell, kept).drop("_v")
    return out.select(*credits.columns)


def erase(spark: SparkSession, bronze_root: str, people: DataFrame, out: str) -> DataFrame:
    """Write the credits under ``bronze_root`` without ``people`` to ``out``/bronze, and the silver
    cast and crew tables made from them to ``out``/silver. Returns the new credits.

    The old tables are left as they are: delete them once readers use the new ones.
    """
    path = bronze.table_path(f"{out}/bronze", BRONZE_CREDITS)
    write_table(without_people(bronze.credits(spark, bronze_root), people), path)
    kept = bronze.credits(spark, f"{out}/bronze")
    for spec in (CAST, CREW):
        write_table(normalize(kept, spec), f"{out}/silver/{spec.name}")
    return kept
