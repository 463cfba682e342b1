"""Table normalisation: one select per table spec.

A child table is ``select(parent columns, inline(from_json(cell)))`` followed by the
conversions. Writing the parse inside ``inline`` keeps a single ``from_json`` in the
plan (parsing into a column first and exploding it later makes Catalyst add filters
that parse the cell twice more). The plan is a narrow Project -> Generate -> Project
chain: no shuffle, so every table scales with the number of input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.casts import convert
from marquee.functions.json import elements
from marquee.spec import TableSpec


def unnest(df: DataFrame, column: str, element: T.StructType, keep: list[tuple[str, str]]) -> DataFrame:
    """One row per element of JSON array ``column``, after the kept parent columns.

    ``keep`` lists (source, output name) pairs. Empty, NULL and unreadable cells give
    no rows; repeated elements all appear, in array order within a row.
    """
    return df.select(*[F.col(s).alias(n) for s, n in keep], F.inline(elements(F.col(column), element)))


def normalize(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Build the table that ``spec`` describes from its bronze DataFrame."""
    parents = [c for c in spec.columns if not c.from_element]
    if spec.json_column is None:
        types = {f.name: f.dataType for f in df.schema.fields}
        return df.select(*[convert(F.col(c.source), types[c.source], c.to).alias(c.name) for c in parents])
    staged = unnest(df, spec.json_column, spec.element, [(c.source, c.name) for c in parents])
    types = {f.name: f.dataType for f in staged.schema.fields}
    out = []
    for c in spec.columns:
        staged_name = c.source if c.from_element else c.name
        out.append(convert(F.col(staged_name), types[staged_name], c.to).alias(c.name))
    return staged.select(*out)
