"""Declarative description of one output table.

A table is either flat (one row per source row) or a child table (one row per element
of a JSON array column, carrying columns of its parent row). Columns are listed in
output order, each with its source, its output name and an optional target type.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ColumnSpec:
    source: str
    name: str
    to: str | None = None  # int, double, float, date or string; None keeps the type
    from_element: bool = False  # read from the JSON element rather than the parent row


@dataclass(frozen=True)
class TableSpec:
    name: str
    source: str  # name of the bronze table it reads
    columns: tuple[ColumnSpec, ...]
    json_column: str | None = None
    element: T.StructType | None = field(default=None, compare=False)

    @property
    def output_names(self) -> list[str]:
        return [c.name for c in self.columns]


def parent(source: str, name: str | None = None, to: str | None = None) -> ColumnSpec:
    return ColumnSpec(source, name or source, to, False)


def element(source: str, name: str | None = None, to: str | None = None) -> ColumnSpec:
    return ColumnSpec(source, name or source, to, True)
