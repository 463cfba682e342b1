"""Reading JSON text cells.

Two readers are used on purpose:

* ``elements`` turns a cell into a typed array of structs with ``from_json``. It is
  lenient, as the silver tables require: a bare object is one element, single quotes
  are accepted, a key of the wrong kind gives NULL for that field only, and a number
  in a text field keeps its text.
* ``as_variant`` parses strictly with ``try_parse_json`` and keeps every value's JSON
  kind, which is what schema inference, the key census and the quarantine need.

Both are built-in expressions, so cells never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def element_schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def elements(cell: Column, element: T.StructType) -> Column:
    """The cell as ``array<element>``; NULL when the cell is NULL, empty or unreadable."""
    return F.from_json(cell, T.ArrayType(element, True), {"mode": "PERMISSIVE"})


def as_variant(cell: Column) -> Column:
    """Strictly parsed JSON value, or NULL when the text is not valid JSON.

    ``try_parse_json`` ignores text after the first value. The cell is therefore read as the
    first item of an array, and its own hash must follow as the second. ``transform`` names the
    parsed pair, which would otherwise be parsed again for each use.
    """
    check = F.xxhash64(cell)
    pair = F.try_parse_json(F.concat(F.lit("["), cell, F.lit(","), check, F.lit("]")))
    whole = lambda p: F.when(F.try_variant_get(p, "$[1]", "bigint") == check, F.variant_get(p, "$[0]", "variant"))
    return F.get(F.transform(F.array(pair), whole), 0)


def kind(v: Column) -> Column:
    """JSON kind of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID
    (JSON null), OBJECT<...> or ARRAY<...>."""
    return F.schema_of_variant(v)


def variant_elements_sql(v: str) -> str:
    """SQL for the elements of a parsed cell as ``array<variant>``: an array's items, or
    a bare object as a one-item array. Other values and NULL give NULL."""
    return (
        f"case when schema_of_variant({v}) like 'ARRAY%' then cast({v} as array<variant>) "
        f"when schema_of_variant({v}) like 'OBJECT%' then array({v}) end"
    )


def variant_objects_sql(v: str) -> str:
    """SQL for the elements of a parsed cell as ``array<map<string,variant>>``, with NULL for
    elements that are no objects."""
    return (
        f"coalesce(try_variant_get({v}, '$', 'array<map<string,variant>>'), "
        f"array(try_variant_get({v}, '$', 'map<string,variant>')))"
    )


def entry_kinds_sql(e: str) -> str:
    """SQL for the (key, value) pairs of key and kind of an object of ``variant_objects_sql``."""
    return f"transform(map_entries({e}), kv -> named_struct('key', kv.key, 'value', schema_of_variant(kv.value)))"
