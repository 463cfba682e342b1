"""Type conversions that give NULL for bad input, whatever the session's ANSI setting.

A plain ``cast`` throws under ANSI mode (the Spark 4 default) and silently wraps or
zeroes values without it. These expressions check the value first, so both modes
give the same, NULL-on-failure result and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1

# A date is accepted only in this exact shape: four-digit year, two-digit month and day.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_FORMAT = "yyyy-MM-dd"


def _is_fractional(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType))


def _is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def to_int(c: Column, dtype: T.DataType) -> Column:
    """Integer with any fraction dropped toward zero; NaN, text that is no number and
    values outside the 32-bit range give NULL."""
    if isinstance(dtype, T.StringType):
        c = c.try_cast("double")
        dtype = T.DoubleType()
    if _is_fractional(dtype):
        ok = c.isNotNull() & ~F.isnan(c) & (c > F.lit(INT_MIN - 1.0)) & (c < F.lit(INT_MAX + 1.0))
        return F.when(ok, c.cast("int"))
    if _is_integral(dtype):
        return F.when(c.between(INT_MIN, INT_MAX), c.cast("int"))
    return c.try_cast("int")


def to_double(c: Column, dtype: T.DataType) -> Column:
    if _is_integral(dtype) or _is_fractional(dtype):
        return c.cast("double")
    return c.try_cast("double")


def to_float(c: Column, dtype: T.DataType) -> Column:
    """32-bit float. A double beyond the float range becomes infinity, as in a plain cast."""
    if _is_integral(dtype) or _is_fractional(dtype):
        return c.cast("float")
    return c.try_cast("float")


def to_strict_date(c: Column, dtype: T.DataType) -> Column:
    """A date only from text in exact ``yyyy-MM-dd`` form that names a real calendar day."""
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return c.cast("date")
    text = c.cast("string")
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, DATE_FORMAT))


def to_string(c: Column, dtype: T.DataType) -> Column:
    return c if isinstance(dtype, T.StringType) else c.cast("string")


_CONVERTERS = {
    "int": to_int,
    "double": to_double,
    "float": to_float,
    "date": to_strict_date,
    "string": to_string,
}


def convert(c: Column, dtype: T.DataType, target: str | None) -> Column:
    """Convert column ``c`` of type ``dtype`` to ``target`` (int, double, float, date, string)."""
    if target is None:
        return c
    try:
        return _CONVERTERS[target](c, dtype)
    except KeyError:
        raise ValueError(f"unknown target type {target!r}; use one of {sorted(_CONVERTERS)}") from None


def coerce(df, targets: dict[str, str]):
    """Replace columns in place by their converted values, keeping column order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = set(targets) - set(types)
    if missing:
        raise ValueError(f"columns not found: {sorted(missing)}")
    return df.select(
        *[
            convert(F.col(name), types[name], targets[name]).alias(name) if name in targets else F.col(name)
            for name in df.columns
        ]
    )
