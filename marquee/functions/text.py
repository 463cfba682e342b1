"""Text normalisation used to compare names and titles."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


# Python workers may not have this package installed: ship the functions they run by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

@pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda x: unicodedata.normalize("NFC", x) if isinstance(x, str) else None)


def nfc(c: Column) -> Column:
    """Unicode NFC form. Spark has no built-in for it, so this one step runs as an
    Arrow-batched pandas UDF. ASCII text is NFC already: Python gets NULL in its place."""
    ascii_only = c.rlike(r"^[\x00-\x7F]*$")
    return F.when(ascii_only, c).otherwise(_nfc(F.when(~ascii_only, c)))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def collapse_ws(c: Column) -> Column:
    """Runs of white space become one space."""
    return F.regexp_replace(c, r"(?U)\s+", " ")


def name_key(c: Column) -> Column:
    """NFC, trimmed, case kept: the form under which a person's name is counted."""
    return strip_ws(nfc(c))


def loose_key(c: Column) -> Column:
    """NFC, trimmed and lower-cased: two spellings that only differ in case, spacing at
    the ends or Unicode composition compare equal."""
    return F.lower(strip_ws(nfc(c)))


def title_key(c: Column) -> Column:
    """NFC, trimmed, inner white space collapsed, lower-cased."""
    return F.lower(collapse_ws(strip_ws(nfc(c))))


# A token is a maximal run of Unicode letters or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def tokens(c: Column) -> Column:
    """Lower-cased tokens of NFC text, as an array."""
    return F.regexp_extract_all(F.lower(nfc(c)), F.lit(TOKEN_PATTERN), 0)
