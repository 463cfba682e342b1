"""Safe conversions give the same NULL-on-failure result with ANSI on or off."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.casts import coerce


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_scalar_conversions(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = [
            (98.9, "162.0", 3000000000, "2009-12-10", "x"),
            (float("nan"), "abc", 5, "2009-02-30", "1.5"),
            (-98.9, None, None, "2009-1-5", None),
            (None, "7", -3000000000, "", "3000000000"),
        ]
        df = spark.createDataFrame(rows, "d double, s string, l bigint, t string, u string")
        out = coerce(df.withColumn("l2", F.col("l")), {"d": "int", "s": "int", "l": "int", "t": "date", "u": "double", "l2": "double"})
        got = [tuple(r) for r in out.collect()]
        import datetime as dt

        assert got[0] == (98, 162, None, dt.date(2009, 12, 10), None, 3.0e9)
        assert got[1][:4] == (None, None, 5, None) and got[1][4] == 1.5
        assert got[2][:4] == (-98, None, None, None)
        assert got[3][:4] == (None, 7, None, None) and got[3][4] == 3.0e9
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
