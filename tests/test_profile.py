from marquee.operators.profile import missing_rows, profile


def test_profile_counts(spark):
    df = spark.createDataFrame([(1, "a"), (None, ""), (0, None), (2, " ")], "n bigint, s string")
    got = {r["column_name"]: (r["null_count"], r["empty_count"]) for r in profile(df).collect()}
    assert got == {"n": (1, 0), "s": (1, 1)}


def test_profile_of_empty_input(spark):
    df = spark.createDataFrame([], "n bigint, s string")
    got = sorted(tuple(r) for r in profile(df).collect())
    assert got == [("n", 0, 0), ("s", 0, 0)]


def test_missing_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, ""), (3, None), (4, "  ")], "k int, c string")
    got = sorted((r["k"], r["missing"]) for r in missing_rows(df, "c").collect())
    assert got == [(2, "empty"), (3, "null")]
