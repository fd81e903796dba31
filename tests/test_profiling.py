"""Repeat profiles of small made-up tables."""

from bazaarlens.operators.profiling import repeat_profile


def test_repeats_null_keys_and_nan(spark):
    nan = float("nan")
    rows = [("a", 1, nan), ("a", 1, nan), ("a", 1, 2.0), ("b", 1, None), (None, 1, 0.0), (None, 1, 0.0), ("c", None, 1.0)]
    df = spark.createDataFrame(rows, "id string, line int, value double")
    assert tuple(repeat_profile(df, "lines", ["id", "line"]).first()) == ("lines", 7, 5, 3, 2, 2)


def test_profile_of_an_empty_table(spark):
    df = spark.createDataFrame([], "id string, value double")
    assert tuple(repeat_profile(df, "lines", ["id"]).first()) == ("lines", 0, 0, 0, 0, 0)
