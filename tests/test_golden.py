"""The hand-worked fixture: curated tables and the six reports."""

import pytest

from podium.functions.keys import row_md5


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_row_md5_example(spark):
    df = spark.createDataFrame([("Zoë 😀", None)], "a string, b string")
    assert df.select(row_md5("a", "b")).first()[0] == "8e80b990dbfda74edc3fb11c8e8fd380"


def test_row_md5_separates_null_empty_and_shifted_fields(spark):
    df = spark.createDataFrame([(None, "x"), ("", "x"), ("a,b", "c"), ("a", "b,c")], "a string, b string")
    assert df.select(row_md5("a", "b")).distinct().count() == 4
