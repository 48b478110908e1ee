"""Value conversions: strict and lenient integers, dates, timestamps, decimals, bytes."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.conversions import (
    binary_as_text,
    finite_double,
    lenient_int,
    lenient_int_from_text,
    strict_date,
    strict_int,
    strict_timestamp_ntz,
)
from staylens.operators.records import accepted_rows
from staylens.schema import TEXT_LOG_SCHEMA

# Made-up text values for the test, including deliberately malformed numbers.
STRICT_CASES = [
    ("2", 2),
    ("+2", 2),
    ("-3", -3),
    ("007", 7),
    ("-0", 0),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    (" 2 ", None),
    ("3\t", None),
    ("2.7", None),
    ("2.0", None),
    (".5", None),
    ("1e2", None),
    ("", None),
    ("abc", None),
    ("2147483648", None),
    ("-2147483649", None),
    ("２", None),
    ("٣", None),
    ("2\n", None),
    (None, None),
]

LENIENT_TEXT_CASES = [
    ("2", 2),
    ("+7", 7),
    ("007", 7),
    ("7.0", 7),
    ("7.5", 7),
    ("7.99", 7),
    (".5", 0),
    ("-0", 0),
    ("-2.7", -2),
    ("2147483647.9", 2147483647),
    (" 2 ", None),
    ("", None),
    ("1e2", None),
    ("abc", None),
    ("２", None),
    ("2147483648", None),
    (None, None),
]


def convert(spark, values, dtype, fn):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", dtype, True)]))
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_strict_integers(spark):
    values, expected = zip(*STRICT_CASES)
    assert convert(spark, values, T.StringType(), strict_int) == list(expected)


def test_lenient_integers_from_text(spark):
    values, expected = zip(*LENIENT_TEXT_CASES)
    assert convert(spark, values, T.StringType(), lambda c: lenient_int(c, T.StringType())) == list(expected)


def test_lenient_integers_from_bytes(spark):
    values = [b"12", b"+7", b"7.99", b"x", None]
    assert convert(spark, values, T.BinaryType(), lambda c: lenient_int(c, T.BinaryType())) == [12, 7, 7, None, None]


def test_lenient_integers_from_doubles(spark):
    values = [1.75, 0.5, -1.75, 3.0, 2147483647.5, 2147483648.0, -2147483649.0, float("nan"), None]
    out = convert(spark, values, T.DoubleType(), lambda c: lenient_int(c, T.DoubleType()))
    assert out == [1, 0, -1, 3, 2147483647, None, None, None, None]


def test_lenient_integers_from_longs(spark):
    values = [5, 2147483647, 2147483648, -2147483649, None]
    out = convert(spark, values, T.LongType(), lambda c: lenient_int(c, T.LongType()))
    assert out == [5, 2147483647, None, None, None]


def test_unsupported_type_is_refused():
    with pytest.raises(TypeError):
        lenient_int(F.col("v"), T.ArrayType(T.IntegerType()))


def test_strict_dates(spark):
    values = ["2014-08-27", "2015-02-30", "2014-8-27", "2014-08-27 ", "", None, "2016-02-29"]
    expected = [dt.date(2014, 8, 27), None, None, None, None, None, dt.date(2016, 2, 29)]
    assert convert(spark, values, T.StringType(), strict_date) == expected


def test_strict_timestamps(spark):
    values = ["2013-11-20 07:46:59", "2013-11-20T07:46:59", "2014-02-30 01:00:00", "2013-11-20 24:00:00", "2013-11-20 07:46:60", None]
    expected = [dt.datetime(2013, 11, 20, 7, 46, 59), None, None, None, None, None]
    assert convert(spark, values, T.StringType(), strict_timestamp_ntz) == expected


def test_finite_doubles(spark):
    values = ["2234.2641", "-1", ".5", "1e3", "1.5E-2", "1e999", "NaN", "Infinity", " 1", "", None]
    expected = [2234.2641, -1.0, 0.5, 1000.0, 0.015, None, None, None, None, None, None]
    assert convert(spark, values, T.StringType(), finite_double) == expected


def test_bytes_decode_as_utf8(spark):
    values = ["café".encode(), b" 2 ", None]
    assert convert(spark, values, T.BinaryType(), binary_as_text) == ["café", " 2 ", None]


def test_rules_do_not_depend_on_ansi_mode(spark):
    values, expected = zip(*STRICT_CASES)
    lenient_values, lenient_expected = zip(*LENIENT_TEXT_CASES)
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert convert(spark, values, T.StringType(), strict_int) == list(expected)
        got = convert(spark, lenient_values, T.StringType(), lambda c: lenient_int(c, T.StringType()))
        assert got == list(lenient_expected)
        assert convert(spark, ["2015-02-30", "2016-02-29"], T.StringType(), strict_date) == [None, dt.date(2016, 2, 29)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_integers_refuse_delete_characters_and_trailing_points(spark):
    # Made-up values: a DEL character at either end, and a point without digits.
    df = spark.createDataFrame([("5\x7f",), ("\x7f5",), ("7.",), ("+7",)], "v string").coalesce(1)
    rows = df.select(strict_int("v"), lenient_int_from_text("v")).collect()
    assert [tuple(r) for r in rows] == [(None, None), (None, None), (None, None), (7, 7)]


def test_the_jvm_compiles_the_typing_of_a_whole_row(spark, tmp_path, capsys):
    """It leaves methods of 8,000 bytes or more to its interpreter, which is several times slower."""
    spark.createDataFrame([], TEXT_LOG_SCHEMA).write.parquet(str(tmp_path / "log"))
    accepted_rows(spark.read.schema(TEXT_LOG_SCHEMA).parquet(str(tmp_path / "log"))).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
