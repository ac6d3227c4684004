"""Field splitting, header checks and value typing on small hand-made lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillflow.functions.csv_text import has_binary, header_names, split_fields
from tillflow.functions.values import parse_decimal, parse_id, parse_int, parse_timestamp

LINES = [
    ("a,b,c", ["a", "b", "c"]),
    ("a,,c", ["a", "", "c"]),
    (",,", ["", "", ""]),
    ("", [""]),
    ("a,", ["a", ""]),
    ('"x,y",z', ["x,y", "z"]),
    ('1,"say ""hi"", then go",3', ["1", 'say "hi", then go', "3"]),
    ('""', [""]),
    ('"unterminated,x', ['"unterminated', "x"]),
    ("é,ü,ß", ["é", "ü", "ß"]),
]


@pytest.mark.parametrize("line,expected", LINES)
def test_split_fields(spark, line, expected):
    got = spark.createDataFrame([(line,)], "t string").select(split_fields(F.col("t")).alias("f")).first()["f"]
    assert got == expected


def test_long_quoted_note_does_not_overflow(spark):
    note = '"' + ("word, " * 5000) + 'end"'
    got = spark.createDataFrame([(f"1,{note},2",)], "t string").select(split_fields(F.col("t")).alias("f")).first()["f"]
    assert len(got) == 3 and got[1].endswith("end") and got[2] == "2"


def test_header_names_strip_bom_and_cr(spark):
    row = spark.createDataFrame([("\ufeff A ,b,\r",)], "t string").select(header_names(F.col("t")).alias("n")).first()
    assert row["n"] == ["A", "b", ""]


def test_binary_detection(spark):
    df = spark.createDataFrame([("ok",), ("bad\u0000",), ("bad�",)], "t string")
    assert [r[0] for r in df.select(has_binary(F.col("t"))).collect()] == [False, True, True]


def test_value_rules(spark):
    rows = [
        (" 3000000001", "19.004", "2", "4/7/2026 1:01"),
        ("TX-1", "$12.50", "2.0", "31/12/2026 25:00"),
        ("3.00E+00", "NaN", "-3", "2026-03-22 23:29:01"),
        ("3000000002.0", "1,299.00", "", "not a date"),
        ("", "-0.005", "+4", ""),
    ]
    df = spark.createDataFrame(rows, "k string, a string, q string, t string")
    got = df.select(
        parse_id(F.col("k")).alias("k"), parse_decimal(F.col("a")).alias("a"),
        parse_int(F.col("q")).alias("q"), parse_timestamp(F.col("t")).alias("t"),
    ).collect()
    assert [r["k"] for r in got] == [3000000001, None, None, None, None]
    assert [None if r["a"] is None else str(r["a"]) for r in got] == ["19.00", None, None, None, "-0.01"]
    assert [r["q"] for r in got] == [2, None, -3, None, 4]
    assert [r["t"] is not None for r in got] == [True, False, True, False, False]
