"""Splitting, strict integers, reading parse and rendering."""

from keyedflow.functions.numbers import strict_int
from keyedflow.functions.readings import parse_reading, printed_reading, reading_json


def _one(spark, expr, rows, schema="value string"):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(expr).collect()]


def java_split(line):
    """Plain-Python statement of the split rule, for comparison."""
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_strict_int(spark):
    kept = ["2", "+2", "-4", "0", "008", "-0", "-2147483648", "2147483647"]
    bad = [" 2", "2 ", "2.0", "1e2", "", "abc", "2147483648", "0x10", "--2", "+-2",
           "٢", " 2", "12 34"]
    got = _one(spark, strict_int("value", "int"), kept + bad)
    assert got == [2, 2, -4, 0, 8, 0, -2147483648, 2147483647] + [None] * len(bad)
    assert _one(spark, strict_int("value", "bigint"), ["99999999999"]) == [99999999999]


def test_parse_reading_fixture_lines(spark):
    lines = ["s1 1 1", "s1 2 2", "s1 3 -4 extra", " 5 6", "s1 3", "s1  3 4", "s1 3 4.5",
             "s1 3 2147483648", "x 1 +7", "x 1 007", "x 1 2 ", "", "   ", "a\t1\t2"]
    got = [tuple(r) for r in _one(spark, parse_reading("value"), lines)]
    assert got[:4] == [("s1", 1, 1, None), ("s1", 2, 2, None), ("s1", 3, -4, None), ("", 5, 6, None)]
    assert [g[3] for g in got[4:8]] == ["too_few_fields", "bad_ts", "bad_vc", "bad_vc"]
    assert got[8][2] == 7 and got[9][2] == 7 and got[10][3] is None
    assert [g[3] for g in got[11:]] == ["too_few_fields"] * 3


def test_reading_json_and_printed_form(spark):
    df = spark.createDataFrame([("s1", 10, 5), ('q"\\\t', 1, 2), ("é", 3, -4)],
                               "id string, ts bigint, vc int")
    got = [r[0] for r in df.select(reading_json()).collect()]
    assert got[0] == '{"id":"s1","ts":10,"vc":5}'
    assert got[1] == '{"id":"q\\"\\\\\\t","ts":1,"vc":2}'
    assert got[2] == '{"id":"é","ts":3,"vc":-4}'
    printed = df.limit(1).select(printed_reading()).first()[0]
    assert printed == "WaterSensor(id=s1, ts=10, vc=5)"


def test_skipped_lines_are_counted_in_the_same_pass(spark):
    from pyspark.sql import Observation

    from keyedflow.operators.parsing import even_lines, parse_readings

    lines = spark.createDataFrame([("2",), ("3",), ("x",), (None,), ("s 1 2",), ("s 1",)], "value string")
    evens, readings = Observation(), Observation()
    assert even_lines(lines, counts=evens).count() == 1 and evens.get == {"lines": 6, "skipped": 4}
    assert parse_readings(lines, keep=[], counts=readings).count() == 1 and readings.get == {"lines": 6, "skipped": 5}


def test_numbers_with_thousands_of_zeros():
    from keyedflow.plans.sensors import _strict

    assert _strict("-" + "0" * 5000 + "12", "vc") == -12 and _strict("0" * 5000, "ts") == 0
    assert _strict("9" * 5000, "ts") is None and _strict("+-1", "vc") is None
