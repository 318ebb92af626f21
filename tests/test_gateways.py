"""The gateway's readings beside the topic's, against a plain search, also with split sensors."""

from bisect import bisect_right
from collections import defaultdict
from datetime import datetime

import pytest

from keyedflow.operators.asof import as_of
from keyedflow.plans import gateways, words
from keyedflow.plans.common import read_table
from keyedflow.sources.topic import TOPIC_SCHEMA


def reading(text):
    pieces = text.rstrip(" ").split(" ")
    digits = [p[1:] if p[:1] in ("+", "-") else p for p in pieces[1:3]]
    if len(pieces) < 3 or not all(d.isascii() and d.isdigit() for d in digits):
        return None
    ts, vc = int(pieces[1]), int(pieces[2])
    return (pieces[0], ts, vc) if -2**63 <= ts < 2**63 and -2**31 <= vc < 2**31 else None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_feed_cross_check_by_plain_search(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    told = defaultdict(list)
    for row in read_table(spark, folder, "sensor_topic").where("topic = 'sensor' AND value IS NOT NULL").collect():
        if found := reading(bytes(row.value).decode("utf-8", "replace")):
            told[found[0]].append(found[1:])
    for reports in told.values():
        reports.sort()
    want = []
    for row in read_table(spark, folder, "gateway_lines").collect():
        if row.value is not None and (found := reading(row.value)):
            reports = told[found[0]]
            at = bisect_right(reports, (found[1], 2**31))
            want.append((row.seq, *found, *(reports[at - 1] if at else (None, None))))
    got = [tuple(r) for r in gateways.feed_cross_check(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("split_rows", [None, 20])
def test_as_of_with_a_split_key(spark, split_rows):
    rows = spark.createDataFrame([(i, "a" if i % 3 else None, i // 2) for i in range(200)] + [(999, "a", None)],
                                 "n int, k string, t int")
    reports = [("a", 7 * i, i % 5) for i in range(12)] + [("a", 14, 9), (None, 50, 1), ("a", None, 3), ("b", 0, 0)]
    got = as_of(rows, spark.createDataFrame(reports, "k string, t int, v int"), ["k"], "t", {"v": "said"},
                split_rows=split_rows)
    assert got.columns == ["n", "k", "t", "said"]
    for n, k, t, said in got.collect():
        known = [(at, v) for key, at, v in reports if key == k and None not in (at, t) and at <= t]
        assert said == (max(known)[1] if known else None), n
    assert got.count() == 201


def test_totals_of_split_keys_leave_the_asking_rows_alone(spark, scratch):
    spark.range(300).selectExpr("id AS n", "'a' AS k", "id AS t").write.parquet(f"{scratch}/rows")
    reports = spark.createDataFrame([("a", 5, 1), ("a", 290, 2)], "k string, t long, v int")
    sample = spark.range(300).selectExpr("'a' AS k", "id AS t")
    got = as_of(spark.read.parquet(f"{scratch}/rows"), reports, ["k"], "t", {"t": "at", "v": "said"},
                split_rows=20, stats_from=sample)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    want = [(n, "a", n, *((None, None) if n < 5 else (5, 1) if n < 290 else (290, 2))) for n in range(300)]
    assert sorted(tuple(r) for r in got.collect()) == want


def test_busy_sensors_are_found_on_a_sample(spark, data_dir, monkeypatch):
    """Also with split sensors the readings are the same, and the counts come from few parsed lines."""
    given = {}

    def small_splits(*args, **kw):
        given.update(kw)
        return as_of(*args, **{**kw, "split_rows": 1000})

    folder = f"{data_dir}/sf0.01"
    whole = gateways.feed_cross_check(spark, folder).collect()
    monkeypatch.setattr(gateways, "as_of", small_splits)
    assert sorted(gateways.feed_cross_check(spark, folder).collect(), key=str) == sorted(whole, key=str)
    assert 0 < given["stats_from"].count() < len(whole) / 10


def test_daily_health_of_odd_lines(spark, scratch):
    lines = [(1, datetime(2026, 3, 2, 23, 59, 59), None, "s1 1772495999000 5"),
             (2, datetime(2026, 3, 3), None, "s1 1772495999000 5"),
             (3, datetime(2026, 3, 3), "g", "s1 -9223372036854775808 5"), (4, datetime(2026, 3, 3), "h", "bad")]
    spark.createDataFrame(lines, "seq long, landed_at timestamp, channel string, value string").write.parquet(
        f"{scratch}/sensor_lines.parquet")
    got = sorted((tuple(map(str, r)) for r in gateways.gateway_daily_health(spark, scratch).collect()))
    assert got == [("None", "2026-03-02", "1", "0", "0", "1", "0", "0"),
                   ("None", "2026-03-03", "1", "0", "1", "1", "1000", "1000"),
                   ("g", "2026-03-03", "1", "0", "0", "1", str(2**63 - 1), str(2**63 - 1)),
                   ("h", "2026-03-03", "1", "1", "0", "0", "None", "None")]


def test_trending_words_of_repeated_and_misplaced_lines(spark, scratch):
    lines = [("w/1/a", 0, "x x y"), ("w/1/a", 0, "x x y"), ("w/2/a", 0, "y z "), ("w/3/a", 0, "  "), ("w/4/a", 0, "x "),
             ("w/9", 0, "lost"), ("w/4/a", 1, "")]
    spark.createDataFrame(lines, "file_name string, line_no int, value string").write.parquet(
        f"{scratch}/word_lines.parquet")
    got = sorted(tuple(r) for r in words.trending_words(spark, scratch).collect())
    assert got == [("2", 1, "z", 1, 0, 0.5), ("2", 2, "y", 1, 1, pytest.approx(1 / 6)),
                   ("4", 1, "", 1, 0, 0.5), ("4", 2, "x", 1, 0, 0.5)]
