"""Rolling aggregates against the worked example and a plain Python fold,
with and without splitting hot keys."""

import random

import pytest
from pyspark.sql import functions as F

from keyedflow.operators import rolling
from keyedflow.operators.final import final_max_by, final_total
from keyedflow.operators.rolling import (rolling_count, rolling_max, rolling_max_by,
                                         rolling_reduce_sum, rolling_sum)

F3 = [(1, "s1", 10, 5), (2, "s2", 11, 7), (3, "s1", 12, 9), (4, "s1", 13, 9),
      (5, "s1", 9, 3), (6, "s2", 15, -2)]
SCHEMA = "seq bigint, id string, ts bigint, vc int"


def _result(df):
    return [(r["ts"], r["vc"]) for r in df.orderBy("seq").collect()]


@pytest.mark.parametrize("split_rows", [None, 1])
def test_worked_example(spark, split_rows):
    df = spark.createDataFrame(F3, SCHEMA)
    kw = {"split_rows": split_rows}
    assert _result(rolling_max_by(df, ["id"], ["seq"], "vc", ["ts"], "latest", **kw)) == [
        (10, 5), (11, 7), (12, 9), (13, 9), (13, 9), (11, 7)]
    assert _result(rolling_max_by(df, ["id"], ["seq"], "vc", ["ts"], "earliest", **kw)) == [
        (10, 5), (11, 7), (12, 9), (12, 9), (12, 9), (11, 7)]
    assert _result(rolling_max(df, ["id"], ["seq"], "vc", ["ts"], **kw)) == [
        (10, 5), (11, 7), (10, 9), (10, 9), (10, 9), (11, 7)]
    assert _result(rolling_reduce_sum(df, ["id"], ["seq"], "vc", **kw)) == [
        (10, 5), (11, 7), (12, 14), (13, 23), (9, 26), (15, 5)]


def _fold(rows, kind):
    """Plain-Python rolling aggregates in seq order."""
    best, total, first, out = {}, {}, {}, {}
    for seq, key, ts, vc in sorted(rows):
        if vc is not None:
            b = best.get(key)
            if b is None or vc > b[1] or (kind == "latest" and vc == b[1]):
                best[key] = (ts, vc)
            total[key] = total.get(key, 0) + vc
        first.setdefault(key, ts)
        if kind in ("latest", "earliest"):
            out[seq] = best.get(key, (None, None))
        else:
            out[seq] = (ts, total.get(key))
    return out


def _random_rows(seed, n=400):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    return [(i * 3 + rng.randrange(3), rng.choice(keys), rng.randrange(-50, 50),
             None if rng.random() < 0.05 else rng.randrange(0, 6)) for i in range(n)]


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("split_rows", [None, 7, 50])
def test_against_python_fold(spark, seed, split_rows):
    rows = _random_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    for kind in ("latest", "earliest"):
        got = {r["seq"]: (r["ts"], r["vc"]) for r in
               rolling_max_by(df, ["id"], ["seq"], "vc", ["ts"], kind, split_rows=split_rows).collect()}
        assert got == _fold(rows, kind)
    got = {r["seq"]: (r["ts"], r["vc"]) for r in
           rolling_reduce_sum(df, ["id"], ["seq"], "vc", split_rows=split_rows).collect()}
    assert got == _fold(rows, "sum")


def test_peers_get_equal_results(spark):
    rows = [(1, "k", 1, 1), (2, "k", 2, 5), (2, "k", 2, 5), (3, "k", 3, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    for split_rows in (None, 1):
        got = [r["vc"] for r in rolling_reduce_sum(df, ["id"], ["seq"], "vc",
                                                    split_rows=split_rows).orderBy("seq").collect()]
        assert got == [1, 11, 11, 12]


def test_rolling_count_runs_without_gaps(spark):
    words = [(i, w) for i, w in enumerate("a b a c a b".split())]
    df = spark.createDataFrame(words, "seq bigint, word string")
    got = [r["cnt"] for r in rolling_count(df, ["word"], ["seq"], split_rows=2).orderBy("seq").collect()]
    assert got == [1, 1, 2, 1, 3, 2]


def test_final_aggregates(spark):
    df = spark.createDataFrame(F3, SCHEMA)
    best = {r["id"]: (r["ts"], r["vc"]) for r in
            final_max_by(df, ["id"], "vc", ["seq"], ["ts", "vc"]).collect()}
    assert best == {"s1": (13, 9), "s2": (11, 7)}
    tot = {r["id"]: (r["ts"], r["vc"], r["n"]) for r in
           final_total(df, ["id"], ["seq"], "vc", ["ts"], "n").collect()}
    assert tot == {"s1": (9, 26, 4), "s2": (15, 5, 2)}


def test_final_max_by_ties_and_extreme_order_values(spark):
    low, high = -(2**63), 2**63 - 1
    rows = [(low, "k", 1, 5), (0, "k", 2, 5), (high, "k", 3, 5), (5, "j", 4, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    latest = {r["id"]: (r["ts"], r["vc"]) for r in final_max_by(df, ["id"], "vc", ["seq"], ["ts"]).collect()}
    earliest = {r["id"]: (r["ts"], r["vc"]) for r in
                final_max_by(df, ["id"], "vc", ["seq"], ["ts"], tie="earliest").collect()}
    assert latest == {"k": (3, 5), "j": (None, None)}
    assert earliest == {"k": (1, 5), "j": (None, None)}


def test_earliest_tie_with_extreme_order_values(spark):
    rows = [(-(2**63), "k", 1, 5), (0, "k", 2, 5), (2**63 - 1, "k", 3, 5)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [(r["ts"], r["vc"]) for r in
           rolling_max_by(df, ["id"], ["seq"], "vc", ["ts"], "earliest").orderBy("seq").collect()]
    assert got == [(1, 5), (1, 5), (1, 5)]


@pytest.mark.parametrize("fraction", [0.3, 1.0])
def test_split_from_sampled_counts(spark, fraction):
    rows = _random_rows(11, n=600)
    df = spark.createDataFrame(rows, SCHEMA)
    sample = df.sample(fraction=fraction, seed=3)
    got = {r["seq"]: (r["ts"], r["vc"]) for r in
           rolling_max_by(df, ["id"], ["seq"], "vc", ["ts"], "latest", split_rows=20,
                          stats_from=sample, stats_fraction=fraction).collect()}
    assert got == _fold(rows, "latest")
    got = {r["seq"]: (r["ts"], r["vc"]) for r in
           rolling_reduce_sum(df, ["id"], ["seq"], "vc", split_rows=20,
                              stats_from=sample, stats_fraction=fraction).collect()}
    assert got == _fold(rows, "sum")


def test_hot_sensor_is_spread_over_tasks(spark, data_dir):
    from keyedflow.operators.parsing import parse_readings
    from keyedflow.plans.sensors import sensor_peak_latest_hot

    folder = f"{data_dir}/sf0.01"
    got = sensor_peak_latest_hot(spark, folder).collect()
    readings = parse_readings(spark.read.parquet(f"{folder}/gateway_lines.parquet"))
    want = rolling_max_by(readings, ["id"], ["seq"], "vc", ["ts"], split_rows=None).select("seq", "id", "ts", "vc")
    assert sorted(tuple(r)[:4] for r in got) == sorted(tuple(r) for r in want.collect())
    lines, parts = {}, {}
    for r in got:
        lines[r.id] = lines.get(r.id, 0) + 1
        parts[r.id, r.part] = parts.get((r.id, r.part), 0) + 1
    hot = {i for i, n in lines.items() if n >= 2000}
    assert hot and all(4 * n <= lines[i] for (i, _), n in parts.items() if i in hot)


def test_types_stay_when_keys_are_split(spark):
    rows = spark.range(100).selectExpr("id AS seq", "'k' AS id", "CAST(id AS DECIMAL(10,2)) AS vc")
    split, whole = (rolling_sum(rows, ["id"], ["seq"], "vc", split_rows=n) for n in (9, None))
    assert [f.dataType for f in split.schema] == [f.dataType for f in whole.schema]
    assert sorted(split.collect()) == sorted(whole.collect())


def test_totals_pass_stretches_without_values(spark):
    rows = [(i, "ab"[i % 2], i, i if i in (7, 8, 90, 150) else None) for i in range(200)]
    df = spark.createDataFrame(rows, SCHEMA)
    for rolled in (lambda n: rolling_reduce_sum(df, ["id"], ["seq"], "vc", split_rows=n),
                   lambda n: rolling_max_by(df, ["id"], ["seq"], "vc", ["ts"], split_rows=n),
                   lambda n: rolling_max(df, ["id"], ["seq"], "vc", ["ts"], split_rows=n)):
        assert sorted(rolled(9).collect(), key=str) == sorted(rolled(None).collect(), key=str)


@pytest.mark.parametrize("busy", [0, 2000])
def test_a_task_sorts_few_rows(spark, monkeypatch, busy):
    """Many small keys, with and without one that is split: no task gets a large part of the rows."""
    monkeypatch.setattr(rolling, "TASK_ROWS", 200)
    rows = [(i, "busy" if i < busy else f"s{i % 400}", i, 1) for i in range(4000)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = rolling_reduce_sum(df, ["id"], ["seq"], "vc", split_rows=1000)
    sizes = got.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 4000 and max(r["count"] for r in sizes) < 800
    assert sorted(got.collect()) == sorted(rolling_reduce_sum(df, ["id"], ["seq"], "vc", split_rows=None).collect())
