"""User functions: task hooks, per-row processes, keyed folds."""

import pandas as pd
import pytest
from pyspark.sql import types as T

from keyedflow.operators.rolling import rolling_count, rolling_reduce_sum
from keyedflow.operators.udf import (FoldProcess, fold_rows, keyed_process, map_with_lifecycle,
                                     process_rows, process_rows_lateral)

class Recorder:
    """A task function that records its hooks in the row output."""

    def open(self, info):
        self.info, self.opened, self.rows = info, True, 0

    def process(self, batch):
        self.rows += len(batch)
        return pd.DataFrame({"seq": batch["seq"], "task": self.info.task,
                             "opened": self.opened, "job": self.info.job_id})

    def close(self, failed):
        self.opened = False


class FailOnSeq:
    """A task function that fails on one row and notes its teardown in a file."""

    def __init__(self, path):
        self.path = path

    def open(self, info):
        self.info = info

    def process(self, batch):
        if (batch["seq"] == 13).any():
            raise ValueError("made-up failure for the test")
        return batch[["seq"]]

    def close(self, failed):
        with open(f"{self.path}/{self.info.task}-{self.info.attempt}", "w") as fh:
            fh.write("failed" if failed else "ok")


def test_hooks_once_per_task(spark):
    df = spark.range(100).withColumnRenamed("id", "seq").repartition(4)
    out = map_with_lifecycle(df, Recorder, "seq long, task int, opened boolean, job string").collect()
    assert len(out) == 100 and all(r["opened"] for r in out)
    assert {r["task"] for r in out} == {0, 1, 2, 3}
    assert {r["job"] for r in out} == {spark.sparkContext.applicationId}


def test_teardown_runs_on_failure(spark, scratch):
    df = spark.range(20).withColumnRenamed("id", "seq").coalesce(1)
    with pytest.raises(Exception):
        map_with_lifecycle(df, lambda: FailOnSeq(scratch), "seq long").collect()
    import os
    notes = [open(f"{scratch}/{n}").read() for n in os.listdir(scratch)]
    assert notes and all(n == "failed" for n in notes)


def _pairs(line):
    if line is None:
        return
    pieces = [""] if line == "" else (line.rstrip(" ").split(" ") if line.strip(" ") else [])
    for pos, word in enumerate(pieces):
        yield pos, word, 1


SCHEMA = T.StructType([T.StructField("pos", T.IntegerType()), T.StructField("word", T.StringType()),
                       T.StructField("one", T.IntegerType())])


class RunningCount:
    """A keyed process: the ``columns`` of each row and how many of its key there were so far."""

    def __init__(self, columns):
        self.columns = columns

    def __call__(self, key, rows, state):
        seen = state[0] if state else 0
        return rows[self.columns].assign(cnt=range(seen + 1, seen + len(rows) + 1)), (seen + len(rows),)


@pytest.mark.parametrize("runner", [process_rows, process_rows_lateral])
def test_process_rows(spark, runner):
    df = spark.createDataFrame([(1, "a  b"), (2, ""), (3, "   "), (4, None)], "seq bigint, value string")
    got = sorted(tuple(r) for r in runner(df, _pairs, SCHEMA, ["value"], keep=["seq"]).collect())
    assert got == [(1, 0, "a", 1), (1, 1, "", 1), (1, 2, "b", 1), (2, 0, "", 1)]


def test_fold_equals_running_total_on_chunked_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = [(i, f"k{i % 3}" if i % 5 else None, i * 10, i % 7) for i in range(60)]
        df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc bigint")
        fold = fold_rows(df, ["id"], ["seq"],
                         lambda p, c: {"id": p["id"], "ts": c["ts"], "vc": p["vc"] + c["vc"]},
                         ["id", "ts", "vc"], "seq bigint, id string, ts bigint, vc bigint",
                         carry=["seq"])
        want = rolling_reduce_sum(df, ["id"], ["seq"], "vc")
        assert sorted(tuple(r) for r in fold.collect()) == sorted(tuple(r) for r in want.collect())
        counted = keyed_process(df.withColumnRenamed("id", "word"), ["word"], ["seq"],
                                RunningCount(["seq", "word"]), "seq bigint, word string, cnt bigint")
        want = rolling_count(df.withColumnRenamed("id", "word"), ["word"], ["seq"]).select(
            "seq", "word", "cnt")
        assert sorted(tuple(r) for r in counted.collect()) == sorted(tuple(r) for r in want.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_fold_process_first_row_is_emitted_as_is():
    calls = []

    def f(prev, cur):
        calls.append((prev, cur))
        return {"x": prev["x"] + cur["x"]}

    proc = FoldProcess(f, ["x"], carry=["seq"])
    out, state = proc(("k",), pd.DataFrame({"seq": [1, 2], "x": [5, 6]}), None)
    assert out["x"].tolist() == [5, 11] and state == (11,) and len(calls) == 1


@pytest.mark.parametrize("split_rows", [5, 40])
def test_associative_fold_splits_hot_keys(spark, split_rows):
    rows = [(i, "hot" if i % 4 else f"k{i % 3}", i * 10, (i * 7) % 11) for i in range(200)]
    rows += [(1000 + i, None, i, 1) for i in range(30)]
    df = spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc bigint")
    def fn(p, c):
        return {"id": p["id"], "ts": c["ts"], "vc": p["vc"] + c["vc"]}

    split = fold_rows(df, ["id"], ["seq"], fn, ["id", "ts", "vc"],
                      "seq bigint, id string, ts bigint, vc bigint", carry=["seq"],
                      associative=True, split_rows=split_rows)
    want = rolling_reduce_sum(df, ["id"], ["seq"], "vc", split_rows=None)
    assert sorted(tuple(r) for r in split.collect()) == sorted(tuple(r) for r in want.collect())


@pytest.mark.parametrize("split_rows", [None, 3, 25])
def test_keyed_process_splits_hot_keys_when_mergeable(spark, split_rows):
    from keyedflow.plans.words import KEYED_COUNT_SCHEMA, CountOccurrences

    words = ["hot"] * 60 + ["a", "b", "c"] * 5 + [None] * 4
    rows = [(i // 3, i % 3, w) for i, w in enumerate(words)]
    df = spark.createDataFrame(rows, "seq bigint, pos int, word string")
    got = keyed_process(df, ["word"], ["seq", "pos"], CountOccurrences(), KEYED_COUNT_SCHEMA,
                        split_rows=split_rows)
    want = rolling_count(df, ["word"], ["seq", "pos"], split_rows=None)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_exact_above_the_range_of_floats(spark):
    """Totals and keys next to 2^53, which floats can't tell apart."""
    big = 2**53
    rows = [(i, f"s{i % 2}", i, big + i if i < 4 else 1) for i in range(60)]
    df = spark.createDataFrame(rows, "seq long, id string, ts long, vc long")
    add = lambda a, b: {"id": a["id"], "ts": b["ts"], "vc": a["vc"] + b["vc"]}
    got = fold_rows(df, ["id"], ["seq"], add, ["id", "ts", "vc"], "seq long, id string, ts long, vc long",
                    carry=["seq"], associative=True, split_rows=7)
    want = rolling_reduce_sum(df, ["id"], ["seq"], "vc")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())

    keys = spark.createDataFrame([(i, big + i % 2) for i in range(10)], "seq long, key long")
    counted = keyed_process(keys, ["key"], ["seq"], RunningCount(["seq", "key"]), "seq long, key long, cnt long")
    assert sorted(r.cnt for r in counted.collect()) == sorted([1, 2, 3, 4, 5] * 2)


def test_uneven_order_values_fill_buckets_evenly(spark):
    from keyedflow.operators.rolling import hot_key_buckets

    df = spark.range(20_000).selectExpr("'hot' AS id", "if(id = 0, 4000000000000000000, id) AS seq")
    sizes = [r["count"] for r in hot_key_buckets(df, ["id"], ["seq"], 1000).df.groupBy("_kf_b").count().collect()]
    assert max(sizes) <= 2000 and sum(sizes) == 20_000
