"""Stream forms equal table forms, across micro-batches and a restart."""

import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from keyedflow.operators.parsing import parse_readings
from keyedflow.operators.rolling import (max_by_rule, max_rule, rolling_count, rolling_max,
                                         rolling_max_by, rolling_reduce_sum, sum_rule)
from keyedflow.operators.udf import FoldProcess
from keyedflow.sources.files import stream_table
from keyedflow.streaming.runner import run_to_table
from keyedflow.streaming.stateful import process_to_table
from pyspark.sql import types as T

LINES = T.StructType([T.StructField("seq", T.LongType()), T.StructField("value", T.StringType())])

# Worked example: row 4 ties the maximum of s1 across the cut after row 3,
# row 5 goes back in time.
PART1 = [(1, "s1 10 5"), (2, "s2 11 7"), (3, "s1 12 9")]
PART2 = [(4, "s1 13 9"), (5, "s1 9 3"), (6, "s2 15 -2"), (7, "bad line")]


def _land(spark, folder, name, rows, mtime):
    path = f"{folder}/{name}.parquet"
    pd.DataFrame(rows, columns=["seq", "value"]).to_parquet(path, index=False)
    os.utime(path, (mtime, mtime))


def _run_twice(spark, scratch, build, run_stream=lambda s, run: run_to_table(s, "t", folder=run)):
    """Land part 1, run; land part 2, run again from the same checkpoint."""
    land = f"{scratch}/land"
    os.makedirs(land)
    run = f"{scratch}/run"
    now = time.time()
    _land(spark, land, "a", PART1, now - 100)

    def stream():
        return build(stream_table(spark, land, LINES, glob="*.parquet",
                                  max_files_per_trigger=1))
    first = run_stream(stream(), run).count()
    _land(spark, land, "b", PART2, now - 50)
    return first, run_stream(stream(), run)


def _table(spark):
    return parse_readings(spark.createDataFrame(PART1 + PART2, LINES))


CASES = {
    "latest": (lambda rows, order: max_by_rule(rows, order, "vc", ["ts"], "latest"),
               lambda r: rolling_max_by(r, ["id"], ["seq"], "vc", ["ts"], "latest")),
    "earliest": (lambda rows, order: max_by_rule(rows, order, "vc", ["ts"], "earliest"),
                 lambda r: rolling_max_by(r, ["id"], ["seq"], "vc", ["ts"], "earliest")),
    "max": (lambda rows, order: max_rule(order, "vc", ["ts"]),
            lambda r: rolling_max(r, ["id"], ["seq"], "vc", ["ts"])),
    "sum": (lambda rows, order: sum_rule("vc"),
            lambda r: rolling_reduce_sum(r, ["id"], ["seq"], "vc")),
}


def test_fold_stream_equals_running_total(spark, scratch):
    fold = FoldProcess(lambda p, c: {"id": p["id"], "ts": c["ts"], "vc": p["vc"] + c["vc"]},
                       ["id", "ts", "vc"], carry=["seq"])
    schema = "seq bigint, id string, ts bigint, vc bigint"
    _, out = _run_twice(spark, scratch, lambda s: parse_readings(s).withColumn("vc", F.col("vc").cast("bigint")),
                        lambda s, run: process_to_table(s, "t", ["id"], ["seq"], fold, schema, folder=run))
    got = sorted(tuple(r) for r in out.collect())
    want = sorted(tuple(r) for r in rolling_reduce_sum(_table(spark), ["id"], ["seq"], "vc").collect())
    assert got == want


def test_keyed_process_over_many_batches(spark, scratch):
    """20 files, one batch each, read in Arrow pieces of 3 rows: one hot key, null keys, rare keys and exact
    numbers above 2^53.  One batch runs again after its progress was lost."""
    class Latest:
        """Made up: numbers a key's rows and remembers the greatest seq, also where no row comes out."""

        def __call__(self, key, rows, state):
            count, most = state or (0, 0)
            assert len(rows) <= 3 and (rows.seq > most).all()
            out = rows.assign(n=range(count + 1, count + len(rows) + 1))
            return out[out.n % 2 == 1], (count + len(rows), int(rows.seq.max()))

    os.makedirs(f"{scratch}/land")
    rows = [(2**53 + i, None if i % 9 == 0 else "hot" if i % 4 else f"once {i}") for i in range(160)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        for half in (0, 1):
            for i in range(10 * half, 10 * half + 10):
                _land(spark, f"{scratch}/land", f"{i:02}", rows[8 * i:8 * i + 8], time.time() - 100 + i)
            stream = stream_table(spark, f"{scratch}/land", LINES, glob="*.parquet", max_files_per_trigger=1)
            out = process_to_table(stream, "t", ["value"], ["seq"], Latest(), "seq bigint, value string, n bigint",
                                   folder=f"{scratch}/run")
            for name in ("{}", ".{}.crc"):
                os.remove(f"{scratch}/run/checkpoint/commits/{name.format(10 * half + 9)}")
        got = sorted(map(str, out.collect()))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = rolling_count(spark.createDataFrame(rows, LINES), ["value"], ["seq"], out="n").where("n % 2 = 1")
    assert got == sorted(map(str, want.collect()))


def test_ingest_job_resumes_over_landed_files(spark, data_dir, scratch):
    """The ingest job over a landing folder of several sensor_lines files,
    stopped and restarted, equals the table job."""
    import pyarrow.parquet as pq

    from keyedflow.plans.sensors import sensor_lines_quarantine
    from keyedflow.plans.streams import sensor_stream_ingest

    table = pq.read_table(f"{data_dir}/sf0.01/sensor_lines.parquet").sort_by("seq")
    land = f"{scratch}/land"
    os.makedirs(land)
    half = table.num_rows // 2
    now = time.time()
    for i, (start, length) in enumerate([(0, half), (half, table.num_rows - half)]):
        if i == 1:
            first = sensor_stream_ingest(spark, land, run=f"{scratch}/run").count()
        path = f"{land}/sensor_lines-{i}.parquet"
        pq.write_table(table.slice(start, length), path)
        os.utime(path, (now - 50 + i, now - 50 + i))
    out = sensor_stream_ingest(spark, land, run=f"{scratch}/run")
    want = sensor_lines_quarantine(spark, f"{data_dir}/sf0.01")
    assert 0 < first < out.count()
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in want.collect())


def test_generator_stream_resumes_without_gaps_or_repeats(spark, scratch):
    import pytest

    from keyedflow.sources.generator import generate_readings
    from keyedflow.streaming.generator import generate_stream

    source = spark.range(3000).select((F.col("id") * 5 + 1).alias("seq"))
    run = f"{scratch}/gen"
    with pytest.raises(TimeoutError):
        generate_stream(source, rate=100, seed=7, start_ms=0, folder=run, timeout_s=4,
                        block_rows=700)
    out = generate_stream(source, rate=100, seed=7, start_ms=0, folder=run, block_rows=700)
    got = [tuple(r) for r in out.collect()]
    assert len(got) == len(set(got)) == 3000
    want = generate_readings(source, seed=7, start_ms=0)
    assert sorted(got) == sorted(tuple(r) for r in want.collect())


def test_user_functions_run_on_streams(spark, scratch):
    import pandas as pd

    from keyedflow.operators.udf import map_with_lifecycle, process_rows
    from keyedflow.plans.words import PROCESS_WORDS_SCHEMA, emit_words

    land = f"{scratch}/land"
    os.makedirs(land)
    now = time.time()
    _land(spark, land, "a", PART1, now - 20)
    _land(spark, land, "b", PART2, now - 10)

    class Tasks:
        def open(self, info):
            self.info = info

        def process(self, batch):
            return pd.DataFrame({"seq": batch["seq"], "stage": self.info.stage})

        def close(self, failed):
            pass

    def lines():
        return stream_table(spark, land, LINES, glob="*.parquet", max_files_per_trigger=1)

    hooked = run_to_table(map_with_lifecycle(lines(), Tasks, "seq long, stage int"), "hooks",
                          folder=f"{scratch}/hooks")
    rows = hooked.collect()
    assert sorted(r["seq"] for r in rows) == sorted(s for s, _ in PART1 + PART2)
    assert len({r["stage"] for r in rows}) == 2  # one stage per micro-batch

    words = run_to_table(process_rows(lines(), emit_words, PROCESS_WORDS_SCHEMA, ["value"],
                                      keep=["seq"]), "words", folder=f"{scratch}/words")
    want = [(s, p, w, 1) for s, v in PART1 + PART2 for p, w, _ in emit_words(v)]
    assert sorted(tuple(r) for r in words.collect()) == sorted(want)


def test_stream_with_no_output_rows_gives_empty_table(spark, scratch):
    from keyedflow.operators.parsing import even_lines

    land = f"{scratch}/land"
    os.makedirs(land)
    _land(spark, land, "a", [(1, "3"), (2, "x")], time.time() - 5)
    stream = stream_table(spark, land, LINES, glob="*.parquet")
    out = run_to_table(even_lines(stream, on_error="drop"), "empty", folder=f"{scratch}/run")
    assert out.count() == 0 and out.columns == ["seq", "value"]
