"""Following a topic: what is held at the first start is skipped, all later records come once."""

import os
import random

from keyedflow.plans import streams
from keyedflow.sources.topic import TOPIC_SCHEMA
from keyedflow.streaming.records import LEAST_OFFSET, offset_runs, unseen

from pyspark.sql import functions as F


def records(spark, offsets, partition=0, topic="sensor"):
    """Made-up records whose text names their place."""
    rows = spark.createDataFrame([(o,) for o in offsets], "offset long")
    return rows.select(F.lit(None).cast("binary").alias("key"),
                       F.concat(F.lit(f"s{partition} "), "offset", F.lit(" 1")).cast("binary").alias("value"),
                       F.lit(topic).alias("topic"), F.lit(partition).alias("partition"), "offset",
                       F.timestamp_seconds(F.lit(1772409600)).alias("timestamp"), F.lit(0).alias("timestampType"))


def test_runs_cover_all_offsets_and_no_others(spark):
    pick = random.Random(5)
    seen = {(p, pick.randrange(300_000) if p else i) for p in (0, 1) for i in range(70_000)}
    spans = spark.createDataFrame([("t", p, o, o) for p, o in seen] + [("t", 2, LEAST_OFFSET, 5), ("t", 2, 4, 2**63 - 1)],
                                  "topic string, partition int, first long, last long")
    runs = offset_runs(spans).collect()
    by = {p: sorted((r["first"], r["last"]) for r in runs if r["partition"] == p) for p in (0, 1, 2)}
    assert by[0] == [(0, 69_999)] and by[2] == [(LEAST_OFFSET, 2**63 - 1)]
    assert {o for first, last in by[1] for o in range(first, last + 1)} == {o for p, o in seen if p == 1}
    assert all(a[1] + 1 < b[0] for a, b in zip(by[1], by[1][1:]))


def test_unseen_records(spark):
    seen = spark.createDataFrame([("sensor", 0, LEAST_OFFSET, 99), ("sensor", 0, 70_000, 140_000), ("other", 0, 0, 10**9)],
                                 "topic string, partition int, first long, last long")
    rows = records(spark, [0, 99, 100, 69_999, 70_000, 140_000, 140_001]).unionByName(records(spark, [5], partition=1))
    assert sorted((r.partition, r.offset) for r in unseen(rows, seen).collect()) == [
        (0, 100), (0, 69_999), (0, 140_001), (1, 5)]


def test_follow_over_restarts(spark, scratch):
    land, run = f"{scratch}/land", f"{scratch}/run"

    def arrive(*parts):
        for part in parts:
            part.write.mode("append").parquet(f"{land}/sensor_topic.parquet")
        return sorted((r.partition, r.offset, r.value) for r in streams.topic_follow(spark, land, run=run).collect())

    assert arrive(records(spark, range(10)), records(spark, range(3), topic="other")) == []
    second = arrive(records(spark, [8, 9, 10, 11, 11, 13]), records(spark, [0, 1], partition=1))
    assert second == [(0, 10, "s0 10 1"), (0, 11, "s0 11 1"), (0, 13, "s0 13 1"), (1, 0, "s1 0 1"), (1, 1, "s1 1 1")]
    assert arrive() == second
    last = arrive(records(spark, [2, 11, 12, 14]), records(spark, [0, 7], partition=1))
    assert last == sorted(second + [(0, 12, "s0 12 1"), (0, 14, "s0 14 1"), (1, 7, "s1 7 1")])
    # A job that dies after writing its records, but before its progress is stored, runs the batch again.
    commits = f"{run}/checkpoint/commits"
    newest = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (newest, f".{newest}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    assert arrive() == last


def test_nothing_held_at_the_first_start(spark, scratch):
    spark.createDataFrame([], TOPIC_SCHEMA).write.parquet(f"{scratch}/sensor_topic.parquet")
    assert streams.topic_follow(spark, scratch, run=f"{scratch}/run").count() == 0
    records(spark, [0]).write.mode("append").parquet(f"{scratch}/sensor_topic.parquet")
    assert streams.topic_follow(spark, scratch, run=f"{scratch}/run").count() == 1
