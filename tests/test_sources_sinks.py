"""Sources and sinks: text scan, topic records, literal values, generator,
hash upserts, topic messages and printed lines."""

import os

from pyspark.sql import functions as F

from keyedflow.sinks.hash import TableHash, latest_json, upsert
from keyedflow.sources.files import scan_text
from keyedflow.sources.generator import generate_readings
from keyedflow.sources.topic import TOPIC_SCHEMA, drop_redelivered, topic_lines
from keyedflow.sources.values import source_values, values_in_order


def test_scan_text_line_ends(spark, scratch):
    with open(f"{scratch}/a.txt", "wb") as fh:
        fh.write(b"one\r\ntwo\r\n\r\nlast\r")
    with open(f"{scratch}/b.txt", "wb") as fh:
        fh.write(b"x\ry\n  z  \n\ttab\nno end")
    got = sorted(r[0] for r in scan_text(spark, scratch).collect())
    assert got == sorted(["one", "two", "", "last", "x\ry", "  z  ", "\ttab", "no end"])


def _records(spark):
    rows = [
        (None, b"s1 10 5", "sensor", 0, 1, 0),
        (None, b"s1 10 5", "sensor", 0, 1, 0),  # re-delivered copy
        (b"s2", b"\xff\xfensor_7 1 2", "sensor", 1, 1, 0),
        (None, None, "sensor", 1, 2, 0),
        (None, b"other", "sensor_replay", 0, 1, 1),
    ]
    df = spark.createDataFrame([(k, v, t, p, o, None, ty) for k, v, t, p, o, ty in rows], TOPIC_SCHEMA)
    return df.withColumn("timestamp", F.lit("2026-03-02 00:00:00").cast("timestamp"))


def test_topic_dedupe_and_decode(spark):
    recs = _records(spark)
    assert drop_redelivered(recs).count() == 4
    got = sorted((r["partition"], r["offset"], r["value"]) for r in topic_lines(recs, "sensor").collect())
    assert got == [(0, 1, "s1 10 5"), (1, 1, "��nsor_7 1 2"), (1, 2, None)]


def test_values_in_order(spark):
    df = spark.createDataFrame([(10, "a"), (11, "b"), (15, "c"), (20, "d")], "seq bigint, value string")
    assert [tuple(r) for r in values_in_order(df).orderBy("seq").collect()] == [
        (0, "a"), (1, "b"), (2, "c"), (3, "d")]
    many = spark.range(5000).select((F.col("id") * 7 + 3).alias("seq"), F.col("id").cast("string").alias("value"))
    from keyedflow.operators.ranking import with_rank
    ranked = with_rank(many, "seq", rows_per_bucket=300).collect()
    assert sorted(r["r"] for r in ranked) == list(range(5000))
    assert all(r["r"] == int(r["value"]) for r in ranked)
    assert [tuple(r) for r in source_values(spark, ["x", "y"]).collect()] == [(0, "x"), (1, "y")]


def test_generator_same_rows_at_any_partitioning(spark):
    seqs = spark.range(3000).select((F.col("id") * 2).alias("seq"))
    a = generate_readings(seqs.repartition(1), seed=42, start_ms=1000)
    b = generate_readings(seqs.repartition(7), seed=42, start_ms=1000)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    ids = {r[1] for r in rows_a}
    assert ids <= {f"sensor_{i}" for i in range(1000)}
    assert all(0 <= r[3] < 2000 for r in rows_a)
    by_seq = {r[0]: r for r in rows_a}
    assert by_seq[0][2] == 1000 and by_seq[2][2] == 1000 and by_seq[4][2] == 1200
    import hashlib
    h = int(hashlib.md5(b"42:vc:10").hexdigest()[:8], 16)
    assert by_seq[10][3] == h % 2000


READINGS = [(1, "s1", 10, 5), (2, "s2", 11, 7), (3, "s1", 12, 9), (4, "s1", 13, 9),
            (5, "s1", 9, 3), (6, "s2", 15, -2)]


def test_hash_upsert_and_replay(spark, scratch):
    readings = spark.createDataFrame(READINGS, "seq bigint, id string, ts bigint, vc int")
    latest = {r["field"]: r["value"] for r in latest_json(readings).collect()}
    assert latest == {"s1": '{"id":"s1","ts":9,"vc":3}', "s2": '{"id":"s2","ts":15,"vc":-2}'}
    snapshot = spark.createDataFrame([("levels", "s1", "old"), ("levels", "s9", "keep"),
                                      ("other", "s1", "untouched")], "hash_key string, field string, value string")
    merged = upsert(snapshot, latest_json(readings), "levels")
    got = sorted(tuple(r) for r in merged.collect())
    assert got == sorted([("levels", "s1", latest["s1"]), ("levels", "s2", latest["s2"]),
                          ("levels", "s9", "keep"), ("other", "s1", "untouched")])
    assert sorted(tuple(r) for r in upsert(merged, latest_json(readings), "levels").collect()) == got
    store = TableHash(os.path.join(scratch, "hash"))
    store.seed(snapshot)
    store.write(latest_json(readings), "levels", 0)
    store.write(latest_json(readings), "levels", 0)
    assert sorted(tuple(r) for r in store.current(spark).collect()) == got


def test_ranks_over_the_full_range(spark):
    from keyedflow.operators.ranking import with_rank

    seqs = [-(2**63), -1, *range(2000), 2**62, 2**63 - 1]
    rows = spark.createDataFrame([(s,) for s in seqs], "seq long")
    ranked = with_rank(rows, "seq", rows_per_bucket=100)
    assert [r.seq for r in ranked.orderBy("r").collect()] == seqs
    assert ranked.selectExpr("max(r)", "count(DISTINCT r)").first() == (len(seqs) - 1, len(seqs))


def test_hash_of_many_batches(spark, scratch):
    """20 batches in turn, some readings late, one batch sent twice, and a crash while seeding."""
    import os

    from keyedflow.sinks.hash import TableHash

    target = TableHash(f"{scratch}/hash")
    os.makedirs(f"{scratch}/hash/initial/_temporary")                  # what a job leaves that died
    seed = [("levels", "s0", "old"), ("levels", "idle", "kept"), ("other", "s0", "kept")]
    for _ in range(2):
        target.seed(spark.createDataFrame(seed, "hash_key string, field string, value string"))
    want = {(k, f): v for k, f, v in seed}
    order = [*range(10), 12, 11, 10, *range(13, 20)]                   # places 11 and 10 arrive after 12
    for batch, place in enumerate(order):
        rows = spark.createDataFrame([(f"s{place % 3 if place != 10 else 0}", f"v{place}", (place,))],
                                     "field string, value string, place struct<seq: int>")
        target.write(rows, "levels", batch)
        target.write(rows.withColumn("value", F.lit("again")), "levels", batch)
    best = {}
    for place in order:
        field = f"s{place % 3 if place != 10 else 0}"
        best[field] = max(place, best.get(field, -1))
    want |= {("levels", f): f"v{p}" for f, p in best.items()}
    assert {(r.hash_key, r.field): r.value for r in target.current(spark).collect()} == want
