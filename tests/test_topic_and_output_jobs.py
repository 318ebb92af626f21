"""Jobs without test SQL, checked against plain-Python statements of their
rules or against their laws."""

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from keyedflow.plans import sensors, streams, topics

STRICT = re.compile(r"[+-]?[0-9]+")


def words(line):
    if line == "":
        return [""]
    pieces = line.split(" ")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def parse(line):
    if line is None:
        return None
    p = words(line)
    if len(p) < 3 or not STRICT.fullmatch(p[1]) or not STRICT.fullmatch(p[2]):
        return None
    ts, vc = int(p[1]), int(p[2])
    if not (-(2**63) <= ts < 2**63 and -(2**31) <= vc < 2**31):
        return None
    return p[0], ts, vc


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def records(folder):
    rows = pq.read_table(f"{folder}/sensor_topic.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        ident = (r["topic"], r["partition"], r["offset"])
        if r["topic"] == "sensor" and ident not in seen:
            seen.add(ident)
            text = None if r["value"] is None else r["value"].decode("utf-8", errors="replace")
            out.append((r["partition"], r["offset"], r["timestamp"], text))
    return out


def test_topic_decode(spark, folder, records):
    got = sorted((r["partition"], r["offset"], r["value"]) for r in topics.topic_decode(spark, folder).collect())
    assert got == sorted((p, o, v) for p, o, _, v in records)


def test_topic_readings_and_quarantine(spark, folder, records):
    want = sorted((p, o, *parse(v)) for p, o, _, v in records if parse(v))
    got = sorted(tuple(r) for r in topics.topic_readings(spark, folder).collect())
    assert got == want
    bad = topics.topic_quarantine(spark, folder).collect()
    assert len(bad) + len(got) == len(records)
    assert {r["reason"] for r in bad} <= {"null_value", "too_few_fields", "bad_ts", "bad_vc"}


def test_union_all_readings(spark, folder, records):
    lines = pq.read_table(f"{folder}/sensor_lines.parquet").column("value").to_pylist()
    want = [parse(v) for v in lines if parse(v)] + [parse(v) for *_, v in records if parse(v)]
    got = [tuple(r) for r in topics.union_all_readings(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def _topic_fold(records, kind):
    ordered = sorted((ts, p, o, parse(v)) for p, o, ts, v in records if parse(v))
    best, total, out = {}, defaultdict(int), {}
    for ts, p, o, (sid, rts, vc) in ordered:
        if sid not in best or vc >= best[sid][1]:
            best[sid] = (rts, vc)
        total[sid] += vc
        out[(p, o)] = (sid, *best[sid]) if kind == "peak" else (sid, rts, total[sid])
    return out


def test_topic_streams(spark, folder, records):
    peak = {(r["partition"], r["offset"]): (r["id"], r["ts"], r["vc"])
            for r in streams.topic_sensor_peak_stream(spark, folder).collect()}
    assert peak == _topic_fold(records, "peak")
    total = {(r["partition"], r["offset"]): (r["id"], r["ts"], r["vc"])
             for r in streams.topic_running_total_stream(spark, folder).collect()}
    assert total == _topic_fold(records, "total")
    decoded = sorted((r["partition"], r["offset"], r["value"])
                     for r in streams.topic_decode_stream(spark, folder).collect())
    assert decoded == sorted((p, o, v) for p, o, _, v in records)
    relay = streams.topic_relay_json_stream(spark, folder).collect()
    assert len(relay) == len([1 for *_, v in records if parse(v)])


def test_topic_to_hash_stream(spark, folder, records):
    snapshot = {(r["hash_key"], r["field"]): r["value"]
                for r in pq.read_table(f"{folder}/hash_snapshot.parquet").to_pylist()}
    import json
    for ts, p, o, (sid, rts, vc) in sorted((ts, p, o, parse(v)) for p, o, ts, v in records if parse(v)):
        snapshot[("levels", sid)] = json.dumps({"id": sid, "ts": rts, "vc": vc},
                                               separators=(",", ":"), ensure_ascii=False)
    got = {(r["hash_key"], r["field"]): r["value"]
           for r in streams.topic_to_hash_stream(spark, folder).collect()}
    assert got == snapshot


def test_labelled_print_law(spark, folder):
    rows = sensors.labelled_readings_print(spark, folder).collect()
    readings = {r["seq"]: r for r in sensors.readings_to_json(spark, folder).collect()}
    assert len(rows) == len(readings)
    for r in rows:
        prefix, record = r["line"].split("> ", 1)
        assert re.fullmatch(r"sensor:[1-4]", prefix)
        assert record.startswith("WaterSensor(id=")


def test_lifecycle_job_parses_like_the_rule(spark, folder):
    lines = pq.read_table(f"{folder}/sensor_lines.parquet").select(["seq", "value"]).to_pylist()
    want = sorted((r["seq"], *parse(r["value"])) for r in lines if parse(r["value"]))
    got = sorted((r["seq"], r["id"], r["ts"], r["vc"])
                 for r in sensors.map_with_lifecycle_readings(spark, folder).collect())
    assert got == want
