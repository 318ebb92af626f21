"""Hourly levels, rising-level alerts and silent sensors on small landed tables."""

import os
import random
import shutil
from datetime import datetime

import duckdb
import pandas as pd
import pytest

from keyedflow.operators.parsing import read_quarantine
from keyedflow.plans import floods, levels
from keyedflow.sources.topic import TOPIC_SCHEMA

LEVELS = [5, 6, 8, 9, 12, 9, 10, 11, 12]


@pytest.fixture
def folder(spark, scratch):
    lines = [f"s1 {1000 * i} {vc}" for i, vc in enumerate(LEVELS)] + ["bad", "s2 -1 7", "s2 3600000 9"]
    spark.createDataFrame(list(enumerate(lines)), "seq long, value string").write.parquet(
        f"{scratch}/sensor_lines.parquet")
    topic = [(None, text, "sensor", 0, i, datetime(2026, 3, 2), 0)
             for i, text in enumerate([b"s2 -1 7", b"s2 -2 3", b"s2 -2 3", None, b"\xff"])]
    spark.createDataFrame(topic, TOPIC_SCHEMA).write.parquet(f"{scratch}/sensor_topic.parquet")
    stored = [("levels", "s1", "{}"), ("levels", "S1", '{"vc": 4, "ts": 9}'), ("levels", "s3", ""),
              ("levels", "s4", '{"ts":1.5,"vc":99999999999}'), ("old", "s9", "{}"), ("levels", "s5", "{'ts':1,'vc':2}"),
              ("levels", "s6", '{"ts":1,"vc":2} junk'), ("levels", "s7", '{"ts":1,"vc":2},{"ts":3,"vc":4}'),
              ("levels", "s8", '[{"ts":1,"vc":2}]')]
    spark.createDataFrame(stored, "hash_key string, field string, value string").write.parquet(
        f"{scratch}/hash_snapshot.parquet")
    return scratch


def test_hourly_levels_twice(spark, folder):
    for _ in range(2):
        got = levels.sensor_hourly_levels(spark, folder, run=f"{folder}/run")
        assert sorted(tuple(r) for r in got.collect()) == [
            ("s1", 0, 9, 5, 12, sum(LEVELS) / 9), ("s2", -1, 2, 3, 7, 5.0), ("s2", 1, 1, 9, 9, 9.0)]


def land(lines, path):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pd.DataFrame({"seq": range(len(lines)), "value": lines}).to_parquet(path)


def test_stored_hours_take_late_readings(spark, folder, scratch):
    landing = f"{scratch}/late"
    shutil.copytree(f"{folder}/sensor_topic.parquet", f"{landing}/sensor_topic.parquet")
    for i, lines in enumerate([["a 10 4", "a 3600000 6", "x"], ["a 20 8", "a 10 4"], ["a 30 -6", "a 20 8", "s2 -2 3"]]):
        land(lines, f"{landing}/sensor_lines-{i}.parquet")
        got = levels.sensor_hourly_levels(spark, landing, run=f"{scratch}/hours").where("id = 'a'")
    assert sorted(tuple(r) for r in got.collect()) == [("a", 0, 3, -6, 8, 2.0), ("a", 1, 1, 6, 6, 6.0)]
    aside = read_quarantine(spark, f"{scratch}/hours/lines", ["source"]).collect()
    assert sorted((r.source, r.reason) for r in aside) == [
        ("line", "too_few_fields"), ("topic", "null_value"), ("topic", "too_few_fields")]


def test_late_readings_join_logged_floods(spark, scratch):
    hour, log = 3_600_000, []
    steps = [[f"a {hour} 1300", f"a {3 * hour} 1500", "a 5 1199", f"b {-2**63} 1200", f"b {2**63 - 1} 1200"],
             [f"a {3 * hour} 1500", f"a {9 * hour} 1201"], [f"a {2 * hour} 1500", "c 1 1"]]
    for i, lines in enumerate(steps):
        land(lines, f"{scratch}/in/gateway_lines-{i}.parquet")
        got = floods.flood_episodes(spark, f"{scratch}/in", run=f"{scratch}/run")
        log.append(sorted(tuple(r)[1:] for r in got.where("id = 'a'").collect()))
    last = (9 * hour, 9 * hour, 1, 1201, 9 * hour)
    apart = [(hour, hour, 1, 1300, hour), (3 * hour, 3 * hour, 1, 1500, 3 * hour)]
    assert log == [apart, [*apart, last], [(hour, 3 * hour, 3, 1500, 2 * hour), last]]
    assert got.where("id = 'b'").count() == 2


def duck_lines(files):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW gateway_lines AS SELECT * FROM read_parquet('{files}')")
    return con


def test_alerts(spark, folder):
    got = levels.rising_level_alerts(spark, folder)
    assert sorted(tuple(r) for r in got.collect()) == [(3, "s1", 3000, 9, 5), (8, "s1", 8000, 12, 9)]


def test_silent_sensors(spark, folder):
    got = levels.silent_sensors(spark, folder).collect()
    assert sorted((tuple(r) for r in got), key=str) == [("S1", 9, 4), *[(f"s{i}", None, None) for i in range(3, 9)]]
