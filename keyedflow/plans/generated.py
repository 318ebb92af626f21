"""Seeded stand-in readings built from the landed sensor lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedflow.sinks.topic import json_messages, publish
from keyedflow.sources.files import read_table
from keyedflow.sources.generator import INSTANCES, generate_readings

SEED = 42
START_MS = 1772409600000  # 2026-03-02 00:00 UTC, the start of the landed week


def generated_readings(spark: SparkSession, folder: str, seed: int = SEED,
                       instances: int = INSTANCES, start_ms: int = START_MS) -> DataFrame:
    """One stand-in reading per landed sensor line, keyed by its seq."""
    lines = read_table(spark, folder, "sensor_lines").select("seq")
    return generate_readings(lines, seed, instances, start_ms)


def _generated_sql(seed: int = SEED, instances: int = INSTANCES, start_ms: int = START_MS) -> str:
    h = "('0x' || substr(md5('{seed}:{f}:' || CAST(seq AS VARCHAR)), 1, 8))::BIGINT"
    return f"""
SELECT seq, 'sensor_' || CAST({h.format(seed=seed, f='id')} % 1000 AS VARCHAR) AS id,
       ({start_ms} + ((row_number() OVER (ORDER BY seq) - 1) // {instances}) * 200)::BIGINT AS ts,
       CAST({h.format(seed=seed, f='vc')} % 2000 AS INTEGER) AS vc
FROM sensor_lines
"""


GENERATED_READINGS_SQL = _generated_sql()


def generated_readings_to_topic(spark: SparkSession, folder: str, brokers: str | None = None,
                                topic: str = "sensor", seed: int = SEED) -> DataFrame:
    """Stand-in readings as keyless JSON messages (seq, value); published to
    ``topic`` when ``brokers`` are given."""
    msgs = json_messages(generated_readings(spark, folder, seed))
    if brokers:
        publish(msgs, brokers, topic)
    return msgs


GENERATED_READINGS_TO_TOPIC_SQL = f"""
SELECT seq, '{{"id":"' || id || '","ts":' || CAST(ts AS VARCHAR) || ',"vc":' || CAST(vc AS VARCHAR) || '}}' AS value
FROM ({GENERATED_READINGS_SQL})
"""
