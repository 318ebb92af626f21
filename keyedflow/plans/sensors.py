"""Sensor-line jobs: typing lines as readings, quarantine, rolling and final
per-sensor aggregates, JSON export, topic and hash sinks, printed output."""

from __future__ import annotations

import logging
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.functions.readings import printed_reading, reading_json
from keyedflow.operators.final import final_max_by, final_total
from keyedflow.operators.parsing import ingest_readings, parse_readings, quarantine, read_readings, with_parsed
from keyedflow.operators.rolling import (rolling_max, rolling_max_by, rolling_reduce_sum)
from keyedflow.operators.udf import TaskInfo, fold_rows, map_with_lifecycle
from keyedflow.plans.common import row_count, sensor_readings
from keyedflow.plans.sql import PARSED_LINES_SQL, READINGS_SQL
from keyedflow.session import run_folder
from keyedflow.sinks.hash import TableHash, latest_json
from keyedflow.sinks.text import labelled, write_lines
from keyedflow.sinks.topic import json_messages, publish
from keyedflow.sources.files import read_table

ORDER = ["seq"]

log = logging.getLogger(__name__)


def _bound(spark: SparkSession, folder: str) -> dict:
    # Readings never outnumber landed lines: a cheap bound on any sensor's rows.
    return {"row_bound": row_count(spark, folder, "sensor_lines")}


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_lines").select("seq", "value")


def sensor_file_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Type every landed line as a reading and write the readings table.

    One malformed line fails the job with an error naming it, and nothing is
    committed.  Returns the written table.
    """
    out = run_folder(spark, "sensor_file_readings")
    ingest_readings(_lines(spark, folder), out, on_error="fail")
    return read_readings(spark, out)


def sensor_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the good readings and the quarantine of bad lines, and log how many there
    are of each; return the readings."""
    out = run_folder(spark, "sensor_lines_quarantine")
    counts = ingest_readings(_lines(spark, folder), out)
    log.info("%(good)s readings written, %(bad)s lines set aside", counts)
    return read_readings(spark, out)


SENSOR_LINES_QUARANTINE_SQL = READINGS_SQL


def parse_error_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that fail the reading parse, with the reason."""
    return quarantine(_lines(spark, folder))


PARSE_ERROR_LINES_SQL = f"SELECT seq, value, reason FROM ({PARSED_LINES_SQL}) WHERE reason IS NOT NULL"


def readings_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every good reading as compact JSON: (seq, json)."""
    return sensor_readings(spark, folder).select("seq", reading_json().alias("json"))


def _json_sql(alias: str = "json") -> str:
    return (f"""'{{"id":' || to_json(id) || ',"ts":' || CAST(ts AS VARCHAR)"""
            f"""|| ',"vc":' || CAST(vc AS VARCHAR) || '}}' AS {alias}""")


READINGS_TO_JSON_SQL = f"SELECT seq, {_json_sql()} FROM ({READINGS_SQL})"


def sensor_peak_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor running arg-max of vc; a tie takes the newer reading."""
    return rolling_max_by(sensor_readings(spark, folder), ["id"], ORDER, "vc", ["ts"], tie="latest",
                          **_bound(spark, folder))


def _window_sql(select: str) -> str:
    return (f"SELECT seq, id, {select} FROM ({READINGS_SQL}) WINDOW w AS "
            "(PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")


SENSOR_PEAK_LATEST_SQL = _window_sql(
    "arg_max(ts, vc::BIGINT * 4294967296 + seq) OVER w AS ts, max(vc) OVER w AS vc")


HOT_ROWS = 2_000
HOT_PARTS = 64


def sensor_peak_latest_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Running arg-max over a gateway's lines, where one sensor may send a third of them.

    The lines of each sensor with ``HOT_ROWS`` readings or more are dealt over up to
    ``HOT_PARTS`` tasks by arrival.  ``part`` is the task that worked out the row:
    (seq, id, ts, vc, part).
    """
    readings = parse_readings(read_table(spark, folder, "gateway_lines").select("seq", "value"))
    best = rolling_max_by(readings, ["id"], ORDER, "vc", ["ts"], tie="latest",
                          split_rows=HOT_ROWS - 1, buckets=HOT_PARTS)
    return best.select("seq", "id", "ts", "vc", F.spark_partition_id().alias("part"))


def sensor_peak_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor running arg-max of vc; a tie keeps the older reading."""
    return rolling_max_by(sensor_readings(spark, folder), ["id"], ORDER, "vc", ["ts"], tie="earliest",
                          **_bound(spark, folder))


SENSOR_PEAK_EARLIEST_SQL = _window_sql(
    "arg_max(ts, vc::BIGINT * 4294967296 - seq) OVER w AS ts, max(vc) OVER w AS vc")


def sensor_rolling_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor running max of vc, with the ts of the sensor's first reading."""
    return rolling_max(sensor_readings(spark, folder), ["id"], ORDER, "vc", ["ts"],
                       **_bound(spark, folder))


SENSOR_ROLLING_MAX_SQL = _window_sql("first_value(ts) OVER w AS ts, max(vc) OVER w AS vc")


def sensor_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sensor rolling reduce: own ts and the running total of vc (bigint)."""
    return rolling_reduce_sum(sensor_readings(spark, folder), ["id"], ORDER, "vc",
                              **_bound(spark, folder))


SENSOR_RUNNING_TOTAL_SQL = _window_sql("ts, CAST(sum(vc) OVER w AS BIGINT) AS vc")


def sensor_peak_final(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, its best reading after all input (newer wins ties) and its seq."""
    r = sensor_readings(spark, folder).withColumn("best_seq", F.col("seq"))
    return final_max_by(r, ["id"], "vc", ORDER, ["ts", "vc", "best_seq"]).select(
        "id", "ts", "vc", "best_seq")


SENSOR_PEAK_FINAL_SQL = f"""
SELECT id, arg_max(ts, vc::BIGINT * 4294967296 + seq) AS ts, max(vc) AS vc,
       arg_max(seq, vc::BIGINT * 4294967296 + seq) AS best_seq
FROM ({READINGS_SQL}) GROUP BY id
"""


def sensor_total_final(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: total vc, ts of its last-arriving reading and reading count."""
    return final_total(sensor_readings(spark, folder), ["id"], ORDER, "vc", ["ts"], "n").select(
        "id", "ts", "vc", "n")


SENSOR_TOTAL_FINAL_SQL = f"""
SELECT id, arg_max(ts, seq) AS ts, sum(vc)::BIGINT AS vc, count(*)::BIGINT AS n
FROM ({READINGS_SQL}) GROUP BY id
"""


def latest_reading_json(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor, the JSON of its last-arriving reading: (field, value)."""
    return latest_json(sensor_readings(spark, folder)).select("field", "value")


LATEST_READING_JSON_SQL = f"""
SELECT id AS field, arg_max(json, seq) AS value
FROM (SELECT seq, id, {_json_sql()} FROM ({READINGS_SQL})) GROUP BY id
"""


def readings_to_hash(spark: SparkSession, folder: str, hash_key: str = "levels") -> DataFrame:
    """The external hash after upserting each sensor's latest reading JSON into
    ``hash_key``; the hash starts as the landed snapshot and is kept in a run folder."""
    target = TableHash(f"{run_folder(spark, 'readings_to_hash')}/hash")
    target.seed(read_table(spark, folder, "hash_snapshot"))
    target.write(latest_json(sensor_readings(spark, folder)), hash_key, 0)
    return target.current(spark)


READINGS_TO_HASH_SQL = f"""
WITH upd AS ({LATEST_READING_JSON_SQL.strip()})
SELECT hash_key, field, value FROM hash_snapshot h
WHERE NOT (hash_key = 'levels' AND field IN (SELECT field FROM upd))
UNION ALL
SELECT 'levels' AS hash_key, field, value FROM upd
"""


def readings_to_topic(spark: SparkSession, folder: str, brokers: str | None = None,
                      topic: str = "sensor_json", counts: Observation | None = None) -> DataFrame:
    """Keyless JSON messages of every good reading: (seq, value).

    With ``brokers`` the messages are also published to ``topic``.  ``counts`` (by default
    one that query listeners see under this job's name) learns, in the pass that makes the messages,
    how many ``lines`` there were and how many were ``skipped``.
    """
    msgs = json_messages(parse_readings(_lines(spark, folder), counts=counts or Observation("readings_to_topic")))
    if brokers:
        publish(msgs, brokers, topic)
    return msgs


READINGS_TO_TOPIC_SQL = f"SELECT seq, {_json_sql('value')} FROM ({READINGS_SQL})"


def labelled_readings_print(spark: SparkSession, folder: str, label: str = "sensor",
                            partitions: int = 4) -> DataFrame:
    """Readings printed as ``label:N> WaterSensor(...)`` lines over ``partitions``
    partitions and written to a text folder, one file per partition."""
    lines = labelled(sensor_readings(spark, folder), printed_reading(), label, partitions,
                     keep=("seq",))
    out = run_folder(spark, "labelled_readings_print")
    lines = lines.checkpoint()
    write_lines(lines, out)
    return lines


# -- user function with per-task hooks -------------------------------------------------

_STRICT = re.compile(r"[+-]?[0-9]+")
_LIMITS = {"ts": (-(2**63), 2**63 - 1), "vc": (-(2**31), 2**31 - 1)}


def _strict(piece, name):
    if piece is None or not _STRICT.fullmatch(piece):
        return None
    digits = piece.lstrip("+-").lstrip("0")            # any number of leading zeros is fine
    if len(digits) > 19:
        return None
    value = int(digits or "0") * (-1 if piece[0] == "-" else 1)
    lo, hi = _LIMITS[name]
    return value if lo <= value <= hi else None


class ParseReadings:
    """A task function that parses sensor lines into readings, row by row.

    ``open`` and ``close`` count the task's rows; a real job would open and
    close a connection there.
    """

    def open(self, info: TaskInfo) -> None:
        self.info, self.rows = info, 0

    def process(self, batch: pd.DataFrame) -> pd.DataFrame:
        out = []
        for seq, line in zip(batch["seq"], batch["value"]):
            self.rows += 1
            pieces = line.rstrip(" ").split(" ") if line is not None and line.strip(" ") else (
                [""] if line == "" else [])
            if len(pieces) < 3:
                continue
            ts, vc = _strict(pieces[1], "ts"), _strict(pieces[2], "vc")
            if ts is None or vc is None:
                continue
            out.append((seq, pieces[0], ts, vc, self.info.task))
        return pd.DataFrame(out, columns=["seq", "id", "ts", "vc", "task"]).astype(
            {"seq": np.int64, "ts": np.int64, "vc": np.int32, "task": np.int32})

    def close(self, failed: bool) -> None:
        self.rows = 0


MAP_WITH_LIFECYCLE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()), T.StructField("vc", T.IntegerType()),
    T.StructField("task", T.IntegerType()),
])


def map_with_lifecycle_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse sensor lines with a task function that has setup and teardown hooks."""
    return map_with_lifecycle(_lines(spark, folder), ParseReadings, MAP_WITH_LIFECYCLE_SCHEMA)


# -- user-defined rolling reduce --------------------------------------------------------

def sum_levels(previous: dict, current: dict) -> dict:
    """The reading fold: keep the id, take the current ts, add the levels."""
    return {"id": previous["id"], "ts": current["ts"], "vc": previous["vc"] + current["vc"]}


REDUCE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()), T.StructField("vc", T.LongType()),
])


def reduce_custom(spark: SparkSession, folder: str, split_rows: int | None = None) -> DataFrame:
    """Fold each sensor's readings in arrival order with :func:`sum_levels`.

    The fold is associative, so a sensor with very many readings is folded
    in parallel order buckets (see :func:`fold_rows`).
    """
    readings = sensor_readings(spark, folder).withColumn("vc", F.col("vc").cast("bigint"))
    return fold_rows(readings, ["id"], ORDER, sum_levels, ["id", "ts", "vc"], REDUCE_SCHEMA,
                     carry=["seq"], associative=True, split_rows=split_rows,
                     row_bound=None if split_rows else _bound(spark, folder)["row_bound"])


REDUCE_CUSTOM_SQL = SENSOR_RUNNING_TOTAL_SQL


def parse_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of landed lines per parse outcome: ``ok`` or the quarantine reason."""
    parsed = with_parsed(_lines(spark, folder))
    outcome = F.coalesce(F.col("_reading.reason"), F.lit("ok"))
    return parsed.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("lines"))


PARSE_OUTCOME_COUNTS_SQL = f"""
SELECT coalesce(reason, 'ok') AS outcome, count(*)::BIGINT AS lines
FROM ({PARSED_LINES_SQL}) GROUP BY 1
"""
