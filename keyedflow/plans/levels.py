"""Water-level jobs over all feeds: hourly levels, rising-level alerts, silent sensors."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.parsing import ingest_readings, parse_readings, read_readings
from keyedflow.plans.common import time_slot
from keyedflow.session import run_folder
from keyedflow.sinks.files import write_batch
from keyedflow.sources.files import read_table, stream_table_file
from keyedflow.sources.topic import topic_lines
from keyedflow.streaming.carried import CarriedRows
from keyedflow.streaming.fresh import fresh_readings
from keyedflow.streaming.runner import run_batches
from keyedflow.streaming.stateful import process_to_table


HOUR_MS = 3_600_000
HOURS = "id string, hour bigint, readings bigint, low int, high int, total bigint"


def sensor_hourly_levels(spark: SparkSession, folder: str, topic: str = "sensor",
                         run: str | None = None) -> DataFrame:
    """Readings, lowest, highest and mean level of each sensor and hour over both feeds:
    (id, hour, readings, low, high, mean).

    Landed lines and topic records are one stream.  Bad ones are set aside with their
    source in ``lines`` under the folder ``run`` (default: a new one; the same again goes
    on).  Equal readings count once, whichever feed brings them.  Hours are stored; a
    batch adds to those that its new readings fall into, however late these are.
    """
    run = run or run_folder(spark, "sensor_hourly_levels")
    landed = stream_table_file(spark, folder, "sensor_lines").select(F.lit("line").alias("source"), "seq", "value")
    records = topic_lines(stream_table_file(spark, folder, "sensor_topic"), topic,
                          keep=("partition", "offset"), dedupe=False).withColumn("source", F.lit("topic"))
    hours = CarriedRows(f"{run}/hours", ["id", "hour"], [
        F.sum("readings").alias("readings"), F.min("low").alias("low"), F.max("high").alias("high"),
        F.sum("total").alias("total")])

    def take_in(batch: DataFrame, batch_id: int) -> None:
        lines = f"{run}/lines/batch={batch_id}"
        write_batch(batch.sparkSession, lines, lambda path: ingest_readings(
            batch, path, keep=["source", "seq", "partition", "offset"], mode="overwrite"))
        new = fresh_readings(read_readings(batch.sparkSession, lines, []), f"{run}/readings", batch_id)
        hours.store(new.groupBy("id", time_slot("ts", HOUR_MS).alias("hour")).agg(
            F.count("*").alias("readings"), F.min("vc").alias("low"), F.max("vc").alias("high"),
            F.sum("vc").alias("total")), batch_id)

    run_batches(landed.unionByName(records, allowMissingColumns=True), "sensor_hourly_levels", take_in, folder=run)
    return hours.current(spark, HOURS).select("id", "hour", "readings", "low", "high",
                                              (F.col("total") / F.col("readings")).alias("mean"))


class RisingLevels:
    """Raises one alert when a key's level has risen ``rises`` times in a row.

    Remembers the last level, the number of rises up to it and the level before the first.
    """

    def __init__(self, rises: int = 3):
        self.rises = rises

    def __call__(self, key: tuple, rows: pd.DataFrame, state: tuple | None) -> tuple[pd.DataFrame, tuple]:
        last, count, start = state or (None, 0, None)
        alerts = []
        for row in rows.itertuples(index=False):
            if last is not None and row.vc > last:
                start = last if count == 0 else start
                count += 1
                if count == self.rises:
                    alerts.append((row.seq, row.id, row.ts, row.vc, start))
            else:
                count, start = 0, row.vc
            last = row.vc
        return pd.DataFrame(alerts, columns=["seq", "id", "ts", "vc", "from_vc"]), \
            tuple(int(x) for x in (last, count, start))


def rising_level_alerts(spark: SparkSession, folder: str, rises: int = 3,
                        run: str | None = None) -> DataFrame:
    """Streaming flood warning: the reading that completes ``rises`` rises in a row of its
    sensor, and the level before the first of them (seq, id, ts, vc, from_vc)."""
    readings = parse_readings(stream_table_file(spark, folder, "sensor_lines").select("seq", "value"))
    return process_to_table(readings, "rising_level_alerts", ["id"], ["seq"], RisingLevels(rises),
                            "seq bigint, id string, ts bigint, vc int, from_vc int", folder=run)


def silent_sensors(spark: SparkSession, folder: str, hash_key: str = "levels") -> DataFrame:
    """Sensors in the live hash that sent no reading over either feed, with the stored
    reading: (field, ts, vc); a value that can't be read gives nulls."""
    lines = read_table(spark, folder, "sensor_lines").select("seq", "value")
    records = topic_lines(read_table(spark, folder, "sensor_topic"), None, keep=(), dedupe=False)
    heard = parse_readings(lines).select("id").unionByName(parse_readings(records, keep=[]).select("id"))
    stored = read_table(spark, folder, "hash_snapshot").where(F.col("hash_key") == hash_key)
    silent = stored.join(heard.distinct(), F.col("field") == F.col("id"), "left_anti")
    # Inside brackets a value with text after its object is no JSON at all.
    objects = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<struct<ts:bigint,vc:int>>",
                          {"allowSingleQuotes": "false"})
    last = F.when(F.size(objects) == 1, objects[0])
    return silent.select("field", last["ts"].alias("ts"), last["vc"].alias("vc"))
