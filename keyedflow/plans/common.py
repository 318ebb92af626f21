"""Table loaders shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.parsing import parse_readings
from keyedflow.sources.files import read_table


def sensor_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Good readings of the landed sensor lines: seq, id, ts, vc."""
    return parse_readings(read_table(spark, folder, "sensor_lines").select("seq", "value"))


def time_slot(ts: str, width_ms: int) -> Column:
    """Number of the stretch of ``width_ms`` that ``ts`` falls into, rounded down also below zero."""
    return F.expr(f"{ts} div {width_ms} - CASE WHEN {ts} % {width_ms} < 0 THEN 1 ELSE 0 END")


def row_count(spark: SparkSession, folder: str, name: str) -> int:
    """Row count of a landed table, read from its Parquet footers."""
    return read_table(spark, folder, name).count()


def events_as_readings(events: DataFrame) -> DataFrame:
    """Shared events seen as readings, with their arrival-order columns.

    seq = event_id; id = 'sensor_' and user_id; ts = whole milliseconds since
    1970-01-01 of the zone-less ts, rounded down; vc = floor(value) as int
    (null when it does not fit, rather than failing the job).
    Arrival order: seq, then the raw ts, value and user_id (``_o_*``), nulls first.
    """
    return events.select(
        F.col("event_id").alias("seq"),
        F.concat(F.lit("sensor_"), F.col("user_id").cast("string")).alias("id"),
        F.expr("timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)").alias("ts"),
        F.floor("value").try_cast("int").alias("vc"),
        F.col("ts").alias("_o_ts"), F.col("value").alias("_o_value"),
        F.col("user_id").alias("_o_user"),
    )


EVENT_ORDER = ["seq", "_o_ts", "_o_value", "_o_user"]
