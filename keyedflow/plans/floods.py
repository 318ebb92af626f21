"""A log of floods, kept up to date as readings arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.operators.parsing import parse_readings
from keyedflow.plans.common import time_slot
from keyedflow.plans.sql import strict_sql, words_sql
from keyedflow.session import run_folder
from keyedflow.sources.files import stream_table_file
from keyedflow.streaming.carried import BATCH, CarriedRows
from keyedflow.streaming.fresh import fresh_readings
from keyedflow.streaming.runner import run_batches

# ``top`` orders readings by level, then the earlier first: ``later`` falls as the time rises.
EPISODES = "id string, episodes array<struct<start_ts:bigint,end_ts:bigint,readings:bigint,top:struct<vc:int,later:bigint>>>"


def _whole(parts: DataFrame) -> DataFrame:
    """One row for each group of ``parts`` of an episode."""
    return parts.agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                     F.sum("readings").alias("readings"), F.max("top").alias("top"))


def _log(parts: DataFrame, gap_ms: int) -> DataFrame:
    """The episodes of each sensor, in order, from parts of them that may touch or overlap."""
    by_time = Window.partitionBy("id").orderBy("start_ts", "end_ts")
    ended = F.max("end_ts").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.col("start_ts").cast("decimal(20,0)") - F.col("ended").cast("decimal(20,0)")
    opens = F.coalesce(pause > gap_ms, F.lit(True)).cast("int")
    number = F.sum("opens").over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = parts.withColumn("ended", ended).withColumn("opens", opens).withColumn("number", number)
    one = F.struct("start_ts", "end_ts", "readings", "top")
    return _whole(numbered.groupBy("id", "number")).groupBy("id").agg(F.sort_array(F.collect_list(one)).alias("episodes"))


def flood_episodes(spark: SparkSession, folder: str, level: int = 1200, gap_ms: int = 3_600_000,
                   run: str | None = None) -> DataFrame:
    """Periods in which a sensor of the gateway stood at ``level`` or higher, with no more than
    ``gap_ms`` between one such reading and the next:
    (id, start_ts, end_ts, readings, peak, peak_ts).

    Each batch takes up the logged episodes of its own sensors, and corrects, joins or adds
    to them.  Its readings are first summed up by stretches of ``gap_ms``, which lie within one
    episode, so a sensor counts as many rows as it has stretches, however often it reports.
    ``run`` (default: a new folder) holds log and checkpoint; the same folder again goes on.
    """
    run = run or run_folder(spark, "flood_episodes")
    lines = stream_table_file(spark, folder, "gateway_lines").select("value")
    log = CarriedRows(f"{run}/episodes", ["id"], [F.max_by("episodes", BATCH).alias("episodes")])

    def take_in(batch: DataFrame, batch_id: int) -> None:
        high = fresh_readings(parse_readings(batch, keep=[]).where(F.col("vc") >= level), f"{run}/readings", batch_id)
        parts = _whole(high.select("id", time_slot("ts", max(gap_ms, 1)).alias("slot"), F.col("ts").alias("start_ts"),
                                   F.col("ts").alias("end_ts"), F.lit(1).alias("readings"),
                                   F.struct("vc", F.bitwise_not("ts").alias("later")).alias("top")).groupBy("id", "slot"))
        own = _log(parts, gap_ms)
        logged = log.before(own.withColumn(BATCH, F.lit(batch_id)), batch_id)
        if logged is not None:
            own = _log(own.unionByName(logged.drop(BATCH)).select("id", F.inline("episodes")), gap_ms)
        log.store(own, batch_id)

    run_batches(lines, "flood_episodes", take_in, folder=run)
    return log.current(spark, EPISODES).select("id", F.inline("episodes")).select(
        "id", "start_ts", "end_ts", "readings", F.col("top.vc").alias("peak"),
        F.bitwise_not("top.later").alias("peak_ts"))


FLOOD_EPISODES_SQL = f"""
WITH _w AS (SELECT {words_sql('value')} AS w FROM gateway_lines),
_r AS (SELECT DISTINCT w[1] AS id, {strict_sql('w[2]', 'BIGINT')} AS ts, {strict_sql('w[3]', 'INTEGER')} AS vc FROM _w),
_h AS (SELECT *, coalesce(ts::HUGEINT - lag(ts) OVER (PARTITION BY id ORDER BY ts, vc) > 3600000, true) AS opens
       FROM _r WHERE ts IS NOT NULL AND vc >= 1200),
_n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY ts, vc ROWS UNBOUNDED PRECEDING) AS number FROM _h)
SELECT id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(vc) AS peak,
       arg_max(ts, (vc, -ts::HUGEINT)) AS peak_ts FROM _n GROUP BY id, number
"""
