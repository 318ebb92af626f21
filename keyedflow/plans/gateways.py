"""Jobs that watch the landing gateways: daily health, and their readings set beside the topic's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.asof import as_of
from keyedflow.operators.parsing import parse_readings, with_parsed
from keyedflow.operators.rolling import rolling_sum
from keyedflow.operators.transforms import union_all
from keyedflow.plans.common import row_count
from keyedflow.plans.sql import strict_sql, words_sql
from keyedflow.sources.files import read_table
from keyedflow.sources.topic import topic_lines


STATS_FRACTION = 0.02
"""Share of lines and records that are parsed to find the sensors with very many of them."""


def feed_cross_check(spark: SparkSession, folder: str, topic: str = "sensor") -> DataFrame:
    """Each reading of the gateway beside what the topic last reported for its sensor by then:
    (seq, id, ts, vc, topic_ts, topic_vc).

    Sensors with very many readings are found on a sample taken before parsing, which
    costs more than all else; the sample decides only how the work is cut.
    """
    lines = read_table(spark, folder, "gateway_lines").select("seq", "value")
    records = topic_lines(read_table(spark, folder, "sensor_topic"), topic, keep=(), dedupe=False)
    readings = parse_readings(lines)
    reports = parse_readings(records, keep=[])
    bound = row_count(spark, folder, "gateway_lines") + row_count(spark, folder, "sensor_topic")
    few = [parse_readings(texts.select("value").sample(fraction=STATS_FRACTION, seed=17), keep=[])
           for texts in (lines, records)]
    return as_of(readings, reports, ["id"], "ts", {"ts": "topic_ts", "vc": "topic_vc"}, row_bound=bound,
                 stats_from=union_all(*few), stats_fraction=STATS_FRACTION)


DAY_MS = 86_400_000
GROUP = ["channel", "day"]


def _rank(share: int) -> Column:
    """Place of the value that ``share`` percent of ``n`` ascending values don't exceed."""
    return F.expr(f"(n * {share} + 99) div 100")


def gateway_daily_health(spark: SparkSession, folder: str) -> DataFrame:
    """Traffic of each landing gateway and day (UTC), with the median and 99th percentile of the delay:
    (channel, day, lines, bad, resent, sensors, delay_p50, delay_p99), delays in milliseconds.

    Lines are counted per sensor, text and delay before they leave their task, so neither
    a busy gateway nor a text sent over and over fills one task, and the percentiles are exact.
    """
    landed = F.unix_millis("landed_at")
    wide = landed.cast("decimal(20,0)") - F.col("_reading.ts").cast("decimal(20,0)")
    limits = [F.lit(str(x)).cast("decimal(20,0)") for x in (-2**63, 2**63 - 1)]
    lines = with_parsed(read_table(spark, folder, "sensor_lines")).select(
        "seq", "channel", "value", F.col("_reading.id").alias("id"), F.col("_reading.reason").isNull().alias("good"),
        F.date_from_unix_date(((landed - F.pmod(landed, F.lit(DAY_MS))) / DAY_MS).cast("int")).alias("day"),
        F.greatest(F.least(wide, limits[1]), limits[0]).cast("bigint").alias("delay"))
    good = lines.where("good")
    traffic = lines.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("good")).alias("bad"),
        F.count_distinct(F.when(F.col("good"), F.col("id"))).alias("sensors"))
    first = good.groupBy("value").agg(F.min(F.struct("seq", *GROUP)).alias("first"))
    firsts = first.groupBy(*[F.col(f"first.{c}") for c in GROUP]).agg(F.count(F.lit(1)).alias("firsts"))

    delays = good.groupBy(*GROUP, "delay").agg(F.count(F.lit(1)).alias("n"))
    upto = rolling_sum(delays, GROUP, ["delay"], "n", out="upto",
                       row_bound=row_count(spark, folder, "sensor_lines"))
    sizes = good.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n")).select(
        *[F.col(c).alias(f"of_{c}") for c in GROUP], _rank(50).alias("half"), _rank(99).alias("most"))
    same = F.col("channel").eqNullSafe(F.col("of_channel")) & (F.col("day") == F.col("of_day"))
    late = upto.join(sizes, same).groupBy(*GROUP).agg(
        F.min(F.when(F.col("upto") >= F.col("half"), F.col("delay"))).alias("delay_p50"),
        F.min(F.when(F.col("upto") >= F.col("most"), F.col("delay"))).alias("delay_p99"))

    parts = (traffic.unionByName(firsts, allowMissingColumns=True).unionByName(late, allowMissingColumns=True))
    whole = parts.groupBy(*GROUP).agg(*[F.max(c).alias(c) for c in parts.columns if c not in GROUP])
    resent = F.col("lines") - F.col("bad") - F.coalesce("firsts", F.lit(0))
    return whole.select(*GROUP, "lines", "bad", resent.alias("resent"), "sensors", "delay_p50", "delay_p99")


GATEWAY_DAILY_HEALTH_SQL = f"""
WITH _w AS (SELECT seq, channel, value, landed_at, {words_sql('value')} AS w FROM sensor_lines),
_p AS (SELECT seq, channel, value, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, w[1] AS id,
              CAST(epoch_us(landed_at) // 1000 AS HUGEINT) - {strict_sql('w[2]', 'BIGINT')} AS delay,
              coalesce(len(w) >= 3 AND {strict_sql('w[2]', 'BIGINT')} IS NOT NULL
                       AND {strict_sql('w[3]', 'INTEGER')} IS NOT NULL, false) AS good FROM _w),
_r AS (SELECT *, good AND seq > min(seq) OVER (PARTITION BY value) AS again,
              greatest(least(delay, 9223372036854775807), -9223372036854775808)::BIGINT AS late FROM _p),
_g AS (SELECT channel, day, count(*) AS lines, count(*) FILTER (NOT good) AS bad,
              count(*) FILTER (again) AS resent, count(DISTINCT id) FILTER (good) AS sensors,
              list_sort(list(late) FILTER (good)) AS ds FROM _r GROUP BY channel, day)
SELECT channel, day, lines, bad, resent, sensors,
       ds[(len(ds) + 1) // 2] AS delay_p50, ds[(len(ds) * 99 + 99) // 100] AS delay_p99 FROM _g
"""
