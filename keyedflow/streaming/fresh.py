"""Readings that a stream brings for the first time, however often and late they come again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.sinks.files import write_batch

DAY_MS = 86_400_000
FOLDERS = 512
SCHEMA = "id string, ts bigint, vc int, _kf_days int, _kf_set int"


def fresh_readings(readings: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """The readings (id, ts, vc) of a batch that no earlier batch brought, each once.

    They are stored in ``folder`` by the day of their ``ts``.  Copies have the same
    ``ts``, so a batch is compared with the days that it touches and not with all there
    is; day numbers go round, so that wrong times don't make folders without end.  A
    batch that is handed over again gives the same readings.
    """
    spark = readings.sparkSession
    day = F.pmod(F.expr(f"ts div {DAY_MS}"), F.lit(FOLDERS)).cast("int")
    own = readings.select("id", "ts", "vc", day.alias("_kf_days")).distinct()

    def write(path: str) -> None:
        new = own
        if batch_id:
            days = [r[0] for r in own.select("_kf_days").distinct().collect()]      # at most ``FOLDERS`` numbers
            known = spark.read.schema(SCHEMA).parquet(folder).where(
                (F.col("_kf_set") < batch_id) & F.col("_kf_days").isin(days))
            new = own.join(known, ["id", "ts", "vc", "_kf_days"], "left_anti")
        new.write.mode("overwrite").partitionBy("_kf_days").parquet(path)

    path = f"{folder}/_kf_set={batch_id}"
    write_batch(spark, path, write)
    return spark.read.schema("id string, ts bigint, vc int, _kf_days int").parquet(path).drop("_kf_days")
