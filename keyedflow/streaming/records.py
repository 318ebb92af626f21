"""Topic records taken in for good: each once, however often it is delivered.

A record is known by its topic, partition and offset.  What has been taken in is
remembered as unbroken runs of offsets, one row per run, so what a job remembers
grows with the gaps between offsets and not with the topic's length.

Each micro-batch stores its new records and then the runs known after it, in folders
named by the batch and written once.  A job may therefore stop at any point and go on
where it was.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.streaming import StreamingQuery

from keyedflow.sinks.files import folder_exists, write_batch
from keyedflow.sources.topic import drop_redelivered

RUNS = "topic string, partition int, first bigint, last bigint"
BLOCK = 1 << 16
LEAST_OFFSET = -(2**63)


def _block(offset: str) -> Column:
    return F.floor(F.col(offset) / BLOCK).alias("block")


def offset_runs(spans: DataFrame) -> DataFrame:
    """The fewest runs (topic, partition, first, last) that cover ``spans`` of the same columns.

    Spans may overlap or repeat.  They are joined within blocks of offsets first, so
    no task gets all of a partition's records.
    """
    def joined(rows: DataFrame, *group: str) -> DataFrame:
        along = W.partitionBy(*group).orderBy("first", "last")
        reach = F.max("last").over(along.rowsBetween(W.unboundedPreceding, -1))
        apart = F.coalesce(F.col("first") > F.try_add(reach, F.lit(1)), reach.isNull())
        number = F.sum(F.col("_apart").cast("long")).over(along.rowsBetween(W.unboundedPreceding, 0))
        return (rows.withColumn("_apart", apart).withColumn("_run", number).groupBy(*group, "_run")
                .agg(F.min("first").alias("first"), F.max("last").alias("last")))

    parts = joined(spans.select("topic", "partition", "first", "last", _block("first")), "topic", "partition", "block")
    return joined(parts, "topic", "partition").select("topic", "partition", "first", "last")


def unseen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """The ``records`` whose offsets lie in none of the runs ``seen``."""
    records = records.withColumn("_block", _block("offset"))
    blocks = records.select("topic", "partition", "_block").distinct()
    runs = seen.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"), "first", "last",
                       _block("first").alias("_from"), _block("last").alias("_to"))
    met = (blocks.join(runs, (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p"))
                       & F.col("_block").between(F.col("_from"), F.col("_to")))
           .groupBy("_t", "_p", F.col("_block").alias("_b")).agg(F.collect_list(F.struct("first", "last")).alias("_runs")))
    known = F.exists("_runs", lambda run: F.col("offset").between(run["first"], run["last"]))
    return (records.join(met, (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p"))
                         & (F.col("_block") == F.col("_b")), "left")
            .where(~F.coalesce(known, F.lit(False))).drop("_t", "_p", "_b", "_block", "_runs"))


def skip_held(records: DataFrame, folder: str) -> bool:
    """At the first start of the job in ``folder``, remember all ``records`` up to each partition's
    latest as known, so that it begins with what comes after them.  Later calls do nothing."""
    held = records.groupBy("topic", "partition").agg(F.max("offset").alias("last")).select(
        "topic", "partition", F.lit(LEAST_OFFSET).alias("first"), "last")
    return write_batch(records.sparkSession, f"{folder}/held", lambda to: held.write.mode("overwrite").parquet(to))


def take_in(records: DataFrame, folder: str, trigger: dict | None = None,
            deliver: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Start taking in a stream of ``records``; :func:`taken_in` reads what has come.

    By default the query stops when all that has arrived is taken in; with a
    ``trigger`` such as ``{"processingTime": "10 seconds"}`` it runs until it is stopped.
    ``folder`` holds all that the job knows, so the same folder goes on where it stopped.
    ``deliver`` gets the new records of each batch, and gets them again if the job
    stopped before the batch was done.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = f"{folder}/seen/batch={batch_id - 1}" if batch_id else f"{folder}/held"
        seen = (spark.read.schema(RUNS).parquet(before) if batch_id or folder_exists(spark, before)
                else spark.createDataFrame([], RUNS))
        path = f"{folder}/records/batch={batch_id}"
        write_batch(spark, path, lambda to: unseen(drop_redelivered(batch), seen).write.mode("overwrite").parquet(to))
        new = spark.read.schema(batch.schema).parquet(path)
        spans = new.select("topic", "partition", F.col("offset").alias("first"), F.col("offset").alias("last"))
        write_batch(spark, f"{folder}/seen/batch={batch_id}",
                    lambda to: offset_runs(spans.unionByName(seen)).coalesce(1).write.mode("overwrite").parquet(to))
        if deliver:
            deliver(new)

    return (records.writeStream.foreachBatch(handle).option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True})).start())


def taken_in(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The records taken in so far in ``folder``: each (topic, partition, offset) once."""
    if not folder_exists(spark, f"{folder}/records"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/records").select(*schema.names)
