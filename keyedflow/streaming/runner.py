"""Running streams to completion.

:func:`run_to_table` starts a stream with an ``availableNow`` trigger, so it
takes everything that has landed, in bounded micro-batches, and stops.  Its
output folder and checkpoint live under the session's checkpoint folder; the
Parquet file sink commits each micro-batch exactly once, so a rerun with the
same checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keyedflow.session import run_folder


def run_to_table(stream: DataFrame, name: str, folder: str | None = None,
                 timeout_s: float | None = None, trigger: dict | None = None) -> DataFrame:
    """Run ``stream`` until its input is used up; return the output as a table.

    With a ``trigger`` that never ends, it runs until the query is stopped.

    ``folder`` (default: a new run folder) holds ``output`` and ``checkpoint``;
    passing the same folder again resumes from the checkpoint.
    """
    spark = stream.sparkSession
    folder = folder or run_folder(spark, name)
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", f"{folder}/output")
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {name} did not finish within {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
    return read_output(spark, folder, stream.schema)


def start_to_table(stream: DataFrame, folder: str, trigger: dict | None = None) -> StreamingQuery:
    """Start ``stream`` as a long-running query appending to ``folder/output``.

    ``trigger`` defaults to a micro-batch every 10 seconds; the checkpoint in
    ``folder/checkpoint`` lets a restarted query continue where it stopped.
    """
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("path", f"{folder}/output")
            .option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def read_output(spark: SparkSession, folder: str, schema) -> DataFrame:
    """The committed output of a :func:`run_to_table` folder."""
    return spark.read.schema(schema).parquet(f"{folder}/output")


def run_batches(stream: DataFrame, name: str, handle: Callable[[DataFrame, int], None],
                folder: str | None = None, trigger: dict | None = None,
                timeout_s: float | None = None) -> str:
    """Run ``stream`` with ``handle(batch, batch_id)`` for each micro-batch.

    ``handle`` must be idempotent per ``batch_id``: after a failure the last
    batch is handed over again.  Returns the run folder.
    """
    spark = stream.sparkSession
    folder = folder or run_folder(spark, name)
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(**(trigger or {"availableNow": True})).start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream {name} did not finish within {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()
    return folder
