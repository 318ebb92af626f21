"""Stand-in readings emitted as a stream at a set rate.

The readings are built once, in parallel, and stored in rank order in
blocks of ``block_rows`` rows (one folder per block, sorted by rank inside), by
default one for each micro-batch, or for several small ones.
A ``rate-micro-batch`` source then ticks ``rate`` positions per micro-batch;
its position is checkpointed, so a restarted stream continues where it
stopped.  Each micro-batch reads its rank range (only the block folders that hold it,
whose files are listed once) and writes it to the output; a batch already written is not written again, so a replayed
batch repeats nothing.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.session import run_folder
from keyedflow.sinks.files import committed, write_batch
from keyedflow.sources.generator import INSTANCES, generate_readings


BLOCK_ROWS = 50_000


def generate_stream(source: DataFrame, rate: int, seed: int = 42, instances: int = INSTANCES,
                    start_ms: int = 0, folder: str | None = None,
                    timeout_s: float | None = None, block_rows: int | None = None) -> DataFrame:
    """Emit one stand-in reading per row of ``source``, ``rate`` per micro-batch,
    and stop when all are out.  Returns the emitted rows; passing the same
    ``folder`` again resumes from its checkpoint."""
    spark = source.sparkSession
    folder = folder or run_folder(spark, "generated_readings_stream")
    staged = f"{folder}/staged"
    if not committed(spark, staged):  # first run: build and store the readings by block
        rows = generate_readings(source, seed, instances, start_ms, rank_col="_r")
        block = F.floor(F.col("_r") / F.lit(block_rows or rate * -(-BLOCK_ROWS // rate))).cast("bigint")
        (rows.withColumn("block", block).repartitionByRange("block", "_r")
         .sortWithinPartitions("block", "_r").write.partitionBy("block").mode("overwrite").parquet(staged))
    stored = spark.read.parquet(staged)
    total = stored.count()
    size = stored.filter("block = 0").count()  # as stored, also by a run at another rate
    chunks = -(-total // rate)
    done = threading.Event()

    def emit(batch: DataFrame, batch_id: int) -> None:
        first = batch.select("value").first()
        if first is None:
            return
        lo = first[0]
        hi = lo + rate
        if lo < total:
            rows = stored.filter(F.col("block").between(lo // size, (hi - 1) // size))
            if lo % size or hi % size:
                rows = rows.filter((F.col("_r") >= lo) & (F.col("_r") < hi))
            rows = rows.select("seq", "id", "ts", "vc")
            write_batch(spark, f"{folder}/output/batch={batch_id}",
                        lambda path: rows.write.mode("overwrite").parquet(path))
        if hi >= total:
            done.set()

    if chunks == 0:
        done.set()
    else:
        # One partition, so that a batch's first row is its lowest position.
        ticks = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rate)
                 .option("numPartitions", 1).load())
        query = (ticks.writeStream.foreachBatch(emit)
                 .option("checkpointLocation", f"{folder}/checkpoint")
                 .trigger(processingTime="0 seconds").start())
        try:
            while query.isActive and not done.is_set():
                query.awaitTermination(0.2)
                if timeout_s is not None:
                    timeout_s -= 0.2
                    if timeout_s <= 0:
                        raise TimeoutError("generator stream did not finish in time")
            if query.exception() is not None:
                raise query.exception()
        finally:
            query.stop()
    return (spark.read.schema("seq bigint, id string, ts bigint, vc int, batch int")
            .parquet(f"{folder}/output").select("seq", "id", "ts", "vc"))
