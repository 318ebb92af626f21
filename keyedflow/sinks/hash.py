"""Key/value hash sink: upsert each key's latest reading as JSON.

The hash maps ``(hash_key, field)`` to a string ``value``.  An upsert
replaces or adds the fields it names in one hash key and leaves every other
field and hash key as it was, so replaying the same upserts changes nothing.
Only the latest reading per field is sent, one write per field per batch.

Two targets are provided: :class:`RedisHash` writes with pipelined ``HSET``
from the executors (needs the ``redis`` client package on them), and
:class:`TableHash` keeps the hash as an initial snapshot plus one Parquet
upsert set per batch, for clusters without a hash server.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.readings import reading_json
from keyedflow.operators.final import latest_per_key
from keyedflow.sinks.files import folder_exists, write_batch

HASH_COLUMNS = ["hash_key", "field", "value"]


def latest_json(readings: DataFrame, key: str = "id", order_by: Sequence[str] = ("seq",)) -> DataFrame:
    """Per ``key``, the JSON of its last reading in ``order_by`` order, and that
    reading's place in the order: (field, value, place).

    A two-phase aggregate of the last ts and vc, combined map-side; the JSON
    is rendered once per key after the aggregate.
    """
    places = [F.col(c).alias(f"_kf_place{i}") for i, c in enumerate(order_by)]
    names = [f"_kf_place{i}" for i in range(len(places))]
    last = latest_per_key(readings.select("*", *places), [key], list(order_by), ["ts", "vc", *names])
    return last.select(F.col(key).alias("field"), reading_json(F.col(key), "ts", "vc").alias("value"),
                       F.struct(*names).alias("place"))


def upsert(current: DataFrame, updates: DataFrame, hash_key: str) -> DataFrame:
    """The hash ``current`` after setting the ``(field, value)`` rows of
    ``updates`` in ``hash_key``.  Other fields and hash keys stay unchanged.

    Both inputs are read once: their union is grouped by (hash key, field)
    and an update wins over a stored value.
    """
    both = (current.select(*HASH_COLUMNS, F.lit(0).alias("_kf_new"))
            .unionByName(updates.select(F.lit(hash_key).alias("hash_key"), "field", "value",
                                        F.lit(1).alias("_kf_new"))))
    return (both.groupBy("hash_key", "field")
            .agg(F.max_by("value", "_kf_new").alias("value")))


class RedisHash:
    """Upserts into a Redis hash from the executors, one pipeline per partition."""

    def __init__(self, host: str, port: int = 6379, db: int = 0, batch: int = 1000):
        self.host, self.port, self.db, self.batch = host, port, db, batch

    def write(self, updates: DataFrame, hash_key: str) -> None:
        host, port, db, batch = self.host, self.port, self.db, self.batch

        def send(rows: Iterable) -> None:
            import redis  # imported on the executor that sends

            client = redis.Redis(host=host, port=port, db=db)
            try:
                pipe = client.pipeline(transaction=False)
                pending = 0
                for row in rows:
                    pipe.hset(hash_key, row["field"], row["value"])
                    pending += 1
                    if pending >= batch:
                        pipe.execute()
                        pending = 0
                if pending:
                    pipe.execute()
            finally:
                client.close()

        updates.select("field", "value").foreachPartition(send)


MERGE_EVERY = 16


class TableHash:
    """A hash kept as Parquet in ``folder``: an initial snapshot plus one
    upsert set per batch, in ``batch=<id>`` sub-folders.

    A batch already written is not written again, so a replayed batch
    leaves the hash unchanged.  Every ``MERGE_EVERY`` batches a set takes in all
    earlier ones, and :meth:`current` reads from the last such set on.  Per field the
    value with the greatest ``place`` wins, so readings that arrive in another order or
    in other batches give the same hash.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def seed(self, snapshot: DataFrame) -> None:
        """Begin with ``snapshot``, unless the hash has begun already.  A job that died while
        seeding seeds again."""
        write_batch(snapshot.sparkSession, f"{self.folder}/initial",
                    lambda path: snapshot.select(*HASH_COLUMNS).write.mode("overwrite").parquet(path))

    def _sets(self, spark: SparkSession, before: int) -> DataFrame:
        """All upserts of the batches before that number: (hash_key, field, value, place)."""
        merged = (before - 1) // MERGE_EVERY * MERGE_EVERY
        sets = spark.read.parquet(f"{self.folder}/batches")
        return sets.where(F.col("batch").between(merged, before - 1)).select(*HASH_COLUMNS, "place")

    def write(self, updates: DataFrame, hash_key: str, batch_id: int) -> None:
        """Set the ``(field, value, place)`` rows of ``updates`` in ``hash_key``."""
        rows = updates.select(F.lit(hash_key).alias("hash_key"), "field", "value", "place")
        if batch_id and batch_id % MERGE_EVERY == 0:
            rows = _latest(rows.unionByName(self._sets(updates.sparkSession, batch_id)))
        write_batch(updates.sparkSession, f"{self.folder}/batches/batch={batch_id}",
                    lambda path: rows.write.mode("overwrite").parquet(path))

    def current(self, spark: SparkSession) -> DataFrame:
        """The hash as it stands: (hash_key, field, value)."""
        initial = spark.read.parquet(f"{self.folder}/initial")
        if not folder_exists(spark, f"{self.folder}/batches"):
            return initial.select(*HASH_COLUMNS)
        last = spark.read.parquet(f"{self.folder}/batches").agg(F.max("batch")).first()[0]
        sets = self._sets(spark, 1 + (last or 0))
        first = initial.select(*HASH_COLUMNS, F.lit(None).cast(sets.schema["place"].dataType).alias("place"))
        return _latest(first.unionByName(sets)).select(*HASH_COLUMNS)


def _latest(rows: DataFrame) -> DataFrame:
    """Per (hash key, field) the row with the greatest place."""
    last = F.max(F.struct("place", "value")).alias("_last")
    return rows.groupBy("hash_key", "field").agg(last).select(
        "hash_key", "field", F.col("_last.value").alias("value"), F.col("_last.place").alias("place"))
