"""Placing records on weighted shards by rendezvous hashing.

Each shard draws a number for each key and the record goes to the shard with
the best draw.  A shard's draws don't depend on the other shards, so a new
shard takes over only the records that it wins itself, and no record moves
between two old shards.  Everything is Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

SLOT_GROUP_ROWS = 50_000


def shard_of(key: str | Column, weights: Sequence[float]) -> Column:
    """Number of the shard, from 0, that holds ``key``; shares follow ``weights``.

    The draw of a shard is -ln(u) / weight for u evenly spread in (0, 1) by the
    key and the shard's number; the least draw wins, the lower shard on a tie.
    A null key is a key like any other.  A shard of weight 0 gets nothing.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("no shard has a weight above 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            high = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"shard {shard}")), 11)
            even = (high.cast("double") + 0.5) / F.lit(float(1 << 53))
            draws.append(F.struct((-F.ln(even) / F.lit(float(weight))).alias("draw"),
                                  F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_slots(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` with a number in their shard, from 0 without gaps.

    Equal rows are counted before they move, so no number of copies gathers in
    one task.  A shard's rows are numbered in many groups at once; only one
    count per group passes through a single window.
    """
    columns = rows.columns
    groups = max(1, -(-rows.count() // SLOT_GROUP_ROWS))
    counted = (rows.groupBy(*columns).agg(F.count("*").alias("_copies"))
               .withColumn("_group", F.pmod(F.xxhash64(*columns), F.lit(groups))))
    before = W.partitionBy(shard).orderBy("_group").rowsBetween(W.unboundedPreceding, -1)
    starts = (counted.groupBy(shard, "_group").agg(F.sum("_copies").alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .select(F.col(shard).alias("_shard"), F.col("_group").alias("_of"), "_start"))
    inside = (W.partitionBy(shard, "_group").orderBy(*columns)
              .rowsBetween(W.unboundedPreceding, -1))
    first = F.col("_start") + F.coalesce(F.sum("_copies").over(inside), F.lit(0))
    return (counted.join(starts, (F.col(shard) == F.col("_shard")) & (F.col("_group") == F.col("_of")))
            .withColumn("_first", first)
            .select(*columns, F.explode(F.sequence(F.col("_first"),
                                                   F.col("_first") + F.col("_copies") - 1)).alias(slot)))
