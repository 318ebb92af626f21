"""Global row rank by one integral column, computed without a single-task sort.

The order range is cut into buckets of about ``rows_per_bucket`` rows, wherever
its values lie.  Rows are counted per bucket (map-side combined), the counts are
turned into offsets by a running sum over the small bucket table, and each row's
rank is its bucket's offset plus its row number inside the bucket.  Only the bucket
table (one row per bucket) passes through a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.operators.rolling import order_limits, part_of

ROWS_PER_BUCKET = 2_000_000


def with_rank(df: DataFrame, order_col: str, out: str = "r",
              rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``df`` with ``out``: the 0-based rank of each row in ascending ``order_col``.

    Equal values get consecutive ranks in an unspecified order; nulls come first.
    """
    dtype = df.schema[order_col].dataType
    if not isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        raise TypeError(f"{order_col} must be an integer column, not {dtype.simpleString()}")
    order = F.col(order_col).cast("bigint")
    limits = order_limits(df, order, math.ceil(df.count() / rows_per_bucket))
    dfb = df.withColumn("_kf_rb", part_of(order, limits))
    counts = dfb.groupBy(F.col("_kf_rb").alias("_kf_ob")).agg(F.count(F.lit(1)).alias("_kf_cnt"))
    before = Window.orderBy("_kf_ob").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_kf_ob", F.coalesce(F.sum("_kf_cnt").over(before), F.lit(0)).alias("_kf_off"))
    within = F.row_number().over(Window.partitionBy("_kf_rb").orderBy(F.col(order_col)))
    ranked = dfb.withColumn("_kf_in", within)
    # Two numbers for each ``rows_per_bucket`` rows: small at any size.
    joined = ranked.join(F.broadcast(offsets), ranked["_kf_rb"] == offsets["_kf_ob"])
    return joined.select(*df.columns, (F.col("_kf_off") + F.col("_kf_in") - F.lit(1)).alias(out))
