"""Literal sources: typed rows from given values, numbered by position."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.operators.ranking import with_rank


def source_values(spark: SparkSession, values: Iterable, value_type: T.DataType = T.StringType(),
                  num_partitions: int | None = None) -> DataFrame:
    """Rows ``(seq, value)`` from a short literal list; ``seq`` is the 0-based position."""
    schema = T.StructType([T.StructField("seq", T.LongType(), False),
                           T.StructField("value", value_type)])
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schema)
    return df.repartition(num_partitions) if num_partitions else df


def values_in_order(df: DataFrame, order_col: str = "seq", value_col: str = "value") -> DataFrame:
    """The ``value_col`` of ``df`` as a list in ``order_col`` order: rows
    ``(seq, value)`` with ``seq`` the 0-based position, computed in parallel."""
    ranked = with_rank(df.select(order_col, value_col), order_col, out="_kf_pos")
    return ranked.select(F.col("_kf_pos").alias("seq"), F.col(value_col).alias("value"))
