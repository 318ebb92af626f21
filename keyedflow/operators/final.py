"""Final per-key aggregates: one row per key after all input.

All are two-phase aggregates: partial results are combined map-side before
the shuffle, so a hot key costs one row per task in the exchange.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _single_integral(df: DataFrame, order_by: Sequence[str]) -> bool:
    return len(order_by) == 1 and isinstance(df.schema[order_by[0]].dataType, _INTEGRAL)


def _fixed_width(df: DataFrame, fields: Sequence[str]) -> bool:
    return all(isinstance(df.schema[f].dataType, (*_INTEGRAL, T.BooleanType, T.DoubleType,
                                                    T.FloatType, T.DateType, T.TimestampType,
                                                    T.TimestampNTZType)) for f in fields)


def _rank_key(by: Column, order: Column, sign: int = 1) -> Column:
    """One decimal that orders rows by ``by``, then ``sign * order`` (both integral).

    Keeping the aggregation buffer a fixed-width number lets Spark use a hash
    aggregate instead of sorting every map task's rows.
    """
    shift = F.lit(Decimal(2**64)).cast("decimal(38,0)")
    offset = F.lit(Decimal(2**63)).cast("decimal(38,0)")
    signed = order.cast("decimal(38,0)") * F.lit(sign).cast("decimal(38,0)")
    return by.cast("decimal(38,0)") * shift + (signed + offset)


def grouped_sum(df: DataFrame, keys: Sequence[str], value: str, out: str = "cnt") -> DataFrame:
    """Total of ``value`` per key (bigint for integer input)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(out))


def word_totals(words_df: DataFrame, word_col: str = "word") -> DataFrame:
    """Occurrences per distinct word: ``word``, ``cnt`` (bigint)."""
    return words_df.groupBy(word_col).agg(F.count(F.lit(1)).alias("cnt"))


def final_max_by(df: DataFrame, keys: Sequence[str], by: str, order_by: Sequence[str],
                 fields: Sequence[str], tie: str = "latest") -> DataFrame:
    """Per key, ``by`` and ``fields`` of the row with the highest ``by``.

    Equal ``by`` goes to the latest row in ``order_by`` (``tie="latest"``) or
    the earliest (``tie="earliest"``).
    """
    sign = 1 if tie == "latest" else -1
    if (isinstance(df.schema[by].dataType, _INTEGRAL) and _single_integral(df, order_by)
            and _fixed_width(df, fields)):
        key = F.when(F.col(by).isNotNull(), _rank_key(F.col(by), F.col(order_by[0]), sign))
        aggs = [F.max_by(F.col(f), key).alias(f) for f in fields if f != by]
        out = df.groupBy(*keys).agg(F.max_by(F.col(by), key).alias(by), *aggs)
        return out.select(*keys, by, *[f for f in fields if f != by])
    tiebreak = [F.col(c) * F.lit(sign) for c in order_by]
    best = F.max(F.when(F.col(by).isNotNull(), F.struct(
        F.col(by).alias("_by"), *[t.alias(f"_t{i}") for i, t in enumerate(tiebreak)],
        *[F.col(f).alias(f"_f{i}") for i, f in enumerate(fields)])))
    agg = df.groupBy(*keys).agg(best.alias("_best"))
    return agg.select(*keys, F.col("_best._by").alias(by),
                      *[F.col(f"_best._f{i}").alias(f) for i, f in enumerate(fields) if f != by])


def final_total(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str,
                last_fields: Sequence[str], count_col: str | None = "n") -> DataFrame:
    """Per key: total of ``value`` (bigint), ``last_fields`` of the last row in
    ``order_by`` order and, optionally, the row count."""
    total = [F.sum(F.col(value).cast("bigint")).alias(value)]
    counted = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    if _single_integral(df, order_by) and _fixed_width(df, last_fields):
        lasts = [F.max_by(F.col(f), F.col(order_by[0])).alias(f) for f in last_fields]
        out = df.groupBy(*keys).agg(*lasts, *total, *counted)
        return out.select(*keys, *last_fields, value, *([count_col] if count_col else []))
    last = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                          *[F.col(f).alias(f"_f{i}") for i, f in enumerate(last_fields)]))
    out = df.groupBy(*keys).agg(*total, last.alias("_last"), *counted)
    cols = [*keys, *[F.col(f"_last._f{i}").alias(f) for i, f in enumerate(last_fields)], value]
    return out.select(*cols, *([count_col] if count_col else []))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   fields: Sequence[str]) -> DataFrame:
    """Per key, ``fields`` of its last row in ``order_by`` order."""
    if _single_integral(df, order_by) and _fixed_width(df, fields):
        return df.groupBy(*keys).agg(*[F.max_by(F.col(f), F.col(order_by[0])).alias(f) for f in fields])
    last = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                          *[F.col(f).alias(f"_f{i}") for i, f in enumerate(fields)]))
    return (df.groupBy(*keys).agg(last.alias("_last"))
            .select(*keys, *[F.col(f"_last._f{i}").alias(f) for i, f in enumerate(fields)]))
