"""Per-key rolling aggregates that emit one row for every input row.

A rolling aggregate gives each row the aggregate of its key's rows up to and
including it, in ``order_by`` order.  Rows equal in every ``order_by`` column
are peers and get equal results.

On a table this is a running window.  A plain window sends all rows of a key
to one task, so a key holding a large share of the data would become one
huge task.  If some keys have more than ``split_rows`` rows, the aggregate is a
*prefix scan*: the order range is cut into parts of at most about ``TASK_ROWS`` rows
of such keys, each part gives one total per key, and the running totals of the parts
before enter the next part's window ahead of its rows.  All rows cross the network
once, each part to a task of its own, and nothing is joined afterwards.  This is
exact for associative aggregates (sum, max, min and arg-max as the max of a struct).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SPLIT_ROWS = 4_000_000
"""A key with more rows than this is split into order buckets."""

TASK_ROWS = 1_000_000
"""Rows that a task gets to sort, as far as its keys can be told apart: about 100 MB of memory."""

BROADCAST_BYTES = 64 << 20
"""Largest summary table, measured as JSON, that is broadcast to every task."""

AGGREGATES = {"sum": F.sum, "max": F.max, "min": F.min}


@dataclass(frozen=True)
class Running:
    """One running aggregate: output ``name``, ``op`` in sum/max/min, input ``expr``."""

    name: str
    op: str
    expr: Column


@dataclass(frozen=True)
class Rule:
    """A rolling aggregate as running ``specs`` and the columns filled from them."""

    specs: list[Running]
    fill: dict[str, Column] = field(default_factory=dict)

    def finish(self, df: DataFrame) -> DataFrame:
        """``df`` with the columns filled and the helper columns removed."""
        helpers = [s.name for s in self.specs if s.name.startswith("_kf_")]
        return _place(df, self.fill).drop(*helpers)


def order_number(df: DataFrame, name: str) -> tuple[Column, bool] | None:
    """A numeric column rising with ``name``; ``(column, integral)``, or None if unsupported."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("bigint"), True
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c), True
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)"), True
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("bigint"), True
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return c.cast("double"), False
    return None


def order_limits(rows: DataFrame, order: Column, parts: int) -> list:
    """Up to ``parts - 1`` values that cut ``rows`` by ``order`` into parts of about equal size.

    They come from one pass with a bounded sketch per task, so values spread unevenly
    or far outliers don't matter.
    """
    if parts < 2:
        return []
    steps = [i / parts for i in range(1, parts)]
    found = rows.agg(F.percentile_approx(order, steps, max(10_000, 20 * parts))).first()[0]
    return sorted(set(found or []))


def part_of(order: Column, limits: list, dtype: str = "bigint") -> Column:
    """The number of ``limits`` below ``order``, found by halving; null comes first."""
    if not limits:
        return F.lit(0)
    table = F.split(F.lit(",".join(map(repr, limits))), ",").cast(f"array<{dtype}>")   # folded to a constant
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(limits).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) < order, at + step).otherwise(at))


def _null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    return reduce(lambda a, b: a & b,
                  [left[lc].eqNullSafe(right[rc]) for lc, rc in pairs])


def json_bytes(*columns: str) -> Column:
    """Size of all rows' ``columns`` as JSON: how large a table is that may be broadcast."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*columns)))), F.lit(0))


def broadcast_if_small(rows: DataFrame, most: int = BROADCAST_BYTES) -> DataFrame:
    """``rows``, stored, and marked for broadcast if they measure at most ``most`` bytes."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.agg(json_bytes(*rows.columns)).first()[0] <= most else rows


def _place(df: DataFrame, new: dict[str, Column], base: Sequence[str] | None = None) -> DataFrame:
    """The ``base`` columns of ``df`` (all by default) with the ``new`` columns,
    replacing equally named ones in place."""
    base = list(df.columns if base is None else base)
    cols = [new[c].alias(c) if c in new else F.col(c) for c in base]
    cols += [expr.alias(name) for name, expr in new.items() if name not in base]
    return df.select(*cols)


@dataclass(frozen=True)
class HotBuckets:
    """Rows with an order bucket ``_kf_b`` and a flag ``_kf_hot`` for split keys.

    Buckets number from 0 to ``buckets - 1`` in order; keys that were not split have
    bucket 0.
    """

    df: DataFrame
    buckets: int


def hot_key_buckets(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                    split_rows: int | None = DEFAULT_SPLIT_ROWS, row_bound: int | None = None,
                    stats_from: DataFrame | None = None, stats_fraction: float = 1.0,
                    buckets: int | None = None) -> HotBuckets | None:
    """The first result of :func:`count_and_split`, with buckets of about ``split_rows`` rows."""
    return count_and_split(df, keys, order_by, split_rows, row_bound, stats_from, stats_fraction, buckets)[0]


def count_and_split(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                    split_rows: int | None = DEFAULT_SPLIT_ROWS, row_bound: int | None = None,
                    stats_from: DataFrame | None = None, stats_fraction: float = 1.0, buckets: int | None = None,
                    bucket_rows: int | None = None) -> tuple[HotBuckets | None, int | None]:
    """Cut the order range of all keys with more than ``split_rows`` rows into buckets that hold
    about ``bucket_rows`` (by default ``split_rows``) of their rows each, or into ``buckets`` of them.
    The second result is the number of all rows, an estimate if counted on a sample, or None if
    they weren't counted.

    A map-side combined pass counts rows per key; a second one, over the large
    keys alone, finds where to cut.  There are no buckets when no key is that large, or when
    the first order column is not a number or a time.  ``row_bound``, a known upper
    bound on the rows of ``df`` (say, a source table's row count from its file
    footers), skips the pass when no key could reach ``split_rows``.
    """
    keys, order_by = list(keys), list(order_by)
    if row_bound is not None and split_rows and row_bound <= split_rows:
        return None, None
    numbered = order_number(df, order_by[0]) if (split_rows and order_by) else None
    if numbered is None:
        return None, None
    onum, integral = numbered
    dfo = df.withColumn("_kf_o", onum)
    counted = dfo if stats_from is None else stats_from.withColumn("_kf_o", onum)
    names = [(k, f"_kf_k{i}") for i, k in enumerate(keys)]
    aliases = [a for _, a in names]
    stats = counted.groupBy(*[F.col(k).alias(a) for k, a in names]).agg(
        (F.count(F.lit(1)) / F.lit(stats_fraction)).cast("bigint").alias("_kf_n"))
    hot = F.col("_kf_n") > split_rows
    found = stats.agg(F.sum("_kf_n").alias("rows"), F.sum(F.when(hot, F.col("_kf_n"))).alias("hot"),
                      F.coalesce(F.sum(F.when(hot, F.octet_length(F.to_json(F.struct(*aliases))))), F.lit(0)).alias("bytes")
                      ).first()
    if not found["hot"]:
        return None, found["rows"]
    large = stats.where(hot).select(*aliases, F.lit(True).alias("_kf_hot"))
    if found["bytes"] <= BROADCAST_BYTES:
        large = F.broadcast(large)
    chosen = counted.join(large, _null_safe_on(counted, large, names), "left_semi")
    limits = order_limits(chosen, F.col("_kf_o"), buckets or math.ceil(found["hot"] / (bucket_rows or split_rows)))
    bucket = F.when(F.col("_kf_hot"), part_of(F.col("_kf_o"), limits, "bigint" if integral else "double"))
    rows = (dfo.join(large, _null_safe_on(dfo, large, names), "left")
            .withColumn("_kf_b", F.coalesce(bucket, F.lit(0)).cast("bigint"))
            .withColumn("_kf_hot", F.col("_kf_hot").isNotNull()).drop(*aliases, "_kf_o"))
    return HotBuckets(rows, len(limits) + 1), found["rows"]


def running(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
            specs: Sequence[Running], *, split_rows: int | None = DEFAULT_SPLIT_ROWS,
            row_bound: int | None = None, stats_from: DataFrame | None = None,
            stats_fraction: float = 1.0, buckets: int | None = None) -> DataFrame:
    """``df`` with one running aggregate column per spec.

    ``split_rows=None`` always uses one running window per key.  Otherwise keys with
    more than ``split_rows`` rows are split as the module describes, into ``buckets``
    parts if that is given.
    """
    keys, order_by = list(keys), list(order_by)
    for s in specs:
        if s.op not in AGGREGATES:
            raise ValueError(f"unsupported running aggregate {s.op!r}")
    frame = (Window.unboundedPreceding, Window.currentRow)
    task_rows = min(split_rows or TASK_ROWS, TASK_ROWS)
    split, counted = count_and_split(df, keys, order_by, split_rows, row_bound, stats_from, stats_fraction, buckets,
                                     bucket_rows=task_rows)
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil((counted or 0) / task_rows))
    if split is None:
        if counted and counted > task_rows:
            # Left alone, Spark merges partitions by their compressed size, a fraction of what sorting takes.
            df = df.repartition(tasks, *keys)
        w = Window.partitionBy(*keys).orderBy(*order_by).rangeBetween(*frame)
        return _place(df, {s.name: AGGREGATES[s.op](s.expr).over(w) for s in specs})

    inputs = [f"_kf_in{i}" for i in range(len(specs))]
    types = [f.dataType for f in df.agg(*[AGGREGATES[s.op](s.expr).alias(n) for s, n in zip(specs, inputs)]).schema]
    rows = split.df.select("*", F.lit(1).alias("_kf_own"),
                           *[s.expr.cast(t).alias(n) for s, t, n in zip(specs, types, inputs)])
    # Rows whose inputs are all null change no total: a source of such rows isn't read here.
    adds = reduce(lambda a, b: a | b, [F.col(n).isNotNull() for n in inputs])
    totals = rows.where(F.col("_kf_hot") & adds).groupBy(*keys, "_kf_b").agg(
        *[AGGREGATES[s.op](n).alias(n) for s, n in zip(specs, inputs)])
    in_order = Window.partitionBy(*keys).orderBy("_kf_b")
    upto = totals.select(
        *keys, "_kf_b", F.coalesce(F.lead("_kf_b").over(in_order), F.lit(split.buckets - 1)).alias("_kf_next"),
        *[AGGREGATES[s.op](n).over(in_order.rowsBetween(*frame)).cast(t).alias(n)
          for s, t, n in zip(specs, types, inputs)])
    # A total enters every bucket after its own, up to the next that has one.
    carried = upto.where("_kf_b < _kf_next").select(
        *keys, F.explode(F.sequence(F.col("_kf_b") + 1, "_kf_next")).alias("_kf_b"),
        F.lit(True).alias("_kf_hot"), F.lit(0).alias("_kf_own"), *inputs)
    tasks = max(tasks, split.buckets)
    # A key's buckets go to different tasks, and other keys stay whole.
    task = F.pmod(F.hash(*keys).cast("bigint") + F.col("_kf_b"), F.lit(tasks)).cast("int")
    placed = (rows.unionByName(carried, allowMissingColumns=True).withColumn("_kf_task", task)
              .repartitionById(tasks, F.col("_kf_task")))
    w = (Window.partitionBy("_kf_task", *keys, "_kf_b").orderBy("_kf_own", *order_by).rangeBetween(*frame))
    out = [f"_kf_out{i}" for i in range(len(specs))]
    rolled = placed.select("*", *[AGGREGATES[s.op](n).over(w).cast(t).alias(o)
                                  for s, t, n, o in zip(specs, types, inputs, out)]).where("_kf_own = 1")
    return _place(rolled, {s.name: F.col(o) for s, o in zip(specs, out)}, base=df.columns)


def _later_first(df: DataFrame, order_by: Sequence[str]) -> list[Column]:
    """Columns whose ascending order puts earlier rows last (for earliest-wins ties)."""
    out = []
    for name in order_by:
        numbered = order_number(df, name)
        if numbered is None:
            raise ValueError(f"order column {name!r} must be numeric or a time for earliest ties")
        num, integral = numbered
        if integral:
            # Negated as a decimal: the lowest long has no negation as a long.
            wide = num.cast("decimal(20,0)")
            out.append(F.when(num.isNull(), F.lit(Decimal(2**63)).cast("decimal(20,0)"))
                       .otherwise(-wide))
        else:
            out.append(F.when(num.isNull(), F.lit(float("inf"))).otherwise(-num))
    return out


def sum_rule(value: str, out: str | None = None) -> Rule:
    """The rule of :func:`rolling_sum`."""
    return Rule([Running(out or value, "sum", F.col(value))])


def rolling_sum(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str,
                out: str | None = None, **kw) -> DataFrame:
    """Running total of ``value`` per key as ``out`` (bigint for integer input).

    Null values add nothing; the total is null until a non-null value arrives.
    """
    return running(df, keys, order_by, sum_rule(value, out).specs, **kw)


def count_rule(out: str = "cnt") -> Rule:
    """The rule of :func:`rolling_count`."""
    return Rule([Running(out, "sum", F.lit(1).cast("bigint"))])


def rolling_count(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  out: str = "cnt", **kw) -> DataFrame:
    """Number of the key's rows up to and including each row, as ``out``."""
    return running(df, keys, order_by, count_rule(out).specs, **kw)


def max_by_rule(df: DataFrame, order_by: Sequence[str], by: str, fields: Sequence[str],
                tie: str = "latest") -> Rule:
    """The rule of :func:`rolling_max_by`, for rows with the columns of ``df``."""
    if tie == "latest":
        tiebreak = [F.col(c) for c in order_by]
    elif tie == "earliest":
        tiebreak = _later_first(df, order_by)
    else:
        raise ValueError("tie must be 'latest' or 'earliest'")
    fields = [f for f in fields if f != by]
    candidate = F.when(F.col(by).isNotNull(), F.struct(
        F.col(by).alias("_by"), *[t.alias(f"_t{i}") for i, t in enumerate(tiebreak)],
        *[F.col(f).alias(f"_f{i}") for i, f in enumerate(fields)]))
    return Rule([Running("_kf_best", "max", candidate)],
                {by: F.col("_kf_best._by"), **{f: F.col(f"_kf_best._f{i}") for i, f in enumerate(fields)}})


def rolling_max_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], by: str,
                   fields: Sequence[str], tie: str = "latest", **kw) -> DataFrame:
    """Running arg-max: each row gets ``by`` and ``fields`` of its key's best row so far.

    The best row has the highest ``by``; on equal ``by`` the later row wins
    with ``tie="latest"`` and the earlier one with ``tie="earliest"``.  A null
    ``by`` never becomes best; before any best the columns are null.
    """
    rule = max_by_rule(df, order_by, by, fields, tie)
    return rule.finish(running(df, keys, order_by, rule.specs, **kw))


def max_rule(order_by: Sequence[str], value: str, first_fields: Sequence[str]) -> Rule:
    """The rule of :func:`rolling_max`."""
    first = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)],
                     *[F.col(f).alias(f"_f{i}") for i, f in enumerate(first_fields)])
    return Rule([Running(value, "max", F.col(value)), Running("_kf_first", "min", first)],
                {f: F.col(f"_kf_first._f{i}") for i, f in enumerate(first_fields)})


def rolling_max(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str,
                first_fields: Sequence[str], **kw) -> DataFrame:
    """Running maximum of ``value``, other ``first_fields`` from the key's first row."""
    rule = max_rule(order_by, value, first_fields)
    return rule.finish(running(df, keys, order_by, rule.specs, **kw))


def rolling_reduce_sum(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                       value: str, **kw) -> DataFrame:
    """The running reduce of readings: each row keeps its own fields and gets the
    running total of ``value`` (bigint, no 32-bit wrap-around)."""
    casted = df.withColumn(value, F.col(value).cast("bigint"))
    return rolling_sum(casted, keys, order_by, value, **kw)
