"""User functions run on the executors.

* :func:`map_with_lifecycle`: a per-batch function with setup and teardown
  hooks that run once per task, around all of that task's rows.
* :func:`process_rows`: a stateless function emitting zero or more rows per
  input row (a Python table function joined laterally).
* :func:`keyed_process`: user logic with memory per key, fed each key's rows
  in order.  The same process object runs on streams through
  :func:`keyedflow.streaming.stateful.process_to_table`.
* :func:`fold_rows`: a user-defined rolling reduce built on keyed_process.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from typing import Any, Callable, Iterable, Iterator, Protocol, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import udtf

from keyedflow.operators.rolling import DEFAULT_SPLIT_ROWS, broadcast_if_small, hot_key_buckets
from keyedflow.shipping import ship_package


@dataclass(frozen=True)
class TaskInfo:
    """What a task knows about itself: index, attempt, stage and the job's id."""

    task: int
    attempt: int
    stage: int
    job_id: str


class TaskFunction(Protocol):
    """A batch function with hooks: ``open`` before the task's first batch,
    ``process`` per batch, ``close`` after the last, also on failure."""

    def open(self, info: TaskInfo) -> None: ...

    def process(self, batch: pd.DataFrame) -> pd.DataFrame: ...

    def close(self, failed: bool) -> None: ...


def map_with_lifecycle(df: DataFrame, make: Callable[[], TaskFunction],
                       schema: T.StructType | str) -> DataFrame:
    """Run ``make()``'s function over every partition, with its hooks.

    On a stream the hooks run per task of each micro-batch.
    """
    ship_package(df.sparkSession)
    job_id = df.sparkSession.sparkContext.applicationId

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        info = TaskInfo(ctx.partitionId(), ctx.attemptNumber(), ctx.stageId(), job_id)
        fn = make()
        fn.open(info)
        failed = True
        try:
            for batch in batches:
                yield fn.process(batch)
            failed = False
        finally:
            fn.close(failed)

    return df.mapInPandas(run, schema)


def process_rows(df: DataFrame, fn: Callable[..., Iterable[tuple]], schema: T.StructType,
                 args: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Rows ``keep + fn's rows``: ``fn(*args)`` may yield any number of tuples
    of ``schema`` per input row.

    ``fn`` runs on the executors, called once per input row inside
    Arrow-batched tasks, so rows cross between the JVM and Python in batches.
    On a stream it runs per micro-batch in the same way.
    """
    ship_package(df.sparkSession)
    keep, args = list(keep), list(args)
    out_schema = T.StructType([df.schema[k] for k in keep] + list(schema.fields))
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            kept = batch[keep].itertuples(index=False, name=None)
            inputs = batch[args].itertuples(index=False, name=None)
            for k, a in zip(kept, inputs):
                values = [None if _missing(v) else v for v in a]
                for produced in fn(*values):
                    rows.append(k + tuple(produced))
            yield pd.DataFrame(rows, columns=names)

    return df.mapInPandas(run, out_schema)


def _missing(v: Any) -> bool:
    return v is None or v is pd.NA or (isinstance(v, float) and v != v)


def process_rows_lateral(df: DataFrame, fn: Callable[..., Iterable[tuple]], schema: T.StructType,
                         args: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """As :func:`process_rows`, written as a Python table function joined
    laterally, the form to use from SQL (``LATERAL``)."""
    ship_package(df.sparkSession)

    class _Process:
        def eval(self, *values: Any):
            yield from fn(*values)

    table_fn = udtf(_Process, returnType=schema, useArrow=True)
    joined = df.lateralJoin(table_fn(*[F.col(a).outer() for a in args]))
    return joined.select(*keep, *[f.name for f in schema.fields])


class KeyedProcess(Protocol):
    """User logic with memory per key.

    Called with the key (a tuple), the key's next rows in order (a pandas
    DataFrame) and the key's state (a tuple, or None before its first row);
    returns the rows to emit and the new state.
    """

    def __call__(self, key: tuple, rows: pd.DataFrame, state: tuple | None
                 ) -> tuple[pd.DataFrame, tuple]: ...


def _run_ids(batch: pd.DataFrame, keys: Sequence[str]) -> "pd.Series":
    """Run number of each row of a key-sorted batch: it grows when a key changes."""
    change = np.zeros(len(batch), dtype=bool)
    for k in keys:
        here, null = batch[k].to_numpy(), batch[k].isna().to_numpy()
        change[1:] |= np.asarray(here[1:] != here[:-1], dtype=bool) & ~(null[1:] & null[:-1])
    return pd.Series(np.cumsum(change), index=batch.index)


def _key_at(batch: pd.DataFrame, keys: Sequence[str], i: int) -> tuple:
    return tuple(None if pd.isna(v) else v for v in (batch[k].iloc[i] for k in keys))


def key_runs(batch: pd.DataFrame, keys: Sequence[str]) -> Iterator[tuple[tuple, int, int]]:
    """Consecutive runs of equal keys in a key-sorted batch: the key, and where the run begins and ends."""
    begins = np.flatnonzero(np.diff(_run_ids(batch, keys).to_numpy(), prepend=-1)).tolist()
    columns = [[None if null else v for v, null in zip(batch[k].iloc[begins], batch[k].iloc[begins].isna())]
               for k in keys]
    yield from zip(zip(*columns), begins, [*begins[1:], len(batch)])


def keyed_process(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  process: KeyedProcess, schema: T.StructType | str,
                  split_rows: int | None = DEFAULT_SPLIT_ROWS,
                  row_bound: int | None = None) -> DataFrame:
    """Run ``process`` over each key's rows in ``order_by`` order, on a table.

    Rows are hashed by key and sorted within partitions, then each task walks
    its rows once in Arrow batches, carrying a key's state across batches.
    Memory per task is one batch and one state, however many rows a key has.

    A process may also offer ``run_batch(rows, run_ids, state)``: it then
    gets a whole batch at once, ``run_ids`` numbering its key runs from 0,
    with ``state`` applying to run 0 only, and returns the output rows and
    the state after the last run.

    A process that offers ``merge(state_a, state_b)`` (the state after two
    consecutive stretches of a key's rows) and ``shift(rows_out, state)`` (the
    output of a later stretch, given the state of everything before it) can be
    split: keys with more than ``split_rows`` rows are then processed in
    parallel order buckets and stitched together, as for rolling aggregates.
    """
    ship_package(df.sparkSession)
    keys, order_by = list(keys), list(order_by)
    schema = as_struct(df.sparkSession, schema)
    split = None
    if hasattr(process, "merge") and hasattr(process, "shift") and split_rows:
        split = hot_key_buckets(df, keys, order_by, split_rows, row_bound=row_bound)
    if split is None:
        return _keyed_pass(df, keys, order_by, process, schema)
    return _split_keyed_pass(split, keys, order_by, process, schema)


def _keyed_pass(df: DataFrame, keys: list[str], order_by: list[str], process: KeyedProcess,
                schema: T.StructType, emit_states: bool = False) -> DataFrame:
    """One sequential pass per key.  With ``emit_states`` each key run also
    yields a row holding its final state, pickled, in ``_kf_state``."""
    spread = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    whole_batches = hasattr(process, "run_batch") and not emit_states
    names = [f.name for f in schema.fields]
    out_schema = schema
    if emit_states:
        out_schema = T.StructType(list(schema.fields) + [T.StructField("_kf_state", T.BinaryType())])

    def state_row(template: dict, state) -> pd.DataFrame:
        row = {n: [template.get(n)] for n in names}
        row["_kf_state"] = [pickle.dumps(state)]
        return pd.DataFrame(row)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, template = _NO_KEY, None, {}
        for batch in batches:
            if batch.empty:
                continue
            batch = batch.reset_index(drop=True)
            if whole_batches:
                first = _key_at(batch, keys, 0)
                out, state = process.run_batch(batch, _run_ids(batch, keys).to_numpy(),
                                               state if first == current else None)
                current = _key_at(batch, keys, len(batch) - 1)
                if len(out):
                    yield out
                continue
            for key, begin, end in key_runs(batch, keys):
                rows = batch.iloc[begin:end]
                if key != current:
                    if emit_states and current is not _NO_KEY:
                        yield state_row(template, state)
                    current, state = key, None
                    first = rows.iloc[0]
                    template = {n: first[n] for n in names if n in rows.columns}
                out, state = process(key, rows.reset_index(drop=True), state)
                if len(out):
                    if emit_states:
                        out = out.assign(_kf_state=None)[names + ["_kf_state"]]
                    yield out
        if emit_states and current is not _NO_KEY:
            yield state_row(template, state)

    return spread.mapInPandas(run, out_schema)


_NO_KEY = object()  # stands before the first key of a task; equal to no key


class _Tagged:
    """Wraps a process so its output rows carry the key and bucket columns."""

    def __init__(self, process: KeyedProcess, tags: Sequence[str]):
        self.process, self.tags = process, list(tags)

    def __call__(self, key: tuple, rows: pd.DataFrame, state):
        # The last key part is the order bucket, which the user's process does not know.
        out, state = self.process(key[:-1], rows, state)
        return out.assign(**{t: rows[t].iloc[0] for t in self.tags}), state


def _split_keyed_pass(split, keys: list[str], order_by: list[str], process: KeyedProcess,
                      schema: T.StructType) -> DataFrame:
    kalias = [f"_kf_k{i}" for i in range(len(keys))]
    pre = split.df.select("*", *[F.col(k).alias(a) for k, a in zip(keys, kalias)])
    tags = kalias + ["_kf_b", "_kf_hot"]
    tag_fields = [T.StructField(t, pre.schema[t].dataType) for t in tags]
    local_schema = T.StructType(list(schema.fields) + tag_fields)
    local = _keyed_pass(pre, keys + ["_kf_b"], order_by, _Tagged(process, tags), local_schema,
                        emit_states=True)
    # The local pass feeds both the bucket states and the rows; it is
    # checkpointed so the user's process runs once per row.
    local = local.checkpoint()
    states = local.filter(F.col("_kf_state").isNotNull() & F.col("_kf_hot"))
    prefix_schema = T.StructType([T.StructField(a, pre.schema[a].dataType) for a in kalias]
                                 + [T.StructField("_kf_b", T.LongType()),
                                    T.StructField("_kf_prefix", T.BinaryType())])
    prefix = _keyed_pass(states.select(*kalias, "_kf_b", "_kf_state"), kalias, ["_kf_b"],
                         _PrefixStates(process, kalias), prefix_schema)
    prefix = prefix.filter(F.col("_kf_prefix").isNotNull()).select(
        *[F.col(a).alias(f"_kf_pk{i}") for i, a in enumerate(kalias)],
        F.col("_kf_b").alias("_kf_pb"), "_kf_prefix")
    prefix = broadcast_if_small(prefix)
    rows = local.filter(F.col("_kf_state").isNull())
    on = F.lit(True)
    for i, a in enumerate(kalias):
        on = on & rows[a].eqNullSafe(prefix[f"_kf_pk{i}"])
    joined = rows.join(prefix, on & (rows["_kf_b"] == prefix["_kf_pb"]), "left")
    names = [f.name for f in schema.fields]

    def stitch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            plain = batch[batch["_kf_prefix"].isna()]
            if len(plain):
                yield plain[names]
            shifted = batch[batch["_kf_prefix"].notna()]
            for _, part in shifted.groupby([*kalias, "_kf_b"], sort=False, dropna=False):
                state = pickle.loads(part["_kf_prefix"].iloc[0])
                yield process.shift(part[names].reset_index(drop=True), state)[names]

    return joined.mapInPandas(stitch, schema)


class _PrefixStates:
    """For each bucket of a key, in order: the merged state of the buckets before it."""

    def __init__(self, process, kalias: Sequence[str]):
        self.process, self.kalias = process, list(kalias)

    def __call__(self, key: tuple, rows: pd.DataFrame, state):
        acc = None if state is None else pickle.loads(state[0])
        out = []
        for rec in rows.to_dict("records"):
            out.append([rec[a] for a in self.kalias] + [rec["_kf_b"],
                                                        None if acc is None else pickle.dumps(acc)])
            bucket_state = pickle.loads(rec["_kf_state"])
            acc = bucket_state if acc is None else self.process.merge(acc, bucket_state)
        frame = pd.DataFrame(out, columns=self.kalias + ["_kf_b", "_kf_prefix"])
        return frame, (pickle.dumps(acc),)


class FoldProcess:
    """A rolling reduce as a keyed process.

    ``fn(previous_result, current_row)`` returns the new result (a dict of
    ``fields``); a key's first row is emitted as it is, without calling
    ``fn``.  Each output row is ``carry`` columns of the current row followed
    by the result ``fields``.  The state is the last result.
    """

    def __init__(self, fn: Callable[[dict, dict], dict], fields: Sequence[str],
                 carry: Sequence[str] = ()):
        self.fn, self.fields, self.carry = fn, list(fields), list(carry)

    def __call__(self, key: tuple, rows: pd.DataFrame, state: tuple | None):
        prev = None if state is None else dict(zip(self.fields, state))
        out = []
        cols = self.carry + [f for f in self.fields if f not in self.carry]
        for rec in rows[cols].to_dict("records"):
            cur = {f: rec[f] for f in self.fields}
            prev = cur if prev is None else self.fn(prev, cur)
            out.append([rec[c] for c in self.carry] + [prev[f] for f in self.fields])
        frame = pd.DataFrame(out, columns=self.carry + self.fields)
        return frame, tuple(prev[f] for f in self.fields)

    def run_batch(self, rows: pd.DataFrame, run_ids, state: tuple | None):
        """The fold over a whole batch of key runs in one pass."""
        prev = None if state is None else dict(zip(self.fields, state))
        cols = self.carry + [f for f in self.fields if f not in self.carry]
        records = rows[cols].to_dict("records")
        out = []
        last_run = 0
        for run_id, rec in zip(run_ids, records):
            if run_id != last_run:
                prev, last_run = None, run_id
            cur = {f: rec[f] for f in self.fields}
            prev = cur if prev is None else self.fn(prev, cur)
            out.append([rec[c] for c in self.carry] + [prev[f] for f in self.fields])
        frame = pd.DataFrame(out, columns=self.carry + self.fields)
        return frame, tuple(prev[f] for f in self.fields)


class _PrefixFold:
    """For each bucket of a key, in order: the fold of the buckets before it.

    The first bucket has none; its own total stands in, marked as not there,
    since a null would turn a column of exact integers into floats.
    """

    def __init__(self, fn: Callable[[dict, dict], dict], fields: Sequence[str], keys: Sequence[str]):
        self.fn, self.fields, self.keys = fn, list(fields), list(keys)

    def __call__(self, key: tuple, rows: pd.DataFrame, state: tuple | None):
        acc = None if state is None else dict(zip(self.fields, state))
        out = []
        for rec in rows.to_dict("records"):
            total = {f: rec[f"_kf_t_{f}"] for f in self.fields}
            out.append([rec[k] for k in self.keys] + [rec["_kf_b"], acc is not None]
                       + [(acc or total)[f] for f in self.fields])
            acc = total if acc is None else self.fn(acc, total)
        cols = self.keys + ["_kf_b", "_kf_has"] + [f"_kf_p_{f}" for f in self.fields]
        return pd.DataFrame(out, columns=cols), tuple(acc[f] for f in self.fields)


def as_struct(spark, schema: T.StructType | str) -> T.StructType:
    """``schema``, parsed if it is given as text."""
    if isinstance(schema, T.StructType):
        return schema
    return spark.createDataFrame([], schema).schema


def fold_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
              fn: Callable[[dict, dict], dict], fields: Sequence[str],
              schema: T.StructType | str, carry: Sequence[str] = (),
              associative: bool = False, split_rows: int | None = None,
              row_bound: int | None = None) -> DataFrame:
    """User-defined rolling reduce on a table: one output row per input row.

    ``fn`` need not be associative: each key's rows are folded in order, by
    one task per key.  When ``associative=True`` is declared, keys with more
    than ``split_rows`` rows are cut into order buckets folded in parallel;
    each bucket's total is folded into a prefix over the buckets before it,
    and each row's result is ``fn(prefix, result within its bucket)``.
    ``schema`` lists the ``carry`` columns, then the ``fields``; ``row_bound``
    is as in :func:`keyedflow.operators.rolling.hot_key_buckets`.
    """
    keys, order_by, fields, carry = list(keys), list(order_by), list(fields), list(carry)
    schema = as_struct(df.sparkSession, schema)
    split = None
    if associative:
        split = hot_key_buckets(df, keys, order_by, split_rows or DEFAULT_SPLIT_ROWS,
                                row_bound=row_bound)
    if split is None:
        return keyed_process(df, keys, order_by, FoldProcess(fn, fields, carry), schema)

    kalias = [f"_kf_k{i}" for i in range(len(keys))]
    pre = split.df.select("*", *[F.col(k).alias(a) for k, a in zip(keys, kalias)])
    extra = kalias + ["_kf_b", "_kf_hot", *[f"_kf_o{j}" for j in range(len(order_by))]]
    pre = pre.select("*", *[F.col(o).alias(f"_kf_o{j}") for j, o in enumerate(order_by)])
    carry_fields = list(schema.fields[:len(carry)])
    value_fields = list(schema.fields[len(carry):])
    extra_fields = [T.StructField(c, pre.schema[c].dataType) for c in extra]
    local = keyed_process(pre, keys + ["_kf_b"], order_by, FoldProcess(fn, fields, carry + extra),
                          T.StructType(carry_fields + extra_fields + value_fields))

    last = F.max(F.struct(*[F.col(f"_kf_o{j}") for j in range(len(order_by))],
                          *[F.col(f).alias(f"_kf_t_{f}") for f in fields]))
    totals = (local.filter("_kf_hot").groupBy(*kalias, "_kf_b").agg(last.alias("_kf_last"))
              .select(*kalias, "_kf_b", *[F.col(f"_kf_last._kf_t_{f}").alias(f"_kf_t_{f}") for f in fields]))
    prefix_schema = T.StructType(
        [T.StructField(a, pre.schema[a].dataType) for a in kalias]
        + [T.StructField("_kf_b", T.LongType()), T.StructField("_kf_has", T.BooleanType())]
        + [T.StructField(f"_kf_p_{f.name}", f.dataType) for f in value_fields])
    prefix = keyed_process(totals, kalias, ["_kf_b"], _PrefixFold(fn, fields, kalias), prefix_schema)
    prefix = prefix.select(*[F.col(a).alias(f"_kf_pk{i}") for i, a in enumerate(kalias)],
                           F.col("_kf_b").alias("_kf_pb"), "_kf_has",
                           *[f"_kf_p_{f}" for f in fields])
    prefix = broadcast_if_small(prefix)
    on = F.lit(True)
    for i, a in enumerate(kalias):
        on = on & local[a].eqNullSafe(prefix[f"_kf_pk{i}"])
    joined = local.join(prefix, on & (local["_kf_b"] == prefix["_kf_pb"]), "left")
    joined = joined.withColumns({f"_kf_p_{f}": F.coalesce(f"_kf_p_{f}", f) for f in fields})
    names = [f.name for f in schema.fields]

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for rec in batch.to_dict("records"):
                result = {f: rec[f] for f in fields}
                if rec["_kf_has"] is True:
                    result = fn({f: rec[f"_kf_p_{f}"] for f in fields}, result)
                rows.append([rec[c] for c in carry] + [result[f] for f in fields])
            yield pd.DataFrame(rows, columns=names)

    return joined.mapInPandas(combine, schema)
