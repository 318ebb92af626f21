"""User-defined keyed processes over streams.

Sums, counts and maxima need no user code: :mod:`keyedflow.streaming.rolling` computes
them without leaving the JVM.

Each micro-batch is a table.  Its rows are hashed by key and sorted, and each task
walks its rows once in Arrow pieces; a key's state from earlier batches stands
before its first row, and its new state comes out after its last.  A task therefore
holds one piece and one state at a time, however many rows of a batch share a key.

Rows of a later micro-batch count as later whatever their order columns say, so stream
and table results agree when input lands in order.
"""

from __future__ import annotations

import pickle
from typing import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedflow.operators.udf import KeyedProcess, as_struct, key_runs
from keyedflow.session import run_folder
from keyedflow.shipping import ship_package
from keyedflow.sinks.files import folder_exists, write_batch
from keyedflow.streaming.carried import BATCH, CarriedRows
from keyedflow.streaming.runner import run_batches

STATE = "_kf_state"


def _resumed(rows: DataFrame, known: DataFrame | None) -> DataFrame:
    """``rows`` with the states ``known`` of their keys as rows of their own (``_kf_own`` = 0)."""
    rows = rows.withColumns({"_kf_own": F.lit(1), STATE: F.lit(None).cast("binary")})
    if known is None:
        return rows
    # Numbers get 0 there: a null would turn a column of exact integers into floats.
    filled = {f.name: F.lit(0).cast(f.dataType) for f in rows.schema
              if isinstance(f.dataType, T.NumericType) and f.name not in known.columns}
    return rows.unionByName(known.drop(BATCH).withColumns(filled), allowMissingColumns=True)


def walk_keys(rows: DataFrame, keys: list[str], order_by: list[str], process: KeyedProcess,
              schema: T.StructType, known: DataFrame | None) -> DataFrame:
    """The output of ``process``, and after it for each key a row with its state, pickled, in
    ``_kf_state`` and the key in ``_kf_k0``, ``_kf_k1``, ..."""
    names, aliases = schema.names, [f"_kf_k{i}" for i in range(len(keys))]
    tags = [T.StructField(a, rows.schema[k].dataType) for a, k in zip(aliases, keys)]
    resumed = _resumed(rows, known)

    def walk(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None                    # a key is a tuple, so None is no key
        for piece in pieces:
            piece = piece.reset_index(drop=True)
            before, plain = piece[STATE], piece.drop(columns=["_kf_own", STATE])
            out, done = [], []
            for key, first, last in key_runs(piece, keys):
                if key != current:
                    if current is not None:
                        done.append((*current, pickle.dumps(state)))
                    current, state = key, None
                    if before[first] is not None:
                        state, first = pickle.loads(before[first]), first + 1
                if first < last:
                    found, state = process(key, plain.iloc[first:last].reset_index(drop=True), state)
                    if len(found):
                        out.append(found)
            if out:
                yield pd.concat(out, ignore_index=True)[names].assign(**dict.fromkeys([*aliases, STATE]))
            if done:
                yield _states(done)
        if current is not None:
            yield _states([(*current, pickle.dumps(state))])

    def _states(done: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame({**{n: [None] * len(done) for n in names},
                             **{c: pd.Series(list(v), dtype=object) for c, v in zip([*aliases, STATE], zip(*done))}})

    return (resumed.repartition(*keys).sortWithinPartitions(*keys, "_kf_own", *order_by)
            .mapInPandas(walk, T.StructType([*schema.fields, *tags, T.StructField(STATE, T.BinaryType())])))


def process_to_table(stream: DataFrame, name: str, keys: Sequence[str], order_by: Sequence[str],
                     process: KeyedProcess, schema: T.StructType | str, folder: str | None = None) -> DataFrame:
    """Run ``process`` per key over ``stream`` until its input is used up; return its output.

    ``folder`` (default: a new run folder) holds output, states and checkpoint; passing
    the same folder again resumes.  Each batch's rows go through the user's code once,
    and a batch that was interrupted starts anew from the states before it.
    """
    outer, keys, order_by = stream.sparkSession, list(keys), list(order_by)
    ship_package(outer)
    folder, schema = folder or run_folder(outer, name), as_struct(outer, schema)
    aliases = [f"_kf_k{i}" for i in range(len(keys))]
    states = CarriedRows(f"{folder}/states", keys, [F.max_by(STATE, BATCH).alias(STATE)])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, known = batch.sparkSession, None
        if batch_id:
            own = batch.select(*keys).distinct().withColumns({STATE: F.lit(None).cast("binary"), BATCH: F.lit(batch_id)})
            known = states.before(own.checkpoint(), batch_id)
        path = f"{folder}/output/batch={batch_id}"
        walked = walk_keys(batch, keys, order_by, process, schema, known)
        write_batch(spark, path, lambda to: walked.write.mode("overwrite").parquet(to))
        ended = spark.read.schema(walked.schema).parquet(path).where(F.col(STATE).isNotNull())
        states.store(ended.select(*[F.col(a).alias(k) for a, k in zip(aliases, keys)], STATE), batch_id)

    run_batches(stream, name, handle, folder=folder)
    if not folder_exists(outer, f"{folder}/output"):
        return outer.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField(STATE, T.BinaryType())])
    return outer.read.schema(stored).parquet(f"{folder}/output").where(F.col(STATE).isNull()).select(*schema.names)
