"""Near-duplicate vectors by random-hyperplane signs.

In each of several tables a vector's bucket is the signs of its products with
random hyperplanes; close vectors fall on the same side of most planes.  The
members of a bucket are compared exactly, in double precision, inside one
task.  The number of planes follows the number of vectors, so buckets of
unrelated vectors stay small, and the number of tables follows from that and
from the share of links that may be missed.

Equal vectors count as one with a weight, and large buckets are cut into
blocks that meet two by two, so no task holds a whole group.  Tasks report each
vector's number of links and the group it belongs to, never the pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import block_pairs, prepare
from keyedflow.llm.components import connected_components
from keyedflow.llm.nearcopies import groups_of

BUCKET_VECTORS = 256
MISSED = 1e-4
BLOCK = 1024


def plan_tables(count: int, cosine: float, missed: float = MISSED) -> tuple[int, int]:
    """Planes per table and number of tables for ``count`` vectors.

    Two vectors at the threshold share a table's bucket with a chance of
    (1 - angle / pi) to the number of planes; tables are added until all miss
    with a chance below ``missed``.
    """
    planes = max(1, round(math.log2(max(2, count / BUCKET_VECTORS))))
    together = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(missed) / math.log(1 - together))


def _signs(matrix: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """Bucket number of each vector in each table."""
    normals = np.random.default_rng(matrix.shape[1]).standard_normal((matrix.shape[1], planes * tables))
    bits = (matrix @ normals > 0).reshape(len(matrix), tables, planes)
    return bits @ (1 << np.arange(planes, dtype=np.int64))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    flat = pa.chunked_array([column] if isinstance(column, pa.Array) else column.chunks)
    parts = [c.flatten().to_numpy(zero_copy_only=False) for c in flat.chunks]
    rows = np.concatenate(parts).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _place(planes: int, tables: int):
    def place(batches):
        for batch in batches:
            widths = np.diff(batch.column("vector").offsets.to_numpy())
            for width in np.unique(widths):
                some = batch.filter(pa.array(widths == width))
                codes = _signs(_matrix(some.column("vector"), width), planes, tables)
                yield pa.RecordBatch.from_arrays(
                    [some.column("first"), pa.ListArray.from_arrays(
                        pa.array(np.arange(0, codes.size + 1, tables), pa.int32()),
                        pa.array(codes.ravel()))], ["first", "codes"])
    return place


def _compare(cosine: float, planes: int, tables: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("first")
        number, width, one, two = (table[c][0].as_py() for c in ("number", "width", "one", "two"))
        vectors = _matrix(table["vector"], width)
        own, weight = table["own"].to_numpy(), table["weight"].to_numpy()
        linked = vectors @ vectors.T >= cosine
        if one != two:
            linked &= own[:, None] != own[None, :]
        np.fill_diagonal(linked, False)
        codes = _signs(vectors, planes, tables)
        a, b = np.nonzero(linked)
        new = np.ones(len(a), dtype=bool)
        for earlier in range(number):
            new &= codes[a, earlier] != codes[b, earlier]
        links = np.bincount(a[new], weights=weight[b[new]], minlength=len(own)).astype(np.int64)
        first = groups_of(linked)
        keep = pa.array((links > 0) | (first != np.arange(len(first))))
        return pa.table({"node": table["first"], "links": pa.array(links),
                         "root": table["first"].take(pa.array(first))}).filter(keep)
    return compare


def near_vectors(vectors: DataFrame, cosine: float = 0.9, missed: float = MISSED,
                 block: int = BLOCK) -> DataFrame:
    """Links between vectors with a cosine of ``cosine`` or more.

    ``vectors`` has (vec_id long, embedding array of float or double).  Returns
    per row: vec_id, ``n_links``, the number of other rows linked with it, and
    ``component_id``, the smallest vec_id that it reaches, itself included.  A
    link at the threshold is missed with a chance of at most ``missed``, a closer
    one with less; none is made below the threshold.  Vectors that are null,
    empty, zero or hold a null, NaN or infinite component link with nothing, nor
    do vectors of different lengths.  Repeated ids count as separate rows in one
    component; an empty table gives an empty result.
    """
    prepare(vectors.sparkSession)
    value = F.col("embedding")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), usable.alias("usable"),
                          F.when(usable, value).alias("vector"))
    rows = rows.withColumns({"key_a": F.xxhash64("vector"), "key_b": F.xxhash64(F.lit(1), "vector")})
    distinct = (rows.where("usable AND vec_id IS NOT NULL").groupBy("key_a", "key_b")
                .agg(F.min("vec_id").alias("first"), F.count("*").alias("weight"),
                     F.any_value("vector").alias("vector")).checkpoint())
    planes, tables = plan_tables(distinct.count(), cosine, missed)
    placed = distinct.select("first", "weight", "vector", F.size("vector").alias("width")).join(
        distinct.mapInArrow(_place(planes, tables), "first long, codes array<long>"), "first")
    codes = placed.select("first", "width", F.posexplode("codes").alias("number", "code"))
    crowded = (codes.groupBy("width", "number", "code").count().where("count > 1")
               .select("width", "number", "code", F.ceil(F.col("count") / block).cast("int").alias("cuts")))
    meetings = (placed.select("first", "weight", "vector", "width",
                              F.posexplode("codes").alias("number", "code"))
                .join(crowded, ["width", "number", "code"])
                .select("*", F.explode(block_pairs("first", "cuts")).alias("m"))
                .select("first", "weight", "vector", "width", "number", "code", "m.own", "m.one", "m.two"))
    found = (meetings.groupBy("width", "number", "code", "one", "two")
             .applyInArrow(_compare(cosine, planes, tables), "node long, links long, root long").checkpoint())
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("node", "root")).withColumnRenamed("node", "member")
    classes = (distinct.join(links, F.col("first") == F.col("node"), "left")
               .join(components, F.col("first") == F.col("member"), "left")
               .select("key_a", "key_b", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "first").alias("component_id")))
    return (rows.drop("vector").join(classes, ["key_a", "key_b"], "left")
            .select("vec_id", F.when(F.col("usable"), F.col("n_links")).otherwise(0).alias("n_links"),
                    F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id"))
                    .alias("component_id")))
