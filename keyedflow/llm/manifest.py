"""A Merkle manifest: one digest for a whole dataset, and a proof for each record.

Records are leaves.  Within their group, in key order, every ``RUN`` consecutive
nodes become the digest of their digests until one is left, the group's root;
the groups' roots, in group order, give the dataset's root in the same way.

A leaf's rank, written in base ``RUN``, says where it hangs.  Leaves are dealt
into blocks of ``BLOCK`` consecutive ranks, so a group of any size is spread
over many tasks.  Inside a block the rank's digits are grouped away one after the
other, each time nesting the nodes of a run in a struct of their parent; one
exchange serves all these steps.  What is left of a block is one digest, and
these are few enough to be rolled up again in the same way.  On the way back the
nested structs are opened from the top: each node learns what stands before and
after it in its run, so a leaf comes out with its whole proof and nothing is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from keyedflow.llm.common import prepare

RUN = 16
DIGITS = 3
BLOCK = RUN ** DIGITS
STEP = "array<struct<before:string,after:string>>"


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 in lower-case hex of a record: each field as its length in UTF-8 bytes, a
    colon and its text, or ``-`` if null, one after the other."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _ranked(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``leaves`` with their group's number ``tree``, its size ``total`` and their ``place`` in it.

    The sort is distributed; a group of any size lies over as many partitions as it
    fills.  One row per partition passes through a single task.
    """
    keys = [F.col(c).asc_nulls_first() for c in (group, *order)]
    leaves = leaves.checkpoint().orderBy(*keys).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33).alias("_part")
    along, before = W.partitionBy("_group").orderBy("_part"), (W.unboundedPreceding, -1)
    pieces = (leaves.groupBy(part, F.col(group).alias("_group"))
              .agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(along.rowsBetween(*before)), F.lit(0)))
              .withColumn("total", F.sum("_rows").over(W.partitionBy("_group")))
              .withColumn("_part0", F.min("_part").over(W.partitionBy("_group"))))
    # Groups are numbered where they begin: those of earlier partitions, then those before it in its own.
    begun = pieces.where("_start = 0")
    offsets = (begun.groupBy("_part").agg(F.count("*").alias("_n"))
               .select(F.col("_part").alias("_of"), F.coalesce(
                   F.sum("_n").over(W.orderBy("_part").rowsBetween(*before)), F.lit(0)).alias("_offset")))
    numbers = (begun.withColumn("_in", F.row_number().over(W.partitionBy("_part").orderBy("_first")) - 1)
               .join(offsets, F.col("_part") == F.col("_of"))
               .select(F.col("_part").alias("_its"), F.col("_group").alias("_name"),
                       (F.col("_offset") + F.col("_in")).alias("tree")))
    pieces = (pieces.join(numbers, (F.col("_part0") == F.col("_its")) & F.col("_group").eqNullSafe(F.col("_name")))
              .select("_part", "_group", "_first", "_start", "total", "tree"))
    return (leaves.join(pieces, (F.shiftright("_at", 33) == F.col("_part")) & F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("place", F.col("_start") + F.col("_at") - F.col("_first")))


def _digests(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _nested(nodes: DataFrame) -> DataFrame:
    """One row per block: (tree, total, block, digest, kids), with all nodes nested in ``kids``.

    ``nodes`` has (tree, total, place, digest, item): ``total`` nodes of a tree in all.
    """
    digits = [f"_{i}" for i in range(DIGITS)]
    place = F.col("place")
    rows = (nodes.withColumn("block", F.floor(place / BLOCK))
            .withColumns({d: (F.floor(place / RUN ** i) % RUN).cast("int") for i, d in enumerate(digits)})
            .repartition("tree", "block")
            .withColumn("node", F.struct("_0", "digest", "item")))
    for i in range(DIGITS):
        left = digits[i + 1:]
        rows = rows.groupBy("tree", "total", "block", *left).agg(F.sort_array(F.collect_list("node")).alias("kids"))
        # A node without any neighbour in the whole tree is the root already.
        digest = F.when(F.col("total") > RUN ** i, F.sha2(_digests(F.col("kids")), 256)).otherwise(
            F.col("kids")[0]["digest"])
        rows = rows.withColumn("digest", digest)
        if left:
            rows = rows.withColumn("node", F.struct(left[0], "digest", "kids"))
    return rows.select("tree", "total", "block", "digest", "kids")


def _opened(blocks: DataFrame) -> DataFrame:
    """The nodes nested in ``blocks``, each with its own steps up before those in its block's ``path``."""
    rows = blocks
    for i in reversed(range(DIGITS)):
        around = F.transform("kids", lambda node, at: F.struct(
            node.alias("node"), _digests(F.slice("kids", 1, at)).alias("before"),
            _digests(F.slice("kids", at + 2, RUN)).alias("after")))
        rows = rows.select("total", "path", "subroot", "root", F.explode(around).alias("one"))
        step = F.array(F.struct("one.before", "one.after"))
        path = F.when(F.col("total") > RUN ** i, F.concat(step, "path")).otherwise(F.col("path"))
        inside = "one.node.kids" if i else "one.node"
        rows = rows.select("total", path.alias("path"), "subroot", "root", F.col(inside).alias("kids"))
    return rows.select("kids.item.*", "kids.digest", "path", "subroot", "root")


def _proved(nodes: DataFrame, grouped: bool) -> DataFrame:
    """``nodes`` with their way up (``path``), their group's root and the ``root`` of all."""
    blocks = _nested(nodes).checkpoint()
    found = blocks.agg(F.max("total").alias("most"), (F.max("tree") + 1).alias("trees")).first()
    place = F.struct("tree", "block").alias("item")
    if (found["most"] or 0) > BLOCK:
        above = _proved(blocks.select("tree", F.ceil(F.col("total") / BLOCK).alias("total"),
                                      F.col("block").alias("place"), "digest", place), grouped)
    elif grouped and found["trees"]:
        above = _proved(blocks.select(F.lit(0).cast("long").alias("tree"), F.lit(found["trees"]).alias("total"),
                                      F.col("tree").alias("place"), "digest", place), False)
        above = above.withColumn("subroot", F.col("digest"))
    else:
        return _opened(blocks.select("*", F.array().cast(STEP).alias("path"), F.lit(None).cast("string").alias("subroot"),
                                     F.col("digest").alias("root")))
    met = blocks.select("tree", "block", "total", "kids").unionByName(above.drop("digest"), allowMissingColumns=True)
    return _opened(met.groupBy("tree", "block").agg(*[
        F.any_value(c, F.lit(True)).alias(c) for c in ("total", "kids", "path", "subroot", "root")]))


def merkle_proofs(leaves: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot``, the digest of their group, ``root``, that of all, and ``path``.

    ``leaf`` holds each record's digest (see :func:`record_digest`).  ``path`` lists,
    level by level, the digests that stand before and after the record's node in its
    run, as one text each; :func:`folded` climbs it.  Groups ascend by UTF-8 bytes,
    records by ``order`` and then by digest; nulls come first, a null group is a group
    of its own, and equal records are leaves of their own.  An empty table gives an
    empty result.  Other columns stay, whatever their names; they must be sortable.
    """
    prepare(leaves.sparkSession)
    columns = leaves.columns
    plain = leaves.toDF(*[f"c{i}" for i in range(len(columns))])
    name = {c: f"c{i}" for i, c in enumerate(columns)}
    nodes = _ranked(plain, name[group], [name[order], name[leaf]]).select(
        "tree", "total", "place", F.col(name[leaf]).alias("digest"), F.struct(*plain.columns).alias("item"))
    out = _proved(nodes, True)
    return out.select(*[F.col(name[c]).alias(c) for c in columns], "subroot", "root", "path")


def folded(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that ``leaf`` leads to along ``path``: the dataset's if the record is genuine."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: str | Column = "path") -> Column:
    """All digests of ``path`` as one text, level by level and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
