"""Mixing sources to target weights by dependent rounding.

Every source has a target size.  A document of a source is taken
``target / source size`` times: the whole part surely, the fraction with that
probability.  Drawing each document by itself would miss the target by chance,
so the fractions are rounded together (pivotal sampling): two documents with
open probabilities trade mass, counted in size, until one of them is settled
at 0 or 1, and the other carries on.  Only the last open document of a source
can leave its total off the target, by less than its own size; what it misses is
made up by smaller documents that settled last.

The trading runs as a reduction tree: documents are dealt into leaves of
bounded size, each leaf settles all but one of its documents, and the open
ones of many leaves meet in the next level until one per source is left.
Draws depend on document ids alone, so a rerun takes the same documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from keyedflow.llm.common import prepare, spread

MOST_COPIES = 3
LEAF_ROWS = 20_000


def in_order(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``place``, their number from 0 in ``order``.

    The sort is distributed; only one count per partition passes a single task.
    """
    at = F.monotonically_increasing_id()
    rows = rows.orderBy(*order).withColumn("_at", at).checkpoint()
    part = F.shiftright("_at", 33)
    before = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = (rows.groupBy(part.alias("_part")).count()
              .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    inside = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    return (rows.join(starts, part == F.col("_part")).withColumn("place", F.col("_start") + inside)
            .drop("_at", "_part", "_start"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   most: float = MOST_COPIES) -> DataFrame:
    """Target size of each source: (source, source_size, target).

    Sources in ascending order, null last, get ``weights`` in turn and share the
    total size by weight.  No target exceeds ``most`` times its source's size;
    what is cut off is shared among the others again until none is above.
    ``sizes`` has (source, size); a null size counts as 0.
    """
    totals = (sizes.groupBy("source").agg(F.sum(F.coalesce("size", F.lit(0))).alias("source_size")))
    ranked = in_order(totals, F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]),
                          (F.pmod("place", F.lit(len(weights))) + 1).cast("int"))
    table = ranked.select("source", "source_size", weight.cast("double").alias("weight")).checkpoint()
    full = most * F.col("source_size")
    everything = table.agg(F.sum("source_size")).first()[0] or 0
    share, capped = 0.0, -1
    while True:
        above = full <= share * F.col("weight")
        now = table.agg(F.count_if(above), F.sum(F.when(above, full)),
                        F.sum(F.when(~above, F.col("weight")))).first()
        if now[0] == capped:
            break
        capped = now[0]
        share = (everything - (now[1] or 0)) / now[2] if now[2] else share
    return table.select("source", "source_size",
                        F.least(full, F.lit(share) * F.col("weight")).alias("target"))


def _draw(key: str) -> float:
    return int.from_bytes(hashlib.blake2b(key.encode(), digest_size=7).digest(), "big") / (1 << 56)


def settle(rows: Iterable[tuple[object, int, float]], salt: str
           ) -> Iterator[tuple[object, int, float]]:
    """Trade mass between documents ``(id, size, probability)`` until at most one is open.

    Yields ``(id, size, probability)`` of each, the open one, if any, last.
    The sum of size times probability stays as it was; so does the expected
    number of times that each document is taken.
    """
    held = None
    for key, size, chance in rows:
        if not size or chance <= 1e-12 or chance >= 1 - 1e-12:
            yield key, size, float(round(chance))
            continue
        if held is None:
            held = (key, size, chance)
            continue
        other, weight, odds = held
        up = min((1 - odds) * weight, chance * size)      # mass that the held one can gain
        down = min(odds * weight, (1 - chance) * size)    # mass that it can give
        moved = up if _draw(f"{salt}/{other}/{key}") * (up + down) < down else -down
        a, b = odds + moved / weight, chance - moved / size
        first, second = (other, weight, a), (key, size, b)
        if min(a, 1 - a) <= min(b, 1 - b):
            first, second = second, first
        yield second[0], second[1], float(round(second[2]))
        held = first if min(first[2], 1 - first[2]) > 1e-12 else None
        if held is None:
            yield first[0], first[1], float(round(first[2]))
    if held is not None:
        yield held


def even_out(sizes: list[int], chances: list[float], wanted: float) -> list[float]:
    """Settled ``chances`` (0 or 1) with some turned over, so that the size taken comes near ``wanted``.

    Documents that fit into what is missed are turned over first, large ones before
    small ones; then any that still brings the total nearer, from small to large.
    """
    out, off = list(chances), sum(s * c for s, c in zip(sizes, chances)) - wanted
    down = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    for order, reach in ((down, 1), (down[::-1], 2)):
        for i in order:
            if sizes[i] and (off > 0) == (out[i] == 1) and sizes[i] < reach * abs(off):
                off += sizes[i] * (1 - 2 * out[i])
                out[i] = 1 - out[i]
    return out


def _level(last: bool, salt: str):
    """One level of the tree: settle the documents of one group, at the ``last`` one all of them."""
    def level(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("size", "ascending")])
        ids = table["id"].to_pylist()
        sizes, odds = ([x or 0 for x in table[name].to_pylist()] for name in ("size", "chance"))
        chance = {i: c for i, _, c in settle(zip(range(len(table)), sizes, odds), f"{salt}/{ids[0]}")}
        chance = [chance[i] for i in range(len(table))]
        if last:
            chance = [float(_draw(f"last/{i}") < c) for i, c in zip(ids, chance)]
            if odds and max(odds) > 1e-12:                             # else all are taken a whole number of times
                chance = even_out(sizes, chance, sum(s * c for s, c in zip(sizes, odds)))
        for name, values in (("chance", pa.array(chance, pa.float64())),
                             ("settled", pa.array([c in (0, 1) for c in chance], pa.bool_()))):
            table = table.set_column(table.schema.get_field_index(name), name, values)
        return table
    return level


def copies_to_take(sizes: DataFrame, targets: DataFrame, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """How often each document is taken: (id, source, size, source_size, target, copies).

    ``sizes`` has (id, source, size), ``targets`` comes from :func:`source_targets`.
    Documents of size 0 or null are taken as often as their source's ratio rounds to.
    """
    spark = prepare(sizes.sparkSession)
    ratio = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"),
                                                     F.lit(float(MOST_COPIES)))).otherwise(0.0)
    rows = (sizes.join(targets.withColumnRenamed("source", "its"), F.col("source").eqNullSafe(F.col("its")))
            .drop("its").withColumn("ratio", ratio)
            .withColumn("whole", F.floor("ratio")).withColumn("chance", F.col("ratio") - F.col("whole")))
    fields = ("id", "source", "size", "source_size", "target", "whole", "chance", "leaf", "settled")
    leaves = max(1, -(-sizes.count() // leaf_rows))
    open_rows = rows.withColumn("leaf", spread(F.struct("id", "size"), leaves)) \
        .withColumn("settled", F.lit(False)).select(*fields)
    schema = open_rows.schema
    settled = []
    while True:
        last = leaves == 1

        done = open_rows.groupBy("source", "leaf").applyInArrow(_level(last, f"{leaves}"), schema).checkpoint()
        settled.append(done.where("settled"))
        if last:
            break
        leaves = -(-leaves // leaf_rows)
        open_rows = done.where("NOT settled").withColumn("leaf", F.pmod("leaf", F.lit(leaves)))
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out.select("id", "source", "size", "source_size", "target",
                      (F.col("whole") + F.col("chance")).cast("int").alias("copies"))


def word_count(text: str | Column) -> Column:
    """Number of runs without space, tab, LF, VT, FF and CR; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Plan of a mix of ``docs`` (doc_id, text, source): (id, source, size, source_size,
    target, copies), with sizes in words.

    Null ids, texts and sources are allowed (a null source is a source of its
    own); repeated rows count one by one; an empty table gives an empty plan.
    """
    prepare(docs.sparkSession)
    sizes = docs.select(F.col("doc_id").alias("id"), "source", word_count("text").alias("size")).checkpoint()
    return copies_to_take(sizes, source_targets(sizes, weights))
