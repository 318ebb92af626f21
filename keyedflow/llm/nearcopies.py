"""Near-duplicate documents by similarity sketches of their word shingles.

A sketch has ``BINS`` numbers.  In each round every shingle is thrown into a
random bin with a random value, and a bin keeps the least value of the first
round that reached it; after ``BINS`` rounds a further round per bin takes all
shingles, so every bin fills, for short texts too.  Two sketches agree in a bin
with a probability equal to the sets' similarity, as closely as if the bins
were independent.

``ROWS`` bins together name a bucket.  Documents that share a bucket are
compared on their whole shingle sets inside one task, which reports only who
belongs together, never the pairs.  Documents with equal sets count as one,
buckets with the same members are compared once, and buckets of many members
are cut into blocks that meet two by two, so no task holds a whole group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import block_pairs, prepare
from keyedflow.llm.components import connected_components
from keyedflow.llm.wordhash import mix, slices, window_hashes, window_starts, word_hashes

SHINGLE = 5
ROWS = 4
BANDS = 22
BINS = ROWS * BANDS
BLOCK = 512
COLUMNS = 4096


def shingle_sets(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after another, and the texts' offsets.

    A text with fewer words than a shingle has its whole sequence as the only one.
    """
    words = word_hashes(column, lower=True)
    counts = words.counts()
    starts = np.flatnonzero(window_starts(words.offsets, size))
    hashes = window_hashes(words.hashes, size)[starts] if len(starts) else np.zeros(0, np.uint64)
    cut = np.searchsorted(starts, words.offsets)
    sets = []
    for i, n in enumerate(counts):
        if n >= size:
            sets.append(np.unique(hashes[cut[i]:cut[i + 1]]))
        elif n:
            sets.append(window_hashes(words.hashes[words.offsets[i]:words.offsets[i + 1]], int(n), 7))
        else:
            sets.append(np.zeros(0, np.uint64))
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), ends


def sketches(values: np.ndarray, ends: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` numbers for each non-empty set, zeros for an empty one."""
    count = len(ends) - 1
    empty = np.uint64(2**64 - 1)
    table = np.full(count * bins, empty, np.uint64)
    sizes = np.diff(ends)
    table.reshape(count, bins)[sizes == 0] = 0
    owner = np.repeat(np.arange(count), sizes)
    for turn in range(2 * bins):
        hashes = mix(values, 100 + turn)
        place = hashes % np.uint64(bins) if turn < bins else np.full(len(hashes), turn - bins)
        cell = owner * bins + place.astype(np.int64)
        rank = (hashes >> np.uint64(10)) | (np.uint64(turn) << np.uint64(54))
        np.minimum.at(table, cell, rank)
        waiting = (table.reshape(count, bins) == empty).any(axis=1)
        if not waiting.any():
            break
        still = waiting[owner]
        values, owner = values[still], owner[still]
    return table.reshape(count, bins)


def _describe(batches):
    """(id, n_shingles, set_a, set_b, buckets) of each document."""
    for batch in slices(batches):
        values, ends = shingle_sets(batch.column("text"))
        sizes = np.diff(ends)
        sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(values, seed), dtype=np.uint64)])
                for seed in (31, 32)]
        set_a, set_b = ((s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums)
        bands = sketches(values, ends).reshape(len(sizes), BANDS, ROWS)
        names = np.zeros((len(sizes), BANDS), np.uint64)
        for row in range(ROWS):
            names = mix(names + bands[:, :, row], 40 + row)
        names = mix(names + np.arange(BANDS, dtype=np.uint64), 50).view(np.int64)
        buckets = pa.ListArray.from_arrays(
            pa.array(np.arange(0, names.size + 1, BANDS), pa.int32()), pa.array(names.ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(set_a), pa.array(set_b), buckets],
            ["id", "n_shingles", "set_a", "set_b", "buckets"])


def similar(values: np.ndarray, ends: np.ndarray, percent: int) -> np.ndarray:
    """Matrix of which of the sets share at least ``percent`` of their union."""
    n, sizes = len(ends) - 1, np.diff(ends)
    _, column, counts = np.unique(values, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    use = shared[column]
    column, owner = number[column[use]], owner[use]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((n, n))
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        part = np.zeros((n, min(COLUMNS, int(shared.sum()) - first)), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        both += part @ part.T
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def groups_of(linked: np.ndarray) -> np.ndarray:
    """Lowest index that each row reaches over a symmetric matrix of links."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(linked, label[None, :], len(label)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(percent: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in table["text"].chunks])
        first = groups_of(similar(*shingle_sets(texts), percent))
        keep = first != np.arange(len(first))
        return pa.table({"a": table["id"].take(pa.array(first[keep])), "b": table["id"].filter(pa.array(keep))})
    return compare


def near_copies(docs: DataFrame, percent: int = 75, block: int = BLOCK) -> DataFrame:
    """Groups of documents that share ``percent`` of their 5-word shingles or more.

    ``docs`` has (doc_id, text) with long ids.  Returns per row: doc_id,
    ``n_shingles`` and ``component_id``, the smallest doc_id that it reaches by
    links, itself included.  Words keep everything but the case of A-Z.  Null
    and blank texts have no shingles and link with nothing.  Rows that repeat an
    id stay and count as one document with all their links; rows without an id
    have a null component.  An empty table gives an empty result.
    """
    spark = prepare(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    known = texts.mapInArrow(_describe, "id long, n_shingles long, set_a long, set_b long, "
                                        "buckets array<long>").checkpoint()
    sets = (known.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_a", "set_b")
            .agg(F.min_by("buckets", "id").alias("buckets"), F.min("id").alias("first")))
    members = sets.select("first", F.explode("buckets").alias("bucket"))
    spot = F.xxhash64("first")
    crowded = (members.groupBy("bucket")
               .agg(F.count("*").alias("size"), F.min("first").alias("low"), F.max("first").alias("high"),
                    F.sum(F.shiftright(spot, 24)).alias("sum"), F.bit_xor(spot).alias("xor"))
               .where("size > 1")
               .groupBy("size", "low", "high", "sum", "xor").agg(F.min("bucket").alias("bucket")))
    cuts = F.ceil(F.col("size") / block).cast("int")
    crowded = crowded.select("bucket", cuts.alias("cuts"))
    wanted = (members.join(crowded, "bucket")
              .select("first", F.explode(block_pairs("first", "cuts")).alias("m"), "bucket")
              .groupBy("first").agg(F.collect_list(F.struct("bucket", "m.one", "m.two")).alias("at")))
    links = (texts.join(wanted, F.col("id") == F.col("first"))
             .select("id", "text", F.explode("at").alias("at"))
             .groupBy("at.bucket", "at.one", "at.two").applyInArrow(_compare(percent), "a long, b long"))
    components = connected_components(links)
    classes = (sets.select("set_a", "set_b", "first")
               .join(components, F.col("first") == F.col("node"), "left")
               .select("set_a", "set_b", F.coalesce("component", "first").alias("component_id")))
    return (known.select("id", "n_shingles", "set_a", "set_b")
            .join(classes, ["set_a", "set_b"], "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))
