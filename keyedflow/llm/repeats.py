"""Removal of long passages that repeat anywhere in a corpus.

Comparing every window of ``window`` words would move more data than the
corpus itself.  Only the positions of a *difference cover* are hashed first:
the residues 3, 6, 7, 12 and 14 modulo 21 hold, for every difference modulo
21, a pair with that difference.  So two equal windows, wherever they start,
have at least one offset below 21 at which both stand on a cover position,
and there they share an equal *anchor*, a shorter run of words inside both.
Anchors that occur once rule out all windows around them; the windows that
remain are compared whole, by 128-bit hashes.

Texts are dealt into groups of bounded size.  A group sends each distinct hash
once, to the bucket that its leading bits name; the bucket answers with one
bit per hash, set when the hash occurs elsewhere too.  A passage that fills a
third of the corpus is therefore one hash per group, and no task ever holds
all its copies.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import prepare, spread, text_megabytes
from keyedflow.llm.wordhash import Words, text_bytes, window_hashes, window_starts, word_hashes

PERIOD = 21
COVER = (3, 6, 7, 12, 14)
GROUP_MB = 8

HASHES = "kind int, bucket int, grp int, hashes binary, twice binary"
MARKS = "kind int, bucket int, grp int, bits binary"
ANCHOR, WINDOW = 0, 1


class Distinct:
    """Distinct rows of an array of 64-bit key parts, in order, and where each row went."""

    def __init__(self, keys: np.ndarray):
        order = np.lexsort(keys.T[::-1])
        rows = keys[order]
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
        self.keys = rows[new]
        self.index = np.empty(len(rows), np.int64)
        self.index[order] = np.cumsum(new) - 1
        self.counts = np.bincount(self.index, minlength=len(self.keys))


def _bucket_ends(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where the keys of each bucket end; the leading part of a key names its bucket."""
    limits = np.array([(b << 64) // buckets for b in range(1, buckets)], dtype=np.uint64)
    return np.append(np.searchsorted(keys[:, 0], limits), len(keys))


def _send(kind: int, group: int, keys: np.ndarray, buckets: int) -> pa.RecordBatch:
    found = Distinct(keys)
    ends = _bucket_ends(found.keys, buckets)
    rows = [(b, found.keys[a:e].tobytes(), np.packbits(found.counts[a:e] > 1).tobytes())
            for b, (a, e) in enumerate(zip(np.append(0, ends[:-1]), ends)) if e > a]
    return pa.table({
        "kind": pa.array([kind] * len(rows), pa.int32()),
        "bucket": pa.array([r[0] for r in rows], pa.int32()),
        "grp": pa.array([group] * len(rows), pa.int32()),
        "hashes": pa.array([r[1] for r in rows], pa.binary()),
        "twice": pa.array([r[2] for r in rows], pa.binary()),
    })


def _answer(parts: int):
    """For one bucket: which hashes of each group occur in another group or twice in one."""
    def answer(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(x, np.uint64).reshape(-1, parts) for x in table["hashes"].to_pylist()]
        twice = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(s)).astype(bool)
                 for x, s in zip(table["twice"].to_pylist(), sent)]
        found = Distinct(np.concatenate(sent))
        often = found.counts > 1
        often[found.index[np.concatenate(twice)]] = True
        bits = np.split(often[found.index], np.cumsum([len(s) for s in sent])[:-1])
        return table.select(["kind", "bucket", "grp"]).append_column(
            "bits", pa.array([np.packbits(b).tobytes() for b in bits], pa.binary()))
    return answer


def _marked(kind: int, keys: np.ndarray, marks: pa.Table, buckets: int) -> np.ndarray:
    """For each key that this group sent, whether its bucket found it repeated."""
    found = Distinct(keys)
    bits = {b: x for k, b, x in zip(*(marks[c].to_pylist() for c in ("kind", "bucket", "bits")))
            if k == kind}
    ends = _bucket_ends(found.keys, buckets)
    out = np.zeros(len(found.keys), dtype=bool)
    for b, (a, e) in enumerate(zip(np.append(0, ends[:-1]), ends)):
        if e > a:
            out[a:e] = np.unpackbits(np.frombuffer(bits[b], np.uint8), count=e - a)
    return out[found.index]


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cover positions that start an anchor, and the anchors' hashes."""
    place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], words.counts())
    at = np.flatnonzero(window_starts(words.offsets, size) & np.isin(place % PERIOD, COVER))
    hashes = window_hashes(words.hashes, size)
    return at, hashes[at].reshape(-1, 1)


def _candidates(words: Words, window: int, marks: pa.Table, buckets: int
                ) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that hold a repeated anchor, and the windows' 128-bit hashes."""
    size = window - PERIOD + 1
    at, anchors = _anchors(words, size)
    seen = np.zeros(len(words.hashes) + window, np.int64)
    seen[at[_marked(ANCHOR, anchors, marks, buckets)] + 1] = 1
    seen = np.cumsum(seen)
    starts = np.flatnonzero(window_starts(words.offsets, window))
    starts = starts[seen[starts + PERIOD] > seen[starts]]
    if not len(starts):
        return starts, np.zeros((0, 2), np.uint64)
    return starts, np.stack([window_hashes(words.hashes, window, seed)[starts]
                             for seed in (10, 20)], axis=1)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                   window: int = 35, group_mb: float = GROUP_MB) -> DataFrame:
    """Texts without the words of any run of ``window`` words that also starts elsewhere.

    Windows are judged on the input: every copy of a repeated passage goes,
    also within one text.  Returns one row per input row: the id column,
    ``n_words`` and ``n_removed`` (long), and ``kept``, the remaining words
    joined by one space.  A null or empty text has no words and keeps ``""``;
    texts shorter than the window lose nothing; null and repeated ids are
    allowed; an empty table gives an empty result; other columns are ignored.
    ``group_mb`` is the amount of text that one task handles at a time.
    """
    if window < PERIOD + 4:
        raise ValueError(f"window must be at least {PERIOD + 4} words")
    prepare(docs.sparkSession)
    megabytes = text_megabytes(docs, text)
    groups = max(1, round(megabytes / group_mb))
    buckets = groups
    size = window - PERIOD + 1
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    texts = texts.withColumn("grp", spread(F.struct("id", F.octet_length("text")), groups))

    def anchors(table: pa.Table) -> pa.Table:
        words = word_hashes(_one(table["text"]))
        return _send(ANCHOR, table["grp"][0].as_py(), _anchors(words, size)[1], buckets)

    def windows(table: pa.Table, marks: pa.Table) -> pa.Table:
        words = word_hashes(_one(table["text"]))
        keys = _candidates(words, window, marks, buckets)[1]
        return _send(WINDOW, table["grp"][0].as_py(), keys, buckets)

    def kept(table: pa.Table, marks: pa.Table) -> pa.Table:
        column = _one(table["text"])
        words = word_hashes(column)
        starts, keys = _candidates(words, window, marks, buckets)
        starts = starts[_marked(WINDOW, keys, marks, buckets)]
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + window, -1)
        keep = np.cumsum(edges[:-1]) == 0
        raw, ends = text_bytes(column)
        raw, left = raw.tobytes(), []
        for i in range(len(column)):
            mine = keep[words.offsets[i]:words.offsets[i + 1]]
            left.append(b" ".join(itertools.compress(raw[ends[i]:ends[i + 1]].split(), mine)))
        counts = words.counts()
        total = np.concatenate([[0], np.cumsum(keep)])
        stay = total[words.offsets[1:]] - total[words.offsets[:-1]]
        return pa.table({"id": table["id"], "n_words": pa.array(counts, pa.int64()),
                         "n_removed": pa.array(counts - stay, pa.int64()),
                         "kept": pa.array(left, pa.binary()).cast(pa.string())})

    grouped = texts.groupBy("grp")
    anchor_marks = (grouped.applyInArrow(anchors, HASHES)
                    .groupBy("bucket").applyInArrow(_answer(1), MARKS))
    window_marks = (grouped.cogroup(anchor_marks.groupBy("grp")).applyInArrow(windows, HASHES)
                    .groupBy("bucket").applyInArrow(_answer(2), MARKS))
    id_type = texts.schema["id"].dataType.simpleString()
    result = (grouped.cogroup(anchor_marks.unionByName(window_marks).groupBy("grp"))
              .applyInArrow(kept, f"id {id_type}, n_words long, n_removed long, kept string"))
    return result.withColumnRenamed("id", id_column)


def _one(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays([c.cast(pa.large_string()) for c in column.chunks]) \
        if column.num_chunks != 1 else column.chunk(0)
