"""How the tokens of two tokenizers lie over each other, in each text and in a whole corpus.

Both vocabularies cut the same bytes.  Where tokens of both end together a
*group* ends; two tokens whose bytes overlap are a *link*.  A pair of ids counts
once for each document that links it anywhere, so the counts tell which token of
one vocabulary usually stands for a token of the other.

The first pass aligns all texts and keeps, per task, how many documents hold each
pair.  The distinct pairs get a minimal perfect hash: a few bits per pair, and a
number from 0 without gaps for each.  Each task's counts become a dense vector
indexed by these numbers, and the vectors are added up in a tree.  The second
pass aligns the texts again and looks the counts up; a stored key beside each
count shows that the pair is a known one.

Pairs are numbered in parts of at most ``PART_PAIRS``, split by the first id, so
that everything sent to the executors has a bounded size; each part adds its
share to the result.

Neither vocabulary has tokens that reach over the start of a run of spaces.  So
each batch of texts is cut into the parts between those, and each different part
is encoded once and aligned together with all others.
"""

from __future__ import annotations

import hashlib
import json
import os
import pickle
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import prepare
from keyedflow.llm.wordhash import mix, slices

PART_PAIRS = 4_000_000
BITS = 32
FIELDS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
CUT = re.compile(r"(?<=\S) ")
#: How byte-level BPE cuts a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PerfectHash:
    """Numbers from 0 to n - 1 for n different 64-bit keys.

    Each level hashes the keys that are left into a row of bits and sets those that
    just one key hits; a key's number is the count of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, left, words = [], np.unique(keys.astype(np.uint64)), []
        at = 0
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            place = self._place(left, len(self.levels), size)
            hits = np.bincount(place, minlength=size)
            words.append(np.packbits(hits == 1, bitorder="little").view("<u8"))
            self.levels.append((at, size))
            at, left = at + size, left[hits[place] > 1]
        self.words = np.concatenate(words) if words else np.zeros(0, np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys, 100 + level) % np.uint64(size)).astype(np.int64)

    def __len__(self) -> int:
        return int(self.before[-1])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; that of any other key is meaningless, or -1."""
        keys, out = keys.astype(np.uint64), np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (start, size) in enumerate(self.levels):
            at = start + self._place(keys[left], level, size)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            under = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (self.before[at >> 6] + under)[hit]
            left = left[~hit]
        return out


@dataclass
class PairCounts:
    """Documents per pair, indexed by the pairs' perfect hash, with the pairs as a check."""

    index: PerfectHash
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each pair, and whether it is its first id's highest; 0 for unknown pairs."""
        if not len(self.keys):
            return np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        at = self.index.find(pairs)
        known = self.keys[at] == pairs
        return np.where(known, self.counts[at], 0), known & self.best[at]


@dataclass
class Aligned:
    """Texts as lists of parts, and the tokens of the different parts among them.

    Text ``i`` has the parts ``parts[texts[i]:texts[i + 1]]``.  Part ``p`` has
    ``sizes[:, p]`` (A tokens, B tokens, groups, links) and the links
    ``pairs[links[p]:links[p + 1]]``; ``groups[p]`` lists its ids by group.
    """

    texts: np.ndarray
    parts: np.ndarray
    sizes: np.ndarray
    pairs: np.ndarray
    links: np.ndarray
    groups: list[str]

    def total(self, of_parts: np.ndarray) -> np.ndarray:
        """A number of each part added up over each text."""
        sums = np.concatenate([[0], np.cumsum(of_parts[self.parts])])
        return np.diff(sums[self.texts]).astype(np.int64)


class Aligner:
    """Aligns texts under a byte-level BPE (A) and a SentencePiece BPE vocabulary (B)."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        model = json.loads(byte_level)
        special = {token["content"] for token in model["added_tokens"]}
        byte = {letter: value for value, letter in _byte_letters().items()}
        ids = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.a = Encoding("bytes", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.a_size = np.zeros(max(ids.values()) + 1, np.int64)
        self.a_size[list(ids.values())] = [len(token) for token in ids]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for piece in [self.b.id_to_piece(i)]]
        self.b_size = np.array([len(piece) for piece in self.b_bytes])
        # An id as text, followed by what stands after it inside a group and at the end of its side.
        self.a_text, self.b_text = (np.array([f"{i}{mark}" for mark in marks for i in range(n)], object)
                                    for marks, n in ((",|", len(self.a_size)), (",;", len(self.b_size))))

    def align(self, texts: list[str | None], groups: bool = True) -> Aligned:
        """Align ``texts``.  A text has no parts if it is null, empty or not given back byte by
        byte by a vocabulary.  ``groups`` tells whether their ids are wanted as text."""
        number: dict[str, int] = defaultdict(count().__next__)
        split = [[number[part] for part in CUT.split(text)] if text else [] for text in texts]
        parts = list(number)
        # A lone space at a text's end leaves an empty part, which has no tokens of its own.
        b_ids = [ids or [self.b.piece_to_id("▁")] for ids in self.b.encode(parts, num_threads=1)]
        same = [b"".join(map(self.b_bytes.__getitem__, ids)) == f" {part}".encode() for part, ids in zip(parts, b_ids)]
        if not all(same):
            split = [found if all(map(same.__getitem__, found)) else [] for found in split]
            place = np.cumsum(same) - 1
            split = [place[found].tolist() if found else found for found in split]
            parts, b_ids = list(compress(parts, same)), list(compress(b_ids, same))
        of_texts = np.cumsum([0] + [len(found) for found in split])
        flat = np.fromiter(chain.from_iterable(split), np.int64, of_texts[-1])
        if not parts:
            none = np.zeros(0, np.int64)
            return Aligned(of_texts, flat, np.zeros((4, 0), np.int64), none, np.zeros(1, np.int64), [])
        return Aligned(of_texts, flat, *self._tokens(parts, b_ids, groups))

    def _tokens(self, parts: list[str], b_ids: list[list[int]], groups: bool):
        """``sizes``, ``pairs``, ``links`` and ``groups`` of an :class:`Aligned`, for all parts in a row."""
        a_first, a = self._encode_a(parts)
        b_first = np.cumsum([0] + [len(ids) for ids in b_ids])
        b = np.fromiter(chain.from_iterable(b_ids), np.int64, b_first[-1])
        a_ends, b_ends = np.cumsum(self.a_size[a]) - 1, np.cumsum(self.b_size[b]) - 1
        ends_a, ends_b = np.zeros((2, a_ends[-1] + 1), bool)
        ends_a[a_ends] = ends_b[b_ends] = True
        part_ends = a_ends[a_first[1:] - 1]
        cuts = np.flatnonzero(ends_a | ends_b)                         # one link ends at each of them
        links = np.concatenate([[0], np.searchsorted(cuts, part_ends, "right")])
        at_a, at_b = np.cumsum(ends_a[cuts]) - ends_a[cuts], np.cumsum(ends_b[cuts]) - ends_b[cuts]
        pairs = a[at_a] << BITS | b[at_b]
        both = np.flatnonzero(ends_a & ends_b)
        of_groups = np.concatenate([[0], np.searchsorted(both, part_ends, "right")])
        sizes = np.stack([np.diff(x) for x in (a_first, b_first, of_groups, links)])
        if not groups:
            return sizes, pairs, links, []
        a_group, b_group = np.searchsorted(both, a_ends), np.searchsorted(both, b_ends)
        text = np.empty(len(a) + len(b), object)                       # group by group, first A, then B
        text[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = self.a_text[a + len(self.a_size) * ends_b[a_ends]]
        text[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = \
            self.b_text[b + len(self.b_size) * ends_a[b_ends]]
        text, first = text.tolist(), (a_first + b_first).tolist()
        return sizes, pairs, links, ["".join(text[i:j]) for i, j in zip(first, first[1:])]

    def _encode_a(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where each part's ids begin, and all ids.  Parts are read in one go, each after a space;
        one that ends in white space, which would run into the next, is read alone."""
        open_end = [not part or part[-1].isspace() for part in parts]
        order = np.argsort(open_end, kind="stable")
        closed = len(parts) - sum(open_end)
        joined = [self.a.encode_to_numpy("".join(f" {parts[i]}" for i in order[:closed]), disallowed_special=())]
        joined += [self.a.encode_to_numpy(f" {parts[i]}", disallowed_special=()) for i in order[closed:]]
        ids = np.concatenate(joined).astype(np.int64)
        bytes_of = np.array([len(part.encode()) + 1 for part in parts])
        ends = np.searchsorted(np.cumsum(self.a_size[ids]), np.cumsum(bytes_of[order])) + 1
        if not sum(open_end):
            return np.concatenate([[0], ends]), ids
        counts, begins = np.diff(ends, prepend=0), np.concatenate([[0], ends[:-1]])
        back = np.empty(len(parts), np.int64)
        back[order] = np.arange(len(parts))
        first = np.concatenate([[0], np.cumsum(counts[back])])
        return first, ids[spans(begins[back], counts[back])]


def spans(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``first``, ``first + 1``, ... of each run of ``counts``, one run after the other."""
    return np.arange(counts.sum()) + np.repeat(first - (np.cumsum(counts) - counts), counts)


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies: printable ones
    for themselves, the others for the characters from U+0100 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _counted(batches: Iterator[pa.RecordBatch], make, text: str) -> Iterator[pa.RecordBatch]:
    """(pair, docs): in how many texts of a batch each pair is linked."""
    aligner = make()
    for batch in slices(batches, text):
        found = aligner.align(batch.column(text).to_pylist(), groups=False)
        pairs, of_link = np.unique(found.pairs, return_inverse=True)
        links = found.sizes[3][found.parts]
        linked = of_link[spans(found.links[found.parts], links)]
        ends = np.concatenate([[0], np.cumsum(links)])[found.texts].tolist()
        docs = np.zeros(len(pairs), np.int64)
        for first, last in pairwise(ends):
            docs[linked[first:last]] += 1                              # once, however often the text links the pair
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], ["pair", "docs"])


def _dense(batches: Iterator[pa.RecordBatch], index: PerfectHash) -> Iterator[pa.RecordBatch]:
    """One vector per task: the counts of its rows at the numbers of their pairs."""
    out = np.zeros(len(index), np.int64)
    for batch in batches:
        np.add.at(out, index.find(batch.column("pair").to_numpy()), batch.column("docs").to_numpy())
    yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["counts"])


def count_pairs(rows: DataFrame) -> PairCounts:
    """Total count of each pair of ``rows`` (pair, docs), which may repeat pairs."""
    keys = rows.select("pair").distinct().toArrow()["pair"].to_numpy()
    index = PerfectHash(keys)
    if not len(keys):
        return PairCounts(index, keys, keys, keys.astype(bool))
    vectors = rows.mapInArrow(partial(_dense, index=index), "counts binary").rdd.map(
        lambda row: np.frombuffer(row.counts, np.int64))
    depth = max(2, vectors.getNumPartitions().bit_length() // 2)       # about four vectors meet at a time
    counts = vectors.treeReduce(lambda one, other: one + other, depth)
    stored = np.empty_like(keys)
    stored[index.find(keys)] = keys
    _, of = np.unique(stored >> BITS, return_inverse=True)
    highest = np.zeros(of.max() + 1, np.int64)
    np.maximum.at(highest, of, counts)
    return PairCounts(index, stored, counts, counts == highest[of])


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None,
                 text: str = "text", part_pairs: int = PART_PAIRS) -> DataFrame:
    """``docs`` without ``text``, with a struct ``tokens`` that tells how two tokenizers cut it.

    Its fields: ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best`` (links
    that are their first id's most common one, ties included), ``count_sum`` (the links'
    counts added up) and ``groups_sha256``, the digest of the ids by group, as in
    ``a1,a2|b1;a3|b2,b3``.

    ``byte_level`` and ``pieces`` are the vocabulary files, by default
    ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names.  They are read where the job starts.  The
    first vocabulary reads each text after a space, as the second one does by itself.
    Null and empty texts have no tokens: zeros and an empty digest; so have texts that a
    vocabulary can't give back byte by byte.  Texts are read whole, and copies count one
    by one.  An empty table gives an empty result; other columns stay.
    """
    spark = prepare(docs.sparkSession).sparkContext
    folder = os.environ.get("TOKENIZER_DIR", "")
    make = partial(Aligner, Path(byte_level or os.path.join(folder, "byte_bpe_50k.json")).read_text("utf-8"),
                   Path(pieces or os.path.join(folder, "piece_bpe_32k.model")).read_bytes())
    local = docs.select(text).mapInArrow(partial(_counted, make=make, text=text), "pair long, docs long").checkpoint()
    parts = -(-local.agg(F.count_distinct("pair")).first()[0] // part_pairs) or 1
    part = F.pmod(F.xxhash64(F.shiftright("pair", BITS)), F.lit(parts))
    columns = [c for c in docs.columns if c != text]
    out = docs.select(F.struct(*columns).alias("row"), F.col(text).alias("text"),
                      F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    kind = "struct<" + ",".join(f"{f}:{'string' if f == FIELDS[-1] else 'bigint'}" for f in FIELDS) + ">"
    for i in range(parts):
        # Pickled here with its class, which the executors need not have installed.
        counts = spark.broadcast(cloudpickle.dumps(count_pairs(local.where(part == i))))
        last = i == parts - 1
        schema = f"row {out.schema['row'].dataType.simpleString()}, " + (
            f"tokens {kind}" if last else "text string, n_best bigint, count_sum bigint")
        out = out.mapInArrow(partial(_looked_up, make=make, counts=counts, last=last), schema)
    return out.select(*[F.col("row").getField(c).alias(c) for c in columns], "tokens")


def _looked_up(batches: Iterator[pa.RecordBatch], make, counts, last: bool) -> Iterator[pa.RecordBatch]:
    """Rows with the counts of this part added; after the ``last`` one the text makes way for the result."""
    aligner, counts = make(), pickle.loads(counts.value)

    for batch in slices(batches, "text"):
        found = aligner.align(batch.column("text").to_pylist(), last)
        added = [np.concatenate([[0], np.cumsum(x, dtype=np.int64)]) for x in counts.look_up(found.pairs)]
        total, best = (pa.array(batch.column(name).to_numpy() + found.total(np.diff(x[found.links])))
                       for name, x in zip(("count_sum", "n_best"), added))
        if not last:
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), best, total],
                                             ["row", "text", "n_best", "count_sum"])
            continue
        parts, first = found.parts.tolist(), found.texts.tolist()
        digests = [hashlib.sha256("".join(map(found.groups.__getitem__, parts[i:j]))[:-1].encode()).hexdigest()
                   if i < j else "" for i, j in zip(first, first[1:])]
        tokens = pa.StructArray.from_arrays(
            [*[pa.array(found.total(size)) for size in found.sizes], best, total, pa.array(digests, pa.string())], FIELDS)
        yield pa.RecordBatch.from_arrays([batch.column("row"), tokens], ["row", "tokens"])
