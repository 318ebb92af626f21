"""Token counts of texts under a byte-pair vocabulary, without making tokens.

The vocabulary's own normaliser prepares the text.  Each stretch that no merge
can leave is then merged on its own: its symbols form a linked list, all
adjacent pairs that the vocabulary knows stand in a heap by rank, and the best
pair, the leftmost on a tie, is merged until none is left.  The count is the
number of symbols less the merges; a symbol that the vocabulary lacks counts
its bytes.  Words recur, so each worker remembers the counts of a bounded number of
short stretches.  Stretches are taken one by one, so a text needs little more memory
than its own characters, and a stretch about 250 bytes for each of its characters.
"""

from __future__ import annotations

import os
import re
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import prepare

REMEMBERED = 500_000
SHORT = 64
SPACE = "▁"


class StretchCounts(dict):
    """Token count of each stretch of normalised text, worked out when first asked for.

    Stretches of up to ``SHORT`` characters are remembered, ``REMEMBERED`` at most.
    """

    def __init__(self, ranks: dict[str, int], single: set[str]):
        super().__init__()
        self.ranks, self.single = ranks, single

    def __missing__(self, stretch: str) -> int:
        count = self.count(stretch)
        if len(stretch) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = count
        return count

    def count(self, stretch: str) -> int:
        ranks, parts, n = self.ranks, list(stretch), len(stretch)
        count = n
        if not self.single.issuperset(parts):
            count += sum(len(c.encode()) - 1 for c in parts if c not in self.single)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i, pair) for i in range(n - 1)
                if (pair := parts[i] + parts[i + 1]) in ranks]
        heapify(heap)
        while heap:
            _, left, pair = heappop(heap)
            right = after[left]
            if right >= n or parts[left] + parts[right] != pair:
                continue
            count -= 1
            parts[left], parts[right] = pair, "\0"
            right = after[left] = after[right]
            if right < n:
                before[right] = left
                if (pair := parts[left] + parts[right]) in ranks:
                    heappush(heap, (ranks[pair], left, pair))
            if (first := before[left]) >= 0 and (pair := parts[first] + parts[left]) in ranks:
                heappush(heap, (ranks[pair], first, pair))
        return count


def read_merges(model) -> tuple[dict[str, int], set[str]]:
    """Rank of each piece that a merge can make, best first, and the single characters."""
    pieces = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    place = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
    return ({p: place[s] for p, s in pieces.items() if len(p) > 1},
            {p for p in pieces if len(p) == 1})


def stretches(ranks: dict[str, int]) -> re.Pattern:
    """Pattern of the stretches that merges can't leave, for this vocabulary."""
    if any(SPACE in piece.lstrip(SPACE) for piece in ranks):
        return re.compile(r"(?s).+")
    if any("\n" in piece for piece in ranks):
        return re.compile(rf"{SPACE}*[^{SPACE}]+|{SPACE}+")
    return re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


def count_tokens(docs: DataFrame, model_file: str | None = None, text: str = "text",
                 out: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text under a SentencePiece BPE model.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable TOKENIZER_DIR names; it is read once, where the job
    starts.  No begin or end token is counted, and special strings in a text are
    ordinary text.  Null and empty texts have 0 tokens; a column named as ``out`` is
    replaced, and all others stay.
    """
    prepare(docs.sparkSession)
    docs = docs.drop(out)
    proto = Path(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()

    def count(batches):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=proto)
        ranks, single = read_merges(model)
        cut, known = stretches(ranks).finditer, StretchCounts(ranks, single)
        for batch in batches:
            totals = []
            for value in batch.column(text):
                value = value.as_py()
                found = map(re.Match.group, cut(model.normalize(value))) if value else ()
                totals.append(sum(map(known.__getitem__, found)))
            yield batch.append_column(out, pa.array(totals, pa.int64()))

    return docs.mapInArrow(count, docs.withColumn(out, F.lit(0).cast("long")).schema)
