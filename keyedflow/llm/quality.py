"""Quality of texts by ordinal regression on graded ratings.

Ratings are grades from 0 up.  One set of weights over hashed text features
gives each text a score, and ordered thresholds cut the scores into grades:
P(grade >= k) = sigmoid(score - threshold k).  That yields the expected grade
and, for selection, the probability of reaching a wanted grade.

Features are which words and symbol runs a text holds, hashed, and how much of
it repeats, shouts or is not letters.  Small steps with a penalty on every
weight leave only those that the ratings bear out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import prepare
from keyedflow.llm.languages import pieces
from keyedflow.llm.wordhash import slices, text_bytes

BITS = 18
RATED_TEXTS = 6000
LEAST_TEXTS = 5
PASSES = 300
PENALTY = 1.0
SHARES = 20

_MUL = np.uint64(0x9E3779B97F4A7C15)
_CLASS = np.ones(256, np.uint8)                     # 0 space, 1 symbol, 2 letter
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[65:91] = _CLASS[97:123] = _CLASS[128:] = 2


@dataclass
class QualityModel:
    """Weight of each hashed feature, and the ascending thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray


def _measure(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of the words and symbol runs of all texts and the text of each; and per text how many
    there are, how many repeat the one before, and its bytes, symbols and capitals."""
    raw, ends = text_bytes(pc.utf8_lower(column))
    plain, plain_ends = text_bytes(column)
    texts = len(ends) - 1
    kind = _CLASS[raw]
    new = np.ones(len(raw), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], len(raw)) if len(starts) else starts
    sizes = stops - starts
    place = (np.arange(len(raw)) - np.repeat(starts, sizes)).astype(np.uint64)
    codes = (raw + (place << np.uint64(8)) + np.uint64(1)) * _MUL
    codes = np.add.reduceat(codes ^ (codes >> np.uint64(29)), starts) if len(starts) else codes[:0]
    used = kind[starts] > 0
    codes, owner = codes[used], np.searchsorted(ends, starts[used], "right") - 1
    same = np.zeros(len(codes))
    same[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    before = np.concatenate([[0], np.cumsum(kind == 1)])
    upper = np.concatenate([[0], np.cumsum((plain >= 65) & (plain < 91))])
    return codes, owner, np.stack([
        np.bincount(owner, minlength=texts), np.bincount(owner, same, texts), np.diff(ends),
        np.diff(before[ends]), np.diff(upper[plain_ends])], axis=1)


def _buckets(codes: np.ndarray) -> np.ndarray:
    return ((codes * _MUL) >> np.uint64(64 - BITS)).astype(np.int64)


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, one after another, and the texts' offsets.

    A single text of more than a million characters is read in pieces of that size, so it needs little
    more memory than its own; a longer word in it counts as several.
    """
    parts = pieces(column[0].as_py() or "") if len(column) == 1 else []
    if len(parts) < 2:
        codes, owner, amounts = _measure(column)
        buckets = _buckets(codes)
    else:
        buckets, amounts, last = np.zeros(0, np.int64), np.zeros((1, 5)), None
        for _, part in parts:
            codes, _, more = _measure(pa.array([part]))
            buckets, amounts = np.union1d(buckets, _buckets(codes)), amounts + more
            if len(codes):
                amounts[0, 1] += codes[0] == last
                last = codes[-1]
        owner = np.zeros(len(buckets), np.int64)
    texts = len(column)
    count, same, size, symbols, capitals = amounts.T
    size = np.maximum(size, 1)
    shares = np.stack([same / np.maximum(count, 1), symbols / size, capitals / size], axis=1)
    levels = np.minimum((shares * SHARES).astype(np.int64), SHARES - 1)
    extra = (1 << BITS) + np.arange(3) * SHARES + levels
    width = (1 << BITS) + 3 * SHARES
    keys = np.unique(np.concatenate([owner * width + buckets,
                                     (np.arange(texts)[:, None] * width + extra).ravel()]))
    return keys % width, np.searchsorted(keys, np.arange(texts + 1) * width)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(features: np.ndarray, ends: np.ndarray, grades: np.ndarray, passes: int = PASSES,
        penalty: float = PENALTY) -> QualityModel:
    """Fit weights and thresholds to rated texts by maximum likelihood with an L1 penalty.

    Features in fewer than ``LEAST_TEXTS`` texts are left out; with fewer than two
    grades among the ratings the model has no thresholds.
    """
    width, top = (1 << BITS) + 3 * SHARES, int(grades.max()) if len(grades) else 0
    model = QualityModel(np.zeros(width), np.zeros(top))
    if not top:
        return model
    use = np.bincount(features, minlength=width) >= LEAST_TEXTS
    owner = np.repeat(np.arange(len(grades)), np.diff(ends))
    keep = use[features]
    features, owner = features[keep], owner[keep]
    known, column = np.unique(features, return_inverse=True)
    weights, reach = np.zeros(len(known)), grades[:, None] >= np.arange(1, top + 1)
    odds = np.clip(reach.mean(axis=0), 1e-3, 1 - 1e-3)
    thresholds = np.sort(-np.log(odds / (1 - odds)))
    squares, shifts = np.full(len(known), 1.0), np.full(top, 1.0)
    for _ in range(passes):
        score = np.bincount(owner, weights[column], len(grades))
        over = _sigmoid(score[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]]))
        rows = np.arange(len(grades))
        high, low = over[rows, grades], over[rows, grades + 1]
        high[grades == 0], low[grades == top] = 1, 0
        chance = np.maximum(high - low, 1e-9)
        slope_high, slope_low = high * (1 - high) / chance, low * (1 - low) / chance
        slope = np.bincount(column, (slope_high - slope_low)[owner], len(known))
        squares += slope ** 2
        rate = 0.3 / np.sqrt(squares)
        weights += rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        move = (np.bincount(grades, slope_low, top + 1)[:top] - np.bincount(grades, slope_high, top + 1)[1:])
        shifts += move ** 2
        thresholds = np.sort(thresholds + 0.3 * move / np.sqrt(shifts))
    model.weights[known], model.thresholds = weights, thresholds
    return model


def _features(batches):
    for batch in slices(batches):
        values, ends = text_features(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())),
             batch.column("grade")], ["features", "grade"])


def fit_rated(rated: DataFrame, texts: int = RATED_TEXTS) -> QualityModel:
    """Fit on about ``texts`` of the rated texts (text, grade), drawn by a hash of the text.

    Rows without text or grade are ignored.  Only hashed features leave the executors.
    """
    prepare(rated.sparkSession)
    rated = rated.where("text IS NOT NULL AND grade >= 0").select("text", F.col("grade").cast("int"))
    share = min(1.0, texts / max(1, rated.count()))
    some = rated.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003 < share).distinct()
    rows = some.mapInArrow(_features, "features array<int>, grade int").toArrow()
    sets = [x.as_py() for x in rows["features"]]
    order = sorted(range(len(sets)), key=lambda i: (sets[i], rows["grade"][i].as_py()))
    ends = np.concatenate([[0], np.cumsum([len(sets[i]) for i in order])]).astype(np.int64)
    flat = np.concatenate([np.array(sets[i], np.int64) for i in order]) if order else np.zeros(0, np.int64)
    return fit(flat, ends, np.array([rows["grade"][i].as_py() for i in order], np.int64))


def grade_texts(docs: DataFrame, model: QualityModel, wanted: int) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``chance``, the probability of grade ``wanted`` or above.

    Null texts count as empty.  Under a model without thresholds all texts have
    grade 0.  Columns of these names are replaced, and all others stay.
    """
    prepare(docs.sparkSession)
    docs = docs.drop("expected_grade", "chance")

    def grade(batches):
        for batch in slices(batches):
            values, ends = text_features(batch.column("text"))
            score = np.add.reduceat(model.weights[values], ends[:-1]) if len(ends) > 1 else np.zeros(0)
            over = _sigmoid(score[:, None] - model.thresholds)
            chance = over[:, wanted - 1] if 1 <= wanted <= over.shape[1] else np.full(len(score), float(wanted < 1))
            yield batch.append_column("expected_grade", pa.array(over.sum(axis=1), pa.float64())) \
                .append_column("chance", pa.array(chance, pa.float64()))

    return docs.mapInArrow(grade, docs.withColumns({"expected_grade": F.lit(0.0), "chance": F.lit(0.0)}).schema)
