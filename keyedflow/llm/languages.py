"""Language of texts by a linear-chain conditional random field over words.

Each word is scored for each language from its letters (runs of four bytes, with
the word's edges marked, which makes its prefix and suffix runs of their own)
and from the word itself, a learned lexicon;
learned transitions say how readily one word's language follows another's.
Forward-backward turns both into the probability of each language at each word,
so a text that switches between languages gets the right share of each, and each of
its words a label.  A text's language is the one with the greatest share.

Some language always has the greatest share, so a text is also measured by how
*familiar* it is: the share of its letter runs and words that the training texts hold.

Texts are read whole, in sequences of ``SPAN`` words that run side by side and see
``MARGIN`` words beyond each end; longer texts than ``PIECE`` characters piece by piece.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.common import prepare
from keyedflow.llm.wordhash import slices, text_bytes

SPAN = 64
MARGIN = 8
PIECE = 1_000_000
BITS = 16
FINE_BITS = 22
STRETCH = 500
TEXTS_PER_LANGUAGE = 200
SPANS_PER_TEXT = 3
PASSES = 15
UNKNOWN = "und"

_ODD, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - FINE_BITS)
_LETTER = np.zeros(256, np.uint8)
_LETTER[128:] = np.arange(128, 256)
_LETTER[65:91] = _LETTER[97:123] = np.arange(97, 123)


@dataclass
class LanguageModel:
    """Languages by name, weights of hashed features per language, transition scores, and a
    bit for each finely hashed feature that the training texts hold."""

    names: list[str]
    weights: np.ndarray
    moves: np.ndarray
    known: np.ndarray


@dataclass
class Words:
    """All words of a column in a row.  Word ``i`` has the ``features`` from ``begins[i]`` to
    ``begins[i + 1]`` and lies between the characters ``places[:, i]`` of its text; text ``t``
    has the words from ``texts[t]`` to ``texts[t + 1]``."""

    features: np.ndarray
    begins: np.ndarray
    texts: np.ndarray
    places: np.ndarray


def read_words(column: pa.Array) -> Words:
    """The words of a column with their hashed features.  A word is a run of letters."""
    raw, ends = text_bytes(pc.utf8_lower(column))
    letters = np.zeros(len(raw) + len(ends) - 1 + 4, np.uint8)       # a gap after each text
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    letters[np.arange(len(raw)) + owner + 1] = _LETTER[raw]
    inside = letters > 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    stops = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    sizes = stops - starts
    texts = np.searchsorted(starts, ends + np.arange(len(ends)) + 1)
    if not len(starts):
        return Words(np.zeros(0, np.int32), np.zeros(1, np.int64), texts, np.zeros((2, 0), np.int64))
    wide = letters.astype(np.uint64)
    four = (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]
    at = np.flatnonzero(inside)
    four = four[at - 1]                                              # from the byte before on
    first = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(len(at)) - np.repeat(first[:-1], sizes)
    whole = (four + (place.astype(np.uint64) << np.uint64(32))) * _ODD
    whole = np.add.reduceat(whole ^ (whole >> np.uint64(29)), first[:-1])
    out = np.empty(len(at) + len(starts), np.int32)
    begins = first + np.arange(len(first))
    out[np.arange(len(at)) + np.repeat(np.arange(len(starts)), sizes)] = (four * _ODD) >> _SHIFT
    out[begins[1:] - 1] = (whole * _ODD) >> _SHIFT
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])   # small letters are one for one
    of = np.repeat(np.arange(len(ends) - 1), np.diff(texts))
    places = np.stack([chars[x - 1 - of] - chars[ends[of]] for x in (starts, stops)])
    return Words(out, begins, texts, places)


def emissions(words: Words, weights: np.ndarray) -> np.ndarray:
    """Score of each word for each language: its features' weights over the root of their number."""
    if len(words.begins) == 1:
        return np.zeros((0, weights.shape[1]), weights.dtype)
    sums = np.add.reduceat(weights.take(words.features >> (FINE_BITS - BITS), axis=0), words.begins[:-1], axis=0)
    return sums / np.sqrt(np.diff(words.begins)).astype(weights.dtype)[:, None]


def marginals(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over sequences ``scores`` (word, sequence, language) of the given
    lengths: each word's language probabilities, and the forward and backward parts."""
    seen = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    forward, back = np.empty_like(seen), np.ones_like(seen)
    forward[0] = seen[0] / seen[0].sum(axis=1, keepdims=True)
    for i in range(1, len(seen)):
        now = (forward[i - 1] @ step) * seen[i]
        forward[i] = now / now.sum(axis=1, keepdims=True)
    for i in range(len(seen) - 2, -1, -1):
        now = (seen[i + 1] * back[i + 1]) @ step.T
        back[i] = np.where((i + 1 < lengths)[:, None], now / now.sum(axis=1, keepdims=True), 1)
    each = forward * back
    return each / each.sum(axis=2, keepdims=True), forward, seen * back


def transitions(forward: np.ndarray, back: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Expected number of moves from each language to each, over sequences of full length."""
    pairs = forward[:-1, :, :, None] * np.exp(moves - moves.max()) * back[1:, :, None, :]
    return (pairs / pairs.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))


def word_chances(scores: np.ndarray, texts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of each language at each word."""
    parts = -(-np.diff(texts) // SPAN)
    owner = np.repeat(np.arange(len(parts)), parts)
    first = texts[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)) * SPAN
    last = np.minimum(first + SPAN, texts[owner + 1])
    begin, end = np.maximum(first - MARGIN, texts[owner]), np.minimum(last + MARGIN, texts[owner + 1])
    out = np.zeros_like(scores)
    for at in range(0, len(owner), 1024):
        some = slice(at, at + 1024)
        word = begin[some, None] + np.arange(SPAN + 2 * MARGIN)
        inside = word < end[some, None]
        grid = np.zeros((*word.shape, scores.shape[1]), scores.dtype)
        grid[inside] = scores[word[inside]]
        each = marginals(np.ascontiguousarray(grid.transpose(1, 0, 2)), (end - begin)[some], moves)[0]
        own = (word >= first[some, None]) & (word < last[some, None])
        out[word[own]] = each.transpose(1, 0, 2)[own]
    return out


def _totals(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between each two ``ends``."""
    sums = np.concatenate([np.zeros_like(values[:1], float, shape=(1, *values.shape[1:])),
                           np.cumsum(values, axis=0, dtype=float)])
    return np.diff(sums[ends], axis=0)


def measure(column: pa.Array, model: LanguageModel) -> np.ndarray:
    """For each text: its words' chances per language added up, its known features and all of them."""
    words = read_words(column)
    chances = word_chances(emissions(words, model.weights), words.texts, model.moves)
    known = model.known[words.features >> 3] >> (words.features & 7) & 1
    ends = words.begins[words.texts]
    return np.column_stack([_totals(chances, words.texts), _totals(known, ends), np.diff(ends)])


def pieces(text: str) -> list[tuple[int, str]]:
    """``text`` in pieces of up to ``PIECE`` characters, cut after a space where there is one,
    each with its place."""
    out, at = [], 0
    while len(text) - at > PIECE:
        end = text.rfind(" ", at, at + PIECE) + 1 or at + PIECE
        out.append((at, text[at:end]))
        at = end
    return [*out, (at, text[at:])]


def fit(samples: list[tuple[str, str]], passes: int = PASSES, seed: int = 1) -> LanguageModel:
    """Learn from ``(text, language)`` samples.

    Training sequences put stretches of different languages after each other,
    as code-switched text does, so that transitions are learnt along with the
    words.  Each pass takes a gradient step on the likelihood of all sequences.
    """
    names = sorted({lang for _, lang in samples})
    words = read_words(pa.array([t for t, _ in samples], pa.string()))
    features, begins, texts = words.features >> (FINE_BITS - BITS), words.begins, words.texts
    known = np.zeros(1 << FINE_BITS, bool)
    known[words.features] = True
    known = np.packbits(known, bitorder="little")
    label = np.repeat([names.index(lang) for _, lang in samples], np.diff(texts))
    pick, order, left = np.random.default_rng(seed), [], np.diff(texts)
    queue = [(i, texts[i]) for i in pick.permutation(len(samples)) if left[i]]
    while queue:                                    # deal stretches of 8 to 64 words in turn
        later = []
        for i, at in queue:
            size = int(pick.integers(8, SPAN + 1))
            order.append(np.arange(at, min(at + size, texts[i + 1])))
            if at + size < texts[i + 1]:
                later.append((i, at + size))
        queue = later
    order = np.concatenate(order) if order else np.zeros(0, np.int64)
    order = order[:len(order) // SPAN * SPAN] if len(order) >= SPAN else order
    width = min(SPAN, len(order))
    model = LanguageModel(names, np.zeros((1 << BITS, len(names))), np.zeros((len(names),) * 2), known)
    if not width:
        return model
    label = label[order].reshape(-1, width).T
    order = order.reshape(-1, width).T
    lengths = np.full(label.shape[1], width)
    wanted = np.eye(len(names))[label]
    seen = np.zeros_like(model.moves)
    np.add.at(seen, (label[:-1].ravel(), label[1:].ravel()), 1)
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    scale = np.diff(begins) ** 0.5
    square, moved = np.full_like(model.weights, 1e-6), np.full_like(model.moves, 1e-6)
    for _ in range(passes):
        scores = emissions(words, model.weights)[order]
        each, forward, back = marginals(scores, lengths, model.moves)
        error = np.zeros((len(begins) - 1, len(names)))
        error[order] = wanted - each
        error /= scale[:, None]
        slope = np.stack([np.bincount(features, error[owner, k], 1 << BITS) for k in range(len(names))], axis=1)
        slope -= 0.01 * model.weights
        square += slope ** 2
        model.weights += 0.5 * slope / np.sqrt(square)
        slope = seen - transitions(forward, back, model.moves)
        moved += slope ** 2
        model.moves += 0.5 * slope / np.sqrt(moved)
    return LanguageModel(names, model.weights.astype(np.float32), model.moves.astype(np.float32), known)


def training_texts(labelled: DataFrame, texts: int = TEXTS_PER_LANGUAGE,
                   spans: int = SPANS_PER_TEXT) -> list[tuple[str, str]]:
    """A bounded sample of (text, language): about ``texts`` different texts per language,
    ``spans`` stretches of ``STRETCH`` characters from all over each, without cut words."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    share = F.least(F.lit(1.0), F.lit(float(texts)) / F.col("count"))
    counts = labelled.groupBy("lang").count().select(F.col("lang").alias("its"), share.alias("share"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    # one row per language, as in the model itself
    some = (labelled.join(F.broadcast(counts), F.col("lang") == F.col("its")).where(chance < F.col("share"))
            .select("text", "lang").distinct())
    start = F.floor(F.col("n") * F.greatest(F.lit(0), F.length("text") - STRETCH) / max(1, spans - 1)).cast("int")
    cut = (some.select("*", F.explode(F.sequence(F.lit(0), F.lit(spans - 1))).alias("n"))
           .select(F.substr("text", start + 1, F.lit(STRETCH)).alias("cut"), "lang", start.alias("start"),
                   (F.length("text") - start > STRETCH).alias("more"))
           .select(F.when(F.col("start") > 0, F.regexp_replace("cut", r"^\S+\s+", "")).otherwise(F.col("cut")).alias("cut"),
                   "lang", "more")
           .select(F.when(F.col("more"), F.regexp_replace("cut", r"\s+\S+$", "")).otherwise(F.col("cut")).alias("text"),
                   "lang"))
    return sorted((r.text, r.lang) for r in cut.distinct().collect())


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text",
                     out: tuple[str, str, str] = ("lang_pred", "score", "familiar")) -> DataFrame:
    """``docs`` with the language of each whole text, the share of it, and how familiar the
    text is, both 0 to 1.

    A text that is null or has no letters is ``und`` with zeros, as is every
    text under a model without languages.  Columns named like those of ``out`` are
    replaced; all others stay.
    """
    prepare(docs.sparkSession)
    docs = docs.drop(*out)

    def predict(batches):
        for batch in slices(batches, text, 1):
            column = batch.column(text)
            letters = np.array([bool(t) and any(map(str.isalpha, t)) for t in column.to_pylist()], bool)
            names, best, familiar = np.full(len(column), UNKNOWN, object), np.zeros(len(column)), np.zeros(len(column))
            if model.names and letters.any():
                if len(column) == 1:
                    found = sum(measure(pa.array([part]), model) for _, part in pieces(column[0].as_py()))
                else:
                    found = measure(column, model)
                share, known, features = found[:, :-2], found[:, -2], found[:, -1]
                names = np.where(letters, np.array(model.names, object)[share.argmax(axis=1)], UNKNOWN)
                share = share.max(axis=1) / np.maximum(share.sum(axis=1), 1e-9)
                best = np.where(letters, share, 0).clip(0, 1)
                familiar = np.where(letters, known / np.maximum(features, 1), 0)
            for name, values in zip(out, (pa.array(names.tolist(), pa.string()), pa.array(best), pa.array(familiar))):
                batch = batch.append_column(name, values)
            yield batch

    schema = docs.withColumns({out[0]: F.lit(""), out[1]: F.lit(0.0), out[2]: F.lit(0.0)}).schema
    return docs.mapInArrow(predict, schema)


def language_spans(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "spans") -> DataFrame:
    """``docs`` with the stretches of one language in each text: a list of (start, end, lang) in
    characters, from the first word of a stretch to the end of its last.

    Texts without letters have an empty list, as have all under a model without languages.
    """
    prepare(docs.sparkSession)
    docs = docs.drop(out)

    def stretches(value: str | None) -> list[tuple[int, int, str]]:
        found: list[tuple[int, int, str]] = []
        for at, part in pieces(value or ""):
            words = read_words(pa.array([part]))
            lang = word_chances(emissions(words, model.weights), words.texts, model.moves).argmax(axis=1)
            begins = np.flatnonzero(np.diff(lang, prepend=-1))
            for first, last in zip(begins, [*begins[1:], len(lang)]):
                one = (at + int(words.places[0, first]), at + int(words.places[1, last - 1]), model.names[lang[first]])
                if found and found[-1][2] == one[2]:
                    one = (found.pop()[0], *one[1:])
                found.append(one)
        return found

    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))

    def label(batches):
        for batch in slices(batches, text, 1):
            spans = [[dict(zip(("start", "end", "lang"), s)) for s in stretches(t)] if model.names else []
                     for t in batch.column(text).to_pylist()]
            yield batch.append_column(out, pa.array(spans, kind))

    schema = docs.withColumn(out, F.lit(None).cast("array<struct<start:int,end:int,lang:string>>")).schema
    return docs.mapInArrow(label, schema)
