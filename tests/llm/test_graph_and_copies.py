"""Components, near-copy documents and near vectors against direct comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from keyedflow.llm.components import connected_components
from keyedflow.llm.nearcopies import near_copies
from keyedflow.llm.vectors import near_vectors


def reachable(nodes, pairs):
    """Smallest node that each node reaches."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components(spark):
    pick = random.Random(3)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(5, 5), (900, 200), (900, 201), (900, 200)]
    pairs += [(pick.randrange(300, 400), pick.randrange(300, 400)) for _ in range(70)]
    pick.shuffle(pairs)
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(pairs, "a long, b long")).collect()}
    want = reachable({n for p in pairs for n in p}, pairs)
    assert all(got.get(n, n) == c for n, c in want.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block", [512, 3])
def test_near_copies(spark, block):
    pick = random.Random(11)
    base = [[f"w{pick.randrange(10**6)}" for _ in range(n)] for n in (60, 90, 200, 5, 7)]
    texts = [None, "", "  \n", "One two", "one TWO", "one two three four five", "É a b c d", "é a b c d"]
    for words in base:
        for _ in range(9):
            copy = list(words)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(df, block=block).collect()}
    want = reachable(range(len(texts)), pairs)
    assert got == {i: (len(sets[i]), want[i]) for i in range(len(texts))}


@pytest.mark.parametrize("block", [1024, 4])
def test_near_vectors(spark, block):
    pick = np.random.default_rng(2)
    base = pick.standard_normal((12, 16))
    rows = [(b + 0.12 * pick.standard_normal(16)).astype(np.float32).tolist() for b in base for _ in range(8)]
    rows += [rows[0]] * 5 + [(2 * np.array(rows[3])).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [1.0, None] + [1.0] * 14, [1.0, 2.0]]
    unit = np.array(rows, float) / np.linalg.norm(np.array(rows, float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    df = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(df, block=block, missed=1e-9).collect()}
    want = reachable(range(len(rows)), list(zip(*(x.tolist() for x in np.nonzero(near)))))
    links = near.sum(axis=1)
    assert {i: got[i] for i in range(len(rows))} == {i: (links[i], want[i]) for i in range(len(rows))}
    assert all(got[i] == (0, i) for i in range(len(rows), len(rows) + len(odd)))
