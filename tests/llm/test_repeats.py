"""Removal of repeated passages against a direct comparison of all windows."""

import random
import re
from collections import Counter

import pytest

from keyedflow.llm.repeats import remove_repeats


def brute(texts, size):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1
                for k in range(size)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("size", [8, 0.002])
def test_same_as_direct_comparison(spark, size):
    pick = random.Random(5)
    fresh = lambda n: [f"w{pick.randrange(10**6)}" for _ in range(n)]
    passage, exact = fresh(60), " ".join(fresh(50))
    texts = [None, "", " \t\n", "one", exact, exact, " ".join(["again"] * 90),
             " ".join(fresh(34)), " ".join(passage[:35] + ["end"]), " ".join(passage[1:35])]
    for _ in range(40):
        a, b = pick.randrange(30), pick.randrange(30, 61)
        texts.append(" ".join(fresh(pick.randrange(80)) + passage[a:b] + fresh(pick.randrange(80))))
    texts.append("\n".join(passage[:40]) + " joined")
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, grp string").repartition(5)
    got = {r.doc_id or 0: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(df, group_mb=size).collect()}
    assert got == dict(enumerate(brute(texts, 35)))


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(df).collect() == []
