"""Merkle proofs against a plain-Python tree."""

import hashlib

import pytest

from keyedflow.llm import manifest
from keyedflow.llm.manifest import folded, merkle_proofs, record_digest, siblings


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of ``nodes`` and each one's way up, by runs of 16."""
    under, ways = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        above, members = [], []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for k in range(len(run)):
                for i in under[at + k]:
                    ways[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            above.append(digest("".join(run)))
            members.append([i for part in under[at:at + 16] for i in part])
        nodes, under = above, members
    return nodes[0], ways


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for group, key in rows:
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, group)))
        groups.setdefault(group, []).append((key is not None, key or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [sorted(groups[g]) for g in names]
    roots = [climb([leaf for *_, leaf in tree]) for tree in trees]
    root, tops = climb([r for r, _ in roots])
    return sorted((name or "", key if there else -1, leaf, subroot, root, [tuple(s) for s in way + top])
                  for name, tree, (subroot, ways), top in zip(names, trees, roots, tops)
                  for (there, key, leaf), way in zip(tree, ways))


@pytest.mark.parametrize("digits", [1, 3])
def test_proofs_match_a_plain_tree(spark, monkeypatch, digits):
    # One digit per block makes trees of several blocks out of few rows.
    monkeypatch.setattr(manifest, "DIGITS", digits)
    monkeypatch.setattr(manifest, "BLOCK", 16 ** digits)
    rows = [("a", i) for i in range(300)] + [(None, 7), ("é", 1), ("z", None), ("z", 3), ("z", 3)]
    rows += [(f"g{i}", i) for i in range(20)] + [("", i) for i in range(17)]
    docs = spark.createDataFrame(rows, "place string, total long").repartition(5)   # names used inside, too
    leaves = docs.withColumn("leaf", record_digest("total", "place"))
    got = merkle_proofs(leaves, "place", "total")
    assert got.columns == ["place", "total", "leaf", "subroot", "root", "path"]
    found = sorted((r.place or "", -1 if r.total is None else r.total, r.leaf, r.subroot, r.root,
                    [tuple(s) for s in r.path]) for r in got.collect())
    assert found == expected(rows)
    right = got.select((folded("leaf") == got.root).alias("ok"), (folded(record_digest("total")) == got.root).alias("bad"))
    assert right.distinct().collect() == [(True, False)]


def test_lone_and_missing_records(spark):
    empty = spark.createDataFrame([], "source string, id long, leaf string")
    assert merkle_proofs(empty, "source", "id").collect() == []
    one = spark.createDataFrame([("s", 1, "ab")], empty.schema)
    row = merkle_proofs(one, "source", "id").select("subroot", "root", "path", siblings().alias("all")).first()
    assert (row.subroot, row.root, row.path, row.all) == ("ab", "ab", [], "")


def test_record_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(None, "x"), ("-", "x"), ("", "é")], "a string, b string")
    got = [r[0] for r in rows.select(record_digest("a", "b")).collect()]
    assert got == [digest("-1:x"), digest("1:-1:x"), digest("0:2:é")]
