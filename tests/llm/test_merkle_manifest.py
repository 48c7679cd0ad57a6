"""Manifests against a tree that plain Python builds level by level."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tallybayes.llm import merkle_manifest as mm

SCHEMA = "part string, key long, leaf string, claim string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of some nodes and each one's siblings, level by level."""
    paths: list[list] = [[] for _ in nodes]
    members = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for a in range(0, len(nodes), 8):
            run = nodes[a : a + 8]
            for k in range(len(run)):
                for leaf in members[a + k]:
                    paths[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
        members = [sum(members[a : a + 8], []) for a in range(0, len(nodes), 8)]
        nodes = [sha("".join(nodes[a : a + 8])) for a in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    parts: dict = {}
    for part, key, leaf, claim in rows:
        parts.setdefault(part, []).append((key is not None, key, leaf, claim))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {name: climb([r[2] for r in sorted(parts[name])]) for name in names}
    root, above = climb([trees[name][0] for name in names])
    out = []
    for name, over in zip(names, above):
        subroot, paths = trees[name]
        for (_, key, leaf, claim), path in zip(sorted(parts[name]), paths):
            out.append((key, leaf, claim, subroot, root, path + over))
    return out


def sample(sizes: dict) -> list[tuple]:
    rng = random.Random(3)
    rows = [(part, key, sha(f"{part}{key}"), sha(str(key % 5))) for part, n in sizes.items() for key in range(n)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "sizes",
    [
        {None: 1},
        {"a": 9},
        {None: 3, "": 1, "de": 8, "en": 600, "é": 65, "z": 64},
        {f"part {k}": 1 + k % 10 for k in range(70)},
    ],
)
def test_every_path(spark, sizes):
    rows = sample(sizes)
    got = mm.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    got = [(*r[:5], [tuple(p) for p in r.path]) for r in got]
    assert sorted(got) == sorted(expected(rows))


def test_only_true_copies_give_the_root(spark):
    rows = sample({"a": 20, "b": 3})
    rows = [(p, k, leaf, leaf if k % 3 else claim) for p, k, leaf, claim in rows]
    found = mm.manifest(spark.createDataFrame(rows, SCHEMA))
    found = found.select("leaf", "claim", "root", mm.fold(F.col("claim"), F.col("path")).alias("folded"))
    assert all((r.leaf == r.claim) == (r.folded == r.root) for r in found.collect())


def test_row_digest(spark):
    """Nulls, empty texts and values that hold the separators stay apart."""
    rows = [(1, None), (1, ""), (None, "-"), (None, "é:1"), (12, "x" * 1_000_000)]
    got = spark.createDataFrame(rows, "a long, b string").select(mm.row_digest([F.col("a"), F.col("b")])).collect()
    frame = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert [r[0] for r in got] == [sha(frame(a) + frame(b)) for a, b in rows]


def test_odd_rows(spark):
    """Repeated rows are leaves of their own, rows without key come first."""
    rows = [("a", 1, "x", "x"), ("a", 1, "x", "x"), ("a", None, "y", None), (None, None, "z", "z")]
    table = spark.createDataFrame(rows, SCHEMA).withColumn("root", F.lit(1)).withColumn("tree", F.lit("t"))
    got = [(*r[:5], [tuple(p) for p in r.path]) for r in mm.manifest(table).collect()]
    order = lambda r: repr(r)
    assert sorted(got, key=order) == sorted(expected([(p, k if k is not None else None, a, c) for p, k, a, c in rows]), key=order)
    assert mm.manifest(table.limit(0)).count() == 0
