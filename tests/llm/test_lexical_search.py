"""Rankings against plain arithmetic over every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallybayes.llm import lexical_search as ls

QUERIES = "item_id long, text string"


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in found]


def ranking(docs: list, queries: dict, k: int) -> set:
    counts = [(i, Counter(terms(text))) for i, text in docs if i is not None]
    lengths = [c.total() for _, c in counts if c]
    n, total = len(lengths), sum(lengths)
    held = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in queries.items():
        scores = []
        for doc, count in counts:
            norm = 10 + 90 * count.total() * n // total if total else 0
            score = 0
            for t in set(terms(text)) & count.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                score += weight * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * norm))
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def sample(n: int) -> list:
    """Words from frequent to rare, some of them accented, with repeated texts and long ones."""
    rng = random.Random(n)
    words = [f"w{k}" for k in range(300)] + ["Éa", "éa", "ÉA", "naïve", "漢字", "x" * 3000]
    pick = lambda size: rng.choice([" ", ", ", "\n"]).join(words[int(len(words) * rng.random() ** 3)] for _ in range(size))
    texts = [pick(rng.choice([1, 5, 40, 300])) for _ in range(n)]
    docs = [(3 * k - n, rng.choice(texts[: n // 2]) if k % 4 == 0 else text) for k, text in enumerate(texts)]
    return docs + [(9001, None), (9002, ""), (9003, "-- !?"), (9004, pick(200_000))]


@pytest.mark.parametrize("shard_terms, block", [(1 << 22, 128), (3000, 4)])
def test_ranking(spark, make_docs, monkeypatch, shard_terms, block):
    monkeypatch.setattr(ls, "SHARD_TERMS", shard_terms)
    monkeypatch.setattr(ls, "BLOCK", block)
    docs, rng = sample(1500), random.Random(6)
    queries = {k: " ".join(rng.choice(docs[:-4])[1].split()[:30]) for k in range(40)}
    queries |= {50: "", 51: "unheard-of", 52: "W0 w0 w1", 53: None, 54: "ÉA naïve 漢字"}
    index = ls.build_index(make_docs(docs))
    got = ls.search(index, spark.createDataFrame(list(queries.items()), QUERIES), 10)
    assert {tuple(r) for r in got.collect()} == ranking(docs, queries, 10)


def test_queries_in_several_rounds(spark, make_docs, monkeypatch):
    monkeypatch.setattr(ls, "QUERY_TERMS", 5)
    docs, queries = sample(60), {k: f"w{k} w{2 * k} w1" for k in range(8)}
    got = ls.search(ls.build_index(make_docs(docs)), spark.createDataFrame(list(queries.items()), QUERIES), 3)
    assert {tuple(r) for r in got.collect()} == ranking(docs, queries, 3)


def test_odd_rows(spark, make_docs):
    """Repeated rows are documents of their own; a query may lack its id."""
    docs = [(1, "a b"), (1, "a b"), (None, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")]
    table = make_docs(docs).withColumn("term", F.lit("x")).withColumn("shard", F.lit(1))
    queries = spark.createDataFrame([(None, "a"), (7, "B"), (7, "b"), (7, "c")], QUERIES).withColumn("rank", F.lit(0))
    index = ls.build_index(table)
    got = sorted((tuple(r) for r in ls.search(index, queries, 10).collect()), key=repr)
    # a and b of the query 7 are one text, "B b c"
    expected = sorted(ranking(docs, {7: "b c"}, 10), key=repr)
    assert [r[:3] for r in got] == [(7, 1, 3), (7, 2, 2), (7, 3, 1), (7, 4, 1), (None, 1, 1), (None, 2, 1)]
    assert {r for r in got if r[0] == 7} == set(expected)
    assert ls.search(index, queries.limit(0), 10).count() == 0
    assert ls.search(ls.build_index(table.limit(0)), queries, 10).count() == 0
