"""Containment search against every document compared with every item."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tallybayes.llm.contained_items import contained_items


def runs(text, width=5):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(docs: dict, items: dict) -> set:
    out = set()
    for d, text in docs.items():
        held = runs(text)
        for i, item in items.items():
            n, shared = len(runs(item)), len(runs(item) & held)
            if n and 100 * shared >= 80 * n:
                out.add((d, i, n, shared))
    return out


def test_equals_all_pairs(spark, make_docs):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(3000)}"
    items = {k: " ".join(word() for _ in range(rng.choice([3, 5, 12, 36, 90, 400]))) for k in range(40)}
    docs = {}
    for d in range(60):
        words = [word() for _ in range(rng.choice([0, 20, 3000]))]
        for k in rng.sample(range(40), 2):
            part = [w if rng.random() > 0.03 else "other" for w in items[k].split()]
            at = rng.randrange(len(words) + 1)
            words[at:at] = part
        docs[d] = rng.choice([", ", " ", "\n"]).join(words).upper()
    docs |= {100: items[0], 101: None, 102: "", 103: "!"}
    items |= {50: None, 51: " ", 52: "Exactly so", 53: "exactly SO!"}
    docs[104] = "exactly, so"
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {tuple(r) for r in contained_items(make_docs(docs), table).collect()}
    assert got == brute_force(docs, items) and len(got) > 50


def test_odd_rows(spark, make_docs):
    text = "one two three four five six"
    docs = make_docs([(1, text), (1, text), (None, text), (2, "")]).withColumn("item", F.lit(1)).withColumn("shingle", F.lit(2))
    items = spark.createDataFrame([(1, text), (1, text), (None, text)], "item_id long, text string").withColumn("doc_id", F.lit(3))
    assert sorted(map(tuple, contained_items(docs, items).collect()), key=str) == [(1, 1, 2, 2), (1, None, 2, 2)]
    assert contained_items(docs.limit(0), items).count() == 0 == contained_items(docs, items.limit(0)).count()
