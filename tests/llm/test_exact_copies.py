"""Fingerprints against plain arithmetic, and groups against a dictionary of texts."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from tallybayes.llm import exact_copies as ec


def expected(texts: dict) -> set:
    groups: dict = {}
    for i, text in texts.items():
        groups.setdefault(text or "", []).append(i)
    return {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }


def sample() -> dict:
    rng = random.Random(1)
    texts = {i: rng.choice(["", None, "a", "a ", "é\n", "x" * 200_000, f"n{i}"]) for i in range(60)}
    return texts | {90: "x" * 199_999 + "y", 91: "y" + "x" * 199_999}


def test_groups(make_docs):
    assert {tuple(r) for r in ec.exact_copies(make_docs(sample())).collect()} == expected(sample())


def test_colliding_fingerprints_are_told_apart(make_docs, monkeypatch):
    """With a modulus of 1 all texts of one length share their fingerprint."""
    monkeypatch.setattr(ec, "PRIMES", (1, 1))
    assert {tuple(r) for r in ec.exact_copies(make_docs(sample())).collect()} == expected(sample())


def test_pieces_combine_to_the_fingerprint_of_the_whole(spark):
    rng = random.Random(2)
    text = "".join(rng.choice("abé ") for _ in range(150_000))
    value = 0
    for byte in text.encode():
        value = (value * ec.BASES[0] + byte) % ec.PRIMES[0]
    cuts = [0, 1, 5, 70_000, 70_001, len(text)]
    pieces = [(7, k, text[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    whole = ec.fingerprints(spark.createDataFrame([(7, text)], "doc_id long, text string")).first()
    joined = ec.join_pieces(
        spark.createDataFrame(pieces, "doc_id long, piece_no long, text string").repartition(3)
    ).first()
    assert tuple(joined) == tuple(whole) and whole.hash_a == value and whole.size == len(text.encode())


def test_odd_rows(make_docs):
    docs = make_docs([(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "")])
    docs = docs.withColumn("size", F.lit("x")).withColumn("keep_id", F.lit(0))
    got = {tuple(r)[:4] for r in ec.exact_copies(docs).collect()}
    assert got == {(1, 1, 1, True), (2, 3, 2, False), (3, 3, 2, True)}
    assert ec.exact_copies(docs.limit(0)).count() == 0
