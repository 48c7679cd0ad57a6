"""The tree against plain recursion, single-word scores against a dictionary, and held-out gain."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallybayes.llm import suffix_tree as st


def corpus(n=400) -> dict:
    rng = random.Random(3)
    parts = ["the", "ing", "tion", "an", "er", "on", "qu", "é"]
    texts = {}
    for i in range(n):
        words = ["".join(rng.choices(parts, k=rng.choice([1, 2, 4, 5]))) for _ in range(rng.randrange(60))]
        texts[i] = " ".join(words).title()
    return texts | {1000: None, 1001: "", 1002: " \n", 1003: "ZZZ new\tzzz"}


def scored(make_docs, texts) -> dict:
    docs = make_docs(texts).withColumn("held_out", F.col("doc_id") % 5 == 0).withColumn("block", F.lit("x"))
    return {r.doc_id: r for r in st.score_texts(docs).collect()}


def test_scores(make_docs, monkeypatch):
    monkeypatch.setattr(st, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(st, "HELD", 500)
    texts = corpus()
    rows = scored(make_docs, texts)
    words = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    count = Counter(w for i, ws in words.items() if i % 5 for w in ws)
    below = count.total() + 0.1 * (len(count) + 1)
    for i, ws in words.items():
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i % 5 == 0, len(ws), count.total())
        assert r.n_known == sum(count[w] > 0 for w in ws)
        assert math.isclose(r.base_score, sum(math.log10((count[w] + 0.1) / below) for w in ws))
    # held-out texts are far likelier than by the frequencies of single bytes
    stream = {i: b" ".join(ws[:-1]) + b"\n" for i, ws in words.items()}
    single = Counter(b for i, t in stream.items() if i % 5 for b in t)
    plain = sum(math.log10((single[b] + 1) / (single.total() + 256)) for i, t in stream.items() if not i % 5 for b in t)
    assert sum(r.score for r in rows.values() if r.held_out) > 0.75 * plain


def run_of(context: bytes, symbol: int) -> int:
    return int.from_bytes(context + bytes([symbol]), "big")


def tree_scores(texts: list, asked: list[bytes]) -> dict[int, float]:
    """The score of each run of the texts, and of each byte behind the contexts asked for."""
    count = Counter(st._predicted(pa.array(texts))[0].tolist())
    count.update({run_of(c, s): 0 for c in asked for s in range(256)})
    run = np.array(sorted(count))
    n = np.array([count[r] for r in run.tolist()])
    short_run, short_n, _ = st._shorter(run, n, st.SHORT + 1)
    scores = st.score_runs(run, n, short_run, st.short_contexts(short_run, short_n))
    return dict(zip(run.tolist(), scores.tolist()))


def test_every_context_has_a_distribution():
    """The probabilities of all bytes behind any context add up to one and equal plain recursion."""
    texts = list(corpus(60).values())
    asked = [b"the er", b"tion t", b"zzzzzz", b"\n" * 6]
    got = tree_scores(texts, asked)
    behind: dict[bytes, Counter] = {}
    for t in texts:
        stream = st.START + b" ".join((t or "").encode().lower().split()) + b"\n"
        for i in range(st.DEPTH, len(stream)):
            for k in range(st.DEPTH + 1):
                behind.setdefault(stream[i - k : i], Counter())[stream[i]] += 1

    def p(context: bytes, symbol: int) -> float:
        before = p(context[1:], symbol) if context else 1 / 256
        seen = behind.get(context, Counter())
        return (seen[symbol] + len(seen) * before) / (seen.total() + len(seen)) if seen else before

    nodes = {c for c in behind if len(c) <= st.SHORT}
    for c, seen in behind.items():
        gain = sum(n * math.log(p(c, s) / p(c[1:], s)) for s, n in seen.items()) if c else 0
        if seen.total() >= st.LEAST_COUNT and gain >= st.LEAST_GAIN:
            nodes |= {c[k:] for k in range(len(c))}
    for context in asked:
        assert math.isclose(sum(10 ** got[run_of(context, s)] for s in range(256)), 1, rel_tol=1e-3)
    for run, score in got.items():
        run = run.to_bytes(st.DEPTH + 1, "big")
        node = next(run[k:-1] for k in range(st.DEPTH + 1) if run[k:-1] in nodes or k == st.DEPTH)
        assert math.isclose(score, math.log10(p(node, run[-1])), rel_tol=1e-4, abs_tol=1e-9)


def test_contexts_stay_when_other_text_is_added(make_docs):
    """What ten texts teach about a rare word holds beside twenty million bytes of other text."""
    rng = random.Random(5)
    other = {i: 250 * " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(600)) for i in range(1, 25) if i % 5}
    rare = {1000 + i: "xylozyq" for i in range(1, 11)}
    alone, beside = (scored(make_docs, texts)[1000 + 5].score for texts in (rare, rare | other))
    assert alone > -2 and beside > -3


def test_odd_rows(make_docs):
    docs = make_docs([(1, "a"), (1, "a"), (None, "b"), (2, None)])
    mark = F.when(F.col("doc_id") == 2, True)
    rows = st.score_texts(docs.withColumn("held_out", mark)).collect()
    assert len(rows) == 4 and {r.train_tokens for r in rows} == {6}
    assert st.score_texts(docs.limit(0).withColumn("held_out", mark)).count() == 0
    only = st.score_texts(docs.withColumn("held_out", F.lit(True))).collect()
    assert {(r.train_tokens, r.n_known) for r in only} == {(0, 0)} and all(np.isfinite(r.score) for r in only)
