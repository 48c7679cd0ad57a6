"""Planted passages are found where they stand; chains equal a quadratic search."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybayes.llm import passages


def test_chains_score_as_a_quadratic_search():
    rng = np.random.default_rng(1)
    for _ in range(200):
        n = int(rng.integers(1, 12))
        x = np.sort(rng.choice(90, n, replace=False))
        y, length = rng.integers(0, 90, n), np.full(n, 1)
        best = [1.0] * n
        for i in range(n):
            for j in range(i):
                if x[j] + 1 <= x[i] and y[j] + 1 <= y[i]:
                    gap = (x[i] - x[j] - 1 + y[i] - y[j] - 1) * passages.GAP_COST / 2
                    best[i] = max(best[i], 1 + best[j] - gap)
        path = passages.chain(x, y, length)[0]
        gaps = (np.diff(x[path]) - 1 + np.diff(y[path]) - 1).sum() * passages.GAP_COST / 2
        assert np.isclose(len(path) - gaps, max(best)) and (np.diff(y[path]) > 0).all()


def test_planted_passages(make_docs):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    planted, texts, places = [words(70) for _ in range(15)], {}, {}
    for i in range(90):
        before, part = words(rng.randrange(200)), list(planted[i % 15])
        if i >= 15 and i % 2:
            part[35] = "changed"
            del part[50]
        texts[i] = " ".join(before + part + words(rng.randrange(200)))
        places[i] = len(before), len(before) + len(part)
    texts |= {200 + i: " ".join(words(300)) for i in range(30)} | {300: None, 301: "", 302: "w1 " * 500}
    rows = passages.shared_passages(make_docs(texts)).collect()
    assert {r.doc_id for r in rows} == set(range(90))
    assert all(r.doc_id % 15 == r.match_doc_id % 15 and r.doc_id != r.match_doc_id for r in rows)
    widest = {r.doc_id: r for r in sorted(rows, key=lambda r: r.end - r.start)}
    for r in widest.values():
        assert abs(r.start - places[r.doc_id][0]) <= 2 and abs(r.end - places[r.doc_id][1]) <= 2
        assert abs(r.match_start - places[r.match_doc_id][0]) <= 2


def covered(rows) -> dict[int, set[int]]:
    found: dict[int, set[int]] = {}
    for r in rows:
        found.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    return found


def test_passages_quoted_in_part_repeated_or_far_apart(make_docs):
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    texts, expected = {}, {}
    for i in range(0, 200, 10):
        # two documents share 60 words, of which a smaller one quotes 45
        part = words(60)
        texts |= {i: words(20) + part[:45] + words(20), i + 1: words(30) + part, i + 2: part + words(9)}
        expected |= {i + 1: set(range(30, 90)), i + 2: set(range(60))}
        # a passage stands twice in a document
        part = words(60)
        twice, once = (i + 3, i + 4) if i % 20 else (i + 4, i + 3)
        texts |= {twice: part + words(70) + part, once: words(5) + part}
        expected |= {twice: {*range(60), *range(130, 190)}, once: set(range(5, 65))}
        # two shared runs are each too short
        a, b = words(40), words(40)
        texts |= {i + 5: a + words(100) + b, i + 6: a + words(100) + b}
    found = covered(passages.shared_passages(make_docs({i: " ".join(t) for i, t in texts.items()})).collect())
    assert found == expected


def test_every_run_of_fifty_shared_words_is_covered(make_docs):
    """Cuttings of a few common texts overlap in all ways; compared with all runs of fifty words."""
    rng = random.Random(11)
    common = [[f"c{rng.randrange(10**6)}" for _ in range(200)] for _ in range(4)]
    texts = {}
    for i in range(120):
        texts[i] = []
        for _ in range(rng.randrange(1, 4)):
            a = rng.randrange(150)
            texts[i] += rng.choice(common)[a : a + rng.randrange(20, 90)] + [f"u{rng.randrange(10**9)}" for _ in range(30)]
    holders: dict[tuple, set[int]] = {}
    for i, t in texts.items():
        for k in range(len(t) - 49):
            holders.setdefault(tuple(t[k : k + 50]), set()).add(i)
    found = covered(passages.shared_passages(make_docs({i: " ".join(t) for i, t in texts.items()})).collect())
    for i, t in texts.items():
        for k in range(len(t) - 49):
            if len(holders[tuple(t[k : k + 50])]) > 1:
                assert len(set(range(k, k + 50)) - found[i]) < passages.WINDOW


@pytest.mark.parametrize("common", [passages.COMMON, 3])
def test_parts_that_smaller_documents_quote_hide_no_changed_passage(make_docs, monkeypatch, common):
    monkeypatch.setattr(passages, "COMMON", common)
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    left, right, texts = words(30), words(30), {}
    for i in range(5):
        texts |= {i: words(20) + left + words(20), 10 + i: words(20) + right + words(20)}
    texts |= {20: words(9) + left + ["one"] + right, 21: left + ["other"] + right + words(9)}
    found = covered(passages.shared_passages(make_docs({i: " ".join(t) for i, t in texts.items()})).collect())
    assert found == {20: set(range(9, 70)), 21: set(range(61))}


def test_odd_rows(make_docs):
    text = " ".join(f"w{k}" for k in range(60))
    docs = make_docs([(1, text), (1, text), (None, text), (2, text.upper()), (3, None)]).withColumn("at", F.lit(1))
    rows = sorted(tuple(r)[:6] for r in passages.shared_passages(docs.withColumn("seed", F.lit(1))).collect())
    assert rows == [(1, 0, 60, 2, 0, 60), (2, 0, 60, 1, 0, 60)]
    assert passages.shared_passages(docs.limit(0)).count() == 0
