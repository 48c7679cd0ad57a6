"""Near-copy groups against all pairs compared one by one."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tallybayes.llm import near_copies as nc


def brute_force(texts: dict, width: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        runs = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))}
        sets[i] = runs if words else set()
    label = {i: i for i in texts}
    for _ in texts:
        before = dict(label)
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if a != b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    return {i: (len(sets[i]), label[i], label[i] == i) for i in texts}


def result(df) -> dict:
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_all_pairs(make_docs):
    rng = random.Random(4)
    texts, n = {}, 0
    for _ in range(12):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([30, 80, 200]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = [w if rng.random() > rng.choice([0, 0.02, 0.04]) else "New" for w in words]
            texts[n] = " ".join(copy)
            n += 1
        texts[n] = rng.choice(["", None, "one two", "ONE\ttwo", " \n"])
        n += 1
    assert result(nc.near_copies(make_docs(texts), 4, 80)) == brute_force(texts, 4, 80)


def test_a_chain_through_a_large_bucket(make_docs, monkeypatch):
    """Each text drops the first words of the one before, so only neighbours are linked, and
    tiny blocks split every bucket."""
    monkeypatch.setattr(nc, "BLOCK", 4)
    words = [f"w{k}" for k in range(400)]
    texts = {i: " ".join(words[12 * i : 12 * i + 150]) for i in range(20)}
    assert result(nc.near_copies(make_docs(texts), 4, 80)) == brute_force(texts, 4, 80)


def test_many_pairs_just_above_the_threshold(make_docs):
    texts = {}
    for i in range(150):
        words = [f"p{i}x{k}" for k in range(104)]
        texts[2 * i] = " ".join(words)
        texts[2 * i + 1] = " ".join(words[:-11] + ["end"] * 5)
    assert result(nc.near_copies(make_docs(texts), 5, 80)) == brute_force(
        {k: texts[k] for k in texts}, 5, 80
    )


def test_links_grow_with_a_large_group_not_its_square(make_docs, monkeypatch):
    """Many texts with the same origin, of which most pairs are a little too different."""
    rng, rows = random.Random(9), []
    monkeypatch.setattr(nc, "materialize", lambda df, name, save=nc.materialize: counted(save(df, name)))

    def counted(df):
        if df.columns == ["src", "dst"]:
            rows.append(df.count())
        return df

    words, texts = [f"w{k}" for k in range(200)], {}
    for i in range(90):
        changed = set(rng.sample(range(200), 3))
        texts[i] = " ".join(f"x{i}y{k}" if k in changed else w for k, w in enumerate(words))
    assert result(nc.near_copies(make_docs(texts))) == brute_force(texts, 5, 80)
    # the first are the pairs with the smallest of each bucket, at most one for each node and band
    assert rows[0] <= nc.BANDS * len(texts) and sum(rows[1:]) < 2 * len(texts)


def test_odd_rows(make_docs):
    docs = make_docs([(1, "a b c d e f"), (1, "a b c d e f"), (None, "x"), (2, None), (3, "A b c d e f")])
    docs = docs.withColumn("node", F.lit(1)).withColumn("group_id", F.lit(2))
    assert result(nc.near_copies(docs)) == {1: (2, 1, True), 2: (0, 2, True), 3: (2, 1, False)}
    assert nc.near_copies(docs.limit(0)).count() == 0


def test_blocks_are_held_one_at_a_time():
    blocks = [b for b in range(-20, 20) for _ in range(1 + abs(b) % 5)]
    batches = pa.table({"block": blocks}).to_batches(max_chunksize=4)
    parts = [t["block"].to_pylist() for t in nc._whole_blocks(iter([*batches[:3], batches[0].slice(0, 0), *batches[3:]]))]
    assert sum(parts, []) == blocks and max(map(len, parts)) <= 8
    assert all(a[-1] < b[0] for a, b in zip(parts, parts[1:]))
    assert list(nc._whole_blocks(iter([]))) == []
