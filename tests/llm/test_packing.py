"""Pieces cover every document once, sequences are full, and neighbours share a topic."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallybayes.llm import packing
from tallybayes.llm.tokens import read_tokenizer


def check(rows, texts, size) -> dict:
    """The rows by sequence, after all laws of a packing were checked."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        assert r.doc_tokens == len(ids[r.doc_id])
        by_doc[r.doc_id].append((r.start, r.ids))
        by_sequence[r.sequence_id].append((r.offset, r.length, r.doc_id))
    assert {i: sum((x for _, x in sorted(p)), []) for i, p in by_doc.items()} == ids
    for pieces in by_sequence.values():
        end = 0
        for offset, length, _ in sorted(pieces):
            assert offset == end
            end += length
        assert end <= size and (end == size or end & (end - 1) == 0)
    return by_sequence


def test_packing(make_docs, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_IDS", 3000)
    rng = random.Random(8)
    texts = {i: " ".join(f"w{rng.randrange(99)}" for _ in range(rng.choice([0, 3, 40, 700]))) for i in range(150)}
    texts[999] = None
    rows = packing.pack(make_docs(texts), read_tokenizer(), 2, size=512).collect()
    check(rows, texts, 512)


def test_neighbours_fill_the_window(make_docs):
    """Eight topics with words of their own: most sequences hold a single one."""
    words = "apple bridge candle dragon engine forest guitar hammer island jacket kitchen ladder market needle orange pencil".split()
    rng = random.Random(9)
    texts = {}
    for i in range(320):
        own = words[2 * (i % 8) : 2 * (i % 8) + 2]
        texts[i] = " ".join(rng.choice(own) if rng.random() < 0.6 else "the" for _ in range(30))
    by_sequence = check(packing.pack(make_docs(texts), read_tokenizer(), 2, size=256).collect(), texts, 256)
    topics = [len({d % 8 for _, _, d in pieces}) for pieces in by_sequence.values()]
    assert np.mean(topics) < 2


def test_odd_rows(make_docs):
    docs = make_docs([(1, "a b"), (1, "a b"), (None, "c"), (2, "")]).withColumn("ids", F.lit("x"))
    rows = packing.pack(docs.withColumn("topic", F.lit("x")), read_tokenizer(), 2, with_ids=False).collect()
    assert sum(r.length for r in rows) == 9 and packing.pack(docs.limit(0), read_tokenizer(), 2).count() == 0
