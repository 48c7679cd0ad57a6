"""Files read back equal the tokenizer's own ids."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallybayes.llm import token_files, tokens
from tallybayes.sources.storage import new_run_dir

TEXTS = {
    7: "Don't we'll a'b x's* 's '",
    3: "Σίσυφος ΣΑΣ é,́ à. straße",
    9: "<|endoftext|>a <|startoftext|> <|ENDOFTEXT|>",
    1: None,
    -4: "",
    2: "½²３x,,''re 2024-01-02\n\tnew  line",
    5: "Word word, WORD. " * 3000,
}


def expected(texts, end_id) -> list:
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer())
    out, start = [], 0
    for i, text in sorted(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        out.append((i, start, ids))
        start += len(ids)
    return out


def test_round_trip(spark, make_docs, monkeypatch):
    folder = f"{new_run_dir(spark, 'tokens-test')}/corpus"
    token_files.write_corpus(make_docs(TEXTS), folder, tokens.read_tokenizer(), 1)
    want = expected(TEXTS.items(), 1)
    assert sorted((r.doc_id, r.start, r.ids) for r in token_files.read_corpus(spark, folder).collect()) == want
    sums = [(i, s, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, s, x in want]
    assert sorted(map(tuple, token_files.checksums(spark, folder).collect())) == sums


def test_a_full_word_table_starts_anew(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(tokens, "TABLE_SIZE", 5)
    encoder = tokens.Encoder(tokens.read_tokenizer())
    for text in ("one two three four", "five one six", "seven eight nine ten eleven twelve"):
        ids, bounds = encoder.encode(pa.array([text, "", text]), 2)
        one = [*encoder.tokenizer.encode(text).ids, 2]
        assert ids.tolist() == [*one, 2, *one] and bounds.tolist() == [0, len(one), len(one) + 1, 2 * len(one) + 1]


def test_odd_rows(spark, make_docs):
    docs = make_docs([(1, "a b"), (1, "a b"), (None, "c")]).withColumn("part", F.lit("x"))
    for k, rows in enumerate((docs, docs.limit(0))):
        folder = f"{new_run_dir(spark, 'tokens-test')}/corpus"
        token_files.write_corpus(rows, folder, tokens.read_tokenizer(), 1)
        got = sorted(tuple(r)[:3] for r in token_files.checksums(spark, folder).collect())
        assert got == ([] if k else [(-1, 0, 2), (1, 2, 3), (1, 5, 3)])
