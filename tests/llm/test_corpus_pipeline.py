"""Each stage of the corpus pipeline on a few documents, and all stages in a row."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as cp

RNG = random.Random(10)
WORDS = [a + b + c for a in "bdfgk" for b in ("a", "el", "ir") for c in ("mo", "tus", "nep")]


def prose(n: int = 60) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labelled prose, some of it toxic by made-up words, and one benchmark item."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose() + (" vilegrub snotfang" * 4 if i % 4 == 0 else "") for i in range(400)}
    item = prose(30)
    texts |= {1001: texts[1], 1002: texts[2] + " end", 1003: f"{prose()} {item} {prose()}", 1005: None, 1006: ""}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{path}/documents.parquet"
    )
    labels = [(i, 1, int(i % 4 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(7, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def dropped(spark, folder, stage) -> set:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert sorted(kept.columns) == sorted(docs.columns)
    return {r.doc_id for r in docs.select("doc_id").subtract(kept.select("doc_id")).collect()}


def test_stages(spark, folder):
    toxic = dropped(spark, folder, cp.drop_toxic)
    assert len(toxic & set(range(0, 400, 4))) >= 95 and not toxic - set(range(0, 400, 4))
    assert dropped(spark, folder, cp.drop_exact_copies) == {1, 1005}
    near = dropped(spark, folder, cp.drop_near_copies)
    assert near == {1001, 1002}
    assert dropped(spark, folder, cp.drop_benchmark_texts) == {1003}


def test_odd_rows(spark, folder):
    """Rows that repeat are one document; an empty table stays empty."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id BETWEEN 5 AND 7")
    assert cp.drop_exact_copies(spark, docs.union(docs), folder).count() == 3
    for stage in (cp.drop_exact_copies, cp.drop_near_copies, cp.drop_benchmark_texts, cp.pack_sequences):
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_whole_pipeline(spark, folder):
    pieces = cp.run(spark, folder)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert {5, 6, 7, 1001} <= kept and not kept & {1, 1003, 1005}
    assert pieces.where(F.size("ids") != F.col("length")).isEmpty()
