"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it kept and returns those that it keeps, with
the same columns; the last one returns packed sequences, by piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybayes.llm import queries
from tallybayes.llm.contained_items import contained_items
from tallybayes.llm.exact_copies import exact_copies
from tallybayes.llm.joins import few
from tallybayes.llm.near_copies import near_copies
from tallybayes.llm.packing import pack
from tallybayes.llm.tokens import read_tokenizer
from tallybayes.llm.toxicity import harmless
from tallybayes.sources.storage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text isn't rejected as toxic."""
    return harmless(docs, queries.toxicity_model(docs, spark, folder), queries.TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, and one row of each document."""
    copies = exact_copies(docs).where("NOT kept").select("doc_id")
    kept = docs.join(few(copies, "exact-copies"), "doc_id", "left_anti")
    repeated = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL")
    repeated = materialize(repeated.select("doc_id"), "repeated-documents")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    copies = near_copies(docs).where("NOT kept").select("doc_id")
    return docs.join(few(copies, "near-copies"), "doc_id", "left_anti")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = contained_items(docs, items).select("doc_id").distinct()
    return docs.join(few(leaks, "benchmark-texts"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of training sequences that hold all remaining documents."""
    return pack(docs, read_tokenizer(), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near-copies", drop_near_copies),
    ("benchmark texts", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` of a folder, each stage's result saved for the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
