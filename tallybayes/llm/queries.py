"""Jobs over a folder of tables: `documents`, with `labels` and `benchmark` where they are needed.

Each takes a Spark session and the folder and returns a DataFrame.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.llm import (
    contained_items,
    exact_copies,
    lexical_search,
    merkle_manifest,
    near_copies,
    packing,
    passages,
    secret_ledger,
    suffix_tree,
    surrogates,
    token_files,
    toxicity,
    warc,
)
from tallybayes.llm.tokens import read_tokenizer
from tallybayes.sources.storage import new_run_dir

#: A text is rejected as toxic from this score on.
TOXIC = 0.7


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def fold(parts: int) -> Column:
    """One of `parts` folds of the documents, by the CRC-32 of the doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens among related ones, by piece."""
    return packing.pack(documents(spark, folder), read_tokenizer(), end_id=2, with_ids=False)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by base kind, a digest of their spans, and all spans."""
    versions = documents(spark, folder).withColumnRenamed("doc_id", "path")
    ledger = new_run_dir(spark, "secret-ledger")
    secret_ledger.scan_versions(versions, ledger)
    base = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")
    listed = lambda found: F.array_join(
        F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ","
    )
    in_base = F.filter("findings", lambda f: f["kind"].isin(*base))
    return secret_ledger.findings(versions, ledger).select(
        F.col("path").alias("doc_id"),
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(in_base), 256).alias("base_sha256"),
        listed("findings").alias("spans"),
    )


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability by a model of nine tenths of them."""
    return suffix_tree.score_texts(documents(spark, folder).withColumn("held_out", fold(10) == 0))


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents encoded into binary token files, and each one's place and checksum in them."""
    corpus = f"{new_run_dir(spark, 'token-files')}/corpus"
    token_files.write_corpus(documents(spark, folder), corpus, read_tokenizer(), end_id=1)
    return token_files.checksums(spark, corpus)


def replace_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with surrogates in place of personal data."""
    return surrogates.replace_entities(documents(spark, folder), key="documents")


def toxicity_model(docs: DataFrame, spark: SparkSession, folder: str) -> toxicity.Model:
    """A model of the labelled toxic documents; one fold of three is held out for tests."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    return toxicity.fit(docs.where(fold(3) != 1), labels.where(fold(3) != 1))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = documents(spark, folder)
    return toxicity.score(docs, toxicity_model(docs, spark, folder)).select(
        "doc_id",
        (fold(3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
    )


def find_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return passages.shared_passages(documents(spark, folder))


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of each document, of which the largest doc_id stays."""
    return exact_copies.exact_copies(documents(spark, folder))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that share four fifths of their four-word shingles."""
    return near_copies.near_copies(documents(spark, folder), width=4, percent=80)


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items of which a document holds four fifths of the five-word shingles."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return contained_items.contained_items(documents(spark, folder), items)


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return lexical_search.search(lexical_search.build_index(documents(spark, folder)), items, k=10)


def verify_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in a Merkle manifest, and whether a doubtful copy still belongs to it.

    In the copy, every third document or so has lost its capital letters.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    row = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    folded = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaf = merkle_manifest.row_digest(row)
    leaves = docs.select(
        F.col("lang").alias("part"),
        F.col("doc_id").alias("key"),
        leaf.alias("leaf"),
        F.when(fold(3) == 0, merkle_manifest.row_digest([*row[:-1], folded])).alias("claim"),
    )
    path, claim = F.col("path"), F.coalesce("claim", "leaf")
    return merkle_manifest.manifest(leaves).select(
        F.col("key").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        merkle_manifest.digest(merkle_manifest.proof(path)).alias("proof_sha256"),
        merkle_manifest.fold(claim, path).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives, and what the archives then hold of each."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    pages = pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload"))
    archives = f"{new_run_dir(spark, 'warc')}/pages"
    warc.write_archives(warc.with_copies(pages, least_bytes=1000), archives, date="2026-01-01T00:00:00Z")
    page = lambda column: F.regexp_extract(column, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    return warc.with_payload_sizes(warc.read_archives(spark, archives)).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "intact",
    )
