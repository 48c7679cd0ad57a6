"""Bag-of-words counts of training and scoring documents.

Every function maps DataFrames to DataFrames with built-in expressions. A document is one row,
so its terms are counted inside that row: nothing is shuffled, and no table of all documents'
terms has to fit into memory or spill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.functions import text


def cleaned_terms(docs: DataFrame) -> DataFrame:
    """Every cleaned term occurrence with its 1-based token position in the text.

    Positions count every whitespace-separated token, including those that clean away.
    """
    toks = docs.select(
        "doc_id", F.posexplode_outer(text.tokens("text")).alias("pos0", "token")
    ).where(F.col("token").isNotNull())
    return (
        toks.select(
            "doc_id",
            (F.col("pos0") + 1).cast("long").alias("pos"),
            text.clean("token").alias("term"),
        )
        .where(F.col("term") != "")
    )


def train_term_counts(docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, doc_id, label, term, tf) for labelled documents with at least one term.

    A label listed k times in one header multiplies the document's counts by k, as the
    original workflow did, because each listing emits the whole document again. ``keys``
    names per-document columns (such as a landing month) carried into the result.
    """
    labelled = docs.where(F.size("labels") > 0).select(
        *keys, "doc_id", text.counted("labels").alias("labels"), text.counted(text.terms("text")).alias("terms")
    )
    by_label = labelled.select(*keys, "doc_id", F.inline("labels").alias("label", "_k"), "terms")
    return (
        by_label.select(*keys, "doc_id", "label", "_k", F.inline_outer("terms").alias("term", "_n"))
        .where(F.col("term").isNotNull())
        .select(*keys, "doc_id", "label", "term", F.coalesce(F.col("_n") * F.col("_k"), F.lit(0)).alias("tf"))
    )


def scoring_term_counts(docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, doc_id, term, tf) for every document with at least one term; labels are ignored."""
    counted = docs.select(*keys, "doc_id", F.inline_outer(text.counted(text.terms("text"))).alias("term", "_n"))
    return counted.where(F.col("term").isNotNull()).select(*keys, "doc_id", "term", F.coalesce("_n", F.lit(0)).alias("tf"))


def doc_label_sizes(train_terms: DataFrame) -> DataFrame:
    """(doc_id, label, n_terms): each document-label pair and its number of distinct terms."""
    return train_terms.groupBy("doc_id", "label").agg(F.count(F.lit(1)).alias("n_terms"))


def doc_lengths(term_counts: DataFrame) -> DataFrame:
    """(doc_id, n_tokens): term occurrences per document of a (doc_id, term, tf) table."""
    return term_counts.groupBy("doc_id").agg(F.sum("tf").alias("n_tokens"))


def label_multiplicity(docs: DataFrame) -> DataFrame:
    """(doc_id, k): how many label occurrences each labelled header holds (repeats count)."""
    return docs.select("doc_id", F.size("labels").cast("long").alias("k")).where("k > 0")
