"""Approximate statistics of the training terms for capacity planning.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose per-task sketches merge
in a fixed-size shuffle. Quantiles use Spark's mergeable quantile summaries. The frequent
terms are found in two passes: a sketch proposes candidates, and the candidates alone are
then counted exactly, so the full vocabulary is never aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.functions import text

# HyperLogLog++ relative standard deviation; 1% keeps a 5% error bound at about five sigma.
DISTINCT_RSD = 0.01


def term_occurrences(docs: DataFrame, labelled_only: bool = True) -> DataFrame:
    """(doc_id, term) for every term occurrence of the documents (labels not multiplied)."""
    if labelled_only:
        docs = docs.where(F.size("labels") > 0)
    return docs.select("doc_id", text.each(text.terms("text")).alias("term")).where(
        F.col("term").isNotNull()
    )


def approx_vocabulary_size(docs: DataFrame) -> DataFrame:
    """(vocab_estimate): distinct terms of labelled documents."""
    occ = term_occurrences(docs)
    return occ.agg(F.approx_count_distinct("term", DISTINCT_RSD).cast("long").alias("vocab_estimate"))


def approx_distinct_terms_per_label(docs: DataFrame) -> DataFrame:
    """(label, distinct_estimate): distinct terms used under each trained label.

    A label's sketch is merged from per-task partial sketches, so a label holding most of the
    corpus costs one fixed-size sketch per task in the shuffle.
    """
    labelled = docs.select(F.explode(F.array_distinct("labels")).alias("label"), "text")
    occ = labelled.select("label", text.each(text.terms("text")).alias("term")).where(
        F.col("term").isNotNull()
    )
    return occ.groupBy("label").agg(
        F.approx_count_distinct("term", DISTINCT_RSD).cast("long").alias("distinct_estimate")
    )


def approx_top_terms(
    docs: DataFrame, k: int = 100, candidates: int = 2000, tracked: int = 100_000
) -> DataFrame:
    """(term, est): the ``k`` most frequent training terms over labelled documents, a term
    counted once per label of its document (the vocabulary total).

    A frequent-items sketch over all occurrences, which tracks ``tracked`` terms, proposes the
    ``candidates`` most frequent ones; only these (a broadcast set of bounded size) are then
    counted exactly.
    """
    occurrences = docs.select(F.explode("labels"), "text").select(
        text.each(text.terms("text")).alias("term")
    ).where(F.col("term").isNotNull())
    sketch = F.call_function("approx_top_k", F.col("term"), F.lit(candidates), F.lit(tracked))
    shortlist = occurrences.agg(sketch.alias("top")).select(F.explode("top.item").alias("term"))
    counted = occurrences.join(F.broadcast(shortlist), "term").groupBy("term").agg(
        F.count(F.lit(1)).alias("est")
    )
    return counted.orderBy(F.col("est").desc(), "term").limit(k).select("term", "est")


def approx_length_quantiles(lengths: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(p50, p90, p99): quantiles of `len`, the documents' term counts, where it isn't 0.

    ``accuracy`` bounds the rank error of each quantile by 1/accuracy of the documents.
    """
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return lengths.where("len > 0").agg(q.alias("q")).select(
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )
