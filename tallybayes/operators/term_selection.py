"""Choosing the terms that tell classes apart, by mutual information."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybayes.functions import text
from tallybayes.operators import scoring
from tallybayes.operators.model import CountModel
from tallybayes.operators.ranking import top_k

#: Stands for any term and for any class in the counts of documents.
ANY = ""


def document_counts(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(term, counts): by class, how many labelled documents with that class hold the term.

    ANY is in place of the term for documents whatever they hold, and in place of the class
    for documents of any class. Documents without a term don't count.
    """
    listed = F.array(*[F.lit(c) for c in scoring.class_labels(classes)]).cast("array<string>")
    marks = F.concat(F.array_intersect("labels", listed), F.array(F.lit(ANY)))
    held = F.array_distinct(text.terms("text"))
    each = (
        docs.where(F.size("labels") > 0)
        .select(marks.alias("marks"), held.alias("held"))
        .select("marks", text.each(F.when(F.size("held") > 0, F.concat("held", F.array(F.lit(ANY))))).alias("term"))
        .where(F.col("term").isNotNull())
    )
    pairs = each.select("term", F.explode("marks").alias("label")).groupBy("term", "label").agg(
        F.count(F.lit(1)).alias("n")
    )
    return pairs.groupBy("term").agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("counts"))


def mutual_information(both: Column, holding: Column, carrying: Column, total: Column) -> Column:
    """Of holding a term and carrying a class, from the numbers of documents."""
    both, holding, carrying, total = (c.cast("double") for c in (both, holding, carrying, total))
    cells = [
        (both, holding, carrying),
        (holding - both, holding, total - carrying),
        (carrying - both, total - holding, carrying),
        (total - holding - carrying + both, total - holding, total - carrying),
    ]
    parts = [F.when(n > 0, n / total * F.log(total * n / (row * column))).otherwise(0.0) for n, row, column in cells]
    return parts[0] + parts[1] + parts[2] + parts[3]


def telling_terms(document_counts: DataFrame, classes: DataFrame, k: int) -> DataFrame:
    """(term): the union of the k terms per trained class that tell most about it.

    Equally telling terms are taken in byte order. Each task keeps its own best k per class
    before any are shuffled, so the vocabulary is never sorted as a whole.
    """
    labels = F.array(*[F.lit(c) for c in scoring.class_labels(classes)]).cast("array<string>")
    whole = document_counts.where(F.col("term") == ANY).select(F.col("counts").alias("whole"))  # one row
    pairs = document_counts.where(F.col("term") != ANY).crossJoin(F.broadcast(whole)).select(
        "term", "counts", "whole", F.explode(labels).alias("label")
    )
    count = lambda column, label: F.coalesce(F.try_element_at(F.col(column), label), F.lit(0))
    told = mutual_information(
        count("counts", F.col("label")), count("counts", F.lit(ANY)), count("whole", F.col("label")), count("whole", F.lit(ANY))
    )
    trained = pairs.where(count("whole", F.col("label")) > 0).select("term", "label", told.alias("told"))
    return top_k(trained, ["label"], [F.desc("told"), F.asc("term")], k).select("term").distinct()


def cut_to_terms(model: CountModel, terms: DataFrame) -> CountModel:
    """The model without other terms; class tokens and the vocabulary are counted anew.

    ``terms`` is a saved table of a bounded number of terms.
    """
    term_class = model.term_class.join(terms, "term", "left_semi")
    tokens = term_class.groupBy("label").agg(F.sum("n").alias("n_tokens"))
    class_stats = model.class_stats.drop("n_tokens").join(tokens, "label", "left").fillna(0, ["n_tokens"])
    totals = model.totals.drop("vocab_size").crossJoin(terms.agg(F.count(F.lit(1)).alias("vocab_size")))
    return CountModel(term_class, class_stats, totals)
