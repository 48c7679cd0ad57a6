"""Several topics for one document: a yes-or-no decision per class, and subtopics of a class.

Both are count models over other labels. For the decisions, every training document also
carries the label EVERY, so that the "no" side of a class is what EVERY has beyond the class;
no text is counted once for each class. Subtopics get a model of their own for each parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.functions import text
from tallybayes.operators import counts, scoring
from tallybayes.operators.model import CountModel, build_model, class_table

#: The label of all documents.
EVERY = ""


def decision_terms(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(doc_id, label, term, tf) of labelled documents, once for each of their classes and for EVERY."""
    listed = F.array(*[F.lit(c) for c in scoring.class_labels(classes)]).cast("array<string>")
    carried = F.concat(F.array_intersect("labels", listed), F.array(F.lit(EVERY)))
    return counts.train_term_counts(docs.where(F.size("labels") > 0).withColumn("labels", carried))


def decide_topics(model: CountModel, test_terms: DataFrame, classes: DataFrame) -> DataFrame:
    """(doc_id, label, log_odds, assigned) for every document with a term and every class.

    ``model`` is built from `decision_terms`. A class that no training document has is never
    assigned, one that all have always.
    """
    labels = F.array(*[F.lit(c) for c in scoring.class_labels(classes)]).cast("array<string>")
    by_doc = scoring.join_counts(test_terms, model).select("doc_id", "tf", "counts").repartition("doc_id")
    pairs = by_doc.select("doc_id", "tf", "counts", F.explode(labels).alias("label"))
    yes, every = scoring.count_of(F.col("label")), scoring.count_of(F.lit(EVERY))
    sums = pairs.select("doc_id", "label", "tf", yes.alias("yes"), (every - yes).alias("no")).groupBy(
        "doc_id", "label"
    ).agg(
        F.sum("tf").alias("length"),
        F.sum(F.col("tf") * (F.log(F.col("yes") + 1) - F.log(F.col("no") + 1))).alias("gain"),
    )
    whole = model.class_stats.where(F.col("label") == EVERY).select(
        F.col("n_tokens").alias("all_tokens"), F.col("n_docs").alias("all_docs")
    )
    table = class_table(model, classes).crossJoin(F.broadcast(whole))  # a row for each class
    no_docs, no_tokens = F.col("all_docs") - F.col("n_docs"), F.col("all_tokens") - F.col("n_tokens")
    size = F.log(F.col("n_tokens") + F.col("vocab_size")) - F.log(no_tokens + F.col("vocab_size"))
    log_odds = (
        F.when(F.col("n_docs") == 0, F.lit(float("-inf")))
        .when(no_docs == 0, F.lit(float("inf")))
        .otherwise(F.log(F.col("n_docs") / no_docs) + F.col("gain") - F.col("length") * size)
    )
    return sums.join(F.broadcast(table), "label").select(
        "doc_id", "label", log_odds.alias("log_odds"), (log_odds > 0).alias("assigned")
    )


def subtopic_terms(docs: DataFrame, topic_codes: DataFrame) -> DataFrame:
    """(parent, doc_id, label, term, tf): each document's terms under the subtopics in its header."""
    subtopics = topic_codes.where("parent_code IS NOT NULL").select(
        F.col("code").alias("label"), F.col("parent_code").alias("parent")
    ).distinct()
    listed = F.array(*[F.lit(c) for c in scoring.class_labels(subtopics)]).cast("array<string>")
    carried = F.array_intersect(text.header_codes("header"), listed)
    terms = counts.train_term_counts(docs.withColumn("labels", carried))
    return terms.join(F.broadcast(subtopics), "label").select("parent", "doc_id", "label", "term", "tf")


def file_under_subtopics(model: CountModel, test_terms: DataFrame, predictions: DataFrame) -> DataFrame:
    """(doc_id, label, subtopic, log_score): the best subtopic of each document's predicted class.

    ``model`` is keyed by parent and built from `subtopic_terms`. Only subtopics that training
    documents carry can win; a class without any leaves subtopic and log_score null.
    """
    parents = predictions.select("doc_id", F.col("label").alias("parent"))
    scores = scoring.score_documents(model, test_terms.join(parents, "doc_id"), keys=["parent"])
    best = scoring.predict(scores, ["parent"]).select("doc_id", F.col("label").alias("subtopic"), "log_score")
    return predictions.select("doc_id", "label").join(best, "doc_id", "left")


def subtopic_model(terms: DataFrame) -> CountModel:
    """The keyed count model of all parents, from saved `subtopic_terms`."""
    return build_model(terms, ["parent"])
