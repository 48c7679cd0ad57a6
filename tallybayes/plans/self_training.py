"""Training with stories that nobody labelled, by the labels that the model itself gives them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators import scoring
from tallybayes.operators.model import CountModel, build_model, model_totals
from tallybayes.plans.workflow import run_stage, save_model_tables, write_model
from tallybayes.sources.model_store import merge
from tallybayes.sources.storage import materialize


def train_with_unlabelled(
    spark: SparkSession, labelled: DataFrame, unlabelled: DataFrame, classes: DataFrame, path: str
) -> CountModel:
    """The model of the labelled documents and of the others under the classes it gives them.

    ``labelled`` is (doc_id, label, term, tf), ``unlabelled`` (doc_id, term, tf). Each round
    predicts the unlabelled documents and counts them anew; the labelled ones are counted
    once. It ends when no prediction changes, as it must: every change makes the counted
    documents more probable under the model. Each round is saved under ``path``
    (``round-N/labels`` and ``round-N/model``), and the same call goes on from there.
    """
    base = write_model(spark, labelled, f"{path}/round-0/model")
    model, before, number = base, None, 0
    while True:
        number += 1
        given = run_stage(
            spark,
            f"{path}/round-{number}/labels",
            lambda: scoring.predict(scoring.score_documents(model, unlabelled, classes)).select("doc_id", "label"),
        )
        if before is None:
            settled = given.isEmpty()
        else:
            earlier = before.select("doc_id", F.col("label").alias("earlier"))
            settled = given.join(earlier, "doc_id").where("label <> earlier").isEmpty()
        if settled:
            return model
        added = build_model(unlabelled.join(given, "doc_id"))
        merged, _ = merge((base, given), (added.term_class, added.class_stats, given))
        terms, stats = materialize(merged.term_class, "merged-terms"), materialize(merged.class_stats, "merged-classes")
        merged = CountModel(terms, stats, model_totals(stats, terms))
        model, before = save_model_tables(spark, merged, f"{path}/round-{number}/model"), given
