"""The train-and-score workflow as stages whose outputs are kept on shared storage.

Stages, in order, each written atomically (see ``sources.storage``):

1. ``train_terms``  (doc_id, label, term, tf) from the training lines
2. ``model/term_class``, ``model/class_stats``, ``model/totals`` from ``train_terms``
3. ``test_terms``   (doc_id, term, tf) from the lines to be scored
4. ``term_groups``  model counts beside test postings, one row per test term or model term
5. ``scores``       (doc_id, label, log_score), sorted by label then doc_id

A run pointed at an output folder that already holds some stages skips those and reads
them back, so a stopped run is resumed by starting it again with the same arguments.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators import counts, scoring
from tallybayes.operators.model import (
    CountModel,
    EmptyModelError,
    class_doc_counts,
    class_token_totals,
    counts_by_term,
    model_totals,
    term_class_counts,
)
from tallybayes.sources import lines as line_source
from tallybayes.sources import storage


def run_stage(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame], log: list | None = None
) -> DataFrame:
    """Write ``compute()`` to ``path`` unless a completed output is already there; read it."""
    if storage.stage_done(spark, path):
        if log is not None:
            log.append(("skipped", path))
    else:
        storage.write_stage(compute(), path)
        if log is not None:
            log.append(("written", path))
    return storage.read_stage(spark, path)


def write_model(spark: SparkSession, train_terms: DataFrame, path: str, log=None) -> CountModel:
    """Build the count model from ``train_terms`` and save its three tables under ``path``.

    The term table is written first, in one pass over the training counts, and checked before
    it is published: training data with no labelled term fail with a clear error and leave no
    model behind. The class statistics and totals are then rolled up from the written term
    table, which is far smaller than the training counts.
    """
    tc_path = f"{path}/term_class"
    if not storage.stage_done(spark, tc_path):
        attempt = storage.write_attempt(term_class_counts(train_terms), tc_path)
        if storage.read_stage(spark, attempt).limit(1).count() == 0:
            raise EmptyModelError(
                "the training data contain no labelled document with a term; "
                "there is no model to score with"
            )
        storage.publish(spark, attempt, tc_path)
        if log is not None:
            log.append(("written", tc_path))
    elif log is not None:
        log.append(("skipped", tc_path))
    term_class = storage.read_stage(spark, tc_path)
    doc_labels = train_terms.select("doc_id", "label").distinct()
    class_stats = run_stage(
        spark,
        f"{path}/class_stats",
        lambda: class_token_totals(term_class).join(class_doc_counts(doc_labels), "label"),
        log,
    )
    totals = run_stage(
        spark, f"{path}/totals", lambda: model_totals(class_stats, term_class), log
    )
    by_term = run_stage(spark, f"{path}/by_term", lambda: counts_by_term(term_class), log)
    return CountModel(term_class, class_stats, totals, by_term)


def read_model(spark: SparkSession, path: str) -> CountModel:
    return CountModel(*(storage.read_stage(spark, f"{path}/{n}") for n in ("term_class", "class_stats", "totals", "by_term")))


def save_model_tables(spark: SparkSession, model: CountModel, path: str) -> CountModel:
    """Save a model that was put together from other models, its totals as they are."""
    term_class = run_stage(spark, f"{path}/term_class", lambda: model.term_class)
    run_stage(spark, f"{path}/class_stats", lambda: model.class_stats)
    run_stage(spark, f"{path}/totals", lambda: model.totals)
    run_stage(spark, f"{path}/by_term", lambda: counts_by_term(term_class))
    return read_model(spark, path)


STAGES = ("train_terms", "model", "test_terms", "term_groups", "scores")


def train_and_score(
    spark: SparkSession,
    train_lines: DataFrame,
    score_lines: DataFrame,
    classes: DataFrame | None,
    out_dir: str,
    log: list | None = None,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Run (or resume) every stage into ``out_dir`` and return the written scores.

    ``stop_after`` names a stage after which the run stops (returning None), for running
    the workflow in parts; starting it again with the same ``out_dir`` goes on from there.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}; stages are {', '.join(STAGES)}")
    train_terms = run_stage(
        spark,
        f"{out_dir}/train_terms",
        lambda: counts.train_term_counts(line_source.documents(train_lines)),
        log,
    )
    if stop_after == "train_terms":
        return None
    model = write_model(spark, train_terms, f"{out_dir}/model", log)
    if stop_after == "model":
        return None
    test_terms = run_stage(
        spark,
        f"{out_dir}/test_terms",
        lambda: counts.scoring_term_counts(line_source.documents(score_lines)),
        log,
    )
    if stop_after == "test_terms":
        return None
    groups = run_stage(
        spark, f"{out_dir}/term_groups", lambda: scoring.term_groups(model, test_terms), log
    )
    if stop_after == "term_groups":
        return None
    return run_stage(
        spark,
        f"{out_dir}/scores",
        lambda: sorted_scores(scoring.score_documents(model, classes=classes, term_counts=groups)),
        log,
    )


def sorted_scores(scores: DataFrame) -> DataFrame:
    """Scores in the order of the original output files: by label, then doc_id as a number."""
    return scores.orderBy(F.col("label"), F.col("doc_id"))


def fit_and_save(spark: SparkSession, train_terms: DataFrame, name: str = "fitted-model") -> CountModel:
    """Save the training term counts and the model built from them in a fresh folder under
    the shared folder, and return the saved model.

    The model feeds several branches of every plan that reads it (term counts, class
    statistics, vocabulary size); saving it means the training lines are counted once.
    """
    out = storage.new_run_dir(spark, name)
    saved_terms = run_stage(spark, f"{out}/train_terms", lambda: train_terms)
    return write_model(spark, saved_terms, f"{out}/model")
