"""Measuring predictions against the editors' labels, and training several models at once.

Cross-validation, learning curves and month-by-month backtests each need many models. They
are built side by side in one Spark job: every training document belongs to a group (a
fold, a residue, a landing month), each group is counted once, and its counts are added to
every model that includes the group. Scoring then keys every join and aggregation by the
model column, so no driver loop repeats the work per model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallybayes.functions import text
from tallybayes.operators import scoring
from tallybayes.operators.model import CountModel, class_table, log_prior, model_totals
from tallybayes.sources.storage import cut_lineage, materialize

MODEL = "model"


def truth(docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, doc_id, labels): each labelled document's distinct labels."""
    return docs.select(*keys, "doc_id", F.array_distinct("labels").alias("labels")).where(
        F.size("labels") > 0
    )


def marked(predictions: DataFrame, docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Predictions of labelled documents with ``correct``: the prediction is a true label.

    Keys that the documents carry too (such as a model column) match a document within its
    key only; other keys (such as a smoothing strength) only tell predictions apart.
    """
    shared = [k for k in keys if k in docs.columns]
    return predictions.join(truth(docs, shared), [*shared, "doc_id"]).withColumn(
        "correct", F.array_contains("labels", F.col("label"))
    )


def accuracy(predictions: DataFrame, docs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, n_docs, n_correct, accuracy) over predicted documents that have labels."""
    j = marked(predictions, docs, keys)
    agg = j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count(F.when(F.col("correct"), 1)).alias("n_correct"),
    )
    return agg.withColumn(
        "accuracy",
        F.when(F.col("n_docs") > 0, F.col("n_correct") / F.col("n_docs")),
    )


def overall_accuracy(predictions: DataFrame, docs: DataFrame) -> DataFrame:
    """One row even when nothing was predicted (accuracy then null)."""
    j = marked(predictions, docs)
    return j.agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.count(F.when(F.col("correct"), 1)).alias("n_correct"),
    ).withColumn("accuracy", F.when(F.col("n_docs") > 0, F.col("n_correct") / F.col("n_docs")))


def confusion(predictions: DataFrame, docs: DataFrame) -> DataFrame:
    """(true_label, predicted_label, n_docs): one observation per document and true label."""
    j = marked(predictions, docs)
    return (
        j.select(F.explode("labels").alias("true_label"), F.col("label").alias("predicted_label"))
        .groupBy("true_label", "predicted_label")
        .agg(F.count(F.lit(1)).alias("n_docs"))
    )


def precision_recall(predictions: DataFrame, docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(label, tp, n_predicted, n_true, precision, recall, f1) for each class."""
    j = marked(predictions, docs)
    predicted = j.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_predicted"),
        F.count(F.when(F.col("correct"), 1)).alias("tp"),
    )
    true = j.select(F.explode("labels").alias("label")).groupBy("label").agg(
        F.count(F.lit(1)).alias("n_true")
    )
    table = (
        classes.select("label").distinct()
        .join(predicted, "label", "left")
        .join(true, "label", "left")
        .fillna(0, ["tp", "n_predicted", "n_true"])
    )
    precision = F.when(F.col("n_predicted") > 0, F.col("tp") / F.col("n_predicted"))
    recall = F.when(F.col("n_true") > 0, F.col("tp") / F.col("n_true"))
    table = table.select(
        "label", "tp", "n_predicted", "n_true", precision.alias("precision"), recall.alias("recall")
    )
    f1 = F.when(
        (F.col("precision") + F.col("recall")) > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    )
    return table.withColumn("f1", f1)


def grouped_models(
    train_terms: DataFrame, group: Column, members: Column
) -> tuple[CountModel, DataFrame]:
    """Models assembled from document groups.

    ``train_terms`` carries a ``group`` column per document; ``members`` maps a group value
    (column ``group``) to the array of models that include it. Returns the keyed model and
    (model, n_train_docs): distinct training documents per model. The per-group counts are
    saved once and every keyed table is saved too, since scoring reads each of them in
    several branches.
    """
    tt = materialize(train_terms.withColumn("group", group), "grouped-train-terms")
    g_terms = tt.groupBy("group", "term", "label").agg(F.sum("tf").alias("n"))
    term_class = (
        g_terms.select(F.explode(members).alias(MODEL), "term", "label", "n")
        .groupBy(MODEL, "term", "label")
        .agg(F.sum("n").alias("n"))
    )
    term_class = materialize(term_class, "keyed-term-class")
    pairs = materialize(tt.select("group", "doc_id", "label").distinct(), "grouped-documents")
    g_docs = pairs.groupBy("group", "label").agg(F.count(F.lit(1)).alias("n_docs"))
    class_docs = (
        g_docs.select(F.explode(members).alias(MODEL), "label", "n_docs")
        .groupBy(MODEL, "label")
        .agg(F.sum("n_docs").alias("n_docs"))
    )
    tokens = term_class.groupBy(MODEL, "label").agg(F.sum("n").alias("n_tokens"))
    class_stats = tokens.join(class_docs, [MODEL, "label"])
    totals = model_totals(class_stats, term_class, [MODEL])
    g_n = pairs.select("group", "doc_id").distinct().groupBy("group").agg(
        F.count(F.lit(1)).alias("n")
    )
    n_train = (
        g_n.select(F.explode(members).alias(MODEL), "n")
        .groupBy(MODEL)
        .agg(F.sum("n").alias("n_train_docs"))
    )
    keyed = CountModel(
        term_class,
        materialize(class_stats, "keyed-class-stats"),
        materialize(totals, "keyed-totals"),
    )
    return keyed, materialize(n_train, "keyed-train-sizes")


def keyed_accuracy(
    model: CountModel,
    test_docs: DataFrame,
    classes: DataFrame,
    alpha: float = 1.0,
) -> DataFrame:
    """(model, n_docs, n_correct, accuracy): score each model's test documents with it.

    ``test_docs`` is documents with a ``model`` column naming the model that scores them, or
    an array of such names when one document is judged by several models: its text is then
    cleaned and counted once and the counts are copied to each model. Only documents with a
    label and a term are scored and counted.
    """
    labelled = test_docs.where(F.size("labels") > 0)
    scores = keyed_scores(model, labelled, classes, alpha)
    if isinstance(labelled.schema[MODEL].dataType, ArrayType):
        labelled = labelled.withColumn(MODEL, F.explode(MODEL))
    return accuracy(scoring.predict(scores, [MODEL]), labelled, [MODEL])


def keyed_scores(
    model: CountModel, docs: DataFrame, classes: DataFrame, alpha: float = 1.0
) -> DataFrame:
    """(model, doc_id, label, log_score) of documents that name the model, or models, to score them."""
    return scoring.score_documents(model, keyed_test_terms(docs), classes, keys=[MODEL], alpha=alpha)


def suspect_labels(scores: DataFrame, docs: DataFrame) -> DataFrame:
    """(doc_id, labels, predicted_label, margin) of documents whose best class isn't among their labels.

    margin is the lead of the predicted class over the best one of the document's own. Documents
    without any scored label are left out, since no prediction could be right.
    """
    own = F.array_contains("labels", F.col("label"))
    best = F.min_by(F.struct("label", "log_score"), F.struct((-F.col("log_score")).alias("neg"), "label"))
    judged = scores.join(truth(docs), "doc_id").groupBy("doc_id").agg(
        F.first("labels").alias("labels"),
        best.alias("best"),
        F.max(F.when(own, F.col("log_score"))).alias("own_score"),
    )
    wrong = judged.where(F.col("own_score").isNotNull() & ~F.array_contains("labels", F.col("best.label")))
    lead = F.when(F.col("best.log_score") == float("-inf"), F.lit(0.0)).otherwise(
        F.col("best.log_score") - F.col("own_score")
    )
    return wrong.select(
        "doc_id", F.array_sort("labels").alias("labels"), F.col("best.label").alias("predicted_label"), lead.alias("margin")
    )


def lowest_reliable_margin(judged: DataFrame, target: float) -> DataFrame:
    """One row (threshold): the smallest margin from which on the share of correct ones reaches ``target``.

    ``judged`` has margin and correct. Rows are first counted by margin. The running counts
    from the largest margin down are then summed within ranges of margins, one task each, and
    the counts of the ranges before are added.
    """
    counted = judged.groupBy("margin").agg(F.count(F.lit(1)).alias("n"), F.count_if("correct").alias("right"))
    ranges = cut_lineage(
        counted.repartitionByRange(F.desc("margin")).withColumn("part", F.spark_partition_id())
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each range
    offsets = ranges.groupBy("part").agg(F.sum("n").alias("n"), F.sum("right").alias("right")).select(
        "part", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "right")]
    )
    so_far = Window.partitionBy("part").orderBy(F.desc("margin"))
    running = ranges.join(F.broadcast(offsets), "part").select(
        "margin", *[(F.sum(c).over(so_far) + F.col(f"{c}_before")).alias(c) for c in ("n", "right")]
    )
    return running.where(F.col("right") / F.col("n") >= target).agg(F.min("margin").alias("threshold"))


def keyed_test_terms(docs: DataFrame) -> DataFrame:
    """(model, doc_id, term, tf) of documents carrying a ``model`` column (or array)."""
    per_doc = docs.select(MODEL, "doc_id", F.inline_outer(text.counted(text.terms("text"))).alias("term", "tf")).where(
        F.col("term").isNotNull()
    )
    if isinstance(docs.schema[MODEL].dataType, ArrayType):
        per_doc = per_doc.withColumn(MODEL, F.explode(MODEL))
    return per_doc.select(MODEL, "doc_id", "term", "tf")


def alpha_sweep_scores(
    model: CountModel,
    test_terms: DataFrame,
    classes: DataFrame,
    alphas: Sequence[float],
) -> DataFrame:
    """(alpha, doc_id, label, log_score) for several additive smoothing strengths at once.

    One join of the test terms with the model and one aggregation per document serve all of
    them, so the sweep costs one scoring pass instead of one per alpha. Priors stay unsmoothed.
    """
    alphas = [float(a) for a in alphas]
    sums = scoring.model_sums(test_terms, model, [], alphas)
    scored = scoring.scored(sums.withColumn("_w", F.lit(1.0)), class_table(model, classes), [], alphas)
    return scored.select("alpha", "doc_id", "label", "log_score")
