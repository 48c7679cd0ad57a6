"""Jobs that measure the classifier against the editors' labels.

Jobs that need several models (cross-validation, the learning curve, the monthly backtest)
build them side by side in one Spark plan keyed by a model column; see
``operators.evaluation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.functions import time as utc
from tallybayes.operators import counts, evaluation, scoring
from tallybayes.operators.evaluation import MODEL
from tallybayes.operators.model import CountModel
from tallybayes.plans import classify, inputs
from tallybayes.plans.classify import predictions
from tallybayes.plans.workflow import fit_and_save

SWEEP_ALPHAS = (0.01, 0.1, 0.5, 1.0, 2.0)
BACKTEST_MONTHS = ("2026-02", "2026-03", "2026-04", "2026-05", "2026-06")


def evaluate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_docs, n_correct, accuracy) of the predictions over labelled scoring documents."""
    return evaluation.overall_accuracy(
        predictions(spark, data_dir), inputs.score_docs(spark, data_dir)
    )


def confusion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """(true_label, predicted_label, n_docs) over labelled scoring documents."""
    return evaluation.confusion(predictions(spark, data_dir), inputs.score_docs(spark, data_dir))


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, tp, n_predicted, n_true, precision, recall, f1) per scored class."""
    return evaluation.precision_recall(
        predictions(spark, data_dir),
        inputs.score_docs(spark, data_dir),
        inputs.scored_classes(spark, data_dir),
    )


def _held_out(docs: DataFrame) -> DataFrame:
    """Documents that can be checked: at least one label (terms are checked by scoring)."""
    return docs.where(F.size("labels") > 0)


def holdout_scores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Scores of the documents with line_id mod 5 = 0 under a model of the others, and these documents."""
    docs = inputs.train_docs(spark, data_dir)
    model = fit_and_save(spark, counts.train_term_counts(docs.where(F.col("doc_id") % 5 != 0)))
    test = _held_out(docs.where(F.col("doc_id") % 5 == 0))
    scores = scoring.score_documents(
        model, counts.scoring_term_counts(test), inputs.scored_classes(spark, data_dir)
    )
    return scores, test


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_docs, n_correct, accuracy): train on line_id mod 5 <> 0, check the rest."""
    scores, test = holdout_scores(spark, data_dir)
    return evaluation.overall_accuracy(scoring.predict(scores), test)


def _sweep(
    spark: SparkSession, data_dir: str, alphas: tuple[float, ...]
) -> tuple[DataFrame, DataFrame]:
    """Predictions of the hold-out split for each smoothing strength, and its documents."""
    docs = inputs.train_docs(spark, data_dir)
    model = fit_and_save(spark, counts.train_term_counts(docs.where(F.col("doc_id") % 5 != 0)))
    test = _held_out(docs.where(F.col("doc_id") % 5 == 0))
    scores = evaluation.alpha_sweep_scores(
        model, counts.scoring_term_counts(test), inputs.scored_classes(spark, data_dir), alphas
    )
    return scoring.predict(scores, ["alpha"]), test


def alpha_per_class_report(
    spark: SparkSession, data_dir: str, alphas: tuple[float, ...] = SWEEP_ALPHAS
) -> DataFrame:
    """(alpha, label, n_docs, n_correct, accuracy, n_as_class): the smoothing sweep by class.

    Of the n_docs held-out documents that carry the class, n_correct have a prediction among
    their labels and n_as_class are predicted as this very class.
    """
    preds, test = _sweep(spark, data_dir, alphas)
    judged = preds.join(test.select("doc_id", F.array_distinct("labels").alias("labels")), "doc_id").select(
        "alpha",
        F.explode("labels").alias("of"),
        F.array_contains("labels", F.col("label")).cast("long").alias("correct"),
        F.col("label").alias("predicted"),
    )
    by_class = judged.groupBy("alpha", F.col("of").alias("label")).agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum("correct").alias("n_correct"),
        F.count_if(F.col("predicted") == F.col("of")).alias("n_as_class"),
    )
    each_alpha = F.explode(F.array(*[F.lit(float(a)) for a in alphas])).alias("alpha")
    classes = inputs.scored_classes(spark, data_dir).select("label", each_alpha)
    report = classes.join(by_class, ["alpha", "label"], "left").fillna(0, ["n_docs", "n_correct", "n_as_class"])
    accuracy = F.try_divide("n_correct", "n_docs").alias("accuracy")
    return report.select("alpha", "label", "n_docs", "n_correct", accuracy, "n_as_class")


def smoothing_sweep(
    spark: SparkSession, data_dir: str, alphas: tuple[float, ...] = SWEEP_ALPHAS
) -> DataFrame:
    """(alpha, n_docs, n_correct, accuracy) of the hold-out split for each smoothing strength."""
    preds, test = _sweep(spark, data_dir, alphas)
    return evaluation.accuracy(preds, test, ["alpha"]).select(
        "alpha", "n_docs", "n_correct", "accuracy"
    )


def fold_models(spark: SparkSession, data_dir: str, folds: int) -> tuple[CountModel, DataFrame]:
    """A model for each fold f = line_id mod ``folds``, trained on every other fold, and the
    documents with the model that hasn't seen them."""
    docs = inputs.train_docs(spark, data_dir)
    terms = counts.train_term_counts(docs)
    group = (F.col("doc_id") % folds).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("group"))
    model, _ = evaluation.grouped_models(terms, group, others)
    return model, docs.withColumn(MODEL, (F.col("doc_id") % folds).cast("int"))


def cross_validated_accuracy(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """(fold, n_docs, n_correct, accuracy): fold f = line_id mod ``folds``; model f is trained
    on every other fold. All ``folds`` models are built and scored in one plan."""
    model, test = fold_models(spark, data_dir, folds)
    acc = evaluation.keyed_accuracy(model, test, inputs.scored_classes(spark, data_dir))
    return acc.select(F.col(MODEL).alias("fold"), "n_docs", "n_correct", "accuracy")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """(k, n_train_docs, n_docs, n_correct, accuracy): model k is trained on documents with
    1 <= line_id mod 10 <= k and checked on line_id mod 10 = 0."""
    docs = inputs.train_docs(spark, data_dir)
    terms = counts.train_term_counts(docs.where(F.col("doc_id") % 10 != 0))
    group = (F.col("doc_id") % 10).cast("int")
    members = F.sequence(F.col("group"), F.lit(9))
    model, n_train = evaluation.grouped_models(terms, group, members)
    test = docs.where(F.col("doc_id") % 10 == 0).withColumn(
        MODEL, F.sequence(F.lit(1), F.lit(9))
    )
    acc = evaluation.keyed_accuracy(model, test, inputs.scored_classes(spark, data_dir))
    return acc.join(n_train, MODEL).select(
        F.col(MODEL).alias("k"), "n_train_docs", "n_docs", "n_correct", "accuracy"
    )


def rolling_backtest(
    spark: SparkSession, data_dir: str, months: tuple[str, ...] = BACKTEST_MONTHS
) -> DataFrame:
    """(month, n_train_docs, n_docs, n_correct, accuracy): month m's documents checked by the
    model of every document landed before m begins, for each listed month."""
    docs = inputs.train_docs(spark, data_dir).withColumn("_month", utc.utc_month("landed_at"))
    terms = counts.train_term_counts(docs, keys=["_month"])
    listed = F.array(*[F.lit(m) for m in months])
    later = F.filter(listed, lambda m: m > F.col("group"))
    model, n_train = evaluation.grouped_models(terms, F.col("_month"), later)
    test = docs.where(F.col("_month").isin(*months)).withColumn(MODEL, F.col("_month"))
    acc = evaluation.keyed_accuracy(model, test, inputs.scored_classes(spark, data_dir))
    grid = spark.createDataFrame([(m,) for m in months], f"{MODEL} string")
    return (
        grid.join(n_train, MODEL, "left")
        .join(acc, MODEL, "left")
        .fillna(0, ["n_train_docs", "n_docs", "n_correct"])
        .select(F.col(MODEL).alias("month"), "n_train_docs", "n_docs", "n_correct", "accuracy")
    )


def tuned_topic_classifier(
    spark: SparkSession, data_dir: str, alphas: tuple[float, ...] = SWEEP_ALPHAS
) -> DataFrame:
    """(doc_id, label): the best scored class of every scoring document under the smoothing
    strength that does best on a hold-out split of the training lines.

    Only the five-row sweep result reaches the driver. add-one smoothing is kept unless
    another strength beats it on the hold-out split by at least half a point.
    """
    sweep = smoothing_sweep(spark, data_dir, alphas).collect()
    by_alpha = {r["alpha"]: (r["accuracy"] or 0.0) for r in sweep}
    best = 1.0
    for a, acc in sorted(by_alpha.items()):
        if acc >= by_alpha.get(best, 0.0) + 0.005:
            best = a
    model = fit_and_save(spark, inputs.train_terms(spark, data_dir))
    scores = scoring.score_documents(
        model,
        inputs.test_terms(spark, data_dir),
        inputs.scored_classes(spark, data_dir),
        alpha=best,
    )
    return scoring.predict(scores).select("doc_id", "label")


# Reference SQL (DuckDB) for the jobs above, over the input tables registered as views.
_MARKED_SQL = f"""
WITH s AS ({classify.BEST_CLASS_SQL}),
d AS (SELECT doc_id, list_distinct(labels) AS labels FROM ({inputs.SCORE_DOCS_SQL}) x WHERE len(labels) > 0),
j AS (SELECT s.doc_id, s.label, d.labels, list_contains(d.labels, s.label) AS correct FROM s JOIN d USING (doc_id))"""

ACCURACY_SQL = f"""{_MARKED_SQL}
SELECT count(*)::BIGINT AS n_docs, count(*) FILTER (WHERE correct)::BIGINT AS n_correct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE correct) / count(*) END AS accuracy
FROM j
"""

CONFUSION_SQL = f"""{_MARKED_SQL}
SELECT true_label, predicted_label, count(*)::BIGINT AS n_docs
FROM (SELECT unnest(labels) AS true_label, label AS predicted_label FROM j) x
GROUP BY true_label, predicted_label
"""

PRECISION_RECALL_SQL = f"""{_MARKED_SQL},
classes AS (SELECT code AS label FROM topic_codes WHERE scored),
p AS (SELECT label, count(*) AS n_predicted, count(*) FILTER (WHERE correct) AS tp FROM j GROUP BY label),
t AS (SELECT label, count(*) AS n_true FROM (SELECT unnest(labels) AS label FROM j) x GROUP BY label),
m AS (SELECT c.label, coalesce(p.tp, 0)::BIGINT AS tp, coalesce(p.n_predicted, 0)::BIGINT AS n_predicted,
             coalesce(t.n_true, 0)::BIGINT AS n_true
      FROM classes c LEFT JOIN p USING (label) LEFT JOIN t USING (label)),
r AS (SELECT *, CASE WHEN n_predicted > 0 THEN tp / n_predicted END AS precision,
                CASE WHEN n_true > 0 THEN tp / n_true END AS recall FROM m)
SELECT label, tp, n_predicted, n_true, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""


def keyed_scores_sql(
    members: str, test_model: str, test_where: str, alphas: str = "[1.0]::DOUBLE[]"
) -> str:
    """Models keyed by ``model``: a training document joins every model in ``members``; a
    test document (``test_where``) is scored by model ``test_model``. Table expressions, with
    ``test`` and ``scores`` (model, alpha, doc_id, label, log_score) among them."""
    return f"""
WITH docs AS ({inputs.TRAIN_DOCS_SQL}),
tt AS ({inputs.TRAIN_TERMS_SQL}),
assign AS (SELECT doc_id, unnest({members}) AS model FROM docs),
mtt AS (SELECT a.model, tt.* FROM tt JOIN assign a USING (doc_id)),
term_class AS (SELECT model, term, label, sum(tf) AS n FROM mtt GROUP BY ALL),
class_stats AS (
    SELECT model, label, sum(n) AS n_tokens,
           (SELECT count(DISTINCT doc_id) FROM mtt m WHERE m.model = tc.model AND m.label = tc.label) AS n_docs
    FROM term_class tc GROUP BY ALL
),
totals AS (
    SELECT model, (SELECT sum(n_docs) FROM class_stats s WHERE s.model = v.model) AS doc_total,
           count(DISTINCT term) AS vocab_size
    FROM term_class v GROUP BY model
),
n_train AS (SELECT model, count(DISTINCT doc_id)::BIGINT AS n_train_docs FROM mtt GROUP BY model),
classes AS (SELECT code AS label FROM topic_codes WHERE scored),
class_table AS (
    SELECT t.model, c.label, coalesce(s.n_tokens, 0) AS n_tokens, coalesce(s.n_docs, 0) AS n_docs,
           t.doc_total, t.vocab_size
    FROM totals t CROSS JOIN classes c LEFT JOIN class_stats s ON s.model = t.model AND s.label = c.label
),
test AS (SELECT doc_id, {test_model} AS model, list_distinct(labels) AS labels, text FROM docs
         WHERE {test_where} AND len(labels) > 0),
test_terms AS (
    SELECT model, doc_id, term, count(*) AS tf
    FROM (SELECT model, doc_id, unnest({inputs.TERMS_OF_TEXT_SQL}) AS term FROM test) x GROUP BY ALL
),
pairs AS (
    SELECT tt.model, tt.doc_id, ct.label, tt.tf, coalesce(tc.n, 0) AS n, ct.n_tokens, ct.n_docs,
           ct.doc_total, ct.vocab_size
    FROM test_terms tt JOIN class_table ct ON ct.model = tt.model
    LEFT JOIN term_class tc ON tc.model = tt.model AND tc.term = tt.term AND tc.label = ct.label
),
scores AS (
    SELECT p.model, a.alpha, p.doc_id, p.label,
           CASE WHEN any_value(p.n_docs) = 0 THEN '-inf'::DOUBLE
                ELSE ln(any_value(p.n_docs) / any_value(p.doc_total))
                     + sum(p.tf * ln((p.n + a.alpha) / (p.n_tokens + a.alpha * p.vocab_size))) END AS log_score
    FROM pairs p CROSS JOIN (SELECT unnest({alphas}) AS alpha) a GROUP BY p.model, a.alpha, p.doc_id, p.label
)"""


def _keyed_accuracy_sql(*args: str) -> str:
    """One row per (model, alpha) with n_train_docs, n_docs, n_correct and accuracy."""
    return f"""{keyed_scores_sql(*args)},
best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, alpha, doc_id ORDER BY log_score DESC, label) AS rk
                   FROM scores) x WHERE rk = 1
),
marked AS (SELECT b.model, b.alpha, list_contains(t.labels, b.label) AS correct
           FROM best b JOIN test t ON t.doc_id = b.doc_id AND t.model = b.model)
SELECT j.model, j.alpha, any_value(n.n_train_docs) AS n_train_docs, count(*)::BIGINT AS n_docs,
       count(*) FILTER (WHERE correct)::BIGINT AS n_correct, count(*) FILTER (WHERE correct) / count(*) AS accuracy
FROM marked j LEFT JOIN n_train n USING (model) GROUP BY j.model, j.alpha
"""


HOLDOUT_ACCURACY_SQL = (
    "SELECT n_docs, n_correct, accuracy FROM ("
    + _keyed_accuracy_sql("CASE WHEN doc_id % 5 <> 0 THEN [0] ELSE [] END", "0", "doc_id % 5 = 0")
    + ") r"
)

SMOOTHING_SWEEP_SQL = (
    "SELECT alpha, n_docs, n_correct, accuracy FROM ("
    + _keyed_accuracy_sql(
        "CASE WHEN doc_id % 5 <> 0 THEN [0] ELSE [] END", "0", "doc_id % 5 = 0",
        "[0.01, 0.1, 0.5, 1.0, 2.0]::DOUBLE[]",
    )
    + ") r"
)

CROSS_VALIDATED_ACCURACY_SQL = (
    "SELECT model::INTEGER AS fold, n_docs, n_correct, accuracy FROM ("
    + _keyed_accuracy_sql(
        "list_filter([0, 1, 2, 3, 4], lambda f: f <> doc_id % 5)", "doc_id % 5", "true"
    )
    + ") r"
)

LEARNING_CURVE_SQL = (
    "SELECT model::INTEGER AS k, n_train_docs, n_docs, n_correct, accuracy FROM ("
    + _keyed_accuracy_sql(
        "CASE WHEN doc_id % 10 = 0 THEN [] ELSE generate_series(doc_id % 10, 9) END",
        "unnest(generate_series(1, 9))",
        "doc_id % 10 = 0",
    )
    + ") r"
)

ROLLING_BACKTEST_SQL = (
    "SELECT model AS month, n_train_docs, n_docs, n_correct, accuracy FROM ("
    + _keyed_accuracy_sql(
        "list_filter(['2026-02', '2026-03', '2026-04', '2026-05', '2026-06'],"
        " lambda m: m > strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m'))",
        "strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m')",
        "strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m') BETWEEN '2026-02' AND '2026-06'",
    )
    + ") r"
)
