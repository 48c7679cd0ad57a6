"""Jobs that file stories: all fitting classes, subtopics, doubtful stories and doubtful labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators import evaluation, scoring, topics
from tallybayes.plans import classify, evaluate, inputs
from tallybayes.plans.workflow import fit_and_save
from tallybayes.sources.storage import materialize


def assign_all_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, label, log_odds, assigned): for each story and scored class, whether it fits.

    A story may get several classes or none.
    """
    classes = inputs.scored_classes(spark, data_dir)
    model = fit_and_save(spark, topics.decision_terms(inputs.train_docs(spark, data_dir), classes), "decision-model")
    return topics.decide_topics(model, inputs.test_terms(spark, data_dir), classes)


def classify_subtopics(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, label, subtopic, log_score): each story's predicted class and its best subtopic."""
    codes = inputs.topic_codes(spark, data_dir)
    terms = materialize(topics.subtopic_terms(inputs.train_docs(spark, data_dir), codes), "subtopic-terms")
    predictions = materialize(classify.predictions(spark, data_dir), "predictions")
    return topics.file_under_subtopics(
        topics.subtopic_model(terms), inputs.test_terms(spark, data_dir), predictions
    )


def route_incoming_stories(spark: SparkSession, data_dir: str, target: float = 0.99) -> DataFrame:
    """(doc_id, label, margin, threshold, route): which stories to file without an editor.

    Those are filed automatically whose lead is at least the lowest one from which on
    predictions of held-out training stories were right in a share of ``target``.
    """
    scores, held_out = evaluate.holdout_scores(spark, data_dir)
    judged = evaluation.marked(scoring.margins(scores), held_out).select("margin", "correct")
    threshold = evaluation.lowest_reliable_margin(judged, target)  # one row
    routed = scoring.margins(classify.scores(spark, data_dir)).crossJoin(F.broadcast(threshold))
    sure = F.col("margin") >= F.col("threshold")
    return routed.withColumn("route", F.when(sure, "auto").otherwise("review"))


def audit_training_labels(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """(doc_id, labels, predicted_label, margin) of training stories whose labels look wrong.

    Each story is judged by a model that was trained without its fold.
    """
    model, docs = evaluate.fold_models(spark, data_dir, folds)
    labelled = docs.where(F.size("labels") > 0)
    scores = evaluation.keyed_scores(model, labelled, inputs.scored_classes(spark, data_dir))
    return evaluation.suspect_labels(scores, labelled)


# Reference SQL (DuckDB) for the jobs above, over the input tables registered as views.
ALL_TOPICS_SQL = f"""
WITH docs AS (
    SELECT doc_id, list_distinct(labels) AS labels, {inputs.TERMS_OF_TEXT_SQL} AS terms
    FROM ({inputs.TRAIN_DOCS_SQL}) x WHERE len(labels) > 0 AND len({inputs.TERMS_OF_TEXT_SQL}) > 0
),
classes AS (SELECT code AS label FROM topic_codes WHERE scored),
sides AS (SELECT d.doc_id, c.label, list_contains(d.labels, c.label) AS yes, d.terms FROM docs d CROSS JOIN classes c),
occ AS (SELECT label, yes, unnest(terms) AS term FROM sides),
n AS (SELECT label, yes, term, count(*) AS n FROM occ GROUP BY ALL),
stats AS (
    SELECT c.label, y.yes, (SELECT count(*) FROM sides s WHERE s.label = c.label AND s.yes = y.yes) AS d,
           (SELECT count(*) FROM occ o WHERE o.label = c.label AND o.yes = y.yes) AS tokens
    FROM classes c CROSS JOIN (VALUES (true), (false)) y(yes)
),
whole AS (SELECT (SELECT count(*) FROM docs) AS d, (SELECT count(DISTINCT term) FROM n) AS v),
test_terms AS ({inputs.TEST_TERMS_SQL}),
scores AS (
    SELECT t.doc_id, s.label, s.yes, any_value(s.d) AS d,
           sum(t.tf * ln((coalesce(n.n, 0) + 1) / (s.tokens + w.v))) AS likelihood, any_value(w.d) AS whole
    FROM test_terms t CROSS JOIN stats s CROSS JOIN whole w
    LEFT JOIN n ON n.term = t.term AND n.label = s.label AND n.yes = s.yes
    GROUP BY t.doc_id, s.label, s.yes
),
odds AS (
    SELECT y.doc_id, y.label,
           CASE WHEN y.d = 0 THEN '-inf'::DOUBLE WHEN o.d = 0 THEN 'inf'::DOUBLE
                ELSE ln(y.d / y.whole) + y.likelihood - ln(o.d / o.whole) - o.likelihood END AS log_odds
    FROM scores y JOIN scores o ON o.doc_id = y.doc_id AND o.label = y.label AND y.yes AND NOT o.yes
)
SELECT doc_id, label, log_odds, log_odds > 0 AS assigned FROM odds
"""

SUBTOPICS_SQL = f"""
WITH best AS ({classify.BEST_CLASS_SQL}),
codes AS (SELECT DISTINCT code, parent_code FROM topic_codes WHERE parent_code IS NOT NULL),
carried AS (
    SELECT doc_id, unnest(list_distinct(regexp_split_to_array(header, '[,;]'))) AS code, {inputs.TERMS_OF_TEXT_SQL} AS terms
    FROM ({inputs.TRAIN_DOCS_SQL}) x
),
occ AS (SELECT c.parent_code AS p, d.code AS s, d.doc_id, unnest(d.terms) AS term FROM carried d JOIN codes c USING (code)),
n AS (SELECT p, s, term, count(*) AS n FROM occ GROUP BY ALL),
sizes AS (SELECT p, s, count(*) AS tokens, count(DISTINCT doc_id) AS d FROM occ GROUP BY ALL),
parents AS (
    SELECT p, sum(d) AS d, (SELECT count(DISTINCT term) FROM n WHERE n.p = sizes.p) AS v FROM sizes GROUP BY p
),
test_terms AS ({inputs.TEST_TERMS_SQL}),
scores AS (
    SELECT b.doc_id, z.s, ln(any_value(z.d) / any_value(q.d)) + sum(t.tf * ln((coalesce(n.n, 0) + 1) / (z.tokens + q.v))) AS score
    FROM best b JOIN test_terms t ON t.doc_id = b.doc_id JOIN sizes z ON z.p = b.label JOIN parents q ON q.p = b.label
    LEFT JOIN n ON n.p = z.p AND n.s = z.s AND n.term = t.term
    GROUP BY b.doc_id, z.s
),
first AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, s) AS rk FROM scores)
SELECT b.doc_id, b.label, f.s AS subtopic, f.score AS log_score
FROM best b LEFT JOIN first f ON f.doc_id = b.doc_id AND f.rk = 1
"""


def _margins_sql(scores: str) -> str:
    """(doc_id, label, margin) from a table of scores."""
    return f"""
SELECT doc_id, max(label) FILTER (WHERE rk = 1) AS label,
       CASE WHEN max(log_score) = '-inf'::DOUBLE THEN 0
            WHEN coalesce(max(log_score) FILTER (WHERE rk = 2), '-inf'::DOUBLE) = '-inf'::DOUBLE THEN 'inf'::DOUBLE
            ELSE round(max(log_score) - max(log_score) FILTER (WHERE rk = 2), 6) END AS margin
FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY log_score DESC, label) AS rk FROM {scores}) x
GROUP BY doc_id"""


ROUTES_SQL = f"""
{evaluate.keyed_scores_sql("CASE WHEN doc_id % 5 <> 0 THEN [0] ELSE [] END", "0", "doc_id % 5 = 0")},
judged AS (
    SELECT m.margin, list_contains(t.labels, m.label) AS correct
    FROM ({_margins_sql("scores")}) m JOIN test t USING (doc_id)
),
shares AS (
    SELECT margin, count(*) FILTER (WHERE correct) OVER w / count(*) OVER w AS share
    FROM judged WINDOW w AS (ORDER BY margin DESC RANGE UNBOUNDED PRECEDING)
),
bar AS (SELECT min(margin) AS threshold FROM shares WHERE share >= 0.99)
SELECT m.doc_id, m.label, m.margin, bar.threshold,
       CASE WHEN m.margin >= bar.threshold THEN 'auto' ELSE 'review' END AS route
FROM ({_margins_sql(f"({classify.NAIVE_BAYES_SCORES_SQL}) s")}) m CROSS JOIN bar
"""

SUSPECT_LABELS_SQL = f"""
{evaluate.keyed_scores_sql("list_filter([0, 1, 2, 3, 4], lambda f: f <> doc_id % 5)", "doc_id % 5", "true")},
judged AS (
    SELECT s.doc_id, any_value(t.labels) AS labels, max(s.log_score) AS best,
           max(s.log_score) FILTER (WHERE list_contains(t.labels, s.label)) AS own
    FROM scores s JOIN test t USING (doc_id) GROUP BY s.doc_id
),
first AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY log_score DESC, label) AS rk FROM scores)
SELECT j.doc_id, list_sort(j.labels) AS labels, f.label AS predicted_label,
       CASE WHEN j.best = '-inf'::DOUBLE THEN 0 ELSE j.best - j.own END AS margin
FROM judged j JOIN first f ON f.doc_id = j.doc_id AND f.rk = 1
WHERE j.own IS NOT NULL AND NOT list_contains(j.labels, f.label)
"""
