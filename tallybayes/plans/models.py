"""Jobs that make one count model from another, from several, or from stories without labels."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.functions import time as utc
from tallybayes.operators import counts, evaluation, scoring, term_selection
from tallybayes.operators.model import CountModel, class_table, counts_by_term
from tallybayes.operators.ranking import top_k
from tallybayes.plans import inputs, saved
from tallybayes.plans.self_training import train_with_unlabelled
from tallybayes.plans.training import fitted_model
from tallybayes.plans.workflow import fit_and_save, run_stage, save_model_tables
from tallybayes.sources import saved_model, serving, storage
from tallybayes.sources.lines import documents

log = logging.getLogger(__name__)

#: The name of the newly trained model among the candidates for service.
NEW = "new"


def compact_count_model(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """(kind, term, label, n): the model cut to the ``k`` terms per scored class that tell most about it."""
    classes = inputs.scored_classes(spark, data_dir)
    held = storage.materialize(
        term_selection.document_counts(inputs.train_docs(spark, data_dir), classes), "document-counts"
    )
    terms = storage.materialize(term_selection.telling_terms(held, classes, k), "telling-terms")
    compact = term_selection.cut_to_terms(fitted_model(spark, data_dir), terms)
    return save_model_tables(spark, compact, storage.new_run_dir(spark, "compact-model")).long_form()


def train_with_unlabelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(kind, term, label, n): the model of all training stories, those without labels included."""
    docs = inputs.train_docs(spark, data_dir)
    out = storage.new_run_dir(spark, "self-training")
    labelled = run_stage(spark, f"{out}/labelled", lambda: counts.train_term_counts(docs))
    unlabelled = run_stage(
        spark, f"{out}/unlabelled", lambda: counts.scoring_term_counts(docs.where(F.size("labels") == 0))
    )
    classes = inputs.scored_classes(spark, data_dir)
    return train_with_unlabelled(spark, labelled, unlabelled, classes, out).long_form()


def combine_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """(kind, term, label, n): all saved models pooled into one, which is written.

    Counts add up as they are stored; the totals are counted anew from the sums, since stored
    vocabularies overlap. The number of skipped lines of each model is written beside it.
    """
    lines = inputs.model_lines(spark, data_dir)
    out = storage.new_run_dir(spark, "combined-model")
    report = run_stage(spark, f"{out}/parse_report", lambda: saved_model.parse_report(lines))
    for row in report.collect():  # a row for each model
        log.info("saved model %s: %s lines skipped as malformed", row["model_id"], row["n_skipped"])
    added = saved_model.entries(lines).where(F.col("kind").isin("term", "tokens", "docs"))
    added = storage.materialize(
        added.groupBy("kind", "term", "label").agg(F.sum("n").alias("n")).where("n > 0"), "added-entries"
    )
    totals = added.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "docs", F.col("n"))), F.lit(0)).alias("doc_total"),
        F.count_if(F.col("kind") == "tokens").alias("labels"),
        F.count_distinct(F.when(F.col("kind") == "term", F.col("term"))).alias("vocab"),
    )
    null = F.lit(None).cast("string")
    each = totals.unpivot([], ["doc_total", "labels", "vocab"], "kind", "n")
    long_form = added.unionByName(each.select("kind", null.alias("term"), null.alias("label"), "n"))
    return run_stage(spark, f"{out}/model", lambda: long_form)


def _candidates(spark: SparkSession, data_dir: str, new: CountModel) -> DataFrame:
    """(model_id, kind, term, label, n) of the new model and all saved ones; model_id is a text."""
    stored = saved_model.entries(inputs.model_lines(spark, data_dir))
    stored = stored.withColumn("model_id", F.col("model_id").cast("string"))
    entries = stored.unionByName(new.long_form().withColumn("model_id", F.lit(NEW)))
    return storage.materialize(entries, "candidate-models")


def _side_by_side(entries: DataFrame, classes: DataFrame) -> tuple[CountModel, DataFrame]:
    """All models as one, under labels that begin with the model, and its class table.

    A term's counts of all models stand in one row, so the documents' terms are joined and
    shuffled once, however many models there are. Models without totals are left out of the table.
    """
    name = F.concat("model_id", F.lit(" "), "label").alias("label")
    usable = saved_model.model_totals(entries).where("doc_total > 0 AND vocab_size > 0")
    stats = saved_model.statistics(entries).select("model_id", "label", "n_tokens", "n_docs")
    terms = saved_model.term_counts(entries)
    table = class_table(CountModel(terms, stats, usable), classes, ["model_id"])
    table = storage.materialize(table.select(name, "n_tokens", "n_docs", "doc_total", "vocab_size"), "classes-of-all-models")
    by_term = storage.materialize(counts_by_term(terms.select("term", name, "n")), "counts-of-all-models")
    return CountModel(terms, stats, usable, by_term), table


def _predictions_of_all(model: CountModel, table: DataFrame, test_terms: DataFrame) -> DataFrame:
    """(model, doc_id, label, log_score): each document's best class under each model."""
    sums = scoring.model_sums(test_terms, model, [], [1.0]).withColumn("_w", F.lit(1.0))
    scores = scoring.scored(sums, table, [], [1.0]).select(
        F.substring_index("label", " ", 1).alias("model"),
        "doc_id",
        F.substring_index("label", " ", -1).alias("label"),
        "log_score",
    )
    return scoring.predict(scores, ["model"])


def choose_serving_model(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """(model, n_docs, n_correct, accuracy, chosen): the candidates, the best of which goes into service.

    Candidates are a newly trained model and all saved ones, compared on the labelled stories
    to be scored. Scoring runs read the chosen one from ``folder`` with `serving.in_service`; by
    default this is ``serving-model`` under the shared folder. A model without totals can't score.
    """
    new = fitted_model(spark, data_dir)
    entries = _candidates(spark, data_dir, new)
    docs = inputs.score_docs(spark, data_dir).where(F.size("labels") > 0)
    test_terms = storage.materialize(counts.scoring_term_counts(docs), "judged-terms")
    predictions = _predictions_of_all(*_side_by_side(entries, inputs.scored_classes(spark, data_dir)), test_terms)
    found = evaluation.accuracy(predictions, docs, ["model"]).drop("n_docs")
    n_docs = test_terms.agg(F.count_distinct("doc_id").alias("n_docs"))
    models = inputs.model_lines(spark, data_dir).select(F.col("model_id").cast("string").alias("model")).distinct()
    models = models.unionByName(spark.range(1).select(F.lit(NEW).alias("model")))
    judged = models.crossJoin(F.broadcast(n_docs)).join(found, "model", "left")
    judged = storage.materialize(judged, "judged-models")
    order = [F.desc_nulls_last("accuracy"), F.desc(F.col("model") == NEW), F.try_to_number("model", F.lit("9" * 19))]
    best = judged.orderBy(*order).first()["model"]
    chosen = new if best == NEW else saved_model.load_model(inputs.model_lines(spark, data_dir), int(best))
    serving.put_in_service(spark, chosen, folder or f"{storage.shared_dir(spark)}/serving-model")
    return judged.select("model", "n_docs", "n_correct", "accuracy", (F.col("model") == best).alias("chosen"))


def explain_model_update(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-04-01 00:00", k: int = 5
) -> DataFrame:
    """(doc_id, old_label, new_label, terms) of stories whose class changes with the lines landed from ``cutoff`` on.

    ``terms`` are up to ``k`` terms that speak more for the new class than they did before the
    update, the strongest first.
    """
    lines = inputs.train_lines(spark, data_dir)
    before = lines.where(F.col("landed_at") < utc.utc_instant(cutoff))
    old = fit_and_save(spark, counts.train_term_counts(documents(before)), "old-model").long_form()
    entries = old.withColumn("model_id", F.lit("old")).unionByName(
        fitted_model(spark, data_dir).long_form().withColumn("model_id", F.lit(NEW))
    )
    model, table = _side_by_side(storage.materialize(entries, "both-models"), inputs.scored_classes(spark, data_dir))
    test_terms = storage.materialize(inputs.test_terms(spark, data_dir), "test-terms")
    by_model = storage.materialize(_predictions_of_all(model, table, test_terms), "both-predictions")
    label = lambda name: by_model.where(F.col("model") == name).select("doc_id", F.col("label").alias(f"{name}_label"))
    changed = storage.materialize(label("old").join(label(NEW), "doc_id").where("old_label <> new_label"), "changed-stories")

    size = F.struct("label", F.log(F.col("n_tokens") + F.col("vocab_size")))
    sizes = table.agg(F.map_from_entries(F.collect_list(size)).alias("sizes"))  # one entry per model and class
    terms = scoring.join_counts(test_terms.join(changed, "doc_id"), model).crossJoin(F.broadcast(sizes))

    def favour(name: str) -> Column:
        """How much a term speaks for the new class rather than the old one in a model."""
        new, past = (F.concat(F.lit(f"{name} "), F.col(c)) for c in ("new_label", "old_label"))
        chance = lambda c: F.log(scoring.count_of(c) + 1) - F.element_at("sizes", c)
        return F.col("tf") * (chance(new) - chance(past))

    shift = F.round(favour(NEW) - favour("old"), 6)
    tipping = top_k(
        terms.select("doc_id", "term", shift.alias("shift")).where("shift > 0"),
        ["doc_id"], [F.desc("shift"), F.asc("term")], k,
    )
    listed = F.array_sort(F.collect_list(F.struct("rank", "term")))
    tipping = tipping.groupBy("doc_id").agg(F.transform(listed, lambda t: t["term"]).alias("terms"))
    none = F.array().cast("array<string>")
    return changed.join(tipping, "doc_id", "left").select(
        "doc_id", "old_label", "new_label", F.coalesce("terms", none).alias("terms")
    )


# Reference SQL (DuckDB) for the jobs above, over the input tables registered as views.
COMPACT_MODEL_SQL = f"""
WITH {inputs.MODEL_CTES_SQL},
held AS (SELECT DISTINCT doc_id, term FROM train_terms),
carried AS (SELECT DISTINCT doc_id, label FROM train_terms JOIN classes USING (label)),
m AS (SELECT count(DISTINCT doc_id)::DOUBLE AS m FROM held),
r AS (SELECT term, count(*)::DOUBLE AS r FROM held GROUP BY term),
s AS (SELECT label, count(*)::DOUBLE AS s FROM carried GROUP BY label),
x AS (SELECT term, label, count(*)::DOUBLE AS x FROM held JOIN carried USING (doc_id) GROUP BY ALL),
cells AS (
    SELECT r.term, s.label, m.m, r.r, s.s, coalesce(x.x, 0) AS x
    FROM r CROSS JOIN s CROSS JOIN m LEFT JOIN x ON x.term = r.term AND x.label = s.label
),
told AS (
    SELECT term, label,
           CASE WHEN x > 0 THEN x / m * ln(m * x / (r * s)) ELSE 0 END
         + CASE WHEN r - x > 0 THEN (r - x) / m * ln(m * (r - x) / (r * (m - s))) ELSE 0 END
         + CASE WHEN s - x > 0 THEN (s - x) / m * ln(m * (s - x) / ((m - r) * s)) ELSE 0 END
         + CASE WHEN m - r - s + x > 0 THEN (m - r - s + x) / m * ln(m * (m - r - s + x) / ((m - r) * (m - s))) ELSE 0 END
           AS told
    FROM cells
),
kept AS (
    SELECT DISTINCT term
    FROM (SELECT *, row_number() OVER (PARTITION BY label ORDER BY told DESC, term) AS rk FROM told) t WHERE rk <= 1000
),
cut AS (SELECT tc.* FROM term_class tc JOIN kept USING (term))
SELECT 'term' AS kind, term, label, n FROM cut
UNION ALL SELECT 'tokens', NULL, label, coalesce((SELECT sum(n) FROM cut WHERE cut.label = c.label), 0)::BIGINT FROM class_stats c
UNION ALL SELECT 'docs', NULL, label, n_docs FROM class_stats
UNION ALL SELECT 'doc_total', NULL, NULL, doc_total FROM totals
UNION ALL SELECT 'labels', NULL, NULL, n_labels FROM totals
UNION ALL SELECT 'vocab', NULL, NULL, (SELECT count(*) FROM kept) FROM totals
"""

COMBINED_MODEL_SQL = f"""{saved._ENTRIES_SQL},
added AS (
    SELECT 'term' AS kind, term, label, sum(n)::BIGINT AS n FROM terms GROUP BY term, label
    UNION ALL SELECT 'tokens', NULL, key, sum(n)::BIGINT FROM entries WHERE kind = 'tokens' GROUP BY key
    UNION ALL SELECT 'docs', NULL, right(key, 4), sum(n)::BIGINT FROM entries WHERE kind = 'docs' GROUP BY key
)
SELECT * FROM added WHERE n > 0
UNION ALL SELECT 'doc_total', NULL, NULL, coalesce(sum(n), 0)::BIGINT FROM added WHERE kind = 'docs' AND n > 0
UNION ALL SELECT 'labels', NULL, NULL, count(*) FROM added WHERE kind = 'tokens' AND n > 0
UNION ALL SELECT 'vocab', NULL, NULL, count(DISTINCT term) FROM added WHERE kind = 'term' AND n > 0
"""

SERVING_MODEL_SQL = f"""{saved._ENTRIES_SQL},
trained AS ({inputs.MODEL_LONG_FORM_SQL}),
n AS (
    SELECT model_id::VARCHAR AS model, term, label, n FROM terms
    UNION ALL SELECT 'new', term, label, n FROM trained WHERE kind = 'term'
),
sizes AS (
    SELECT model_id::VARCHAR AS model, label, n_tokens, n_docs FROM stats
    UNION ALL SELECT 'new', t.label, t.n, d.n
    FROM trained t JOIN trained d ON d.label = t.label AND d.kind = 'docs' WHERE t.kind = 'tokens'
),
whole AS (
    SELECT model_id::VARCHAR AS model, doc_total, vocab_size FROM totals
    UNION ALL SELECT 'new', max(n) FILTER (WHERE kind = 'doc_total'), max(n) FILTER (WHERE kind = 'vocab') FROM trained
),
ct AS (
    SELECT w.model, c.code AS label, coalesce(s.n_tokens, 0) AS n_tokens, coalesce(s.n_docs, 0) AS n_docs, w.doc_total, w.vocab_size
    FROM whole w CROSS JOIN (SELECT code FROM topic_codes WHERE scored) c
    LEFT JOIN sizes s ON s.model = w.model AND s.label = c.code
    WHERE w.doc_total > 0 AND w.vocab_size > 0
),
docs AS (SELECT doc_id, labels FROM ({inputs.SCORE_DOCS_SQL}) x WHERE len(labels) > 0),
test_terms AS (SELECT t.* FROM ({inputs.TEST_TERMS_SQL}) t JOIN docs USING (doc_id)),
scores AS (
    SELECT ct.model, t.doc_id, ct.label,
           CASE WHEN any_value(ct.n_docs) = 0 THEN '-inf'::DOUBLE
                ELSE ln(any_value(ct.n_docs) / any_value(ct.doc_total))
                     + sum(t.tf * ln((coalesce(n.n, 0) + 1) / (ct.n_tokens + ct.vocab_size))) END AS log_score
    FROM test_terms t CROSS JOIN ct LEFT JOIN n ON n.model = ct.model AND n.term = t.term AND n.label = ct.label
    GROUP BY ct.model, t.doc_id, ct.label
),
best AS (SELECT *, row_number() OVER (PARTITION BY model, doc_id ORDER BY log_score DESC, label) AS rk FROM scores),
judged AS (
    SELECT model, count(*) FILTER (WHERE list_contains(labels, label))::BIGINT AS n_correct, count(*) AS n
    FROM best JOIN docs USING (doc_id) WHERE rk = 1 GROUP BY model
),
every AS (
    SELECT m.model, (SELECT count(DISTINCT doc_id) FROM test_terms) AS n_docs, j.n_correct, j.n_correct / j.n AS accuracy
    FROM (SELECT DISTINCT model_id::VARCHAR AS model FROM model_lines UNION ALL SELECT 'new') m LEFT JOIN judged j USING (model)
)
SELECT *, row_number() OVER (ORDER BY accuracy DESC NULLS LAST, model <> 'new', try_cast(model AS BIGINT)) = 1 AS chosen
FROM every
"""


def _model_at_sql(name: str, condition: str) -> str:
    """(label, d, tokens, whole, v) and (term, label, n) of a model of some training lines, by name."""
    return f"""
{name}_n AS (
    SELECT term, label, sum(tf) AS n, count(DISTINCT doc_id) AS held
    FROM train_terms JOIN (SELECT DISTINCT line_id AS doc_id, landed_at FROM train_lines) l USING (doc_id)
    WHERE {condition} GROUP BY term, label
),
{name}_d AS (
    SELECT label, count(DISTINCT doc_id) AS d
    FROM train_terms JOIN (SELECT DISTINCT line_id AS doc_id, landed_at FROM train_lines) l USING (doc_id)
    WHERE {condition} GROUP BY label
),
{name}_c AS (
    SELECT c.label, coalesce(d.d, 0) AS d, coalesce((SELECT sum(n) FROM {name}_n n WHERE n.label = c.label), 0) AS tokens,
           (SELECT sum(d) FROM {name}_d) AS whole, (SELECT count(DISTINCT term) FROM {name}_n) AS v
    FROM (SELECT code AS label FROM topic_codes WHERE scored) c LEFT JOIN {name}_d d USING (label)
),
{name}_p AS (
    SELECT t.doc_id, c.label, t.term, t.tf * ln((coalesce(n.n, 0) + 1) / (c.tokens + c.v)) AS p
    FROM test_terms t CROSS JOIN {name}_c c LEFT JOIN {name}_n n ON n.term = t.term AND n.label = c.label
),
{name}_best AS (
    SELECT doc_id, label FROM (
        SELECT doc_id, label, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, label) AS rk
        FROM (SELECT doc_id, label, CASE WHEN any_value(d) = 0 THEN '-inf'::DOUBLE
                     ELSE ln(any_value(d) / any_value(whole)) + sum(p) END AS score
              FROM {name}_p JOIN {name}_c USING (label) GROUP BY doc_id, label) s
    ) r WHERE rk = 1
)"""


MODEL_UPDATE_SQL = f"""
WITH train_terms AS ({inputs.TRAIN_TERMS_SQL}),
test_terms AS ({inputs.TEST_TERMS_SQL}),
{_model_at_sql("old", "landed_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'")},
{_model_at_sql("new", "true")},
changed AS (
    SELECT doc_id, o.label AS old_label, n.label AS new_label FROM old_best o JOIN new_best n USING (doc_id)
    WHERE o.label <> n.label
),
shifts AS (
    SELECT c.doc_id, a.term, round((a.p - b.p) - (x.p - y.p), 6) AS shift
    FROM changed c JOIN new_p a ON a.doc_id = c.doc_id AND a.label = c.new_label
    JOIN new_p b ON b.doc_id = c.doc_id AND b.term = a.term AND b.label = c.old_label
    JOIN old_p x ON x.doc_id = c.doc_id AND x.term = a.term AND x.label = c.new_label
    JOIN old_p y ON y.doc_id = c.doc_id AND y.term = a.term AND y.label = c.old_label
),
listed AS (SELECT doc_id, list(term ORDER BY shift DESC, term) AS terms FROM shifts WHERE shift > 0 GROUP BY doc_id)
SELECT c.doc_id, c.old_label, c.new_label, coalesce(l.terms[1:5], []) AS terms FROM changed c LEFT JOIN listed l USING (doc_id)
"""
