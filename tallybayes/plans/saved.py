"""Jobs over count models saved in the ``key<TAB>count`` text layout, and the text outputs.

Saved models come as a line table (model_id, shard, line_no, value): each shard of a saved
model is one text file and every line one row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators import scoring
from tallybayes.plans import inputs
from tallybayes.plans.classify import scores as classify_scores
from tallybayes.plans.workflow import run_stage, write_model
from tallybayes.sources import saved_model, storage, text_files

log = logging.getLogger(__name__)


def _entries(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    lines = inputs.model_lines(spark, data_dir)
    if model_id is not None:
        lines = lines.where(F.col("model_id") == F.lit(model_id))
    return saved_model.entries(lines)


def load_saved_model(spark: SparkSession, data_dir: str, model_id: int = 101) -> DataFrame:
    """(term, label, n) of one saved model; malformed lines are skipped and counted.

    The parse report (distinct, valid and skipped lines) is written beside the parsed term
    table and logged, so a damaged model is visible without failing the job.
    """
    out = storage.new_run_dir(spark, f"saved-model-{model_id}")
    lines = inputs.model_lines(spark, data_dir).where(F.col("model_id") == F.lit(model_id))
    report = run_stage(spark, f"{out}/parse_report", lambda: saved_model.parse_report(lines))
    for row in report.collect():
        log.info(
            "saved model %s: %s distinct lines, %s skipped as malformed",
            row["model_id"], row["n_lines"], row["n_skipped"],
        )
    return saved_model.term_counts(saved_model.entries(lines)).select("term", "label", "n")


def load_saved_model_statistics(
    spark: SparkSession, data_dir: str, model_id: int = 101
) -> DataFrame:
    """(label, n_tokens, n_docs, doc_total, n_labels, vocab_size) as stored in one model."""
    return saved_model.statistics(_entries(spark, data_dir, model_id)).drop("model_id")


def saved_model_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model_id, label, stored_tokens, term_tokens, n_terms, consistent) for every model."""
    ent = _entries(spark, data_dir)
    stored = ent.where(F.col("kind") == "tokens").groupBy("model_id", "label").agg(
        F.max("n").alias("stored_tokens")
    )
    from_terms = saved_model.term_counts(ent).groupBy("model_id", "label").agg(
        F.sum("n").cast("long").alias("term_tokens"), F.count(F.lit(1)).alias("n_terms")
    )
    both = stored.join(from_terms, ["model_id", "label"], "full").fillna(
        0, ["term_tokens", "n_terms"]
    )
    return both.select(
        "model_id",
        "label",
        "stored_tokens",
        "term_tokens",
        "n_terms",
        F.coalesce(F.col("stored_tokens") == F.col("term_tokens"), F.lit(False)).alias("consistent"),
    )


def saved_model_diff(
    spark: SparkSession, data_dir: str, model_a: int = 101, model_b: int = 303
) -> DataFrame:
    """(term, label, n_a, n_b) for term counts that differ between two saved models."""
    a = saved_model.term_counts(_entries(spark, data_dir, model_a)).select(
        "term", "label", F.col("n").alias("n_a")
    )
    b = saved_model.term_counts(_entries(spark, data_dir, model_b)).select(
        "term", "label", F.col("n").alias("n_b")
    )
    both = a.join(b, ["term", "label"], "full")
    return both.where(~F.col("n_a").eqNullSafe(F.col("n_b")))


def score_with_saved_model(spark: SparkSession, data_dir: str, model_id: int = 101) -> DataFrame:
    """(doc_id, label, log_score) of the lines to be scored under a saved model, written.

    The model is parsed and checked first; its stored statistics are used as they are.
    """
    model = saved_model.load_model(inputs.model_lines(spark, data_dir), model_id)
    out = storage.new_run_dir(spark, f"saved-model-scores-{model_id}")
    return run_stage(
        spark,
        f"{out}/scores",
        lambda: scoring.score_documents(
            model, inputs.test_terms(spark, data_dir), inputs.scored_classes(spark, data_dir)
        ),
    )


def save_model_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(value): the lines of the trained model written in the text layout.

    The model is built and saved once as tables; the label check and the text rendering
    then read the saved tables, so the training lines are counted only once.
    """
    out = storage.new_run_dir(spark, "model-text")
    model = write_model(spark, inputs.train_terms(spark, data_dir), f"{out}/tables")
    path = text_files.save_model(model, f"{out}/model", fmt="text")
    return storage.read_stage(spark, path, fmt="text")


def write_scores_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(value): the scores written as text lines in label, then doc_id order."""
    out = storage.new_run_dir(spark, "score-text")
    path = text_files.write_scores(classify_scores(spark, data_dir), f"{out}/scores", fmt="text")
    return storage.read_stage(spark, path, fmt="text")


# Reference SQL (DuckDB) for the jobs above, over the input tables registered as views.
_ENTRIES_SQL = r"""
WITH lines AS (SELECT DISTINCT ON (model_id, shard, line_no) model_id, shard, line_no, value FROM model_lines),
valid AS (
    SELECT model_id, regexp_extract(value, '^([^\t]+)\t([0-9]+)$', 1) AS key,
           TRY_CAST(regexp_extract(value, '^([^\t]+)\t([0-9]+)$', 2) AS BIGINT) AS n
    FROM lines WHERE regexp_full_match(value, '[^\t]+\t[0-9]+')
),
entries AS (
    SELECT model_id, n, key,
           CASE WHEN regexp_full_match(key, '[A-Za-z]CAT') THEN 'tokens'
                WHEN regexp_full_match(key, 'doc[A-Za-z]CAT') THEN 'docs'
                WHEN key = 'docTotal' THEN 'doc_total'
                WHEN key = 'labels' THEN 'labels'
                WHEN key = 'vocab' THEN 'vocab'
                WHEN key LIKE 'w%' AND length(key) >= 6 THEN 'term' END AS kind
    FROM valid WHERE n IS NOT NULL
),
terms AS (
    SELECT model_id, substring(key, 2, length(key) - 5) AS term, right(key, 4) AS label, n
    FROM entries WHERE kind = 'term'
),
totals AS (
    SELECT model_id, max(n) FILTER (WHERE kind = 'doc_total') AS doc_total,
           max(n) FILTER (WHERE kind = 'labels') AS n_labels, max(n) FILTER (WHERE kind = 'vocab') AS vocab_size
    FROM entries GROUP BY model_id
),
stats AS (
    SELECT t.model_id, t.key AS label, t.n AS n_tokens, coalesce(d.n, 0) AS n_docs,
           o.doc_total, o.n_labels, o.vocab_size
    FROM entries t
    LEFT JOIN (SELECT model_id, substring(key, 4, 4) AS label, max(n) AS n FROM entries WHERE kind = 'docs'
               GROUP BY ALL) d ON d.model_id = t.model_id AND d.label = t.key
    LEFT JOIN totals o ON o.model_id = t.model_id
    WHERE t.kind = 'tokens'
)"""

SAVED_TERM_COUNTS_SQL = f"""{_ENTRIES_SQL}
SELECT term, label, n FROM terms WHERE model_id = 101
"""

SAVED_STATISTICS_SQL = f"""{_ENTRIES_SQL}
SELECT label, n_tokens, n_docs, doc_total, n_labels, vocab_size FROM stats WHERE model_id = 101
"""

SAVED_CONSISTENCY_SQL = f"""{_ENTRIES_SQL},
by_terms AS (SELECT model_id, label, sum(n)::BIGINT AS term_tokens, count(*)::BIGINT AS n_terms
             FROM terms GROUP BY ALL),
stored AS (SELECT model_id, key AS label, max(n) AS stored_tokens FROM entries WHERE kind = 'tokens' GROUP BY ALL)
SELECT coalesce(s.model_id, b.model_id) AS model_id, coalesce(s.label, b.label) AS label, s.stored_tokens,
       coalesce(b.term_tokens, 0)::BIGINT AS term_tokens, coalesce(b.n_terms, 0)::BIGINT AS n_terms,
       coalesce(s.stored_tokens = b.term_tokens, false) AS consistent
FROM stored s FULL JOIN by_terms b ON s.model_id = b.model_id AND s.label = b.label
"""

SAVED_DIFF_SQL = f"""{_ENTRIES_SQL},
a AS (SELECT term, label, n FROM terms WHERE model_id = 101),
b AS (SELECT term, label, n FROM terms WHERE model_id = 303)
SELECT coalesce(a.term, b.term) AS term, coalesce(a.label, b.label) AS label, a.n AS n_a, b.n AS n_b
FROM a FULL JOIN b ON a.term = b.term AND a.label = b.label
WHERE a.n IS DISTINCT FROM b.n
"""

SAVED_MODEL_SCORES_SQL = f"""{_ENTRIES_SQL},
test_terms AS ({inputs.TEST_TERMS_SQL}),
classes AS (SELECT code AS label FROM topic_codes WHERE scored),
tot AS (SELECT * FROM totals WHERE model_id = 101),
ct AS (
    SELECT c.label, coalesce(s.n_tokens, 0) AS n_tokens, coalesce(s.n_docs, 0) AS n_docs,
           tot.doc_total, tot.vocab_size
    FROM classes c LEFT JOIN (SELECT * FROM stats WHERE model_id = 101) s USING (label) CROSS JOIN tot
),
pairs AS (
    SELECT tt.doc_id, ct.label, tt.tf, coalesce(tc.n, 0) AS n, ct.n_tokens, ct.n_docs, ct.doc_total, ct.vocab_size
    FROM test_terms tt CROSS JOIN ct
    LEFT JOIN (SELECT * FROM terms WHERE model_id = 101) tc ON tc.term = tt.term AND tc.label = ct.label
)
SELECT doc_id, label,
       CASE WHEN any_value(n_docs) = 0 THEN '-inf'::DOUBLE
            ELSE ln(any_value(n_docs) / any_value(doc_total))
                 + sum(tf * ln((n + 1) / (n_tokens + vocab_size))) END AS log_score
FROM pairs GROUP BY doc_id, label
"""

MODEL_TEXT_SQL = f"""
WITH {inputs.MODEL_CTES_SQL}
SELECT label || chr(9) || n_tokens::VARCHAR AS value FROM class_stats
UNION ALL SELECT 'doc' || label || chr(9) || n_docs::VARCHAR FROM class_stats
UNION ALL SELECT 'docTotal' || chr(9) || doc_total::VARCHAR FROM totals
UNION ALL SELECT 'labels' || chr(9) || n_labels::VARCHAR FROM totals
UNION ALL SELECT 'vocab' || chr(9) || vocab_size::VARCHAR FROM totals
UNION ALL SELECT 'w' || term || label || chr(9) || n::VARCHAR FROM term_class
"""
