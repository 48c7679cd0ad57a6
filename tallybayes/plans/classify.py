"""Jobs that score the lines to be scored against the model of the training lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators import counts, scoring
from tallybayes.operators.model import vocabulary
from tallybayes.operators.numbering import number_rows
from tallybayes.plans import inputs
from tallybayes.plans.training import fitted_model
from tallybayes.plans.workflow import (
    read_model,
    run_stage,
    train_and_score as run_workflow,
    write_model,
)
from tallybayes.sources import storage


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, label, log_score) for every scoring document and scored class (lazy plan)."""
    return scoring.score_documents(
        fitted_model(spark, data_dir),
        inputs.test_terms(spark, data_dir),
        inputs.scored_classes(spark, data_dir),
    )


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, label, log_score): the best scored class of each scoring document."""
    return scoring.predict(scores(spark, data_dir))


def join_model_and_test_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, counts, postings): saved model counts beside test postings, every term of
    either side.

    Writes the model, the test terms, the term groups (row per test term or model-only term)
    and the class statistics the scoring stage reads, then presents the groups nested.
    """
    out = storage.new_run_dir(spark, "term-groups")
    train_terms = run_stage(spark, f"{out}/train_terms", lambda: inputs.train_terms(spark, data_dir))
    write_model(spark, train_terms, f"{out}/model")
    model = read_model(spark, f"{out}/model")
    test_terms = run_stage(spark, f"{out}/test_terms", lambda: inputs.test_terms(spark, data_dir))
    groups = run_stage(spark, f"{out}/term_groups", lambda: scoring.term_groups(model, test_terms))
    return scoring.nest_term_groups(groups)


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every scoring document against every scored class, written sorted by
    label and doc_id from the term groups and model statistics."""
    return train_and_score(spark, data_dir)


def train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole workflow from raw lines to the written scores, every stage kept."""
    out = storage.new_run_dir(spark, "train-and-score")
    return run_workflow(
        spark,
        inputs.train_lines(spark, data_dir),
        inputs.score_lines(spark, data_dir),
        inputs.scored_classes(spark, data_dir),
        out,
    )


def resume_train_and_score(
    spark: SparkSession, data_dir: str, stop_after: str = "test_terms"
) -> DataFrame:
    """The workflow run in two parts into one output folder: the first run stops after
    ``stop_after``; the second, started with the same arguments, skips the stages already
    published and finishes. Its scores equal an uninterrupted run's."""
    out = storage.new_run_dir(spark, "train-and-score")
    args = (
        inputs.train_lines(spark, data_dir),
        inputs.score_lines(spark, data_dir),
        inputs.scored_classes(spark, data_dir),
        out,
    )
    run_workflow(spark, *args, stop_after=stop_after)
    return run_workflow(spark, *args)


def predict_best_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions(spark, data_dir)


def posterior_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.posteriors(scores(spark, data_dir))


def low_margin_documents(spark: SparkSession, data_dir: str, max_margin: float = 1.0) -> DataFrame:
    return scoring.low_margin(scores(spark, data_dir), max_margin)


def sort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position, label, doc_id, log_score): scores numbered in label, then doc_id order."""
    numbered = number_rows(scores(spark, data_dir), ["label", "doc_id"], "position")
    return numbered.select("position", "label", "doc_id", "log_score")


def score_all_trained_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores against every trained label, scored or not."""
    return scoring.score_documents(fitted_model(spark, data_dir), inputs.test_terms(spark, data_dir))


def score_documents_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of labelled documents with the likelihood counted once per label occurrence."""
    docs = inputs.score_docs(spark, data_dir)
    return scoring.score_documents(
        fitted_model(spark, data_dir),
        counts.scoring_term_counts(docs),
        inputs.scored_classes(spark, data_dir),
        doc_weights=counts.label_multiplicity(docs),
    )


def lookup_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.lookup_term_counts(
        fitted_model(spark, data_dir),
        inputs.test_terms(spark, data_dir),
        inputs.scored_classes(spark, data_dir),
    )


def term_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.term_contributions(
        fitted_model(spark, data_dir),
        inputs.test_terms(spark, data_dir),
        inputs.scored_classes(spark, data_dir),
    )


def term_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.term_likelihoods(
        fitted_model(spark, data_dir),
        inputs.test_terms(spark, data_dir),
        inputs.scored_classes(spark, data_dir),
    )


def unseen_term_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, n_unseen, share): how much of each document the model never saw."""
    vocab = vocabulary(fitted_model(spark, data_dir).term_class).select(
        "term", F.lit(True).alias("_seen")
    )
    tt = inputs.test_terms(spark, data_dir).join(vocab, "term", "left")
    unseen = F.when(F.col("_seen").isNull(), F.col("tf")).otherwise(F.lit(0))
    per = tt.groupBy("doc_id").agg(
        F.sum("tf").alias("n_tokens"), F.sum(unseen).cast("long").alias("n_unseen")
    )
    return per.select("doc_id", "n_tokens", "n_unseen", (F.col("n_unseen") / F.col("n_tokens")).alias("share"))


def vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: distinct terms only in training, only in test, in both, and test token counts."""
    train_vocab = vocabulary(fitted_model(spark, data_dir).term_class).select(
        "term", F.lit(True).alias("_in_train")
    )
    test_vocab = inputs.test_terms(spark, data_dir).groupBy("term").agg(F.sum("tf").alias("_tf"))
    both = train_vocab.join(test_vocab, "term", "full")
    in_train = F.col("_in_train").isNotNull()
    in_test = F.col("_tf").isNotNull()
    return both.agg(
        F.count(F.when(in_train & ~in_test, 1)).alias("model_only"),
        F.count(F.when(in_test & ~in_train, 1)).alias("test_only"),
        F.count(F.when(in_train & in_test, 1)).alias("both"),
        F.coalesce(F.sum(F.when(in_test & ~in_train, F.col("_tf"))), F.lit(0)).cast("long").alias("unseen_tokens"),
        F.coalesce(F.sum("_tf"), F.lit(0)).cast("long").alias("test_tokens"),
    )



# Reference SQL (DuckDB) for the jobs above, over the input tables registered as views under
# their own names. Scores are written in the dense form: every test term meets every class.
def _scores_sql(class_source: str = "class_table", weighted: bool = False) -> str:
    docs = ""
    weight = "1"
    if weighted:
        docs = f""",
weights AS (SELECT doc_id, len(labels) AS k FROM ({inputs.SCORE_DOCS_SQL}) d WHERE len(labels) > 0)"""
        weight = "any_value(w.k)"
    join_w = "JOIN weights w USING (doc_id)" if weighted else ""
    return f"""
WITH {inputs.MODEL_CTES_SQL},
test_terms AS ({inputs.TEST_TERMS_SQL}),
all_labels AS (
    SELECT s.label, s.n_tokens, s.n_docs, t.doc_total, t.vocab_size FROM class_stats s CROSS JOIN totals t
){docs},
pairs AS (
    SELECT tt.doc_id, ct.label, tt.tf, coalesce(tc.n, 0) AS n, ct.n_tokens, ct.n_docs,
           ct.doc_total, ct.vocab_size
    FROM test_terms tt CROSS JOIN {class_source} ct
    LEFT JOIN term_class tc ON tc.term = tt.term AND tc.label = ct.label
)
SELECT p.doc_id, p.label,
       CASE WHEN any_value(p.n_docs) = 0 THEN '-inf'::DOUBLE
            ELSE ln(any_value(p.n_docs) / any_value(p.doc_total))
                 + {weight} * sum(p.tf * ln((p.n + 1) / (p.n_tokens + p.vocab_size))) END AS log_score
FROM pairs p {join_w} GROUP BY p.doc_id, p.label
"""


NAIVE_BAYES_SCORES_SQL = _scores_sql()

ALL_TRAINED_LABEL_SCORES_SQL = _scores_sql("all_labels")

LABEL_WEIGHTED_SCORES_SQL = _scores_sql(weighted=True)

SORTED_SCORES_SQL = f"""
SELECT row_number() OVER (ORDER BY label, doc_id) AS position, label, doc_id, log_score
FROM ({NAIVE_BAYES_SCORES_SQL}) s
"""

BEST_CLASS_SQL = f"""
WITH s AS ({NAIVE_BAYES_SCORES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY log_score DESC, label) AS rk FROM s)
SELECT doc_id, label, log_score FROM r WHERE rk = 1
"""

POSTERIORS_SQL = f"""
WITH s AS ({NAIVE_BAYES_SCORES_SQL}),
m AS (SELECT *, max(log_score) OVER (PARTITION BY doc_id) AS top FROM s),
e AS (SELECT doc_id, label, CASE WHEN log_score = '-inf'::DOUBLE THEN 0.0 ELSE exp(log_score - top) END AS w FROM m)
SELECT doc_id, label, w / sum(w) OVER (PARTITION BY doc_id) AS posterior FROM e
"""

LOW_MARGIN_SQL = f"""
WITH s AS ({NAIVE_BAYES_SCORES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY log_score DESC, label) AS rk FROM s),
b AS (SELECT doc_id, label AS best_label, log_score AS best FROM r WHERE rk = 1),
c AS (SELECT doc_id, label AS second_label, log_score AS second FROM r WHERE rk = 2)
SELECT doc_id, best_label, second_label, best - second AS margin
FROM b JOIN c USING (doc_id)
WHERE second <> '-inf'::DOUBLE AND best - second <= 1.0
"""

LOOKUP_TERM_COUNTS_SQL = f"""
WITH {inputs.MODEL_CTES_SQL},
test_terms AS ({inputs.TEST_TERMS_SQL})
SELECT tt.doc_id, tt.term, c.label, tt.tf, coalesce(tc.n, 0)::BIGINT AS n
FROM test_terms tt CROSS JOIN classes c
LEFT JOIN term_class tc ON tc.term = tt.term AND tc.label = c.label
"""

TERM_CONTRIBUTIONS_SQL = f"""
WITH {inputs.MODEL_CTES_SQL},
test_terms AS ({inputs.TEST_TERMS_SQL})
SELECT tt.doc_id, ct.label, tt.term, tt.tf,
       tt.tf * ln((coalesce(tc.n, 0) + 1) / (ct.n_tokens + ct.vocab_size)) AS contribution
FROM test_terms tt CROSS JOIN class_table ct
LEFT JOIN term_class tc ON tc.term = tt.term AND tc.label = ct.label
"""

TERM_LIKELIHOODS_SQL = f"""
WITH {inputs.MODEL_CTES_SQL},
terms AS (SELECT DISTINCT term FROM ({inputs.TEST_TERMS_SQL}) t)
SELECT x.term, ct.label, coalesce(tc.n, 0)::BIGINT AS n,
       ln((coalesce(tc.n, 0) + 1) / (ct.n_tokens + ct.vocab_size)) AS log_likelihood
FROM terms x CROSS JOIN class_table ct
LEFT JOIN term_class tc ON tc.term = x.term AND tc.label = ct.label
"""

UNSEEN_TERM_SHARE_SQL = f"""
WITH {inputs.MODEL_CTES_SQL},
test_terms AS ({inputs.TEST_TERMS_SQL}),
vocab AS (SELECT DISTINCT term FROM term_class)
SELECT doc_id, sum(tf)::BIGINT AS n_tokens,
       sum(CASE WHEN v.term IS NULL THEN tf ELSE 0 END)::BIGINT AS n_unseen,
       sum(CASE WHEN v.term IS NULL THEN tf ELSE 0 END) / sum(tf) AS share
FROM test_terms LEFT JOIN vocab v USING (term) GROUP BY doc_id
"""

VOCABULARY_OVERLAP_SQL = f"""
WITH {inputs.MODEL_CTES_SQL},
test_terms AS ({inputs.TEST_TERMS_SQL}),
a AS (SELECT DISTINCT term FROM term_class),
b AS (SELECT term, sum(tf) AS tf FROM test_terms GROUP BY term),
j AS (SELECT a.term AS ta, b.term AS tb, b.tf FROM a FULL JOIN b ON a.term = b.term)
SELECT count(*) FILTER (WHERE tb IS NULL)::BIGINT AS model_only,
       count(*) FILTER (WHERE ta IS NULL)::BIGINT AS test_only,
       count(*) FILTER (WHERE ta IS NOT NULL AND tb IS NOT NULL)::BIGINT AS both,
       coalesce(sum(tf) FILTER (WHERE ta IS NULL), 0)::BIGINT AS unseen_tokens,
       coalesce(sum(tf), 0)::BIGINT AS test_tokens
FROM j
"""

TERM_GROUPS_SQL = f"""
WITH {inputs.MODEL_CTES_SQL},
test_terms AS ({inputs.TEST_TERMS_SQL}),
m AS (SELECT term, map_from_entries(list(struct_pack(k := label, v := n))) AS counts FROM term_class GROUP BY term),
p AS (SELECT term, list(struct_pack(doc_id := doc_id, tf := tf) ORDER BY doc_id) AS postings FROM test_terms GROUP BY term)
SELECT coalesce(m.term, p.term) AS term,
       coalesce(m.counts, MAP {{}}::MAP(VARCHAR, BIGINT)) AS counts,
       coalesce(p.postings, []) AS postings
FROM m FULL JOIN p ON m.term = p.term
"""
