"""Jobs over the training lines: documents, term counts, the count model and its views.

Each job takes a Spark session and the folder holding the input tables and returns a
DataFrame. Jobs that the workflow relies on write their output to a fresh folder under the
cluster's shared folder and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallybayes.functions import text
from tallybayes.functions import time as utc
from tallybayes.operators import counts, model as model_ops
from tallybayes.operators.model import CountModel
from tallybayes.operators.numbering import number_rows
from tallybayes.operators.ranking import top_k
from tallybayes.plans import inputs
from tallybayes.plans.workflow import fit_and_save, run_stage, write_model
from tallybayes.sources import lines as line_source
from tallybayes.sources import storage


def fitted_model(spark: SparkSession, data_dir: str) -> CountModel:
    """The count model over all training lines, saved once under the shared folder.

    The model feeds several branches of every scoring plan (term counts, class statistics,
    vocabulary size); saving it means the training lines are tokenized and counted once.
    """
    return fit_and_save(spark, inputs.train_terms(spark, data_dir))


def ingest_story_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training lines read with their declared schema, copies dropped, written as documents."""
    out = storage.new_run_dir(spark, "documents")
    return run_stage(spark, f"{out}/documents", lambda: inputs.train_docs(spark, data_dir))


def count_training_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, label, term, tf), written as the table that model building reads."""
    out = storage.new_run_dir(spark, "train-terms")
    return run_stage(spark, f"{out}/train_terms", lambda: inputs.train_terms(spark, data_dir))


def build_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count model in long form, built from the written training term counts."""
    out = storage.new_run_dir(spark, "model")
    train_terms = run_stage(
        spark, f"{out}/train_terms", lambda: inputs.train_terms(spark, data_dir)
    )
    return write_model(spark, train_terms, f"{out}/model").long_form()


def count_scoring_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, term, tf) of the lines to be scored, written as the test term table."""
    out = storage.new_run_dir(spark, "test-terms")
    return run_stage(spark, f"{out}/test_terms", lambda: inputs.test_terms(spark, data_dir))


def scoring_term_counts_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, label, term, tf) of the lines to be scored, once per true label."""
    return counts.train_term_counts(inputs.score_docs(spark, data_dir))


def clean_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, pos, term): every surviving term of every training document, in text order."""
    return counts.cleaned_terms(inputs.train_docs(spark, data_dir))


def number_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, doc_no): non-empty distinct lines numbered 1..n by file path, then line."""
    kept = line_source.distinct_lines(
        inputs.train_lines(spark, data_dir).where(F.col("value") != "")
    ).select("line_id", "file_path", "line_no")
    numbered = number_rows(kept, ["file_path", "line_no", "line_id"], "doc_no")
    return numbered.select("line_id", "doc_no")


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, total): each training term and its count over all labels."""
    return model_ops.vocabulary(fitted_model(spark, data_dir).term_class)


def doc_label_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, label, n_terms): document-label pairs and their distinct term counts."""
    return counts.doc_label_sizes(inputs.train_terms(spark, data_dir))


def model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trained label's statistics with the corpus totals on each row."""
    return model_ops.model_summary(fitted_model(spark, data_dir))


def class_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model statistics of each scored class, zeros for classes never trained."""
    return model_ops.class_table(
        fitted_model(spark, data_dir), inputs.scored_classes(spark, data_dir)
    )


def class_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, prior, log_prior) of each scored class."""
    return model_ops.class_priors(
        fitted_model(spark, data_dir), inputs.scored_classes(spark, data_dir)
    )


def top_terms_per_class(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """(label, rank, term, n): each trained label's k most frequent terms.

    Ranking with a row-number filter lets Spark cut each label to k rows inside every map
    task before the shuffle (a partial window group limit), so a label holding most of the
    corpus never sends all its terms to one task.
    """
    tc = fitted_model(spark, data_dir).term_class
    ranked = top_k(tc, ["label"], [F.col("n").desc(), F.col("term").asc()], k)
    return ranked.select("label", "rank", "term", "n")


def discriminative_terms(
    spark: SparkSession, data_dir: str, k: int = 20, min_count: int = 5
) -> DataFrame:
    """(label, rank, term, log_ratio): terms most typical of a scored class against all
    other trained labels pooled, each with at least ``min_count`` occurrences in the class."""
    model = fitted_model(spark, data_dir)
    classes = inputs.scored_classes(spark, data_dir)
    grand_tokens = model.class_stats.agg(F.sum("n_tokens").alias("_all_tokens"))
    stats = (
        model.class_stats.join(F.broadcast(classes), "label")
        .crossJoin(F.broadcast(model.totals.select("vocab_size")))
        .crossJoin(F.broadcast(grand_tokens))
    )
    term_totals = model_ops.vocabulary(model.term_class)
    cand = (
        model.term_class.where(F.col("n") >= min_count)
        .join(F.broadcast(stats), "label")
        .join(term_totals, "term")
    )
    p = (F.col("n") + 1) / (F.col("n_tokens") + F.col("vocab_size"))
    q = (F.col("total") - F.col("n") + 1) / (
        F.col("_all_tokens") - F.col("n_tokens") + F.col("vocab_size")
    )
    scored = cand.select("label", "term", F.log(p / q).alias("log_ratio"))
    ranked = top_k(scored, ["label"], [F.col("log_ratio").desc(), F.col("term").asc()], k)
    return ranked.select("label", "rank", "term", "log_ratio")


def doc_length_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, n_docs, min_terms, max_terms, avg_terms) over training documents with terms."""
    lengths = inputs.train_facts(
        spark, data_dir, F.array_distinct("labels").alias("labels"), F.size(text.terms("text")).alias("len")
    ).where("len > 0")
    per_label = lengths.select(F.explode("labels").alias("label"), "len")
    return per_label.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.min("len").cast("long").alias("min_terms"),
        F.max("len").cast("long").alias("max_terms"),
        F.avg("len").alias("avg_terms"),
    )


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label_a, label_b, n_docs): pairs of different labels given to the same story.

    A header holds few labels, so the pairs of one document are formed inside its row.
    """
    labs = inputs.train_facts(spark, data_dir, F.array_sort(F.array_distinct("labels")).alias("l"))
    a = labs.where(F.size("l") > 1).select("l", F.posexplode("l").alias("i", "label_a"))
    pairs = a.select("label_a", F.explode(F.slice("l", F.col("i") + 2, F.size("l"))).alias("label_b"))
    return pairs.groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("n_docs"))


def class_priors_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """(month, label, n_docs, prior): each trained label's share of documents per landing month."""
    labelled = inputs.train_facts(
        spark,
        data_dir,
        utc.utc_month("landed_at").alias("month"),
        F.array_distinct("labels").alias("labels"),
        F.size(text.terms("text")).alias("len"),
    ).where("len > 0")
    per = labelled.select("month", F.explode("labels").alias("label")).groupBy("month", "label").agg(
        F.count(F.lit(1)).alias("n_docs")
    )
    w = Window.partitionBy("month")
    return per.select("month", "label", "n_docs", (F.col("n_docs") / F.sum("n_docs").over(w)).alias("prior"))


def model_for_landing_window(
    spark: SparkSession,
    data_dir: str,
    start: str = "2026-03-01 00:00",
    end: str = "2026-04-01 00:00",
) -> DataFrame:
    """The count model, long form, over training lines landed in [start, end) UTC only.

    The landing-time filter is pushed into the Parquet scan, so row groups outside the
    period are skipped by their statistics.
    """
    lines = inputs.train_lines(spark, data_dir).where(
        (F.col("landed_at") >= utc.utc_instant(start)) & (F.col("landed_at") < utc.utc_instant(end))
    )
    terms = counts.train_term_counts(line_source.documents(lines))
    return fit_and_save(spark, terms, "window-model").long_form()


# Reference SQL (DuckDB) for the jobs above, over the input tables registered as views under
# their own names. Tests compare each job with its statement.
INGEST_STORY_LINES_SQL = inputs.TRAIN_DOCS_SQL

NUMBER_DOCUMENTS_SQL = """
SELECT line_id, row_number() OVER (ORDER BY file_path, line_no, line_id) AS doc_no
FROM (SELECT DISTINCT line_id, file_path, line_no FROM train_lines WHERE value <> '')
"""

CLEAN_TERMS_SQL = f"""
WITH docs AS ({inputs.TRAIN_DOCS_SQL}),
toks AS (SELECT doc_id, {inputs.TOKENS_OF_TEXT_SQL} AS t FROM docs),
occ AS (SELECT doc_id, unnest(generate_series(1, len(t))) AS pos, unnest(t) AS token FROM toks)
SELECT doc_id, pos::BIGINT AS pos, regexp_replace(token, '[^A-Za-z0-9]', '', 'g') AS term
FROM occ WHERE regexp_replace(token, '[^A-Za-z0-9]', '', 'g') <> ''
"""

TRAIN_TERM_COUNTS_SQL = inputs.TRAIN_TERMS_SQL

COUNT_MODEL_SQL = inputs.MODEL_LONG_FORM_SQL

TEST_TERM_COUNTS_SQL = inputs.TEST_TERMS_SQL

SCORING_TERM_COUNTS_BY_LABEL_SQL = inputs.SCORE_TERMS_BY_LABEL_SQL

VOCABULARY_SQL = f"""
WITH {inputs.MODEL_CTES_SQL}
SELECT term, sum(n)::BIGINT AS total FROM term_class GROUP BY term
"""

DOC_LABEL_SIZES_SQL = f"""
WITH train_terms AS ({inputs.TRAIN_TERMS_SQL})
SELECT doc_id, label, count(*)::BIGINT AS n_terms FROM train_terms GROUP BY doc_id, label
"""

MODEL_SUMMARY_SQL = f"""
WITH {inputs.MODEL_CTES_SQL}
SELECT s.label, s.n_tokens, s.n_docs, t.doc_total, t.n_labels, t.vocab_size
FROM class_stats s CROSS JOIN totals t
"""

CLASS_TABLE_SQL = f"""
WITH {inputs.MODEL_CTES_SQL}
SELECT label, n_tokens, n_docs, doc_total, vocab_size FROM class_table
"""

CLASS_PRIORS_SQL = f"""
WITH {inputs.MODEL_CTES_SQL}
SELECT label, n_docs / doc_total AS prior,
       CASE WHEN n_docs = 0 THEN '-inf'::DOUBLE ELSE ln(n_docs / doc_total) END AS log_prior
FROM class_table
"""

TOP_TERMS_PER_CLASS_SQL = f"""
WITH {inputs.MODEL_CTES_SQL},
ranked AS (SELECT label, term, n, row_number() OVER (PARTITION BY label ORDER BY n DESC, term) AS rank
           FROM term_class)
SELECT label, rank::INTEGER AS rank, term, n FROM ranked WHERE rank <= 20
"""

DISCRIMINATIVE_TERMS_SQL = f"""
WITH {inputs.MODEL_CTES_SQL},
vocab AS (SELECT term, sum(n) AS total FROM term_class GROUP BY term),
all_tokens AS (SELECT sum(n_tokens) AS m_all FROM class_stats),
cand AS (
    SELECT tc.label, tc.term,
           ln(((tc.n + 1) / (s.n_tokens + t.vocab_size))
              / ((v.total - tc.n + 1) / (a.m_all - s.n_tokens + t.vocab_size))) AS log_ratio
    FROM term_class tc JOIN class_stats s USING (label) JOIN vocab v USING (term)
    CROSS JOIN totals t CROSS JOIN all_tokens a
    WHERE tc.n >= 5 AND tc.label IN (SELECT label FROM classes)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY log_ratio DESC, term) AS rank FROM cand)
SELECT label, rank::INTEGER AS rank, term, log_ratio FROM ranked WHERE rank <= 20
"""

DOC_LENGTH_BY_CLASS_SQL = f"""
WITH docs AS ({inputs.TRAIN_DOCS_SQL}),
lens AS (SELECT doc_id, list_distinct(labels) AS labels, len({inputs.TERMS_OF_TEXT_SQL}) AS len FROM docs),
per AS (SELECT doc_id, unnest(labels) AS label, len FROM lens WHERE len > 0)
SELECT label, count(*)::BIGINT AS n_docs, min(len)::BIGINT AS min_terms, max(len)::BIGINT AS max_terms,
       avg(len)::DOUBLE AS avg_terms
FROM per GROUP BY label
"""

LABEL_COOCCURRENCE_SQL = f"""
WITH docs AS ({inputs.TRAIN_DOCS_SQL}),
per AS (SELECT DISTINCT doc_id, unnest(labels) AS label FROM docs)
SELECT a.label AS label_a, b.label AS label_b, count(*)::BIGINT AS n_docs
FROM per a JOIN per b ON a.doc_id = b.doc_id AND a.label < b.label
GROUP BY a.label, b.label
"""

CLASS_PRIORS_BY_MONTH_SQL = f"""
WITH docs AS ({inputs.TRAIN_DOCS_SQL}),
per AS (
    SELECT DISTINCT doc_id, strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m') AS month, unnest(labels) AS label
    FROM docs WHERE len({inputs.TERMS_OF_TEXT_SQL}) > 0
),
counted AS (SELECT month, label, count(*)::BIGINT AS n_docs FROM per GROUP BY month, label)
SELECT month, label, n_docs, n_docs / sum(n_docs) OVER (PARTITION BY month) AS prior FROM counted
"""

MODEL_FOR_LANDING_WINDOW_SQL = inputs.MODEL_LONG_FORM_SQL.replace(
    "FROM train_lines WHERE value <> ''",
    "FROM train_lines WHERE value <> '' AND landed_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'"
    " AND landed_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'",
)
