"""Loading the input tables of a data folder as the jobs need them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tallybayes.operators import counts
from tallybayes.sources import lines


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def train_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.read_lines(spark, table_path(data_dir, "train_lines"))


def score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.read_lines(spark, table_path(data_dir, "score_lines"))


def topic_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.read_topic_codes(spark, table_path(data_dir, "topic_codes"))


def model_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.read_model_lines(spark, table_path(data_dir, "model_lines"))


def train_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.documents(train_lines(spark, data_dir))


def score_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.documents(score_lines(spark, data_dir))


def train_facts(spark: SparkSession, data_dir: str, *facts: str | Column) -> DataFrame:
    return lines.document_facts(train_lines(spark, data_dir), *facts)


def score_facts(spark: SparkSession, data_dir: str, *facts: str | Column) -> DataFrame:
    return lines.document_facts(score_lines(spark, data_dir), *facts)


def scored_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.scored_classes(topic_codes(spark, data_dir))


def train_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.train_term_counts(train_docs(spark, data_dir))


def test_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.scoring_term_counts(score_docs(spark, data_dir))


# Reference SQL (DuckDB dialect) stating the same document, term and model definitions
# row by row. Tests run it over the input tables registered as views under their own names
# and compare it with the Spark jobs. The whitespace class is spelled out because DuckDB's
# \s leaves out the vertical tab.
_WS = r"[ \t\n\x0B\f\r]"
_NON_WS = r"[^ \t\n\x0B\f\r]"

DOCUMENTS_SQL = f"""
WITH kept AS (
    SELECT DISTINCT line_id, file_path, line_no, value, filed_at, landed_at
    FROM {{table}} WHERE value <> ''
)
SELECT line_id AS doc_id, file_path, line_no,
       regexp_extract(value, '^({_NON_WS}*)', 1) AS header,
       regexp_extract_all(regexp_extract(value, '^({_NON_WS}*)', 1), '[A-Za-z]CAT') AS labels,
       regexp_replace(value, '^{_NON_WS}*{_WS}*', '') AS text,
       filed_at, landed_at
FROM kept
"""

TERMS_OF_TEXT_SQL = (
    f"list_filter(regexp_split_to_array(regexp_replace(text, '[^A-Za-z0-9 \\t\\n\\x0B\\f\\r]', '', 'g'), "
    f"'{_WS}+'), lambda x: x <> '')"
)

TRAIN_TERMS_SQL = f"""
WITH docs AS ({DOCUMENTS_SQL.format(table='train_lines')}),
per_label AS (SELECT doc_id, unnest(labels) AS label, {TERMS_OF_TEXT_SQL} AS terms FROM docs),
occ AS (SELECT doc_id, label, unnest(terms) AS term FROM per_label)
SELECT doc_id, label, term, count(*)::BIGINT AS tf FROM occ GROUP BY doc_id, label, term
"""

TEST_TERMS_SQL = f"""
WITH docs AS ({DOCUMENTS_SQL.format(table='score_lines')}),
occ AS (SELECT doc_id, unnest({TERMS_OF_TEXT_SQL}) AS term FROM docs)
SELECT doc_id, term, count(*)::BIGINT AS tf FROM occ GROUP BY doc_id, term
"""

# The count model: term_class, class_stats and totals as common table expressions.
MODEL_CTES_SQL = f"""
train_terms AS ({TRAIN_TERMS_SQL}),
term_class AS (SELECT term, label, sum(tf)::BIGINT AS n FROM train_terms GROUP BY term, label),
class_stats AS (
    SELECT t.label, t.n_tokens, d.n_docs
    FROM (SELECT label, sum(n)::BIGINT AS n_tokens FROM term_class GROUP BY label) t
    JOIN (SELECT label, count(DISTINCT doc_id)::BIGINT AS n_docs FROM train_terms GROUP BY label) d
      USING (label)
),
totals AS (
    SELECT (SELECT sum(n_docs)::BIGINT FROM class_stats) AS doc_total,
           (SELECT count(*)::BIGINT FROM class_stats) AS n_labels,
           (SELECT count(DISTINCT term)::BIGINT FROM term_class) AS vocab_size
),
classes AS (SELECT code AS label FROM topic_codes WHERE scored),
class_table AS (
    SELECT c.label, coalesce(s.n_tokens, 0)::BIGINT AS n_tokens, coalesce(s.n_docs, 0)::BIGINT AS n_docs,
           t.doc_total, t.vocab_size
    FROM classes c LEFT JOIN class_stats s USING (label) CROSS JOIN totals t
)"""

TRAIN_DOCS_SQL = DOCUMENTS_SQL.format(table="train_lines")
SCORE_DOCS_SQL = DOCUMENTS_SQL.format(table="score_lines")

# Whitespace-separated tokens of a body, empty strings at the edges removed.
TOKENS_OF_TEXT_SQL = f"list_filter(regexp_split_to_array(text, '{_WS}+'), lambda x: x <> '')"

# The same per-label counting over the lines to be scored (true labels kept).
SCORE_TERMS_BY_LABEL_SQL = TRAIN_TERMS_SQL.replace("train_lines", "score_lines")

# Model entries in long form: (kind, term, label, n).
MODEL_LONG_FORM_SQL = f"""
WITH {MODEL_CTES_SQL}
SELECT 'term' AS kind, term, label, n FROM term_class
UNION ALL SELECT 'tokens', NULL, label, n_tokens FROM class_stats
UNION ALL SELECT 'docs', NULL, label, n_docs FROM class_stats
UNION ALL SELECT 'doc_total', NULL, NULL, doc_total FROM totals
UNION ALL SELECT 'labels', NULL, NULL, n_labels FROM totals
UNION ALL SELECT 'vocab', NULL, NULL, vocab_size FROM totals
"""
