"""Jobs that profile and check the landed lines before and beside training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators import profiling
from tallybayes.plans import inputs
from tallybayes.plans.workflow import run_stage
from tallybayes.sources import storage


def header_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(code, n_docs, is_label, known) for every code written in training headers."""
    return profiling.header_codes(
        inputs.train_facts(spark, data_dir, "header"), inputs.topic_codes(spark, data_dir)
    )


def corpus_profile_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct lines, empty and labelled lines and landing period of each file."""
    return profiling.file_profile(inputs.train_lines(spark, data_dir))


def duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(first_line_id, n_lines, line_ids) of line texts repeated at different positions."""
    return profiling.duplicate_texts(inputs.train_lines(spark, data_dir))


def train_score_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, train_doc_id, n_matches): scoring documents whose text is also training text."""
    digest = F.when(F.col("text") != "", profiling.digest("text")).alias("digest")
    return profiling.text_overlap(
        inputs.score_facts(spark, data_dir, digest), inputs.train_facts(spark, data_dir, digest)
    )


def redelivered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, file_path, line_no, n_copies) of lines delivered more than once."""
    return profiling.redelivered(inputs.train_lines(spark, data_dir))


def late_lines(spark: SparkSession, data_dir: str, max_delay_hours: float = 24.0) -> DataFrame:
    """(line_id, file_path, delay_seconds) of lines landed over ``max_delay_hours`` after filing."""
    return profiling.late(inputs.train_lines(spark, data_dir), int(max_delay_hours * 3600))


def validate_story_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, file_path, line_no, reason) of training lines that cannot train the model.

    The checked lines are written once; the rejected ones, with their reason, go to a
    quarantine table and the accepted ones to a table that training can read instead of the
    raw lines. Both are read back from the same written check, so they never disagree.
    """
    out = storage.new_run_dir(spark, "validated-lines")
    checked = run_stage(
        spark,
        f"{out}/checked",
        lambda: profiling.validate(inputs.train_lines(spark, data_dir)),
    )
    run_stage(
        spark,
        f"{out}/accepted",
        lambda: checked.where(F.col("reason").isNull()).drop("reason"),
    )
    quarantine = run_stage(
        spark,
        f"{out}/quarantine",
        lambda: checked.where(F.col("reason").isNotNull()).select(
            "line_id", "file_path", "line_no", "reason"
        ),
    )
    return quarantine


# Reference SQL (DuckDB) for the jobs above, over the input tables registered as views.
_BLANK = r"regexp_full_match(value, '[ \t\n\x0B\f\r]*')"
_HEADER = r"regexp_extract(value, '^([^ \t\n\x0B\f\r]*)', 1)"

HEADER_CODES_SQL = f"""
WITH docs AS ({inputs.TRAIN_DOCS_SQL}),
pieces AS (
    SELECT DISTINCT doc_id, unnest(list_filter(regexp_split_to_array(header, '[,;]'), lambda x: x <> '')) AS code
    FROM docs
)
SELECT code, count(*)::BIGINT AS n_docs, regexp_full_match(code, '[A-Za-z]CAT') AS is_label,
       code IN (SELECT code FROM topic_codes) AS known
FROM pieces GROUP BY code
"""

FILE_PROFILE_SQL = f"""
WITH lines AS (SELECT DISTINCT line_id, file_path, value FROM train_lines)
SELECT r.file_path, r.n_rows, l.n_lines, l.n_empty, l.n_labelled, r.first_landed, r.last_landed
FROM (SELECT file_path, count(*)::BIGINT AS n_rows, min(landed_at) AS first_landed, max(landed_at) AS last_landed
      FROM train_lines GROUP BY file_path) r
JOIN (SELECT file_path, count(*)::BIGINT AS n_lines,
             count(*) FILTER (WHERE {_BLANK})::BIGINT AS n_empty,
             count(*) FILTER (WHERE len(regexp_extract_all({_HEADER}, '[A-Za-z]CAT')) > 0)::BIGINT AS n_labelled
      FROM lines GROUP BY file_path) l USING (file_path)
"""

DUPLICATE_TEXTS_SQL = f"""
WITH lines AS (SELECT DISTINCT line_id, value FROM train_lines WHERE NOT {_BLANK})
SELECT min(line_id) AS first_line_id, count(*)::BIGINT AS n_lines, list(line_id ORDER BY line_id) AS line_ids
FROM lines GROUP BY value HAVING count(*) > 1
"""

TEXT_OVERLAP_SQL = f"""
WITH s AS ({inputs.SCORE_DOCS_SQL}), t AS ({inputs.TRAIN_DOCS_SQL})
SELECT s.doc_id, min(t.doc_id) AS train_doc_id, count(*)::BIGINT AS n_matches
FROM s JOIN t ON s.text = t.text WHERE s.text <> '' GROUP BY s.doc_id
"""

REDELIVERED_SQL = """
SELECT line_id, any_value(file_path) AS file_path, any_value(line_no) AS line_no, count(*)::BIGINT AS n_copies
FROM train_lines GROUP BY line_id HAVING count(*) > 1
"""

LATE_LINES_SQL = """
SELECT DISTINCT line_id, file_path,
       floor((epoch_us(landed_at) - epoch_us(filed_at)) / 1000000)::BIGINT AS delay_seconds
FROM train_lines
WHERE filed_at IS NOT NULL AND epoch_us(landed_at) - epoch_us(filed_at) > 86400000000::BIGINT
"""

QUARANTINE_SQL = f"""
WITH lines AS (SELECT DISTINCT line_id, file_path, line_no, value FROM train_lines),
checked AS (
    SELECT line_id, file_path, line_no,
           CASE WHEN value = '' THEN 'empty'
                WHEN {_BLANK} THEN 'blank'
                WHEN len(regexp_extract_all({_HEADER}, '[A-Za-z]CAT')) = 0 THEN 'no_label'
                WHEN len(list_filter(regexp_split_to_array(regexp_replace(
                         regexp_replace(value, '^[^ \t\n\x0B\f\r]*[ \t\n\x0B\f\r]*', ''),
                         '[^A-Za-z0-9 \t\n\x0B\f\r]', '', 'g'), '[ \t\n\x0B\f\r]+'), lambda x: x <> '')) = 0
                THEN 'no_terms' END AS reason
    FROM lines
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""
