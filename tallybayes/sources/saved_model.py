"""Saved count models in the ``key<TAB>count`` text layout.

A saved model is a set of text shards. Each valid line holds one key, one tab and a count in
plain decimal digits. The keys are:

* ``<LABEL>``        N(LABEL), the tokens of a label (a label is an ASCII letter plus ``CAT``)
* ``doc<LABEL>``     D(LABEL), the (document, label) pairs of a label
* ``docTotal``       D, all such pairs
* ``labels``         the number of trained labels
* ``vocab``          V, the vocabulary size
* ``w<TERM><LABEL>`` n(TERM, LABEL); the label is always the last four characters

There is no separator between term and label, which is why the layout only holds
four-character labels. Parsing is a handful of column expressions over the line table, so a
model of any size is read in parallel and never passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybayes.functions.text import LABEL_PATTERN
from tallybayes.operators.model import CountModel

# A valid line: a non-empty key without tabs, exactly one tab, then decimal digits only.
VALID_LINE = "^([^\\t]+)\\t([0-9]+)\\z"
TOKENS_KEY = f"^{LABEL_PATTERN}\\z"
DOCS_KEY = f"^doc{LABEL_PATTERN}\\z"
TOTAL_KEYS = ("docTotal", "labels", "vocab")


def distinct_model_lines(model_lines: DataFrame) -> DataFrame:
    """One row per (model_id, shard, line_no): a shard copied in twice counts once."""
    return model_lines.dropDuplicates(["model_id", "shard", "line_no"])


def parse_lines(model_lines: DataFrame) -> DataFrame:
    """(model_id, shard, line_no, value, key, n, valid) for every distinct line.

    A count too large for a 64-bit integer makes the line invalid rather than failing the job.
    """
    lines = distinct_model_lines(model_lines)
    key = F.regexp_extract("value", VALID_LINE, 1)
    digits = F.regexp_extract("value", VALID_LINE, 2)
    n_long = digits.try_cast("long")
    parsed = lines.select(
        "model_id", "shard", "line_no", "value",
        F.when(F.col("value").rlike(VALID_LINE), key).alias("key"),
        n_long.alias("n"),
    )
    return parsed.withColumn("valid", F.col("key").isNotNull() & F.col("n").isNotNull())


def key_kind(key) -> F.Column:
    """'tokens', 'docs', 'doc_total', 'labels', 'vocab', 'term' or null for an unknown key."""
    k = F.col(key) if isinstance(key, str) else key
    return (
        F.when(k.rlike(TOKENS_KEY), "tokens")
        .when(k.rlike(DOCS_KEY), "docs")
        .when(k == "docTotal", "doc_total")
        .when(k == "labels", "labels")
        .when(k == "vocab", "vocab")
        .when(k.startswith("w") & (F.length(k) >= 6), "term")
    )


def entries(model_lines: DataFrame) -> DataFrame:
    """(model_id, kind, term, label, n) for every valid line with a known key."""
    parsed = parse_lines(model_lines).where("valid")
    kind = key_kind("key")
    k = F.col("key")
    term = F.when(kind == "term", F.expr("substring(key, 2, length(key) - 5)"))
    label = (
        F.when(kind == "tokens", k)
        .when(kind == "docs", F.substring(k, 4, 4))
        .when(kind == "term", F.expr("substring(key, -4, 4)"))
    )
    return parsed.select(
        "model_id", kind.alias("kind"), term.alias("term"), label.alias("label"), "n"
    ).where(F.col("kind").isNotNull())


def parse_report(model_lines: DataFrame) -> DataFrame:
    """(model_id, n_lines, n_valid, n_skipped): distinct lines per model and how many of them
    were skipped as empty, truncated or otherwise malformed."""
    return parse_lines(model_lines).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("valid"), 1)).alias("n_valid"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_skipped"),
    )


def term_counts(model_entries: DataFrame) -> DataFrame:
    """(model_id, term, label, n) from the term keys."""
    return model_entries.where(F.col("kind") == "term").select("model_id", "term", "label", "n")


def statistics(model_entries: DataFrame) -> DataFrame:
    """(model_id, label, n_tokens, n_docs, doc_total, n_labels, vocab_size), taken as stored.

    One row per label with a stored token key; n_docs is 0 when its doc key is missing. The
    totals are repeated on every row of their model. All inputs are per-label or per-model
    rows, so every join here is between small tables.
    """
    tokens = model_entries.where(F.col("kind") == "tokens").select(
        "model_id", "label", F.col("n").alias("n_tokens")
    )
    docs = model_entries.where(F.col("kind") == "docs").groupBy("model_id", "label").agg(
        F.max("n").alias("n_docs")
    )
    totals = model_totals(model_entries)
    return (
        tokens.join(docs, ["model_id", "label"], "left")
        .fillna(0, ["n_docs"])
        .join(totals, "model_id", "left")
        .select("model_id", "label", "n_tokens", "n_docs", "doc_total", "n_labels", "vocab_size")
    )


def model_totals(model_entries: DataFrame) -> DataFrame:
    """(model_id, doc_total, n_labels, vocab_size) as stored; null where a key is missing."""
    return model_entries.where(F.col("kind").isin("doc_total", "labels", "vocab")).groupBy(
        "model_id"
    ).agg(
        F.max(F.when(F.col("kind") == "doc_total", F.col("n"))).alias("doc_total"),
        F.max(F.when(F.col("kind") == "labels", F.col("n"))).alias("n_labels"),
        F.max(F.when(F.col("kind") == "vocab", F.col("n"))).alias("vocab_size"),
    )


class SavedModelError(ValueError):
    """Raised when a saved model lacks what scoring needs."""


def load_model(model_lines: DataFrame, model_id: int) -> CountModel:
    """The count model stored under ``model_id``, values exactly as stored.

    Checks the one-row totals on the driver: the model must exist and store docTotal and
    vocab, otherwise scoring would silently produce nulls.
    """
    chosen = entries(model_lines.where(F.col("model_id") == F.lit(model_id)))
    totals = model_totals(chosen).drop("model_id")
    row = totals.first()
    if row is None:
        raise SavedModelError(f"no valid line of saved model {model_id} was found")
    if row["doc_total"] is None or row["vocab_size"] is None or not row["doc_total"]:
        raise SavedModelError(
            f"saved model {model_id} stores no usable docTotal or vocab entry"
        )
    stats = statistics(chosen).select("label", "n_tokens", "n_docs")
    terms = term_counts(chosen).select("term", "label", "n")
    return CountModel(terms, stats, totals)


def model_text_lines(model: CountModel) -> DataFrame:
    """(value): the model rendered as ``key<TAB>count`` lines.

    Fails before anything is written when a label is not four characters of the shape
    letter + CAT, because the layout could not tell its term from its label.
    """
    bad = model.class_stats.where(~F.col("label").rlike(TOKENS_KEY)).select("label").limit(5)
    rows = bad.collect()
    if rows:
        labels = ", ".join(repr(r["label"]) for r in rows)
        raise ValueError(f"labels {labels} cannot be stored in the text model layout")
    tab = F.lit("\t")
    stats = model.class_stats.select(
        F.explode(
            F.array(
                F.concat("label", tab, F.col("n_tokens").cast("string")),
                F.concat(F.lit("doc"), "label", tab, F.col("n_docs").cast("string")),
            )
        ).alias("value")
    )
    totals = model.totals.select(
        F.explode(
            F.array(
                F.concat(F.lit("docTotal"), tab, F.col("doc_total").cast("string")),
                F.concat(F.lit("labels"), tab, F.col("n_labels").cast("string")),
                F.concat(F.lit("vocab"), tab, F.col("vocab_size").cast("string")),
            )
        ).alias("value")
    )
    terms = model.term_class.select(
        F.concat(F.lit("w"), "term", "label", tab, F.col("n").cast("string")).alias("value")
    )
    return stats.unionByName(totals).unionByName(terms)
