"""The multinomial Naive Bayes count model and the statistics derived from it.

The model is three DataFrames:

* ``term_class`` (term, label, n): occurrences of a term in documents of a label, n > 0 only;
  it grows with the vocabulary and is never broadcast.
* ``class_stats`` (label, n_tokens, n_docs): N(c) and D(c) per trained label.
* ``totals`` (doc_total, n_labels, vocab_size): D, the number of labels and V, one row.

``class_stats`` holds one row per label. Labels come from the pattern letter + ``CAT``, so a
model built from story headers has at most 52 of them; joins against it are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONG_FORM_COLUMNS = ["kind", "term", "label", "n"]


class EmptyModelError(ValueError):
    """Raised when the training data hold no labelled term at all."""


@dataclass
class CountModel:
    term_class: DataFrame
    class_stats: DataFrame
    totals: DataFrame
    by_term: DataFrame | None = None  # counts_by_term, saved

    def long_form(self) -> DataFrame:
        """All model entries as (kind, term, label, n) rows."""
        return model_long_form(self)


def term_class_counts(train_terms: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """n(w, c): occurrences of each term under each label, observed pairs only."""
    return train_terms.groupBy(*keys, "term", "label").agg(F.sum("tf").alias("n"))


def class_token_totals(term_class: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """N(c), rolled up from the much smaller term-class table."""
    return term_class.groupBy(*keys, "label").agg(F.sum("n").alias("n_tokens"))


def class_doc_counts(doc_labels: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """D(c): documents carrying each label with at least one term (a repeated label once)."""
    return doc_labels.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n_docs"))


def vocabulary(term_class: DataFrame) -> DataFrame:
    """(term, total): each training term with its count summed over all labels."""
    return term_class.groupBy("term").agg(F.sum("n").alias("total"))


def vocabulary_size(term_class: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(vocab_size): the exact number of distinct training terms."""
    return term_class.groupBy(*keys).agg(F.count_distinct("term").alias("vocab_size"))


def build_model(train_terms: DataFrame, keys: Sequence[str] = ()) -> CountModel:
    """Turn (doc_id, label, term, tf) counts into the count model.

    ``keys`` names extra columns that tell several models apart (a fold, a training share,
    a month): every aggregation groups by them too, so one Spark job builds all the models
    side by side instead of a driver loop building them one after another.
    """
    term_class = term_class_counts(train_terms, keys)
    doc_labels = train_terms.select(*keys, "doc_id", "label").distinct()
    class_stats = class_token_totals(term_class, keys).join(
        class_doc_counts(doc_labels, keys), [*keys, "label"]
    )
    return CountModel(term_class, class_stats, model_totals(class_stats, term_class, keys))


def model_totals(
    class_stats: DataFrame, term_class: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """(doc_total, n_labels, vocab_size): one row per model."""
    per_label = class_stats.groupBy(*keys).agg(
        F.coalesce(F.sum("n_docs"), F.lit(0)).cast("long").alias("doc_total"),
        F.count(F.lit(1)).alias("n_labels"),
    )
    vocab = vocabulary_size(term_class, keys)
    if keys:
        return per_label.join(vocab, list(keys), "left").fillna(0, ["vocab_size"])
    return per_label.crossJoin(vocab)


def check_not_empty(model: CountModel) -> None:
    """Fail with a clear message when the model has no labelled term.

    Reads only the one-row totals, so the check costs a tiny job.
    """
    row = model.totals.first()
    if row is None or not row["doc_total"]:
        raise EmptyModelError(
            "the training data contain no labelled document with a term; "
            "there is no model to score with"
        )


def model_long_form(model: CountModel) -> DataFrame:
    """The model as (kind, term, label, n) rows: 'term', 'tokens', 'docs', 'doc_total',
    'labels' and 'vocab' entries."""
    null_s = F.lit(None).cast("string")
    terms = model.term_class.select(
        F.lit("term").alias("kind"), "term", "label", F.col("n").cast("long").alias("n")
    )
    tokens = model.class_stats.select(
        F.lit("tokens").alias("kind"), null_s.alias("term"), "label",
        F.col("n_tokens").cast("long").alias("n"),
    )
    docs = model.class_stats.select(
        F.lit("docs").alias("kind"), null_s.alias("term"), "label",
        F.col("n_docs").cast("long").alias("n"),
    )
    totals = model.totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("doc_total").alias("kind"), F.col("doc_total").cast("long").alias("n")),
                F.struct(F.lit("labels").alias("kind"), F.col("n_labels").cast("long").alias("n")),
                F.struct(F.lit("vocab").alias("kind"), F.col("vocab_size").cast("long").alias("n")),
            )
        ).alias("e")
    ).select(F.col("e.kind").alias("kind"), null_s.alias("term"), null_s.alias("label"), F.col("e.n").alias("n"))
    return terms.unionByName(tokens).unionByName(docs).unionByName(totals)


def model_from_long_form(long_form: DataFrame) -> CountModel:
    """Split (kind, term, label, n) rows back into the three model tables."""
    term_class = long_form.where(F.col("kind") == "term").select("term", "label", "n")
    tokens = long_form.where(F.col("kind") == "tokens").select("label", F.col("n").alias("n_tokens"))
    docs = long_form.where(F.col("kind") == "docs").select("label", F.col("n").alias("n_docs"))
    class_stats = tokens.join(docs, "label", "full").fillna(0, ["n_tokens", "n_docs"])
    totals = long_form.where(F.col("kind").isin("doc_total", "labels", "vocab")).agg(
        F.max(F.when(F.col("kind") == "doc_total", F.col("n"))).alias("doc_total"),
        F.max(F.when(F.col("kind") == "labels", F.col("n"))).alias("n_labels"),
        F.max(F.when(F.col("kind") == "vocab", F.col("n"))).alias("vocab_size"),
    )
    return CountModel(term_class, class_stats, totals)


def model_summary(model: CountModel) -> DataFrame:
    """Every trained label's statistics with the corpus totals repeated on each row."""
    return model.class_stats.crossJoin(F.broadcast(model.totals)).select(
        "label", "n_tokens", "n_docs", "doc_total", "n_labels", "vocab_size"
    )


def class_table(
    model: CountModel, classes: DataFrame | None = None, keys: Sequence[str] = ()
) -> DataFrame:
    """(label, n_tokens, n_docs, doc_total, vocab_size) for each class to be scored.

    ``classes`` is a one-column (label) table; ``None`` means every trained label. A class that
    was never trained gets zero counts; trained labels outside the list get no row but still
    count in D and V through ``totals``. With ``keys``, there is one row per model and class.
    Both inputs are small (models x labels), so the joins are broadcast.
    """
    totals = model.totals.select(*keys, "doc_total", "vocab_size")
    if classes is None:
        base = model.class_stats.join(F.broadcast(totals), list(keys)) if keys else (
            model.class_stats.crossJoin(F.broadcast(totals))
        )
    else:
        wanted = classes.select("label").distinct()
        grid = totals.crossJoin(F.broadcast(wanted))
        base = grid.join(F.broadcast(model.class_stats), [*keys, "label"], "left").fillna(
            0, ["n_tokens", "n_docs"]
        )
    return base.select(
        *keys,
        "label",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("n_docs").cast("long").alias("n_docs"),
        "doc_total",
        "vocab_size",
    )


def log_prior(n_docs, doc_total):
    """ln(D(c)/D), exactly -Infinity when D(c) = 0 (Spark's log of 0 would be NULL)."""
    return F.when(n_docs > 0, F.log(n_docs / doc_total)).otherwise(F.lit(float("-inf")))


def class_priors(model: CountModel, classes: DataFrame | None = None) -> DataFrame:
    """(label, prior, log_prior): unsmoothed D(c)/D per class."""
    table = class_table(model, classes)
    return table.select(
        "label",
        (F.col("n_docs") / F.col("doc_total")).alias("prior"),
        log_prior(F.col("n_docs"), F.col("doc_total")).alias("log_prior"),
    )


def counts_by_term(term_class: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(term, counts): one row per model term with a label-to-n map.

    A map holds at most one entry per trained label, so its size is bounded by the label set
    and not by the corpus.
    """
    return term_class.groupBy(*keys, "term").agg(
        F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("counts")
    )
