"""Naive Bayes scoring: term lookups, contributions, log scores and what is derived from them.

For document d and class c:

    score(d, c) = ln(D(c)/D) + sum over distinct terms w of d of tf(d,w) * ln((n(w,c)+a) / (N(c)+a*V))

with a = 1 (add-one smoothing). A term never seen in training has n = 0 and does not enlarge
V. A class with D(c) = 0 scores exactly -Infinity.

A small model is sent to the documents' terms, and only sums for each document are shuffled. With
a larger one, the test terms are shuffled once by term (to meet the model's per-term counts) and
once by document, one row for each of its terms; they meet the classes only there. Only classes
that the model has counts for are summed; the rest of a score follows from the document's length,
so one plan serves any number of classes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybayes.operators.model import CountModel, class_table, counts_by_term, log_prior
from tallybayes.sources.storage import materialize

#: Terms and label counts of a model that may be sent to every executor, up to some 100 MB.
SMALL_MODEL = 2_000_000


def class_labels(table: DataFrame) -> list[str]:
    """The distinct labels of a class table."""
    return [r["label"] for r in table.select("label").distinct().orderBy("label").collect()]


def join_counts(
    test_terms: DataFrame, model: CountModel, keys: Sequence[str] = ()
) -> DataFrame:
    """(keys, doc_id, term, tf, counts): each test term with its model counts (null if unseen).

    A small model is sent to every executor, so that a document's terms stay together. A larger
    one is shuffled with the test terms, of which a term held by a large share of the documents
    makes one large partition. The per-term counts are read from a saved table, so that both sides
    of the join come straight from a shuffle, and adaptive execution can split that partition.
    """
    by_term = saved_by_term(model, keys)
    return test_terms.join(F.broadcast(by_term) if is_small(by_term) else by_term, [*keys, "term"], "left")


def is_small(by_term: DataFrame) -> bool:
    return (by_term.agg(F.sum(F.size("counts") + 1)).first()[0] or 0) <= SMALL_MODEL


def saved_by_term(model: CountModel, keys: Sequence[str] = ()) -> DataFrame:
    """The model's label counts by term, as saved with it or else saved here."""
    if model.by_term is not None:
        return model.by_term
    return materialize(counts_by_term(model.term_class, keys), "counts-by-term")


def count_of(label) -> F.Column:
    return F.coalesce(F.try_element_at(F.col("counts"), label), F.lit(0).cast("long"))


def score_documents(
    model: CountModel,
    test_terms: DataFrame | None = None,
    classes: DataFrame | None = None,
    *,
    keys: Sequence[str] = (),
    alpha: float = 1.0,
    doc_weights: DataFrame | None = None,
    term_counts: DataFrame | None = None,
) -> DataFrame:
    """(keys, doc_id, label, log_score) for every document with a term and every class.

    ``test_terms`` is (keys, doc_id, term, tf). ``classes`` is a (label) table, ``None`` for
    every trained label. ``doc_weights`` (doc_id, k) multiplies each document's likelihood
    part by k and keeps only the documents it lists. ``term_counts`` may replace the join of
    the test terms with the model: rows (keys, doc_id, term, tf, counts) such as the term
    groups written by an earlier stage.
    """
    table = class_table(model, classes, keys)
    if term_counts is None:
        sums = model_sums(test_terms.where(F.col("doc_id").isNotNull()), model, keys, [float(alpha)])
    else:
        sums = class_sums(term_counts.where(F.col("doc_id").isNotNull()), keys, [float(alpha)])
    if doc_weights is not None:
        sums = sums.join(doc_weights.select("doc_id", F.col("k").alias("_w")), "doc_id")
    else:
        sums = sums.withColumn("_w", F.lit(1.0))
    return scored(sums, table, keys, [float(alpha)]).select(*keys, "doc_id", "label", "log_score")


def model_sums(
    test_terms: DataFrame, model: CountModel, keys: Sequence[str], alphas: Sequence[float]
) -> DataFrame:
    """`class_sums` of the test terms with the model's counts."""
    by_term = saved_by_term(model, keys)
    model = CountModel(model.term_class, model.class_stats, model.totals, by_term)
    return class_sums(join_counts(test_terms, model, keys), keys, alphas, together=is_small(by_term))


def class_sums(
    joined: DataFrame, keys: Sequence[str], alphas: Sequence[float], together: bool = False
) -> DataFrame:
    """(keys, doc_id, _len, _seen): each document's length and, by label, what its terms with
    counts add to the score beyond terms without: sum of tf*(ln(n+a) - ln(a)) for each alpha.

    Where a document's terms stand ``together``, they are summed up before anything is shuffled.
    """
    # The empty label stands for every term, seen or not, and so sums up the length.
    every = F.create_map(F.lit(""), F.lit(1).cast("long"))
    entries = F.when(F.col("counts").isNull(), every).otherwise(F.map_concat("counts", every))
    by_doc = joined.select(*keys, "doc_id", "tf", "counts")
    by_doc = by_doc if together else by_doc.repartition(*keys, "doc_id")
    pairs = by_doc.select(*keys, "doc_id", "tf", F.explode(entries).alias("label", "n"))
    gains = [
        F.sum(F.col("tf") * (F.log(F.col("n") + F.lit(a)) - F.lit(math.log(a)))).alias(f"_g{i}")
        for i, a in enumerate(alphas)
    ]
    by_label = pairs.groupBy(*keys, "doc_id", "label").agg(
        F.sum("tf").alias("_n"), *gains
    )
    gain = F.struct("label", F.array(*[f"_g{i}" for i in range(len(alphas))]).alias("g"))
    return by_label.groupBy(*keys, "doc_id").agg(
        F.max(F.when(F.col("label") == "", F.col("_n"))).alias("_len"),
        F.map_from_entries(F.collect_list(F.when(F.col("label") != "", gain))).alias("_seen"),
    )


def scored(
    sums: DataFrame, table: DataFrame, keys: Sequence[str], alphas: Sequence[float]
) -> DataFrame:
    """One row per document, class and alpha: the per-class table is small and broadcast."""
    grid = sums.join(F.broadcast(table), list(keys)) if keys else sums.crossJoin(F.broadcast(table))
    rows = grid.withColumn("_g", F.try_element_at("_seen", F.col("label"))).select(
        "*", F.posexplode(F.array(*[F.lit(a) for a in alphas])).alias("_i", "alpha")
    )
    gain = F.coalesce(F.get("_g", F.col("_i")), F.lit(0.0))
    rows = rows.withColumn("_s", gain + F.col("_len") * F.log("alpha"))
    return rows.withColumn("log_score", _log_score(F.col("alpha")))


def _log_score(a: F.Column) -> F.Column:
    """Prior plus the weighted likelihood part, from a per-(document, class) row holding
    _s = sum of tf*ln(n+a), _len = sum of tf and _w = the document weight."""
    denom = F.log(F.col("n_tokens") + a * F.col("vocab_size"))
    likelihood = F.col("_s") - F.col("_len") * denom
    return log_prior(F.col("n_docs"), F.col("doc_total")) + F.col("_w") * likelihood


def predict(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, doc_id, label, log_score): each document's best class.

    Highest score wins; equal scores go to the label first in byte order; a -Infinity class
    wins only when every class is -Infinity.
    """
    best = F.min_by(
        F.struct("label", "log_score"), F.struct((-F.col("log_score")).alias("neg"), "label")
    )
    return scores.groupBy(*keys, "doc_id").agg(best.alias("_b")).select(
        *keys, "doc_id", F.col("_b.label").alias("label"), F.col("_b.log_score").alias("log_score")
    )


def posteriors(scores: DataFrame) -> DataFrame:
    """(doc_id, label, posterior): log scores turned into probabilities per document.

    Shifting by the document's best score keeps exp() from underflowing; a -Infinity class
    gets exactly 0, also where no class has another score.
    """
    w = Window.partitionBy("doc_id")
    top = F.max("log_score").over(w)
    weight = F.when(F.col("log_score") == float("-inf"), F.lit(0.0)).otherwise(
        F.exp(F.col("log_score") - top)
    )
    with_w = scores.select("doc_id", "label", "log_score", weight.alias("_e"))
    return with_w.select(
        "doc_id", "label", F.try_divide("_e", F.sum("_e").over(w)).alias("posterior")
    ).fillna(0.0, ["posterior"])


def top_two(scores: DataFrame) -> DataFrame:
    """(doc_id, best_label, best_score, second_label, second_score) per document.

    Each document has one row per class, so its group is bounded by the class count.
    """
    ranked = F.sort_array(
        F.collect_list(F.struct((-F.col("log_score")).alias("neg"), F.col("label")))
    )
    return scores.groupBy("doc_id").agg(ranked.alias("_r")).select(
        "doc_id",
        F.col("_r")[0]["label"].alias("best_label"),
        (-F.col("_r")[0]["neg"]).alias("best_score"),
        F.try_element_at("_r", F.lit(2))["label"].alias("second_label"),
        (-F.try_element_at("_r", F.lit(2))["neg"]).alias("second_score"),
    )


def margins(scores: DataFrame) -> DataFrame:
    """(doc_id, label, margin): each document's best class and its lead over the second best.

    The lead is rounded to 6 decimals, so that the order of summation doesn't show. It is
    infinite where only one class has a finite score and 0 where none has.
    """
    none = float("-inf")
    lead = F.round(F.col("best_score") - F.col("second_score"), 6)
    margin = (
        F.when(F.col("best_score") == none, F.lit(0.0))
        .when(F.coalesce("second_score", F.lit(none)) == none, F.lit(float("inf")))
        .otherwise(lead)
    )
    return top_two(scores).select("doc_id", F.col("best_label").alias("label"), margin.alias("margin"))


def low_margin(scores: DataFrame, max_margin: float = 1.0) -> DataFrame:
    """(doc_id, best_label, second_label, margin) for documents whose two best classes are
    within ``max_margin``; a -Infinity runner-up is never close."""
    t = top_two(scores)
    margin = F.col("best_score") - F.col("second_score")
    return t.where(
        F.col("second_score").isNotNull()
        & (F.col("second_score") != float("-inf"))
        & (margin <= F.lit(max_margin))
    ).select("doc_id", "best_label", "second_label", margin.alias("margin"))


def _each_class(classes: DataFrame) -> F.Column:
    """An array of the class list, to expand a row over every class in place."""
    return F.array(*[F.lit(c) for c in class_labels(classes)])


def lookup_term_counts(
    model: CountModel, test_terms: DataFrame, classes: DataFrame
) -> DataFrame:
    """(doc_id, term, label, tf, n): every test term paired with every class and its count,
    0 when the model lacks the pair. Model-only terms give no rows."""
    joined = join_counts(test_terms, model)
    return joined.select(
        "doc_id", "term", F.explode(_each_class(classes)).alias("label"), "tf", "counts"
    ).select("doc_id", "term", "label", "tf", count_of(F.col("label")).alias("n"))


def term_contributions(
    model: CountModel, test_terms: DataFrame, classes: DataFrame
) -> DataFrame:
    """(doc_id, label, term, tf, contribution): tf * ln((n+1)/(N(c)+V)) per term and class."""
    pairs = lookup_term_counts(model, test_terms, classes)
    table = F.broadcast(class_table(model, classes))
    contribution = F.col("tf") * F.log(
        (F.col("n") + 1) / (F.col("n_tokens") + F.col("vocab_size"))
    )
    return pairs.join(table, "label").select(
        "doc_id", "label", "term", "tf", contribution.alias("contribution")
    )


def term_likelihoods(model: CountModel, terms: DataFrame, classes: DataFrame) -> DataFrame:
    """(term, label, n, log_likelihood) for each given term and class, unseen pairs included."""
    distinct_terms = terms.select("term").distinct()
    joined = distinct_terms.join(saved_by_term(model), "term", "left")
    per_class = joined.select("term", "counts", F.explode(_each_class(classes)).alias("label"))
    table = F.broadcast(class_table(model, classes))
    n = count_of(F.col("label"))
    return per_class.join(table, "label").select(
        "term",
        "label",
        n.alias("n"),
        F.log((n + 1) / (F.col("n_tokens") + F.col("vocab_size"))).alias("log_likelihood"),
    )


def term_groups(model: CountModel, test_terms: DataFrame) -> DataFrame:
    """Model counts and test postings side by side, one row per test (document, term) plus
    one row per model-only term: (term, counts, doc_id, tf).

    This is the full outer match on term, written as a left join plus an anti join so that
    adaptive execution can split a hot term; a full outer join cannot be split.
    """
    by_term = saved_by_term(model)
    test_side = test_terms.join(by_term, "term", "left").select("term", "counts", "doc_id", "tf")
    test_vocab = test_terms.select("term").distinct()
    model_only = by_term.join(test_vocab, "term", "left_anti").select(
        "term",
        "counts",
        F.lit(None).cast("long").alias("doc_id"),
        F.lit(None).cast("long").alias("tf"),
    )
    return test_side.unionByName(model_only)


def nest_term_groups(groups: DataFrame) -> DataFrame:
    """(term, counts, postings): one row per term with its postings sorted by doc_id.

    This is a presentation of the term groups; a term found in many documents carries a
    long postings array, so scoring never reads this form.
    """
    posting = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "tf"))
    empty_map = F.create_map().cast("map<string,bigint>")
    return groups.groupBy("term").agg(
        F.coalesce(F.first("counts", ignorenulls=True), empty_map).alias("counts"),
        F.sort_array(F.collect_list(posting)).alias("postings"),
    )
