"""Scoring each document with the model of everything trained before it landed.

Every model statistic is a sum of per-line increments, so the model as of time t is a
prefix sum over landing time. ``asof_sums`` computes such prefix sums for many query times
at once in two levels:

1. per key and day: the day's total, and for each day with queries the sum of all earlier days
   (a window over at most one row a day and key);
2. inside the day: that sum, plus the increments landed strictly before each query time (a window
   over one key's increments and queries of one day).

So neither a hot key nor a hot day puts all of a key's history into one task. The counts of all
classes stand side by side in one row, so that a document's term is moved once, not once for
each class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybayes.operators import counts
from tallybayes.operators.model import CountModel, log_prior
from tallybayes.sources.storage import materialize

_DAY_S = 86_400


def asof_sums(
    events: DataFrame, queries: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Every row of ``queries`` with the sums of the event measures with the same keys and an
    event time strictly before its own (0 when there is none).

    Both inputs carry the keys and a timestamp column ``time``; other columns of the queries are
    kept. Both are read twice, so they should be saved tables or cheap to make.
    """
    keys, own = list(keys), [c for c in queries.columns if c not in keys]
    day = F.floor(F.unix_seconds("time") / _DAY_S).alias("_day")
    zeros = [F.lit(0).cast("long").alias(m) for m in measures]
    sums = [F.sum(m).cast("long").alias(m) for m in measures]
    landed = events.select(*keys, day, "time", F.lit(False).alias("_asks"), *measures)
    asked = queries.select(*keys, day, F.lit(True).alias("_asks"), *zeros, *own)

    days = landed.drop("time").unionByName(asked.select(*keys, "_day", "_asks", *measures))
    days = days.groupBy(*keys, "_day").agg(F.max("_asks").alias("_asks"), *sums)
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(
        *keys, "_day", "_asks", *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(m) for m in measures]
    ).where("_asks").withColumn("_asks", F.lit(False))

    # The sum of earlier days has no time, and so comes first; queries come before increments of their time.
    rows = asked.unionByName(landed, allowMissingColumns=True).unionByName(before, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_day").orderBy(F.col("time").asc_nulls_first(), F.col("_asks").desc())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(*keys, *own, "_asks", *[F.sum(m).over(so_far).alias(m) for m in measures]).where("_asks").drop("_asks")


def asof_scores(
    train_docs: DataFrame,
    score_docs: DataFrame,
    labels: Sequence[str],
    base: CountModel | None = None,
) -> DataFrame:
    """(doc_id, label, log_score) for every scoring document with a term and every class in
    ``labels``, under the model of the training documents landed strictly before it.

    ``base`` is a model of training documents that all landed before every document of
    ``score_docs`` (the model at the end of a stream's previous batch). Its counts enter as
    increments at the earliest time, and only for the terms the scoring documents use, so
    the work grows with the new lines and not with the history.

    Documents with no labelled training term landed before them get no rows. ``labels`` is
    the (bounded) list of classes.
    """
    train_terms = materialize(counts.train_term_counts(train_docs, keys=["landed_at"]), "asof-train-terms")
    return asof_scores_of_terms(train_terms, score_docs, labels, base)


def asof_scores_of_terms(
    train_terms: DataFrame, score_docs: DataFrame, labels: Sequence[str], base: CountModel | None = None
) -> DataFrame:
    """`asof_scores` from saved term counts (landed_at, doc_id, label, term, tf) of the training documents."""
    labels = list(dict.fromkeys(labels))
    tt = train_terms.withColumnRenamed("landed_at", "time")
    test_terms = counts.scoring_term_counts(score_docs, keys=["landed_at"]).withColumnRenamed("landed_at", "time")
    test_terms = materialize(test_terms, "asof-test-terms")
    start = F.timestamp_micros(F.lit(0)).alias("time")
    by_class = lambda value, name: [
        F.when(F.col("label") == c, F.col(value)).otherwise(F.lit(0)).cast("long").alias(f"{name}{i}")
        for i, c in enumerate(labels)
    ]

    # What each term adds to its document's score, by class.
    ns = [f"n{i}" for i in range(len(labels))]
    events = tt.where(F.col("label").isin(labels)).select("term", "time", *by_class("tf", "n"))
    if base is not None:
        used = base.term_class.where(F.col("label").isin(labels)).join(test_terms.select("term").distinct(), "term", "left_semi")
        events = events.unionByName(used.select("term", start, *by_class("n", "n")))
    seen = asof_sums(events, test_terms, ["term"], ns)
    gains = [F.sum(F.col("tf") * F.log(F.col(n) + 1)).alias(f"gain{i}") for i, n in enumerate(ns)]
    docs = materialize(seen.groupBy("doc_id", "time").agg(F.sum("tf").alias("length"), *gains), "asof-gains")

    # Documents and tokens of each class, all labels' documents, and terms never seen before.
    measures = [f"{name}{i}" for name in ("docs", "tokens") for i in range(len(labels))] + ["all_docs", "vocab"]
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    by_doc = tt.groupBy("time", "doc_id", "label").agg(F.sum("tf").alias("tokens"), F.lit(1).alias("docs"))
    steps = by_doc.select("time", *by_class("docs", "docs"), *by_class("tokens", "tokens"), one.alias("all_docs"), none.alias("vocab"))
    fresh = tt if base is None else tt.join(base.term_class.select("term").distinct(), "term", "left_anti")
    fresh = fresh.groupBy("term").agg(F.min("time").alias("time"))
    steps = steps.unionByName(fresh.select("time", *[none.alias(m) for m in measures[:-1]], one.alias("vocab")))
    steps = steps.groupBy("time").agg(*[F.sum(m).alias(m) for m in measures])
    if base is not None:
        stats = base.class_stats.select(
            start, *by_class("n_docs", "docs"), *by_class("n_tokens", "tokens"), F.col("n_docs").alias("all_docs"), none.alias("vocab")
        )
        size = base.totals.select(start, *[none.alias(m) for m in measures[:-1]], F.col("vocab_size").alias("vocab"))
        steps = steps.unionByName(stats).unionByName(size)
    known = asof_sums(materialize(steps, "asof-steps"), docs, [], measures).where("all_docs > 0")

    scores = []
    for i, label in enumerate(labels):
        likelihood = F.col(f"gain{i}") - F.col("length") * F.log(F.col(f"tokens{i}") + F.col("vocab"))
        score = log_prior(F.col(f"docs{i}"), F.col("all_docs")) + likelihood
        scores.append(F.struct(F.lit(label).alias("label"), score.alias("log_score")))
    return known.select("doc_id", F.inline(F.array(*scores)))
