"""A count model kept up to date in place, one published version after another.

The store at ``path`` holds versions ``v00000001``, ``v00000002``, ... Each version is a
complete model (term_class, class_stats, totals) plus ``seen_lines``, the ids of the lines
that it counted beyond the version before. A version is written into an attempt folder and published by one rename, so
readers always take the newest complete version and a stopped update leaves nothing
visible. Updating is idempotent: lines already seen are not counted again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators import counts
from tallybayes.operators.model import CountModel, model_totals
from tallybayes.sources import lines as line_source
from tallybayes.sources import storage

_PARTS = ("term_class", "class_stats", "totals")


def _version_name(n: int) -> str:
    return f"v{n:08d}"


def versions(spark: SparkSession, path: str) -> list[int]:
    """Published version numbers of the store, oldest first (attempt folders excluded)."""
    fs, hpath = storage._fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            found.append(int(name[1:]))
    return sorted(found)


def latest(spark: SparkSession, path: str) -> int:
    """The newest published version, 0 when the store is empty."""
    found = versions(spark, path)
    return found[-1] if found else 0


def read_version(spark: SparkSession, path: str, version: int) -> tuple[CountModel, DataFrame]:
    base = f"{path}/{_version_name(version)}"
    model = CountModel(*[storage.read_stage(spark, f"{base}/{p}") for p in _PARTS])
    earlier = [_version_name(v) for v in versions(spark, path) if v <= version]
    return model, spark.read.parquet(*[f"{path}/{v}/seen_lines" for v in earlier])


def read_latest(spark: SparkSession, path: str) -> tuple[CountModel, DataFrame] | None:
    v = latest(spark, path)
    return read_version(spark, path, v) if v else None


def delta_model(
    lines: DataFrame, train_terms: DataFrame | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(term_class, class_stats, seen_lines) counted from a set of new lines, copies once, or from
    their saved term counts."""
    if train_terms is None:
        train_terms = storage.materialize(counts.train_term_counts(line_source.documents(lines)), "new-terms")
    term_class = storage.materialize(
        train_terms.groupBy("term", "label").agg(F.sum("tf").alias("n")), "new-term-counts"
    )
    tokens = term_class.groupBy("label").agg(F.sum("n").alias("n_tokens"))
    doc_counts = (
        train_terms.select("doc_id", "label").distinct().groupBy("label").agg(
            F.count(F.lit(1)).alias("n_docs")
        )
    )
    class_stats = tokens.join(doc_counts, "label")
    seen = lines.select("line_id").distinct()
    return term_class, class_stats, seen


def merge(
    previous: tuple[CountModel, DataFrame] | None,
    delta: tuple[DataFrame, DataFrame, DataFrame],
) -> tuple[CountModel, DataFrame]:
    """The previous model plus a delta: term counts, class tokens and class documents add;
    the totals (D, the label count and V) are recomputed from the merged tables."""
    d_terms, d_stats, d_seen = delta
    if previous is None:
        term_class, class_stats = d_terms, d_stats
    else:
        model, _ = previous
        term_class = (
            model.term_class.select("term", "label", "n").unionByName(d_terms)
            .groupBy("term", "label").agg(F.sum("n").cast("long").alias("n"))
        )
        class_stats = (
            model.class_stats.select("label", "n_tokens", "n_docs").unionByName(d_stats)
            .groupBy("label")
            .agg(
                F.sum("n_tokens").cast("long").alias("n_tokens"),
                F.sum("n_docs").cast("long").alias("n_docs"),
            )
        )
    totals = model_totals(class_stats, term_class)
    return CountModel(term_class, class_stats, totals), d_seen


def publish_version(
    spark: SparkSession, path: str, version: int, model: CountModel, seen: DataFrame
) -> None:
    """Write every table of a version into one attempt folder and publish it by one rename.

    The totals are rolled up from the written term table rather than recomputed from the
    plan, so the version is read back consistent with itself.
    """
    final = f"{path}/{_version_name(version)}"
    attempt = f"{final}.attempt-{uuid.uuid4().hex[:12]}"
    model.term_class.write.mode("errorifexists").parquet(f"{attempt}/term_class")
    model.class_stats.write.mode("errorifexists").parquet(f"{attempt}/class_stats")
    written_terms = spark.read.parquet(f"{attempt}/term_class")
    written_stats = spark.read.parquet(f"{attempt}/class_stats")
    model_totals(written_stats, written_terms).write.mode("errorifexists").parquet(
        f"{attempt}/totals"
    )
    seen.write.mode("errorifexists").parquet(f"{attempt}/seen_lines")
    storage.publish(spark, attempt, final)


def update(
    spark: SparkSession,
    path: str,
    lines: DataFrame,
    version: int | None = None,
    train_terms: DataFrame | None = None,
) -> int:
    """Count the lines the store has not seen yet and publish the merged model.

    ``version`` fixes the number of the new version (a stream passes its batch number so
    that a replayed batch finds its version already published and does nothing); by default
    it is the next number. Returns the version that holds the result.
    """
    current = latest(spark, path)
    if version is not None and version <= current:
        return current
    previous = read_version(spark, path, current) if current else None
    new_lines = lines
    if previous is not None and train_terms is None:
        new_lines = line_source.without_lines(lines, previous[1])
    if previous is not None and new_lines.isEmpty():
        return current
    merged = merge(previous, delta_model(new_lines, train_terms))
    target = version if version is not None else current + 1
    publish_version(spark, path, target, *merged)
    return target
