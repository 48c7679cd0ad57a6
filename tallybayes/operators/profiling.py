"""Profiles and checks of landed line tables: codes, files, copies, lateness, rejects.

Every report is one or two aggregations. Where a report lists the members of a group (the
line ids sharing one text), the members are gathered after the group has been shrunk to
distinct ids, and a group of copies is bounded by how often one story is syndicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybayes.functions import text
from tallybayes.sources.lines import distinct_lines
from tallybayes.sources.storage import materialize


def header_codes(docs: DataFrame, topic_codes: DataFrame) -> DataFrame:
    """(code, n_docs, is_label, known) for every piece of every header.

    The code list is a small fixed table, so it is broadcast; the pieces are counted once per
    document with a partial aggregation before the shuffle.
    """
    pieces = docs.select(
        "doc_id", F.explode(F.array_distinct(text.header_codes("header"))).alias("code")
    )
    counted = pieces.groupBy("code").agg(F.count(F.lit(1)).alias("n_docs"))
    known = topic_codes.select("code", F.lit(True).alias("_known")).distinct()
    return counted.join(F.broadcast(known), "code", "left").select(
        "code",
        "n_docs",
        text.is_label("code").alias("is_label"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
    )


def file_profile(lines: DataFrame) -> DataFrame:
    """(file_path, n_rows, n_lines, n_empty, n_labelled, first_landed, last_landed).

    Each row is reduced to two flags before the shuffle, so the text never leaves its scan
    task. Rows are then reduced to one per (file_path, line_id) with their delivery count,
    so the second aggregation sees each line once.
    """
    flagged = lines.select(
        "file_path",
        "line_id",
        "landed_at",
        text.is_blank("value").cast("int").alias("_blank"),
        (F.size(text.labels(text.header("value"))) > 0).cast("int").alias("_labelled"),
    )
    per_line = flagged.groupBy("file_path", "line_id").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max("_blank").alias("_blank"),
        F.max("_labelled").alias("_labelled"),
        F.min("landed_at").alias("_first"),
        F.max("landed_at").alias("_last"),
    )
    return per_line.groupBy("file_path").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("_blank").cast("long").alias("n_empty"),
        F.sum("_labelled").cast("long").alias("n_labelled"),
        F.min("_first").alias("first_landed"),
        F.max("_last").alias("last_landed"),
    )


def digest(value: str) -> Column:
    """The SHA-256 of a text, which stands for the text wherever only equality matters."""
    return F.unhex(F.sha2(F.col(value), 256))


def duplicate_texts(lines: DataFrame) -> DataFrame:
    """(first_line_id, n_lines, line_ids) for every full line text held by 2+ distinct lines.

    Lines are grouped by the digest of their text, so no text is shuffled.
    """
    ids = lines.where(~text.is_blank("value")).select("line_id", digest("value").alias("digest"))
    groups = ids.distinct().groupBy("digest").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("line_id").alias("first_line_id"),
        F.array_sort(F.collect_list("line_id")).alias("line_ids"),
    )
    return groups.where(F.col("n_lines") > 1).select("first_line_id", "n_lines", "line_ids")


def text_overlap(docs: DataFrame, reference_docs: DataFrame) -> DataFrame:
    """(doc_id, train_doc_id, n_matches): documents whose text equals the text of at least one
    reference document; the smallest matching id and the number of matches.

    Both sides are (doc_id, digest); a document without a digest matches nothing. The
    reference side is reduced to one row per text, so repeated texts never multiply the
    output. It is saved, so that Spark can split the join where many documents share a text.
    """
    texts = reference_docs.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("train_doc_id"), F.count(F.lit(1)).alias("n_matches")
    )
    found = docs.join(materialize(texts, "reference-texts"), "digest")
    return found.select("doc_id", "train_doc_id", "n_matches")


def redelivered(lines: DataFrame) -> DataFrame:
    """(line_id, file_path, line_no, n_copies) for line ids carried by more than one row."""
    per = lines.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.first("file_path").alias("file_path"),
        F.first("line_no").alias("line_no"),
    )
    return per.where(F.col("n_copies") > 1).select("line_id", "file_path", "line_no", "n_copies")


def late(lines: DataFrame, max_delay_seconds: int) -> DataFrame:
    """(line_id, file_path, delay_seconds) for lines that landed more than ``max_delay_seconds``
    after they were filed. The delay is computed from microseconds since the epoch, so it
    does not depend on the session time zone."""
    delay_us = F.unix_micros("landed_at") - F.unix_micros("filed_at")
    kept = distinct_lines(lines.where(F.col("filed_at").isNotNull()))
    return kept.where(delay_us > F.lit(max_delay_seconds * 1_000_000)).select(
        "line_id", "file_path", F.floor(delay_us / 1_000_000).cast("long").alias("delay_seconds")
    )


def rejection_reason(value: str = "value") -> Column:
    """Why a line adds nothing to the model, or null when it contributes.

    The first reason that applies wins: 'empty', 'blank', 'no_label', 'no_terms'.
    """
    v = F.col(value)
    head = text.header(v)
    return (
        F.when(v == "", "empty")
        .when(text.is_blank(v), "blank")
        .when(F.size(text.labels(head)) == 0, "no_label")
        .when(F.size(text.terms(text.body(v))) == 0, "no_terms")
    )


def validate(lines: DataFrame) -> DataFrame:
    """Distinct lines with a ``reason`` column: null for lines that train the model."""
    return distinct_lines(lines).withColumn("reason", rejection_reason())
