"""Structured Streaming jobs over line tables that keep receiving files.

Every job reads a landing folder of Parquet line files as a stream, keeps its progress in a
checkpoint folder, and writes to a sink folder. Restarting a job with the same folders
continues where it stopped: the streaming checkpoint records which files were consumed, the
de-duplication state remembers the line ids already passed on, and every sink write is
an idempotent overwrite of one batch's folder, or Spark's exactly-once file sink.

Redelivered copies of a line are identical rows, landed at the same time. The ids of all lines
passed on are kept in a table by landing day, to which each batch appends its own, and a batch is
checked against the days that its lines landed on. A first copy is never dropped, however late
it comes, and no state grows in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallybayes.functions import text
from tallybayes.functions import time as utc
from tallybayes.operators import asof, counts, scoring
from tallybayes.operators.model import CountModel
from tallybayes.sources import lines as line_source
from tallybayes.sources import model_store, storage


def read_landing(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of lines with the declared line schema."""
    reader = spark.readStream.schema(line_source.LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def first_deliveries(
    batch: DataFrame, checkpoint: str, batch_id: int, keys: tuple[str, ...] = ("line_id",)
) -> DataFrame:
    """The lines of a micro-batch that no earlier batch has passed on, each once, saved.

    A batch replayed after a failure is only checked against the batches before it.
    """
    spark, seen = batch.sparkSession, f"{checkpoint}-lines"
    day = F.floor(F.unix_seconds("landed_at") / 86400)
    lines = batch.dropDuplicates(list(keys)).withColumn("_day", day)
    if storage.exists(spark, seen):
        lines = storage.materialize(lines, "batch-lines")
        days = [r["_day"] for r in lines.select("_day").distinct().collect()]
        kinds = {f.name: f.dataType.simpleString() for f in batch.schema}
        schema = ", ".join(f"{k} {kinds[k]}" for k in keys) + ", batch long, _day long"
        earlier = spark.read.schema(schema).parquet(seen).where(
            (F.col("batch") < batch_id) & F.col("_day").isin(days)
        )
        lines = lines.join(earlier.select(*keys, "_day"), [*keys, "_day"], "left_anti")
    lines = storage.materialize(lines, "new-lines")
    ids = lines.select(*keys, "_day")
    ids.write.mode("overwrite").partitionBy("_day").parquet(f"{seen}/batch={batch_id}")
    return lines.drop("_day")


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute"
    )
    return writer.start()


def start_dedup(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Pass every line id on once to ``sink`` (see ``read_batches``)."""

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        new = first_deliveries(batch, checkpoint, batch_id)
        out = new.select("line_id", "file_path", "line_no", "value", "landed_at")
        _overwrite_batch(out, sink, batch_id)

    return _run(stream.writeStream.foreachBatch(pass_on), checkpoint, available_now)


def _overwrite_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt of the
    same batch, so a batch replayed after a failure is written exactly once."""
    df.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")


def start_scoring(
    stream: DataFrame,
    model: CountModel,
    classes: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Score each new line against a fixed model and append its scores to ``sink``.

    Each micro-batch is scored with the batch operators: its term counts meet the model's
    per-term counts in one join and are summed per document.
    """

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        docs = line_source.documents(first_deliveries(batch, checkpoint, batch_id))
        scores = scoring.score_documents(model, counts.scoring_term_counts(docs), classes)
        _overwrite_batch(scores, sink, batch_id)

    return _run(stream.writeStream.foreachBatch(score_batch), checkpoint, available_now)


def read_batches(spark: SparkSession, sink: str) -> DataFrame:
    """Everything a batch-writing stream has written so far."""
    return spark.read.parquet(sink).drop("batch")


def start_training(
    stream: DataFrame, store: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the count model in ``store`` current: every micro-batch publishes a new version.

    The version number is the batch number plus one, so a batch replayed after a restart
    finds its version published and changes nothing; lines already counted are skipped too.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        model_store.update(batch.sparkSession, store, batch, version=batch_id + 1)

    return _run(stream.writeStream.foreachBatch(merge_batch), checkpoint, available_now)


def label_volume_hourly(stream: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """(hour, label, n_docs) of labelled stories per filing hour, late stories dropped.

    ``filed_at`` is the event time. An hour is emitted once the watermark (latest filing
    time seen minus ``lateness``) has passed its end, and never changes afterwards; a story
    arriving after its hour was closed is dropped.
    """
    filed = stream.where(F.col("filed_at").isNotNull()).withWatermark("filed_at", lateness)
    once = filed.dropDuplicatesWithinWatermark(["line_id"])
    labels = F.array_distinct(text.labels(text.header("value")))
    per_label = once.where(F.col("value") != "").select(
        "filed_at", F.explode(labels).alias("label")
    )
    counted = per_label.groupBy(F.window("filed_at", "1 hour"), "label").agg(
        F.count(F.lit(1)).alias("n_docs")
    )
    return counted.select(F.col("window.start").alias("hour"), "label", "n_docs")


def start_label_volume(
    stream: DataFrame, sink: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    out = label_volume_hourly(stream)
    writer = out.writeStream.outputMode("append").format("parquet").option("path", sink)
    return _run(writer, checkpoint, available_now)


def start_predictions_by_hour(
    stream: DataFrame,
    model: CountModel,
    classes: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Count predicted classes per landing hour; each batch writes its partial counts.

    Landing time is arrival time, so no line is ever late. The partial counts of all batches
    add up to the final table (see ``predictions_by_hour``).
    """

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        docs = line_source.documents(first_deliveries(batch, checkpoint, batch_id))
        scores = scoring.score_documents(model, counts.scoring_term_counts(docs), classes)
        best = scoring.predict(scores).join(docs.select("doc_id", "landed_at"), "doc_id")
        partial = best.groupBy(utc.utc_hour("landed_at").alias("hour"), "label").agg(
            F.count(F.lit(1)).alias("n_docs")
        )
        _overwrite_batch(partial, sink, batch_id)

    return _run(stream.writeStream.foreachBatch(count_batch), checkpoint, available_now)


def predictions_by_hour(spark: SparkSession, sink: str) -> DataFrame:
    """(hour, label, n_docs): the partial counts of every batch added up."""
    return read_batches(spark, sink).groupBy("hour", "label").agg(
        F.sum("n_docs").cast("long").alias("n_docs")
    )


def start_asof_scoring(
    train_stream: DataFrame,
    score_stream: DataFrame,
    labels: list[str],
    store: str,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Score each incoming line with the model of every training line landed before it.

    Both streams arrive in landing order, merged into one. A micro-batch scores its lines to
    be scored against the model published by the previous batches (kept in the model store
    at ``store``) plus its own training lines, with exact as-of sums over landing time
    (``operators.asof``), so a training line landed later in the same batch never counts.
    It then merges its training lines into the store as the version numbered after the
    batch. Scores are written first and the model second; a batch replayed after a failure
    reads the version that preceded it, rewrites the same scores and finds its own version
    already published.
    """
    tagged = train_stream.withColumn("_train", F.lit(True)).unionByName(
        score_stream.withColumn("_train", F.lit(False))
    )

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = first_deliveries(batch, checkpoint, batch_id, ("_train", "line_id"))
        trained = batch.where(F.col("_train")).drop("_train")
        earlier = [v for v in model_store.versions(spark, store) if v <= batch_id]
        base = model_store.read_version(spark, store, earlier[-1])[0] if earlier else None
        train_docs = line_source.documents_of_distinct(trained)
        train_terms = storage.materialize(counts.train_term_counts(train_docs, keys=["landed_at"]), "batch-terms")
        new_docs = line_source.documents_of_distinct(batch.where(~F.col("_train")).drop("_train"))
        scores = asof.asof_scores_of_terms(train_terms, new_docs, labels, base)
        _overwrite_batch(scores, sink, batch_id)
        model_store.update(spark, store, trained, version=batch_id + 1, train_terms=train_terms)

    return _run(tagged.writeStream.foreachBatch(score_batch), checkpoint, available_now)
