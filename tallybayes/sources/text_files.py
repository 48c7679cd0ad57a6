"""Plain text files in and out: story lines, saved models and score files.

``read_text_lines`` turns a file or folder of story text files into the line table every
job reads. Lines are numbered in file order without a single-task window: each line's
position is taken from the file it came from, the block of the file it was read in and its
position in that block, and ``operators.numbering.number_rows`` turns that order into dense
numbers with one range-partitioned pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators.model import CountModel
from tallybayes.operators.numbering import number_rows
from tallybayes.sources import saved_model, storage


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """The line table of text files: one row per line that is not empty.

    line_id numbers these lines densely from 1 in (file path, position) order, so it is
    unique across every file; line_no is the 1-based position among those of its file; landed_at is the
    file's modification time; filed_at is unknown (null).
    """
    raw = spark.read.text(paths).select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.monotonically_increasing_id().alias("_pos"),
    ).where(F.col("value") != "")
    numbered = number_rows(raw, ["file_path", "_block", "_pos"], "line_id")
    starts = numbered.groupBy("file_path").agg(F.min("line_id").alias("_first"))
    return numbered.join(starts, "file_path").select(
        F.col("line_id").cast("long"),
        "file_path",
        (F.col("line_id") - F.col("_first") + 1).cast("long").alias("line_no"),
        "value",
        F.lit(None).cast("timestamp").alias("filed_at"),
        "landed_at",
    )


_PARTS = ("term_class", "class_stats", "totals")


def save_model(model: CountModel, path: str, fmt: str = "parquet") -> str:
    """Save a model: three Parquet tables, or the ``key<TAB>count`` text layout.

    The text layout holds only labels of the shape letter + CAT and fails before writing
    anything else.
    """
    if fmt == "text":
        return storage.write_stage(saved_model.model_text_lines(model), path, fmt="text")
    if fmt != "parquet":
        raise ValueError(f"unsupported model format {fmt!r}")
    spark = model.term_class.sparkSession
    attempt = f"{path}.attempt-{storage.uuid.uuid4().hex[:12]}"
    for name, df in zip(_PARTS, (model.term_class, model.class_stats, model.totals)):
        df.write.mode("errorifexists").parquet(f"{attempt}/{name}")
    return storage.publish(spark, attempt, path)


def load_model(spark: SparkSession, path: str, fmt: str = "parquet") -> CountModel:
    """Load a model saved by ``save_model`` (or any text model in the same layout)."""
    if fmt == "parquet":
        return CountModel(*(spark.read.parquet(f"{path}/{name}") for name in _PARTS))
    if fmt != "text":
        raise ValueError(f"unsupported model format {fmt!r}")
    lines = spark.read.text(path).select(
        F.lit(0).cast("long").alias("model_id"),
        F.lit(0).alias("shard"),
        F.monotonically_increasing_id().alias("line_no"),
        "value",
    )
    return saved_model.load_model(lines, 0)


def write_scores(scores: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write scores ordered by label, then doc_id: as Parquet, or as ``LABEL:doc<TAB>score``
    text lines with -Infinity spelled out."""
    ordered = scores.orderBy("label", "doc_id")
    if fmt == "parquet":
        return storage.write_stage(ordered, path)
    if fmt != "text":
        raise ValueError(f"unsupported score format {fmt!r}")
    lines = ordered.select(
        F.concat(
            "label", F.lit(":"), F.col("doc_id").cast("string"), F.lit("\t"),
            F.col("log_score").cast("string"),
        ).alias("value")
    )
    return storage.write_stage(lines, path, fmt="text")
