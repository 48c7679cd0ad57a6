"""Reading landed story lines and turning them into documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallybayes.functions import text
from tallybayes.sources.storage import materialize

#: Line ids that may be sent to every executor.
FEW = 1_000_000

# Layout of a landed line table (training lines and lines to be scored share it).
LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("file_path", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("value", StringType(), False),
        StructField("filed_at", TimestampType(), True),
        StructField("landed_at", TimestampType(), False),
    ]
)

TOPIC_CODE_SCHEMA = StructType(
    [
        StructField("code", StringType(), False),
        StructField("title", StringType(), False),
        StructField("parent_code", StringType(), True),
        StructField("scored", BooleanType(), False),
    ]
)

MODEL_LINE_SCHEMA = StructType(
    [
        StructField("model_id", LongType(), False),
        StructField("shard", IntegerType(), False),
        StructField("line_no", LongType(), False),
        StructField("value", StringType(), False),
    ]
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed line table with its declared schema (no inference, no full-file scan)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_topic_codes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOPIC_CODE_SCHEMA).parquet(path)


def read_model_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_LINE_SCHEMA).parquet(path)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id: a batch delivered twice holds identical copies of each row.

    The ids that come again are found first, from the ids alone. Only their lines are shuffled
    and sorted; all others stay where they were read. With more than FEW such ids, all lines are.
    """
    repeated = lines.groupBy("line_id").count().where("count > 1").select(F.col("line_id").alias("_again"))
    repeated = materialize(repeated, "repeated-lines")
    n = repeated.count()
    if n == 0:
        return lines
    if n > FEW:
        return lines.dropDuplicates(["line_id"])
    again = F.col("line_id").eqNullSafe(F.col("_again"))
    once = lines.join(F.broadcast(repeated), again, "left_anti")
    return once.unionByName(lines.join(F.broadcast(repeated), again, "left_semi").dropDuplicates(["line_id"]))


def without_lines(lines: DataFrame, known: DataFrame) -> DataFrame:
    """The lines whose line_id isn't among those of ``known``; ids are compared before texts are moved."""
    met = materialize(lines.select("line_id").join(known.select("line_id"), "line_id", "left_semi").distinct(), "known-lines")
    return lines.join(F.broadcast(met) if met.count() <= FEW else met, "line_id", "left_anti")


def documents(lines: DataFrame) -> DataFrame:
    """One document per distinct non-empty line, with header, labels and body text.

    doc_id is the line_id, which is unique across all files. Whitespace-only lines stay as
    documents with an empty header, body and label list.
    """
    return documents_of_distinct(distinct_lines(lines.where(F.col("value") != "")))


def document_facts(lines: DataFrame, *facts: str | Column) -> DataFrame:
    """(doc_id, *facts) of every document; a fact is a column of `documents` or made of them.

    Facts are worked out before copies are dropped, so they are shuffled and the text is not.
    """
    every = documents_of_distinct(lines)
    return every.select("doc_id", *facts).dropDuplicates(["doc_id"])


def documents_of_distinct(lines: DataFrame) -> DataFrame:
    """`documents` of lines that hold no copies; copies would each make a document."""
    head = text.header("value")
    return lines.where(F.col("value") != "").select(
        F.col("line_id").alias("doc_id"),
        "file_path",
        "line_no",
        head.alias("header"),
        text.labels(head).alias("labels"),
        text.body("value").alias("text"),
        "filed_at",
        "landed_at",
    )


def scored_classes(topic_codes: DataFrame) -> DataFrame:
    """The classes that scoring reports: codes flagged ``scored``."""
    return topic_codes.where(F.col("scored")).select(F.col("code").alias("label"))
