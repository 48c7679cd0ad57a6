"""Jobs that update a stored count model instead of rebuilding it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.functions import time as utc
from tallybayes.plans import inputs
from tallybayes.sources import model_store, storage


def merge_new_lines_into_model(
    spark: SparkSession, data_dir: str, cutoff: str = "2026-04-01 00:00"
) -> DataFrame:
    """The model, long form, after merging lines landed from ``cutoff`` on into the stored
    model of the lines landed before it.

    The store keeps the ids of the lines it has counted, so a line delivered on both sides of
    the cutoff, or a batch merged twice, is counted once.
    """
    store = storage.new_run_dir(spark, "model-store")
    lines = inputs.train_lines(spark, data_dir)
    start = utc.utc_instant(cutoff)
    model_store.update(spark, store, lines.where(F.col("landed_at") < start))
    version = model_store.update(spark, store, lines.where(F.col("landed_at") >= start))
    model, _ = model_store.read_version(spark, store, version)
    return model.long_form()
