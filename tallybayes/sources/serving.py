"""The model in service: the newest version in a folder that scoring runs read.

A model is written as a whole and takes over by one rename, so a scoring run sees either the
model before or the new one. Earlier versions stay, for going back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybayes.operators.model import CountModel, counts_by_term
from tallybayes.sources import model_store, storage

_TABLES = ("term_class", "class_stats", "totals", "by_term")


def _version(folder: str, number: int) -> str:
    return f"{folder}/v{number:08d}"


def put_in_service(spark: SparkSession, model: CountModel, folder: str) -> int:
    """Publish a model as the newest version; its number."""
    number = model_store.latest(spark, folder) + 1
    attempt = storage.new_run_dir(spark, "serving-attempt")
    by_term = model.by_term if model.by_term is not None else counts_by_term(model.term_class)
    tables: list[DataFrame] = [model.term_class, model.class_stats, model.totals, by_term]
    for name, table in zip(_TABLES, tables):
        table.write.parquet(f"{attempt}/{name}")
    storage.publish(spark, attempt, _version(folder, number))
    return number


def in_service(spark: SparkSession, folder: str) -> CountModel:
    """The model that scoring runs are to use now."""
    number = model_store.latest(spark, folder)
    if not number:
        raise FileNotFoundError(f"no model is in service in {folder}")
    return CountModel(*[storage.read_stage(spark, f"{_version(folder, number)}/{name}") for name in _TABLES])
