"""Top-k rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in column ``rank``.

    ``order`` must break every tie so the result is deterministic. Filtering a row number
    lets the optimizer insert a per-task group limit ahead of the shuffle, so the shuffle
    carries at most k rows per group and task however large a group is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))
