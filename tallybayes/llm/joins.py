"""Joins of texts with few ids, without moving the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallybayes.sources.storage import materialize

#: Rows and elements of their arrays, a few numbers each, that may be sent to every executor. The
#: driver builds the hash table of them, of up to some 100 MB.
FEW = 1_000_000


def few(rows: DataFrame, name: str) -> DataFrame:
    """`rows`, saved, and broadcast by a join if they and their arrays' elements are at most FEW;
    else Spark shuffles."""
    rows = materialize(rows, name)
    arrays = [F.greatest(F.size(c.name), F.lit(0)) for c in rows.schema if isinstance(c.dataType, ArrayType)]
    size = rows.agg(F.sum(sum(arrays, F.lit(1)).cast("long"))).first()[0] or 0
    return F.broadcast(rows) if size <= FEW else rows
