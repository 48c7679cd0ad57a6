"""Dense, gap-free numbering of rows in a global order, without a single-task window.

A window ordered over the whole table would pull every row into one task. Instead the rows
are range-partitioned on the order keys (sampling splits even one huge file across many
partitions), sorted inside each partition and tagged with their partition and position.
The tags are materialised in the shared checkpoint folder so that a recomputed partition can
never number its rows differently. Only one count per partition reaches the final step, and
that small table (one row per partition) is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallybayes.sources.storage import cut_lineage

# monotonically_increasing_id() puts the partition index in the upper 31 bits and the row's
# position inside the partition in the lower 33 bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str = "row_no",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` with ``name`` = 1 + the number of rows before it in ``order`` (ascending).

    ``order`` must identify rows uniquely, otherwise equal rows are numbered in an arbitrary
    but fixed order.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = cut_lineage(ranged.withColumn("_rid", F.monotonically_increasing_id()))
    part = F.shiftright("_rid", _ROW_BITS)
    sizes = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    local = F.col("_rid").bitwiseAND((1 << _ROW_BITS) - 1)
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.select(
        *df.columns, (F.col("_offset") + local + 1).cast("long").alias(name)
    )
