"""Top-k and ranking without funnelling rows through a single task.

* ``top_k``: ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each
  task keeps its own k best rows and only those reach the final merge.
* ``top_k_per_group``: ``row_number() <= k`` over a window plans as a partial
  ``WindowGroupLimit`` before the shuffle, so a hot group sends at most k rows
  per map task, not all of its rows.
* ``global_position``: consecutive 1-based positions over a total order. A
  window with no partition would pull every row into one task; instead the rows
  are range-partitioned, numbered inside each sorted partition, written once, and
  shifted by the sizes of the partitions before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from warbler.sources.tables import written


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows of ``df`` in ``order`` (a feature: top-k reports)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    k: int,
    group: Sequence[str],
    order: Sequence[Column],
    rank_col: str | None = None,
) -> DataFrame:
    """The first k rows of each group in ``order``, with an optional 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def global_position(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row when sorted by ``order``.

    ``order`` must be a total order (ties broken down to a unique key) for the
    positions to be deterministic. Range boundaries are sampled, so a second run of the
    partitioning may place them elsewhere. The numbered rows are therefore written once,
    and both the partition sizes and the result come from that table.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = written(
        ranged.withColumn("_part", F.spark_partition_id()).withColumn(
            # The lower 33 bits count the rows of a partition.
            "_pos",
            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1,
        ),
        "numbered-rows",
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_before") + F.col("_pos"))
        .drop("_part", "_pos", "_before")
    )
