"""Prefix scans over sequences too large for one task, such as a partition's offsets.

A window over a whole broker partition would sort it in a single task. Instead, each block of
consecutive positions is scanned independently, and the scan across blocks uses only one summary
row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.functions.columns import floor_div
from tillstream.storage.workspace import materialize

BLOCK_SIZE = 8192

# `monotonically_increasing_id` stores the row number in this many low bits, below the partition ID.
_ROW_BITS = 33


def with_previous_max(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    position_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the maximum `value` over preceding positions of the same key, or null for its first row.

    Positions must be non-null and unique within a key, which bounds the row count per block.
    """
    blocks_df = rows.withColumns(
        {name: value, "block": floor_div(position_col, block_size)}
    )
    # One extra row per block holds the max of all earlier blocks. Its null position sorts first.
    cross_block_window = Window.partitionBy(*keys).orderBy("block")
    prefix_max_df = blocks_df.groupBy(*keys, "block").agg(
        F.max(F.max(name)).over(_preceding(cross_block_window)).alias(name)
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(position_col)
    return (
        blocks_df.unionByName(prefix_max_df, allowMissingColumns=True)
        .withColumn(name, F.max(name).over(_preceding(block_window)))
        .filter(F.col(position_col).isNotNull())
        .drop("block")
    )


def with_row_index(rows: DataFrame, name: str, order: Sequence[str] = ()) -> DataFrame:
    """Add a consecutive zero-based row index, ordered by the `order` columns if given.

    Each partition numbers its own rows, offset by the row count of earlier partitions. The rows are
    materialized between these steps because a recomputed partition might contain different rows.
    """
    if order:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(rows.withColumn(name, F.monotonically_increasing_id()))
    tagged_df = indexed_df.withColumn("task", F.shiftright(name, _ROW_BITS))
    prior_count = F.coalesce(
        F.sum(F.count("*")).over(_preceding(Window.orderBy("task"))), F.lit(0)
    )
    offsets_df = tagged_df.groupBy("task").agg(
        (prior_count - F.shiftleft("task", _ROW_BITS)).alias("shift")
    )
    # Safe to broadcast: there is one offset per partition, regardless of the row count.
    joined_df = tagged_df.join(F.broadcast(offsets_df), "task")
    return joined_df.withColumn(name, F.col(name) + F.col("shift")).select(
        *indexed_df.columns
    )


def _preceding(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
