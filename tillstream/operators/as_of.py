"""As-of joins of a large table with a schedule or a change log.

A range condition alone would compare every left row with every right row. Instead, positions are
bucketed, and each non-empty bucket is split into validity intervals with one right row each. A left
row is then matched by an equi-join on its bucket and a range check on that bucket's few intervals.

Only the right rows and the non-empty buckets are sorted, per key. The left rows are never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import floor_to
from tillstream.operators.joins import lookup_join
from tillstream.storage.workspace import materialize


def join_as_of_backward(
    left: DataFrame,
    right: DataFrame,
    left_position: Column,
    right_position: Column,
    bucket_width: int,
    keys: Sequence[str] = (),
    tie_break: Column | None = None,
) -> DataFrame:
    """Left join each row to the latest right row with the same key at or before its position.

    Positions are integers, such as offsets or epoch microseconds. Ties on position are resolved
    by the highest `tie_break`. `left` is evaluated twice, the first time only for its keys and
    position, so it should be cheap to scan.
    """
    value_cols = [name for name in right.columns if name not in keys]
    changes_df = right.select(
        *keys,
        right_position.alias("valid_from"),
        (F.lit(0) if tie_break is None else tie_break).alias("precedence"),
        F.struct(*value_cols).alias("entry"),
    )
    bucket_starts_df = left.select(
        *keys, floor_to(left_position, bucket_width).alias("valid_from")
    )

    position_window = Window.partitionBy(*keys).orderBy("valid_from", "precedence")
    running_window = position_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    intervals_df = (
        changes_df.unionByName(bucket_starts_df.distinct(), allowMissingColumns=True)
        .filter(F.col("valid_from").isNotNull())
        .select(
            *keys,
            floor_to("valid_from", bucket_width).alias("slot"),
            "valid_from",
            F.lead("valid_from").over(position_window).alias("valid_until"),
            F.last("entry", ignorenulls=True).over(running_window).alias("entry"),
        )
        .filter(F.col("entry").isNotNull() & ~F.equal_null("valid_from", "valid_until"))
    )

    is_before_end = F.col("valid_until").isNull() | (
        left_position < F.col("valid_until")
    )
    return lookup_join(
        left.withColumn("slot", floor_to(left_position, bucket_width)),
        materialize(intervals_df),
        [*keys, "slot"],
        condition=(left_position >= F.col("valid_from")) & is_before_end,
    ).select(*left.columns, "entry.*")


def join_as_of_forward(
    left: DataFrame,
    right: DataFrame,
    left_position: Column,
    right_position: Column,
    bucket_width: int,
    keys: Sequence[str] = (),
    tie_break: Column | None = None,
) -> DataFrame:
    """Like `join_as_of_backward`, but match the earliest right row at or after each left row.

    Ties on position are resolved by the lowest `tie_break`, which must be an integer.
    """
    return join_as_of_backward(
        left,
        right,
        F.bitwise_not(left_position),
        F.bitwise_not(right_position),
        bucket_width,
        keys,
        None if tie_break is None else F.bitwise_not(tie_break),
    )
