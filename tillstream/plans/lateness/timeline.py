"""The passes of a schedule and their cutoffs, reconstructed from when rows landed.

A timeline has one row per pass. Its size follows the clock and not the volume: a year of
2-minute passes is 263,000 rows. So running values along a timeline use a plain ordered window,
while the rows themselves are only ever aggregated into it or looked up in it.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.functions.times import block_start, earlier_of, micros
from tillstream.operators.as_of import join_next
from tillstream.operators.joins import lookup_join
from tillstream.storage.workspace import materialize

_PASSES_PER_SLOT = 4


def up_to_this_pass(*keys: str) -> WindowSpec:
    """The timeline's rows from the first pass to the current one."""
    in_order = Window.partitionBy(*keys).orderBy("pass_start")
    return in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def pass_timeline(
    orders: DataFrame, every: timedelta, arrival: str = "landed_at"
) -> DataFrame:
    """One row per non-empty block of `arrival`, computed once.

    `newest` is the greatest `order_ts` up to and including the pass, and `newest_before` that of
    earlier passes only. Subtracting a delay gives the cutoffs after and during the pass.
    """
    earlier_passes = Window.orderBy("pass_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return materialize(
        orders.groupBy(block_start(arrival, every).alias("pass_start"))
        .agg(F.max("order_ts").alias("newest_in_pass"))
        .select(
            "pass_start",
            F.max("newest_in_pass").over(up_to_this_pass()).alias("newest"),
            F.max("newest_in_pass").over(earlier_passes).alias("newest_before"),
        )
    )


def with_pass_cutoff(
    orders: DataFrame,
    timeline: DataFrame,
    every: timedelta,
    delay: timedelta,
    arrival: str = "landed_at",
) -> DataFrame:
    """Add each row's `pass_start`, that pass's `cutoff`, and whether the row is `late` for it."""
    cutoffs = timeline.select(
        "pass_start", (F.col("newest_before") - delay).alias("cutoff")
    )
    in_passes = orders.withColumn("pass_start", block_start(arrival, every))
    late = F.coalesce(F.col("order_ts") <= F.col("cutoff"), F.lit(False))
    return lookup_join(in_passes, cutoffs, ["pass_start"]).withColumn("late", late)


def with_first_pass_reaching(
    rows: DataFrame,
    name: str,
    due: Column,
    timeline: DataFrame,
    level: Column,
    every: timedelta,
) -> DataFrame:
    """Add the start of the first pass whose `level` is at or past a row's time `due`, else null.

    `level` is a time in `timeline` that never falls, such as a cutoff.
    """
    passes = timeline.select(F.col("pass_start").alias(name), level.alias("level"))
    return join_next(
        rows,
        passes,
        F.unix_micros(due),
        F.unix_micros("level"),
        micros(every * _PASSES_PER_SLOT),
        tie_break=F.unix_micros(name),
    ).drop("level")


def joint_timeline(
    orders: DataFrame, payments: DataFrame, every: timedelta, delay: timedelta
) -> DataFrame:
    """Rows per pass of two streams, the cutoff of each after the pass, and that of their join."""
    arrivals = orders.select("landed_at", "order_ts").unionByName(
        payments.select("landed_at", "payment_ts"), allowMissingColumns=True
    )
    return (
        arrivals.groupBy(block_start("landed_at", every).alias("pass_start"))
        .agg(
            F.count("order_ts").alias("order_rows"),
            F.count("payment_ts").alias("payment_rows"),
            (F.max("order_ts") - delay).alias("order_cutoff"),
            (F.max("payment_ts") - delay).alias("payment_cutoff"),
        )
        .withColumn("order_cutoff", F.max("order_cutoff").over(up_to_this_pass()))
        .withColumn("payment_cutoff", F.max("payment_cutoff").over(up_to_this_pass()))
        .withColumn("joint_cutoff", earlier_of("order_cutoff", "payment_cutoff"))
    )
