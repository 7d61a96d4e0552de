"""Drill-down from dashboard metrics to orders: lookups, window membership and boundary bursts."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import order_revenue, sum_count, sum_money
from tillstream.functions.times import MINUTE, time_bucket_start
from tillstream.operators.joins import lookup_join
from tillstream.operators.windows import TimeWindows, explode_windows
from tillstream.plans.messages import (
    get_first_orders,
    build_order_value_columns,
    filter_valid_orders,
)
from tillstream.plans.revenue.store_windows import SLIDING
from tillstream.schemas import MONEY_SUM
from tillstream.sources.archive import Archive
from tillstream.storage.workspace import materialize

MEMBERSHIP_WINDOWS = (
    SLIDING,
    TimeWindows(timedelta(minutes=10), slide=timedelta(minutes=5)),
)

# A burst spans a minute boundary if the half-width interval on each side contains at least
# 1 / _BURST_SHARE_DIVISOR of the orders in the two adjacent minutes.
_BURST_HALF_WIDTH = timedelta(seconds=10)
_BURST_SHARE_DIVISOR = 6


def get_store_orders(
    events: DataFrame, store_id: str, start: datetime, end: datetime
) -> DataFrame:
    """Return orders whose first record matches `store_id` and has an event time in `[start, end)`.

    A later duplicate may match the filter when the first record does not. The filter therefore only
    selects candidate ids, and is reapplied after deduplicating all records with those ids. Records
    with other ids are never aggregated.
    """
    predicate = (F.col("store_id") == store_id) & (F.col("order_ts") >= start)
    predicate &= F.col("order_ts") < end
    orders = filter_valid_orders(events)
    candidate_ids = materialize(orders.filter(predicate).select("order_id").distinct())
    candidates = lookup_join(orders, candidate_ids, ["order_id"], "left_semi")
    columns = [
        "store_id",
        "channel",
        "order_total",
        "file_name",
        "landed_at",
        *build_order_value_columns(),
    ]
    return get_first_orders(candidates, *columns).filter(predicate).drop("store_id")


def assign_orders_to_windows(
    events: DataFrame, settings: Sequence[TimeWindows]
) -> DataFrame:
    """Return one row per order, window configuration and window containing the order."""
    orders = get_first_orders(events)

    def assign_windows(windows: TimeWindows) -> DataFrame:
        labelled_orders = orders.select(
            "*",
            F.lit(int(windows.length.total_seconds())).alias("length_seconds"),
            F.lit(int(windows.step.total_seconds())).alias("slide_seconds"),
        )
        return explode_windows(labelled_orders, "order_ts", windows)

    return reduce(DataFrame.unionByName, map(assign_windows, settings))


def find_boundary_bursts(events: DataFrame) -> DataFrame:
    """Find minute boundaries that split an order burst, and how much each understates the peak."""
    bucket_totals = (
        get_first_orders(events, order_revenue().alias("revenue"))
        .groupBy(time_bucket_start("order_ts", _BURST_HALF_WIDTH).alias("slice_start"))
        .agg(F.count("*").alias("orders"), sum_money("revenue").alias("revenue"))
    )
    minute = time_bucket_start("slice_start", MINUTE)
    start = F.col("slice_start")
    boundary = F.col("boundary_ts")
    boundary_totals = (
        bucket_totals.withColumn(
            "boundary_ts", F.explode(F.array(minute, minute + MINUTE))
        )
        .groupBy("boundary_ts")
        .agg(
            sum_count("orders").alias("nearby"),
            sum_count("orders", start == boundary - _BURST_HALF_WIDTH).alias(
                "just_before"
            ),
            sum_count("orders", start == boundary).alias("just_after"),
            sum_money("revenue", start < boundary).alias("before_revenue"),
            sum_money("revenue", start >= boundary).alias("after_revenue"),
        )
    )
    return boundary_totals.filter(
        F.least("just_before", "just_after") * _BURST_SHARE_DIVISOR >= F.col("nearby")
    ).select(
        "boundary_ts",
        (F.col("just_before") + F.col("just_after")).alias("burst_orders"),
        "before_revenue",
        "after_revenue",
        (F.col("before_revenue") + F.col("after_revenue"))
        .cast(MONEY_SUM)
        .alias("sliding_revenue"),
        F.least("before_revenue", "after_revenue").alias("understated_by"),
    )


def store_period_orders(
    spark: SparkSession,
    data_dir: str,
    store_id: str = "OUT-017",
    start: datetime = datetime(2026, 3, 13, 6, 30, tzinfo=UTC),
    end: datetime = datetime(2026, 3, 13, 9, 30, tzinfo=UTC),
) -> DataFrame:
    """Return the orders for one store and time range.

    Use this to verify a dashboard metric or to check whether an order landed.
    """
    return get_store_orders(
        Archive(spark, data_dir).read("order_events"), store_id, start, end
    )


def order_window_membership(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[TimeWindows] = MEMBERSHIP_WINDOWS,
) -> DataFrame:
    """Return every sliding window that contains each order."""
    return assign_orders_to_windows(
        Archive(spark, data_dir).read("order_events"), settings
    )


def burst_split_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order bursts that are split across tumbling windows but fit in one sliding window."""
    return find_boundary_bursts(Archive(spark, data_dir).read("order_events"))
