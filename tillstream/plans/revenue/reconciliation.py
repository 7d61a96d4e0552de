"""Reconcile the windowed revenue tables against a direct sum and against each other."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import money_or_zero, order_revenue, sum_money
from tillstream.functions.times import time_bucket_start
from tillstream.plans.lateness.timeline import build_pass_timeline, with_pass_watermark
from tillstream.plans.messages import hash_order, filter_valid_orders
from tillstream.plans.revenue.store_windows import (
    SLIDING,
    TUMBLING,
    PreAggregatedRevenue,
    backfill_store_revenue,
)
from tillstream.schemas import MONEY_SUM
from tillstream.settings import WATERMARK_DELAY
from tillstream.sources.archive import BACKFILL_INTERVAL, Archive
from tillstream.streaming.passes import run_in_parallel


def explain_revenue_gap(
    orders: DataFrame,
    tumbling: DataFrame,
    interval: timedelta,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Split each store's direct revenue into duplicates, late drops, and closed and open windows.

    `tumbling` is the per-minute table written by running one pass per `interval`. The other three
    components are derived from the orders alone, so the four reconcile only if it is correct.
    """
    orders = filter_valid_orders(orders)
    timeline = build_pass_timeline(orders, interval)
    final_watermark = timeline.agg(F.max("newest")).scalar() - delay
    messages = (
        with_pass_watermark(orders, timeline, interval, delay)
        .groupBy(hash_order(), "store_id", "order_ts", order_revenue().alias("revenue"))
        .agg(F.count("*").alias("copies"), F.bool_and("late").alias("dropped"))
    )
    window_end = time_bucket_start("order_ts", TUMBLING.length) + TUMBLING.length
    in_open_window = ~F.col("dropped") & (window_end > final_watermark)
    components = messages.select(
        "store_id",
        (F.col("revenue") * F.col("copies")).alias("direct_revenue"),
        (F.col("revenue") * (F.col("copies") - 1)).alias("repeat_revenue"),
        F.when(F.col("dropped"), F.col("revenue")).alias("dropped_revenue"),
        F.lit(None).cast(MONEY_SUM).alias("window_revenue"),
        F.when(in_open_window, F.col("revenue")).alias("open_revenue"),
    )
    window_revenue = tumbling.select(
        "store_id", F.col("revenue").alias("window_revenue")
    )
    return (
        components.unionByName(window_revenue, allowMissingColumns=True)
        .groupBy("store_id")
        .agg(*(sum_money(name).alias(name) for name in components.columns[1:]))
    )


def compare_window_totals(
    orders: DataFrame, tumbling: DataFrame, sliding: DataFrame
) -> DataFrame:
    """Compare each store's sliding and tumbling revenue against their expected ratio.

    Each order is counted once per overlapping sliding window. Any shortfall from that multiple
    belongs to windows that are still open at the end of the input.
    """
    overlap_factor = SLIDING.length // SLIDING.step
    tumbling_total = F.col("tumbling_revenue")
    sliding_total = F.col("sliding_revenue")
    return (
        filter_valid_orders(orders)
        .select("store_id")
        .unionByName(
            tumbling.select("store_id", F.col("revenue").alias("tumbling")), True
        )
        .unionByName(
            sliding.select("store_id", F.col("revenue").alias("sliding")), True
        )
        .groupBy("store_id")
        .agg(
            sum_money("tumbling").alias("tumbling_revenue"),
            sum_money("sliding").alias("sliding_revenue"),
        )
        .withColumn(
            "edge_gap",
            (sliding_total - overlap_factor * tumbling_total).cast(MONEY_SUM),
        )
        .withColumn(
            "ratio",
            F.try_divide(sliding_total.cast("double"), tumbling_total.cast("double")),
        )
    )


def find_recovered_minutes(live: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Find the per-store minute windows with more orders in the rebuilt table than the live one."""
    keys = ["store_id", "window_start"]

    def prefix_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *keys,
            F.col("order_count").alias(f"{prefix}_orders"),
            F.col("revenue").alias(f"{prefix}_revenue"),
        )

    return (
        prefix_metrics(live, "live")
        .unionByName(prefix_metrics(rebuilt, "rebuilt"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.coalesce(F.max("live_orders"), F.lit(0)).alias("live_orders"),
            money_or_zero(F.max("live_revenue")).alias("live_revenue"),
            F.max("rebuilt_orders").alias("rebuilt_orders"),
            F.max("rebuilt_revenue").alias("rebuilt_revenue"),
        )
        .filter(F.col("live_orders") != F.col("rebuilt_orders"))
    )


def reconcile_tumbling_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each store's windowed revenue with the direct sum and break down the difference."""
    archive = Archive(spark, data_dir)
    tumbling = backfill_store_revenue(
        archive, archive.workspace("order_events"), TUMBLING
    )
    return explain_revenue_gap(
        archive.read("order_events"), tumbling, BACKFILL_INTERVAL
    )


def reconcile_sliding_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that sliding revenue is four times tumbling revenue, apart from open windows."""
    archive = Archive(spark, data_dir)
    workspace = archive.workspace("order_events")
    revenue_job = PreAggregatedRevenue(
        workspace, archive.stream("order_events"), TUMBLING, SLIDING
    )
    revenue_job.run_pass()
    tumbling_job, sliding_job = revenue_job.jobs
    return compare_window_totals(
        archive.read("order_events"),
        tumbling_job.table.read(),
        sliding_job.table.read(),
    )


def reprocess_from_scratch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the per-minute table and return the windows that recover dropped orders.

    The rebuild runs in a single pass, so no order is late. It uses its own table and checkpoint,
    so the live job is unaffected.
    """
    archive = Archive(spark, data_dir)
    workspace = archive.workspace("order_events")
    rebuild_job = PreAggregatedRevenue(
        workspace.child("rebuild"), archive.stream("order_events"), TUMBLING
    )
    live, _ = run_in_parallel(
        spark,
        [
            lambda: backfill_store_revenue(archive, workspace, TUMBLING),
            rebuild_job.run_pass,
        ],
    )
    return find_recovered_minutes(live, rebuild_job.jobs[0].table.read())
