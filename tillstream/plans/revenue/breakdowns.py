"""Sales by region, menu category, channel and payment method, in closed windows."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.money import line_amount, sum_count, sum_money
from tillstream.functions.times import HOUR
from tillstream.operators.event_time import with_cutoff
from tillstream.operators.joins import lookup_join
from tillstream.operators.windows import TimeWindows, aggregate_by_window
from tillstream.plans.messages import get_finalized_orders, filter_valid_orders
from tillstream.settings import WATERMARK_DELAY
from tillstream.sources.archive import Archive
from tillstream.streaming.jobs import AppendJob, TransformJob

TEN_MINUTE_WINDOWS = TimeWindows(timedelta(minutes=10))

# Relative standard error for approximate distinct counts. Each sketch takes about 3 KB at this value.
_APPROX_DISTINCT_RSD = 0.02


def aggregate_revenue_by_region_and_category(
    orders: DataFrame,
    stores: DataFrame,
    menu_items: DataFrame,
    windows: TimeWindows = TEN_MINUTE_WINDOWS,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Sum lines, revenue and units per region, category and window. Unknown ids group as null."""
    finalized_orders = get_finalized_orders(orders, "store_id", "items", delay=delay)
    orders_with_region = lookup_join(
        finalized_orders, stores.select("store_id", "region"), ["store_id"]
    )
    lines = _explode_preserving_watermark(orders_with_region, "items", "item").select(
        "order_ts", "region", "item.*"
    )
    lines_with_category = lookup_join(
        lines, menu_items.select("item_id", "category"), ["item_id"]
    )
    aggregations = [
        F.count("*").alias("line_count"),
        sum_money(line_amount()).alias("revenue"),
        sum_count("qty").alias("units_sold"),
    ]
    keys = ["region", "category"]
    return aggregate_by_window(
        lines_with_category, "order_ts", windows, keys, aggregations
    ).drop("window_end")


def estimate_orders_by_category(
    orders: DataFrame, menu_items: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Count order lines and estimate distinct orders per menu category and hour.

    Each open window holds one fixed-size sketch per category, which duplicates do not affect.
    """
    item_ids = F.col("items.item_id").alias("item_ids")
    valid_orders = filter_valid_orders(orders).select("order_id", "order_ts", item_ids)
    lines = _explode_preserving_watermark(
        with_cutoff(valid_orders, "order_ts", delay), "item_ids", "item_id"
    )
    lines_with_category = lookup_join(
        lines, menu_items.select("item_id", "category"), ["item_id"]
    )
    aggregations = [
        F.count("*").alias("line_count"),
        F.approx_count_distinct("order_id", _APPROX_DISTINCT_RSD).alias(
            "approx_orders"
        ),
    ]
    hourly_counts = aggregate_by_window(
        lines_with_category, "order_ts", TimeWindows(HOUR), ["category"], aggregations
    )
    return hourly_counts.withColumnRenamed("window_start", "hour_start").drop(
        "window_end"
    )


def _explode_preserving_watermark(
    orders: DataFrame, array_column: str, output_column: str
) -> DataFrame:
    """Explode an array column while letting orders with no elements advance the watermark.

    A plain explode would let the optimizer filter those orders out at the source.
    """
    exploded = orders.select(
        "*", F.posexplode_outer(array_column).alias("position", output_column)
    )
    return exploded.filter(F.col("position").isNotNull()).drop("position", array_column)


def aggregate_orders_by_channel_and_method(
    orders: DataFrame,
    windows: TimeWindows = TEN_MINUTE_WINDOWS,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Count orders and sum `order_total` per channel, payment method and window."""
    keys = ["channel", "payment_method"]
    finalized_orders = get_finalized_orders(orders, *keys, "order_total", delay=delay)
    aggregations = [
        F.count("*").alias("order_count"),
        sum_money("order_total").alias("order_value"),
    ]
    return aggregate_by_window(
        finalized_orders, "order_ts", windows, keys, aggregations
    ).select("window_start", *keys, "order_count", "order_value")


def with_order_share(closed_windows: DataFrame) -> DataFrame:
    """Add each row's share of its window's orders. A window is emitted in a single micro-batch."""
    window_order_count = F.sum("order_count").over(Window.partitionBy("window_start"))
    return closed_windows.withColumn(
        "order_share", F.col("order_count") / window_order_count
    )


def region_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per region and menu category in closed 10-minute windows."""
    archive = Archive(spark, data_dir)
    revenue = aggregate_revenue_by_region_and_category(
        archive.stream("order_events"),
        archive.read("stores"),
        archive.read("menu_items"),
    )
    job = AppendJob(
        archive.workspace("order_events"), "region_category_revenue", revenue
    )
    job.run_pass()
    return job.table.read()


def approx_orders_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct order counts per menu category in closed hourly windows."""
    archive = Archive(spark, data_dir)
    estimates = estimate_orders_by_category(
        archive.stream("order_events"), archive.read("menu_items")
    )
    job = AppendJob(archive.workspace("order_events"), "orders_per_category", estimates)
    job.run_pass()
    return job.table.read()


def channel_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of orders per channel and payment method in closed 10-minute windows."""
    archive = Archive(spark, data_dir)
    workspace = archive.workspace("order_events")
    totals = aggregate_orders_by_channel_and_method(archive.stream("order_events"))
    job = TransformJob(workspace, "channel_method_mix", totals, with_order_share)
    job.run_pass()
    return job.table.read()
