"""Best sellers per store, and demand spikes relative to each item's recent sales."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null
from tillstream.functions.money import line_amount, sum_count, sum_money
from tillstream.functions.times import (
    time_bucket_index,
    business_date,
    bucket_start_from_index,
)
from tillstream.operators.joins import lookup_join
from tillstream.plans.messages import get_first_orders
from tillstream.sources.archive import Archive

DEMAND_WINDOW = timedelta(minutes=10)


def sum_units_per_window(order_rows: DataFrame) -> DataFrame:
    """Return `units_sold` per `item_id` and `window_no`, for windows where the item was ordered."""
    item_quantities = F.arrays_zip("items.item_id", "items.qty").alias("items")
    return (
        get_first_orders(order_rows, item_quantities)
        .select("order_ts", F.inline("items"))
        .filter(all_not_null("item_id"))
        .groupBy(
            "item_id", time_bucket_index("order_ts", DEMAND_WINDOW).alias("window_no")
        )
        .agg(sum_count("qty").alias("units_sold"))
    )


def detect_demand_spikes(
    order_rows: DataFrame,
    menu_items: DataFrame,
    spike_factor: int = 3,
    prior_windows: int = 6,
    min_units: int = 10,
) -> DataFrame:
    """Return the windows in which an item sold at least `spike_factor` times its trailing mean."""
    # The frame is a range of window numbers, so windows without sales count as zero.
    trailing_frame = (
        Window.partitionBy("item_id")
        .orderBy("window_no")
        .rangeBetween(-prior_windows, -1)
    )
    units = F.col("units_sold")
    prior_units = F.col("prior_units")
    spikes = (
        sum_units_per_window(order_rows)
        .withColumn(
            "prior_units", F.coalesce(F.sum(units).over(trailing_frame), F.lit(0))
        )
        .filter(
            (units >= min_units) & (units * prior_windows >= prior_units * spike_factor)
        )
    )
    return lookup_join(
        spikes, menu_items.select("item_id", "item_name"), ["item_id"]
    ).select(
        "item_id",
        bucket_start_from_index("window_no", DEMAND_WINDOW).alias("window_start"),
        "item_name",
        units,
        prior_units,
        F.when(prior_units > 0, units * prior_windows / prior_units).alias(
            "spike_ratio"
        ),
    )


def rank_best_sellers(
    order_rows: DataFrame, menu_items: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` items per store and business day, by units, then revenue, then id."""
    rank_window = Window.partitionBy("store_id", "order_date").orderBy(
        F.desc("units_sold"), F.desc("revenue"), "item_id"
    )
    top_items = (
        get_first_orders(order_rows, "store_id", "items")
        .select(
            "store_id", business_date("order_ts").alias("order_date"), F.inline("items")
        )
        .filter(all_not_null("item_id"))
        .groupBy("store_id", "order_date", "item_id")
        .agg(
            sum_count("qty").alias("units_sold"),
            sum_money(line_amount()).alias("revenue"),
        )
        .withColumn("item_rank", F.row_number().over(rank_window))
        .filter(F.col("item_rank") <= top_n)
    )
    return lookup_join(top_items, menu_items.drop("price"), ["item_id"]).select(
        "store_id",
        "order_date",
        "item_rank",
        "item_id",
        "item_name",
        "category",
        "units_sold",
        "revenue",
    )


def item_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that sold at least three times their trailing mean in a 10-minute window."""
    archive = Archive(spark, data_dir)
    return detect_demand_spikes(
        archive.read("order_events"), archive.read("menu_items")
    )


def top_items_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling items per store and business day."""
    archive = Archive(spark, data_dir)
    return rank_best_sellers(archive.read("order_events"), archive.read("menu_items"))
