"""Data quality checks of orders against the dimensions and their own line items."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null
from tillstream.functions.money import (
    line_amount,
    order_line_count,
    order_revenue,
    sum_count,
    sum_money,
)
from tillstream.functions.times import HOUR, micros
from tillstream.operators.as_of import join_as_of_backward
from tillstream.operators.joins import lookup_join
from tillstream.plans.messages import (
    ARRIVAL_ORDER_COLUMNS,
    get_first_orders,
    build_order_value_columns,
    filter_valid_orders,
)
from tillstream.schemas import MONEY_SUM
from tillstream.sources.archive import Archive


def find_missing_dimension_keys(
    order_rows: DataFrame, stores: DataFrame, menu_items: DataFrame
) -> DataFrame:
    """Return the store and item ids in orders that have no dimension row, including null ids."""

    def build_reference(
        dimension: str, member_id: Column, line_count: Column, revenue: Column
    ) -> Column:
        return F.struct(
            F.lit(dimension).alias("dimension"),
            member_id.alias("member_id"),
            line_count.cast("long").alias("lines"),
            revenue.alias("revenue"),
        )

    def build_item_reference(item: Column) -> Column:
        amount = line_amount(item["qty"], item["unit_price"])
        return build_reference("menu_items", item["item_id"], F.lit(1), amount)

    store_reference = build_reference(
        "stores", F.col("store_id"), order_line_count(), order_revenue()
    )
    item_references = F.coalesce(F.transform("items", build_item_reference), F.array())
    references = get_first_orders(order_rows, "store_id", "items").select(
        "order_id",
        "order_ts",
        F.inline(F.concat(F.array(store_reference), item_references)),
    )
    dimension_keys = stores.select(
        F.lit("stores").alias("dimension"), F.col("store_id").alias("member_id")
    ).unionAll(menu_items.select(F.lit("menu_items"), "item_id"))
    return (
        lookup_join(references, dimension_keys, ["dimension", "member_id"], "left_anti")
        .groupBy("dimension", "member_id")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            sum_count("lines").alias("line_count"),
            sum_money("revenue").alias("revenue"),
            F.min("order_ts").alias("first_order_ts"),
            F.max("order_ts").alias("last_order_ts"),
        )
    )


def find_mislabelled_orders_by_change(
    order_rows: DataFrame, stores: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate the orders mislabelled by the stale `stores` snapshot, per store change.

    Each order is attributed to the change in effect when it landed.
    """
    valid_orders = filter_valid_orders(order_rows).select(
        "order_id", "order_ts", "store_id", "items", *ARRIVAL_ORDER_COLUMNS
    )
    orders_with_changes = join_as_of_backward(
        valid_orders,
        changes.select("store_id", "change_id", "changed_at"),
        F.unix_micros("landed_at"),
        F.unix_micros("changed_at"),
        micros(HOUR),
        keys=["store_id"],
        tie_break=F.col("change_id"),
    )
    totals = (
        get_first_orders(
            orders_with_changes, "change_id", order_revenue().alias("revenue")
        )
        .groupBy("change_id")
        .agg(F.count("*").alias("order_count"), sum_money("revenue").alias("revenue"))
    )
    stale_stores = stores.select(
        "store_id",
        F.lit(True).alias("listed"),
        F.col("city").alias("stale_city"),
        F.col("region").alias("stale_region"),
    )
    location_matches = F.equal_null("city", "stale_city") & F.equal_null(
        "region", "stale_region"
    )
    problem = F.when(F.col("listed").isNull(), "MISSING").when(
        ~location_matches, "OUTDATED"
    )
    return (
        lookup_join(changes, stale_stores, ["store_id"])
        .select(
            "change_id",
            "store_id",
            problem.alias("problem"),
            "stale_city",
            "stale_region",
            "city",
            "region",
        )
        .filter(all_not_null("problem"))
        .join(totals, "change_id")
    )


def audit_order_totals(order_rows: DataFrame) -> DataFrame:
    """Return orders whose stated total cannot be reconciled with their lines, with the reason."""
    has_incomplete_line = F.exists(
        "items", lambda item: item["qty"].isNull() | item["unit_price"].isNull()
    )
    orders = get_first_orders(
        order_rows,
        "store_id",
        "order_total",
        order_line_count().alias("line_count"),
        has_incomplete_line.alias("incomplete"),
        *build_order_value_columns(),
    )
    difference = (F.col("order_total") - F.col("revenue")).cast(MONEY_SUM)
    finding = (
        F.when(F.col("line_count") == 0, "NO_ITEMS")
        .when(F.col("incomplete"), "INCOMPLETE_LINE")
        .when(F.col("order_total").isNull(), "NO_TOTAL")
        .when(difference != 0, "MISMATCH")
    )
    return orders.select(
        "order_id",
        "store_id",
        "order_total",
        "line_count",
        "units_sold",
        "revenue",
        difference.alias("difference"),
        finding.alias("finding"),
    ).filter(all_not_null("finding"))


def unknown_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store and item ids missing from the dimensions, with the affected revenue."""
    archive = Archive(spark, data_dir)
    return find_missing_dimension_keys(
        archive.read("order_events"), archive.read("stores"), archive.read("menu_items")
    )


def stale_dimension_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders and revenue mislabelled if a stream never refreshes its store dimension."""
    archive = Archive(spark, data_dir)
    return find_mislabelled_orders_by_change(
        archive.read("order_events"),
        archive.read("stores"),
        archive.read("store_changes"),
    )


def order_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose stated total does not reconcile with their lines."""
    return audit_order_totals(Archive(spark, data_dir).read("order_events"))
