"""What counts as an order, an order line and a payment. All jobs share these definitions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, all_present, digest
from tillstream.functions.money import (
    line_amount,
    order_revenue,
    order_units,
    sum_count,
    sum_money,
)
from tillstream.functions.times import business_date
from tillstream.operators.dedup import distinct_when_final, first_rows
from tillstream.schemas import ORDER, ORDERS, PAYMENT, PAYMENTS
from tillstream.settings import ALLOWED_DELAY

# The columns that sort rows into the order in which they landed.
ARRIVAL = ("landed_at", "file_name", "line_no")

# The column that stands for a whole order message.
DIGEST = "order_digest"


def valid_orders(rows: DataFrame) -> DataFrame:
    """The order rows that have an id and an event time."""
    return rows.filter(all_present("order_id", "order_ts"))


def valid_payments(rows: DataFrame) -> DataFrame:
    """The payment rows that name an order and have an event time."""
    return rows.filter(all_present("order_id", "payment_ts"))


def succeeded() -> Column:
    """True for a payment attempt that went through. Other spellings of the status do not count."""
    return F.col("status") == "SUCCESS"


def failed() -> Column:
    """True for a payment attempt that was refused."""
    return F.col("status") == "FAILED"


def successful_payments(rows: DataFrame) -> DataFrame:
    """The valid payment rows that went through."""
    return valid_payments(rows).filter(succeeded())


def order_digest() -> Column:
    """The column `order_digest`, equal for rows that agree in all fields of the message."""
    return digest(ORDER).alias(DIGEST)


def payment_digest() -> Column:
    """The column `payment_digest`, equal for rows that agree in all fields of the message."""
    return digest(PAYMENT).alias("payment_digest")


def order_value() -> list[Column]:
    """An order's `revenue` and `units_sold`."""
    return [order_revenue().alias("revenue"), order_units().alias("units_sold")]


def sales_totals() -> list[Column]:
    """The aggregates `order_count`, `revenue` and `units_sold` over rows with `order_value`."""
    return [
        F.count("*").alias("order_count"),
        sum_money("revenue").alias("revenue"),
        sum_count("units_sold").alias("units_sold"),
    ]


def first_orders(rows: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """`order_id`, `order_ts` and `columns` of each id's first valid row to land.

    The columns are computed before the shuffle, so a list of items need not cross it.
    """
    orders = valid_orders(rows)
    wanted = orders.select("order_id", "order_ts", *columns).columns
    arrival = [name for name in ARRIVAL if name not in wanted]
    narrow = orders.select("order_id", "order_ts", *columns, *arrival)
    return first_rows(narrow, ["order_id"], ARRIVAL).select(*wanted)


def final_orders(
    rows: DataFrame,
    *columns: ColumnOrName,
    delay: timedelta = ALLOWED_DELAY,
    keep_digest: bool = False,
) -> DataFrame:
    """`order_ts` and `columns` of each distinct order message, as the input of a window.

    On a stream, rows at or before the cutoff are dropped and the others pass when it reaches them.
    """
    narrow = valid_orders(rows).select(order_digest(), "order_ts", *columns)
    distinct = distinct_when_final(narrow, "order_ts", delay)
    return distinct if keep_digest else distinct.drop(DIGEST)


def order_lines(rows: DataFrame, *carried: ColumnOrName) -> DataFrame:
    """One row per item of each valid order row: `carried`, its business date and its amount."""
    return (
        valid_orders(rows)
        .select("*", F.posexplode("items").alias("position", "item"))
        .select(
            *carried,
            F.col("order_ts").alias("event_time"),
            business_date("order_ts").alias("order_date"),
            (F.col("position") + 1).alias("item_no"),
            "item.*",
            line_amount("item.qty", "item.unit_price").alias("line_amount"),
        )
    )


def both_topics(orders: DataFrame, payments: DataFrame, *columns: str) -> DataFrame:
    """`columns` of all order and payment rows, valid or not, labelled with their `topic`."""
    return orders.select(F.lit(ORDERS.name).alias("topic"), *columns).unionByName(
        payments.select(F.lit(PAYMENTS.name).alias("topic"), *columns)
    )
