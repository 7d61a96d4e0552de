"""Exact money and quantity arithmetic. Sums ignore nulls, and an empty sum is zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.columns import ColumnOrName, as_column
from tillstream.schemas import LONG, MONEY_SUM


def money_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to `MONEY_SUM`, replacing null with zero."""
    return F.coalesce(as_column(amount).cast(MONEY_SUM), F.lit(0).cast(MONEY_SUM))


def line_amount(
    qty: ColumnOrName = "qty", unit_price: ColumnOrName = "unit_price"
) -> Column:
    """Return an order line's amount, or null if its quantity or price is null."""
    return (as_column(qty) * as_column(unit_price)).cast(MONEY_SUM)


def order_revenue(items: ColumnOrName = "items") -> Column:
    """Sum an order's line amounts without exploding the items array."""
    total = F.aggregate(
        items,
        F.lit(0).cast(MONEY_SUM),
        lambda acc, item: F.coalesce(
            (acc + item["qty"] * item["unit_price"]).cast(MONEY_SUM), acc
        ),
    )
    return money_or_zero(total)


def order_units(items: ColumnOrName = "items") -> Column:
    """Sum an order's line quantities."""
    total = F.aggregate(
        items, F.lit(0).cast(LONG), lambda acc, item: F.coalesce(acc + item["qty"], acc)
    )
    return F.coalesce(total, F.lit(0))


def order_line_count(items: ColumnOrName = "items") -> Column:
    """Count the lines in an order."""
    return F.coalesce(F.array_size(items), F.lit(0)).cast(LONG)


def sum_money(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `amount` exactly across rows, optionally filtered by `where`."""
    return money_or_zero(F.sum(_null_unless(amount, where)))


def sum_count(column: ColumnOrName, where: Column | None = None) -> Column:
    """Sum an integer column across rows, optionally filtered by `where`."""
    return F.coalesce(F.sum(_null_unless(column, where)), F.lit(0))


def _null_unless(value: ColumnOrName, where: Column | None) -> Column:
    return as_column(value) if where is None else F.when(where, as_column(value))
