"""Batch analysis of payment behaviour over the full history, without watermarks or state expiry."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null, latency_quantiles
from tillstream.functions.money import sum_money
from tillstream.functions.times import MINUTE, business_date, millis_between
from tillstream.operators.joins import aggregate_matches
from tillstream.plans.messages import (
    get_first_orders,
    is_successful_payment,
    filter_successful_payments,
    filter_valid_payments,
)
from tillstream.schemas import MONEY_SUM
from tillstream.settings import PAYMENT_TIMEOUT
from tillstream.sources.archive import Archive

CANDIDATE_HORIZON_MINUTES = (1, 2, 3, 5, 10, 15)


def with_first_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add `paid_ts`: the time of the first successful payment at or after `order_ts`, or null."""
    payment_ts = F.col("payment_ts")
    return aggregate_matches(
        orders,
        filter_successful_payments(payments).select("order_id", "payment_ts"),
        ["order_id"],
        F.min(F.when(payment_ts >= F.col("order_ts"), payment_ts)).alias("paid_ts"),
    )


def is_paid_within(timeout: timedelta) -> Column:
    """Return whether `paid_ts` is at most `timeout` after `order_ts`. Never null."""
    return F.coalesce(F.col("paid_ts") <= F.col("order_ts") + timeout, F.lit(False))


def get_orders_past_deadline(
    orders: DataFrame, payments: DataFrame, timeout: timedelta
) -> DataFrame:
    """Return the orders whose deadline precedes the latest successful payment, with `paid_ts`."""
    max_payment_ts = (
        filter_successful_payments(payments).agg(F.max("payment_ts")).scalar()
    )
    return with_first_payment(
        orders.filter(F.col("order_ts") + timeout < max_payment_ts), payments
    )


def classify_unpaid_orders(
    order_events: DataFrame, payments: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Return the orders with no successful payment within `timeout`, each with a reason."""
    payment_ts = F.col("payment_ts")
    order_ts = F.col("order_ts")
    deadline = order_ts + timeout
    is_success = F.col("success")
    summaries = aggregate_matches(
        get_first_orders(order_events, "store_id", "order_total"),
        filter_valid_payments(payments).select(
            "order_id", "payment_ts", is_successful_payment().alias("success")
        ),
        ["order_id"],
        F.count(payment_ts).alias("attempts"),
        F.count_if(is_success & (payment_ts < order_ts)).alias("early"),
        F.count_if(is_success & payment_ts.between(order_ts, deadline)).alias(
            "in_time"
        ),
        F.min(F.when(is_success & (payment_ts > deadline), payment_ts)).alias(
            "late_payment_ts"
        ),
    )
    is_past_deadline = payments.agg(F.max("payment_ts")).scalar() > deadline
    reason = (
        F.when(~F.coalesce(is_past_deadline, F.lit(False)), "UNDECIDED")
        .when(F.col("late_payment_ts").isNotNull(), "PAID_LATE")
        .when(F.col("early") > 0, "PAID_EARLY")
        .when(F.col("attempts") > 0, "NO_SUCCESS")
        .otherwise("NO_ATTEMPT")
    )
    return summaries.filter(F.col("in_time") == 0).select(
        "order_id",
        "store_id",
        "order_ts",
        "order_total",
        reason.alias("reason"),
        "late_payment_ts",
    )


def compute_unpaid_rates(
    order_events: DataFrame, payments: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Compute the unpaid rate and total of past-deadline orders per store and business day."""
    is_unpaid = ~is_paid_within(timeout)
    return (
        get_orders_past_deadline(
            get_first_orders(order_events, "store_id", "order_total"), payments, timeout
        )
        .groupBy("store_id", business_date("order_ts").alias("order_date"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_unpaid).alias("unpaid_count"),
            (F.count_if(is_unpaid) / F.count("*")).alias("unpaid_rate"),
            sum_money("order_total", is_unpaid).alias("unpaid_total"),
        )
    )


def compute_horizon_tradeoff(
    order_events: DataFrame,
    payments: DataFrame,
    horizon_minutes: Sequence[int] = CANDIDATE_HORIZON_MINUTES,
    timeout: timedelta = PAYMENT_TIMEOUT,
) -> DataFrame:
    """Count alerts and false alarms per candidate horizon and payment method.

    All horizons are counted in a single aggregation, and only the aggregated rows are exploded.
    """

    def count_alerts(minutes: int) -> Column:
        is_alerted = ~is_paid_within(minutes * MINUTE)
        return F.struct(
            F.lit(minutes).alias("horizon_minutes"),
            F.count_if(is_alerted).alias("alerts"),
            F.count_if(is_alerted & is_paid_within(timeout)).alias("false_alarms"),
        )

    return (
        get_orders_past_deadline(
            get_first_orders(order_events, "payment_method"), payments, timeout
        )
        .groupBy("payment_method")
        .agg(
            F.count("*").alias("order_count"),
            F.array(*map(count_alerts, horizon_minutes)).alias("horizons"),
        )
        .select("*", F.inline("horizons"))
        .select(
            "horizon_minutes",
            "payment_method",
            "order_count",
            "alerts",
            "false_alarms",
            F.try_divide("false_alarms", "alerts").alias("false_share"),
        )
    )


def compute_payment_delay_percentiles(
    order_events: DataFrame, payments: DataFrame, timeout: timedelta = PAYMENT_TIMEOUT
) -> DataFrame:
    """Compute percentiles of the time to first payment, per channel and payment method."""
    return (
        with_first_payment(
            get_first_orders(order_events, "channel", "payment_method"), payments
        )
        .filter(all_not_null("paid_ts"))
        .groupBy("channel", "payment_method")
        .agg(
            F.count("*").alias("paid_orders"),
            F.count_if(~is_paid_within(timeout)).alias("over_limit"),
            *latency_quantiles(millis_between("order_ts", "paid_ts")),
        )
    )


def find_charge_mismatches(order_events: DataFrame, payments: DataFrame) -> DataFrame:
    """Find order ids with successful charges that are not a single charge for the order total."""
    charges = (
        payments.filter(is_successful_payment() & all_not_null("order_id"))
        .select("order_id", "payment_id", "payment_ts", "amount")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("charge_count"),
            F.sum("amount").cast(MONEY_SUM).alias("paid_total"),
        )
    )
    paid_total = F.col("paid_total")
    order_total = F.col("order_total")
    mismatch_type = (
        F.when(F.col("order_ts").isNull(), "NO_ORDER")
        .when(F.col("charge_count") > 1, "CHARGED_TWICE")
        .when(paid_total.isNull() | order_total.isNull(), "AMOUNT_UNKNOWN")
        .when(paid_total < order_total, "UNDERPAID")
        .when(paid_total > order_total, "OVERPAID")
    )
    return (
        charges.join(get_first_orders(order_events, "order_total"), "order_id", "left")
        .select(
            "order_id",
            "order_total",
            "charge_count",
            "paid_total",
            mismatch_type.alias("finding"),
        )
        .filter(all_not_null("finding"))
    )


def _read_orders_and_payments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    archive = Archive(spark, data_dir)
    return archive.read("order_events"), archive.read("payment_events")


def unpaid_order_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders that were not paid within 15 minutes, each with a reason.

    Unlike the streaming job, this looks past the deadline to separate late from missing payments.
    """
    return classify_unpaid_orders(*_read_orders_and_payments(spark, data_dir))


def unpaid_rate_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share and value of unpaid orders per store and business day.

    Orders whose deadline is after the latest payment are excluded, as they may still be paid.
    """
    return compute_unpaid_rates(*_read_orders_and_payments(spark, data_dir))


def alert_horizon_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and share of false alarms for each candidate alert horizon.

    An alert is false if the order is paid after the horizon but within the 15-minute timeout.
    """
    return compute_horizon_tradeoff(*_read_orders_and_payments(spark, data_dir))


def payment_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment delay percentiles, used to validate the 15-minute timeout."""
    return compute_payment_delay_percentiles(
        *_read_orders_and_payments(spark, data_dir)
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments without an order, double charges and amount mismatches."""
    return find_charge_mismatches(*_read_orders_and_payments(spark, data_dir))
