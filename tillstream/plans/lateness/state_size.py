"""Streaming state size: estimated from historical data and measured on actual passes."""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.money import sum_count
from tillstream.functions.times import time_bucket_start, micros
from tillstream.operators.dedup import distinct_by_key, distinct_within_delay
from tillstream.operators.windows import (
    TimeWindows,
    union_by_window_type,
    explode_windows,
)
from tillstream.plans.lateness.timeline import (
    build_join_timeline,
    build_pass_timeline,
    build_cumulative_pass_window,
    with_first_pass_reaching,
    with_pass_watermark,
)
from tillstream.plans.messages import filter_successful_payments, filter_valid_orders
from tillstream.plans.payments.matching import UNPAID_ORDERS_TABLE, UnpaidOrders
from tillstream.plans.revenue.store_windows import SLIDING, TUMBLING, store_revenue_job
from tillstream.schemas import ORDER_SCHEMA
from tillstream.settings import WATERMARK_DELAY, PAYMENT_TIMEOUT, SCHEDULE_INTERVAL
from tillstream.sources.archive import Archive
from tillstream.sources.replay import replay_in_lockstep
from tillstream.storage.workspace import materialize
from tillstream.streaming.jobs import AppendJob, read_all_pass_reports
from tillstream.streaming.passes import run_passes

# State growth is flagged as unbounded when an operator retains more than _GROWTH_SHARE of its
# input rows in each of _GROWTH_PASSES consecutive passes.
_GROWTH_PASSES = 3
_GROWTH_SHARE = 0.5


def count_open_windows(
    order_events: DataFrame,
    window_specs: Sequence[TimeWindows] = (TUMBLING, SLIDING),
    interval: timedelta = SCHEDULE_INTERVAL,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Count the store windows opened, closed and held in state, per pass and window type."""
    orders = filter_valid_orders(order_events)
    timeline = build_pass_timeline(orders, interval)

    # Rows between adjacent window boundaries share the same windows, so group them into one pane.
    durations = (
        micros(span) for spec in window_specs for span in (spec.length, spec.step)
    )
    pane_size = timedelta(microseconds=gcd(*durations))
    panes = (
        with_pass_watermark(orders, timeline, interval, delay)
        .filter(~F.col("late"))
        .groupBy(
            "store_id", time_bucket_start("order_ts", pane_size).alias("pane_start")
        )
        .agg(F.min("pass_start").alias("first_pass"))
    )
    window_counts = materialize(
        union_by_window_type(
            {spec: explode_windows(panes, "pane_start", spec) for spec in window_specs}
        )
        .groupBy("window_type", "window_end", "store_id")
        .agg(F.min("first_pass").alias("opening_pass"))
        .groupBy("window_type", "window_end", "opening_pass")
        .agg(F.count("*").alias("windows"))
    )
    window_lifetimes = with_first_pass_reaching(
        window_counts,
        "closing_pass",
        F.col("window_end") + delay,
        timeline,
        F.col("newest"),
        interval,
    )

    def build_delta(pass_col: str, opened: Column, closed: Column) -> Column:
        return F.struct(
            F.col(pass_col).alias("pass_start"),
            opened.alias("opened"),
            closed.alias("closed"),
        )

    count = F.col("windows")
    zero = F.lit(0).cast("long")
    deltas = F.array(
        build_delta("opening_pass", count, zero),
        build_delta("closing_pass", zero, count),
    )
    all_passes = timeline.select(
        "pass_start",
        F.explode(F.array(*map(TimeWindows.label, window_specs))).alias("window_type"),
    )
    open_count = F.sum(F.col("opened") - F.col("closed")).over(
        build_cumulative_pass_window("window_type")
    )
    return (
        window_lifetimes.select("window_type", F.inline(deltas))
        .filter(F.col("pass_start").isNotNull())
        .unionByName(all_passes, allowMissingColumns=True)
        .groupBy("pass_start", "window_type")
        .agg(sum_count("opened").alias("opened"), sum_count("closed").alias("closed"))
        .withColumn("held", open_count)
    )


def count_join_state_rows(
    order_events: DataFrame,
    payment_events: DataFrame,
    timeout: timedelta = PAYMENT_TIMEOUT,
    interval: timedelta = SCHEDULE_INTERVAL,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Count the orders and payments that could still match and stay in state after each pass.

    An order is retained until the join watermark passes its deadline, and a payment until the
    watermark passes its event time. The counts are running sums: each row contributes +1 in the
    pass in which it arrives and -1 in the pass that evicts it.
    """
    orders = filter_valid_orders(order_events)
    payments = filter_successful_payments(payment_events)
    timeline = materialize(
        build_join_timeline(orders, payments, interval, delay).select(
            "pass_start", "joint_cutoff"
        )
    )
    landing_pass = time_bucket_start("landed_at", interval).alias("landing_pass")
    events = orders.select(
        landing_pass,
        (F.col("order_ts") + timeout).alias("needed_until"),
        F.lit(True).alias("order"),
    ).unionAll(payments.select(landing_pass, "payment_ts", F.lit(False)))
    expires_at = F.col("needed_until") + timedelta(microseconds=1)
    state_lifetimes = (
        with_first_pass_reaching(
            events, "expiry", expires_at, timeline, F.col("joint_cutoff"), interval
        )
        .groupBy("order", "landing_pass", "expiry")
        .agg(F.count("*").alias("row_count"))
    )

    eviction_pass = F.when(
        F.col("expiry").isNotNull(), F.greatest("landing_pass", "expiry")
    )
    deltas = F.array(
        F.struct(
            F.col("landing_pass").alias("pass_start"),
            F.col("row_count").alias("change"),
        ),
        F.struct(
            eviction_pass.alias("pass_start"), (-F.col("row_count")).alias("change")
        ),
    )
    return (
        state_lifetimes.select("order", F.inline(deltas))
        .filter(F.col("pass_start").isNotNull())
        .unionByName(timeline, allowMissingColumns=True)
        .groupBy("pass_start")
        .agg(
            F.max("joint_cutoff").alias("joint_cutoff"),
            F.sum(sum_count("change", F.col("order")))
            .over(build_cumulative_pass_window())
            .alias("orders_held"),
            F.sum(sum_count("change", ~F.col("order")))
            .over(build_cumulative_pass_window())
            .alias("payments_held"),
        )
    )


def detect_state_growth(reports: DataFrame) -> DataFrame:
    """Return state metrics per job, stateful operator and pass, flagging unbounded growth.

    A healthy operator evicts about as many rows as it receives, regardless of traffic. One that
    retains most of its input over consecutive passes has no bound the watermark can enforce. Rows
    that a join resolves without using state count as input.
    """
    operator_window = Window.partitionBy("job", "operator_no").orderBy("pass_no")
    state_growth = F.col("state_rows") - F.lag("state_rows", default=0).over(
        operator_window
    )
    input_count = F.col("rows_updated") + F.coalesce("rows_settled", F.lit(0))
    exceeds_threshold = F.col("rows_gained") > input_count * _GROWTH_SHARE
    trailing_window = operator_window.rowsBetween(1 - _GROWTH_PASSES, Window.currentRow)
    return (
        reports.select("*", F.posexplode("operators").alias("operator_no", "operator"))
        .select(
            "job",
            "operator_no",
            F.col("operator.name").alias("operator"),
            "pass_no",
            "rows_in",
            "rows_settled",
            "cutoff",
            F.col("operator.rows").alias("state_rows"),
            F.col("operator.bytes").alias("state_bytes"),
            F.col("operator.updated").alias("rows_updated"),
            F.col("operator.removed").alias("rows_removed"),
        )
        .withColumn("rows_gained", state_growth)
        .withColumn(
            "unbounded_growth",
            F.count_if(exceeds_threshold).over(trailing_window) == _GROWTH_PASSES,
        )
        .drop("rows_settled")
    )


def window_state_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the open store windows per pass for the tumbling and sliding jobs.

    The difference shows the memory overhead of the smoother sliding-window results.
    """
    return count_open_windows(Archive(spark, data_dir).read("order_events"))


def join_state_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each side of the order-payment join must retain after every pass."""
    archive = Archive(spark, data_dir)
    return count_join_state_rows(
        archive.read("order_events"), archive.read("payment_events")
    )


def state_growth_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure dedup, window and join state size per pass, and flag unbounded growth."""
    archive = Archive(spark, data_dir)
    workspace = archive.workspace("order_events")
    with (
        archive.replay("order_events", ORDER_SCHEMA.names) as orders,
        archive.replay(
            "payment_events", ["order_id", "payment_ts", "status"]
        ) as payments,
    ):
        order_keys = filter_valid_orders(orders.stream()).select("order_id", "order_ts")
        dedup_args = (order_keys, ["order_id"], "order_ts", WATERMARK_DELAY)
        run_passes(
            replay_in_lockstep(orders, payments),
            AppendJob(workspace, "dedup_by_id", distinct_by_key(*dedup_args)),
            AppendJob(
                workspace, "dedup_within_delay", distinct_within_delay(*dedup_args)
            ),
            store_revenue_job(workspace, orders.stream(), TUMBLING),
            store_revenue_job(workspace, orders.stream(), SLIDING),
            UnpaidOrders(
                workspace, UNPAID_ORDERS_TABLE, orders.stream(), payments.stream()
            ),
        )
    return detect_state_growth(read_all_pass_reports(workspace))
