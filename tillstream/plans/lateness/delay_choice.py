"""Watermark delay tuning: the tradeoff between dropped orders and dashboard freshness."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null, latency_quantiles
from tillstream.functions.money import sum_count
from tillstream.functions.times import HOUR, MINUTE, time_bucket_start, millis_between
from tillstream.plans.lateness.timeline import (
    build_pass_timeline,
    with_first_pass_reaching,
    with_pass_watermark,
)
from tillstream.plans.messages import get_first_orders
from tillstream.settings import SCHEDULE_INTERVAL
from tillstream.sources.archive import Archive
from tillstream.storage.workspace import materialize

CANDIDATE_DELAY_SECONDS = (30, 60, 120, 300, 480, 600, 1800)

# The maximum fraction of orders that dashboards may miss, and the target latency for the rest.
LOSS_BUDGET = 0.03
FRESHNESS_TARGET = MINUTE


def compute_delay_tradeoff(
    rows: DataFrame,
    candidate_delays: Sequence[int] = CANDIDATE_DELAY_SECONDS,
    interval: timedelta = SCHEDULE_INTERVAL,
) -> DataFrame:
    """Compute dropped orders and mean publish latency per candidate delay (seconds) and channel.

    Orders with the same channel and minute that are dropped under the same delays have the same
    outcome. They are pre-aggregated, so only the groups are exploded by candidate delay.
    """
    orders = materialize(
        get_first_orders(rows, "channel", "landed_at").drop("order_id")
    )
    timeline = build_pass_timeline(orders, interval)
    delays = F.array(*map(F.lit, candidate_delays))
    lateness_ms = millis_between("order_ts", "cutoff")
    window_start = time_bucket_start("order_ts", MINUTE)
    order_groups = materialize(
        with_pass_watermark(orders, timeline, interval, timedelta(0))
        .groupBy(
            "channel",
            window_start.alias("minute"),
            F.array_max(
                F.filter(delays, lambda seconds: seconds * 1000 <= lateness_ms)
            ).alias("dropped_up_to"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.sum(millis_between(window_start, "order_ts")).alias("ms_into_minute"),
        )
        .withColumn("delay_seconds", F.explode(delays))
    )
    close_threshold = F.timestamp_add(
        "SECOND", "delay_seconds", F.col("minute") + MINUTE
    )
    outcomes = with_first_pass_reaching(
        order_groups, "closing", close_threshold, timeline, F.col("newest"), interval
    )

    is_dropped = F.coalesce(
        F.col("delay_seconds") <= F.col("dropped_up_to"), F.lit(False)
    )
    is_published = ~is_dropped & F.col("closing").isNotNull()
    publish_offset_ms = millis_between("minute", F.col("closing") + interval).cast(
        "decimal(20)"
    )
    total_wait_ms = F.col("orders") * publish_offset_ms - F.col("ms_into_minute")
    return outcomes.groupBy("delay_seconds", "channel").agg(
        sum_count("orders").alias("order_count"),
        sum_count("orders", is_dropped).alias("dropped_orders"),
        (sum_count("orders", is_dropped) / sum_count("orders")).alias("dropped_share"),
        sum_count("orders", is_published).alias("published_orders"),
        F.try_divide(
            F.sum(F.when(is_published, total_wait_ms)).cast("double") / 1000,
            sum_count("orders", is_published),
        ).alias("mean_wait_seconds"),
    )


def select_min_sufficient_delays(
    tradeoff: DataFrame,
    loss_budget: float = LOSS_BUDGET,
    freshness_target: timedelta = FRESHNESS_TARGET,
) -> DataFrame:
    """Select the shortest delay within the loss budget for each channel.

    `tradeoff` is the output of `compute_delay_tradeoff`. If no delay is within budget, the one with
    the lowest drop rate is used. Two flags show whether the budget and freshness target are met.
    """
    clamped_drop_rate = F.greatest("dropped_share", F.lit(loss_budget))
    rank_window = Window.partitionBy("channel").orderBy(
        clamped_drop_rate, "delay_seconds"
    )
    return (
        tradeoff.withColumn("choice", F.row_number().over(rank_window))
        .filter(F.col("choice") == 1)
        .select(
            "channel",
            "delay_seconds",
            "dropped_share",
            "mean_wait_seconds",
            (F.col("dropped_share") <= loss_budget).alias("within_loss_budget"),
            (F.col("mean_wait_seconds") <= freshness_target.total_seconds()).alias(
                "fresh_enough"
            ),
        )
    )


def count_drops_by_route(
    rows: DataFrame,
    candidate_delays: Sequence[int] = CANDIDATE_DELAY_SECONDS,
    interval: timedelta = SCHEDULE_INTERVAL,
) -> DataFrame:
    """Count the orders dropped with and without the bridge, per channel and candidate delay.

    Orders are assigned to passes by `produced_at` for direct broker reads and by `landed_at` for
    file reads. The watermark follows event time, so a uniform bridge delay causes no extra drops.
    The bridge only adds drops when it delivers orders out of order.
    """
    arrival_cols = {"direct": "produced_at", "bridged": "landed_at"}
    orders = materialize(
        get_first_orders(rows, "channel", *arrival_cols.values())
        .filter(all_not_null("produced_at"))
        .drop("order_id")
    )
    with_lateness = orders
    for route, arrival_col in arrival_cols.items():
        timeline = build_pass_timeline(orders, interval, arrival_col)
        with_lateness = with_pass_watermark(
            with_lateness, timeline, interval, timedelta(0), arrival_col
        ).select(
            *with_lateness.columns,
            millis_between("order_ts", "cutoff").alias(f"{route}_behind_ms"),
        )

    def build_drop_counts(seconds: int) -> Column:
        dropped_direct, dropped_bridged = (
            F.col(f"{route}_behind_ms") >= seconds * 1000 for route in arrival_cols
        )
        return F.struct(
            F.lit(seconds).alias("delay_seconds"),
            F.count("*").alias("order_count"),
            F.count_if(dropped_direct).alias("dropped_direct"),
            F.count_if(dropped_bridged).alias("dropped_bridged"),
            F.count_if(dropped_direct & dropped_bridged).alias("dropped_by_both"),
        )

    return (
        with_lateness.groupBy("channel")
        .agg(F.array(*map(build_drop_counts, candidate_delays)).alias("delays"))
        .select("channel", F.inline("delays"))
    )


def compute_landing_lag_percentiles(rows: DataFrame) -> DataFrame:
    """Compute percentiles of the lag from order time to landing time, per channel and hour."""
    lag_ms = millis_between("order_ts", "landed_at")
    return (
        get_first_orders(rows, "channel", "landed_at")
        .groupBy("channel", time_bucket_start("landed_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(lag_ms > 60_000).alias("over_minute"),
            F.max(lag_ms).alias("max_ms"),
            *latency_quantiles(lag_ms),
        )
    )


def late_cutoff_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped orders versus dashboard latency for each candidate delay and channel."""
    return compute_delay_tradeoff(Archive(spark, data_dir).read("order_events"))


def lateness_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order landing lag percentiles per channel and hour."""
    return compute_landing_lag_percentiles(
        Archive(spark, data_dir).read("order_events")
    )


def recommended_cutoff_delay(
    spark: SparkSession, data_dir: str, loss_budget: float = LOSS_BUDGET
) -> DataFrame:
    """Report each channel's shortest acceptable delay and whether it meets the freshness target."""
    return select_min_sufficient_delays(
        late_cutoff_delay_tradeoff(spark, data_dir), loss_budget
    )


def bridge_delay_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether bridge latency makes the watermark drop more orders than a direct read."""
    return count_drops_by_route(Archive(spark, data_dir).read("order_events"))
