"""Streaming revenue per store: closed windows, hourly rollups and running daily totals.

Aggregation is at order level, with items summed within each row. Counting exploded lines would
count an order once per item, and streaming queries do not support exact distinct counts.
"""

from collections.abc import Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import sum_count, sum_money
from tillstream.functions.times import (
    HOUR,
    MINUTE,
    time_bucket_start,
    business_date,
    micros,
)
from tillstream.operators.dedup import deduplicate_unbounded, deduplicate_on_watermark
from tillstream.operators.event_time import with_cutoff, union_on_time_rows
from tillstream.operators.windows import TimeWindows, aggregate_by_window
from tillstream.plans.messages import (
    DIGEST_COLUMN,
    get_finalized_orders,
    hash_order,
    build_order_value_columns,
    build_sales_aggregates,
    filter_valid_orders,
)
from tillstream.schemas import (
    BINARY,
    TIMESTAMP,
    LONG,
    MONEY_SUM,
    ORDER_SCHEMA,
    STRING,
    struct,
)
from tillstream.settings import WATERMARK_DELAY
from tillstream.sources.archive import BACKFILL_INTERVAL, Archive
from tillstream.sources.replay import DeliveryFeed
from tillstream.storage.workspace import Workspace
from tillstream.streaming.cutoff import BatchWatermark
from tillstream.streaming.jobs import AppendJob, ForeachBatchJob, UpsertJob
from tillstream.streaming.passes import run_passes, run_jobs_in_parallel
from tillstream.streaming.reports import PassReport

TUMBLING = TimeWindows(MINUTE)
SLIDING = TimeWindows(timedelta(minutes=2), slide=timedelta(seconds=30))

# Digest of an individual order that may have a duplicate in another pass.
# Null for pre-aggregated subtotal rows.
_UNSETTLED_DIGEST_COLUMN = "unsettled_digest"
_SUBTOTAL_SCHEMA = struct(
    store_id=STRING,
    order_ts=TIMESTAMP,
    unsettled_digest=BINARY,
    order_count=LONG,
    revenue=MONEY_SUM,
    units_sold=LONG,
)


def compute_store_revenue(
    orders: DataFrame, windows: TimeWindows, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Deduplicate identical messages and compute revenue, orders and units per store and window.

    `orders` holds either order rows or the subtotals produced by `PreAggregatedRevenue`.
    """
    if _UNSETTLED_DIGEST_COLUMN in orders.columns:
        return _compute_revenue_from_subtotals(orders, windows, delay)
    return _aggregate_revenue_windows(
        get_finalized_orders(
            orders, "store_id", *build_order_value_columns(), delay=delay
        ),
        windows,
    )


def compute_revenue_from_deduplicated(
    orders: DataFrame, windows: TimeWindows, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Compute windowed store revenue from already deduplicated orders. Keeps only window state."""
    return compute_revenue_from_order_values(
        orders.select("order_ts", "store_id", *build_order_value_columns()),
        windows,
        delay,
    )


def compute_revenue_from_order_values(
    orders: DataFrame, windows: TimeWindows, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Compute windowed store revenue from deduplicated orders with precomputed values.

    `orders` must have the columns from `build_order_value_columns` in place of items.
    """
    return _aggregate_revenue_windows(with_cutoff(orders, "order_ts", delay), windows)


def _aggregate_revenue_windows(
    orders: DataFrame, windows: TimeWindows, aggregates: Sequence[Column] = ()
) -> DataFrame:
    window_totals = aggregate_by_window(
        orders,
        "order_ts",
        windows,
        ["store_id"],
        aggregates or build_sales_aggregates(),
    )
    return window_totals.select(
        "store_id", "window_start", "window_end", "revenue", "order_count", "units_sold"
    )


def _compute_subtotals(
    orders: DataFrame, is_settled: Column, pane_size: timedelta
) -> DataFrame:
    """Deduplicate a batch and sum settled orders per store and pane. Others keep one row each."""
    unsettled_digest = F.when(~is_settled, F.col(DIGEST_COLUMN))
    event_time = F.when(is_settled, time_bucket_start("order_ts", pane_size)).otherwise(
        F.col("order_ts")
    )
    return (
        get_finalized_orders(
            orders, "store_id", *build_order_value_columns(), keep_digest=True
        )
        .groupBy(
            "store_id",
            event_time.alias("order_ts"),
            unsettled_digest.alias(_UNSETTLED_DIGEST_COLUMN),
        )
        .agg(*build_sales_aggregates())
    )


def _compute_revenue_from_subtotals(
    subtotals: DataFrame, windows: TimeWindows, delay: timedelta
) -> DataFrame:
    is_settled = F.col(_UNSETTLED_DIGEST_COLUMN).isNull()
    # The latest order is never settled, so unsettled orders give the same watermark as all orders.
    deduplicated = deduplicate_on_watermark(
        subtotals.filter(~is_settled), "order_ts", delay
    )
    sales = union_on_time_rows(deduplicated, subtotals.filter(is_settled), "order_ts")
    aggregates = [
        sum_count("order_count").alias("order_count"),
        sum_money("revenue").alias("revenue"),
        sum_count("units_sold").alias("units_sold"),
    ]
    return _aggregate_revenue_windows(sales, windows, aggregates)


def compute_hourly_store_revenue(
    orders: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Roll up each store's per-minute totals by hour, including the peak minute's revenue."""
    deduplicated = get_finalized_orders(
        orders, "store_id", *build_order_value_columns(), delay=delay
    )
    minute_window = TUMBLING.of(deduplicated, "order_ts").alias("minute")
    minute_totals = deduplicated.groupBy("store_id", minute_window).agg(
        *build_sales_aggregates()
    )
    aggregates = [
        sum_count("order_count").alias("order_count"),
        sum_money("revenue").alias("revenue"),
        sum_count("units_sold").alias("units_sold"),
        F.count("*").alias("active_minutes"),
        F.max("revenue").alias("peak_minute_revenue"),
    ]
    hourly_totals = aggregate_by_window(
        minute_totals, "minute", TimeWindows(HOUR), ["store_id"], aggregates
    )
    return hourly_totals.withColumnRenamed("window_start", "hour_start").drop(
        "window_end"
    )


def compute_running_daily_totals(orders: DataFrame) -> DataFrame:
    """Compute running totals per store and business day, including arbitrarily late orders.

    With no watermark, the deduplication state retains one digest per order indefinitely.
    """
    projected_orders = filter_valid_orders(orders).select(
        hash_order(),
        "store_id",
        business_date("order_ts").alias("order_date"),
        "landed_at",
        *build_order_value_columns(),
    )
    return (
        deduplicate_unbounded(projected_orders, [DIGEST_COLUMN])
        .groupBy("store_id", "order_date")
        .agg(*build_sales_aggregates(), F.max("landed_at").alias("last_landed_at"))
    )


def get_revenue_table_name(windows: TimeWindows) -> str:
    """`gold_store_revenue_tumbling` or `gold_store_revenue_sliding`."""
    return f"gold_store_revenue_{windows.kind}"


def store_revenue_job(
    workspace: Workspace,
    orders: DataFrame,
    windows: TimeWindows,
    delay: timedelta = WATERMARK_DELAY,
) -> AppendJob:
    """Build a job that appends finalized windows to the revenue table for their window type."""
    return AppendJob(
        workspace,
        get_revenue_table_name(windows),
        compute_store_revenue(orders, windows, delay),
    )


class PreAggregatedRevenue(ForeachBatchJob):
    """Pre-aggregates orders for `jobs`, which holds one `store_revenue_job` per item in `windows`.

    Intended for passes that cover a long time range, where most orders are settled: all their
    on-time duplicates arrive in the same pass. Settled orders are deduplicated statelessly here,
    once for all jobs, and sent downstream as subtotals per pane (the longest interval that no
    window boundary splits). The downstream jobs deduplicate only the remaining orders.
    """

    def __init__(
        self,
        workspace: Workspace,
        orders: DataFrame,
        *windows: TimeWindows,
        delay: timedelta = WATERMARK_DELAY,
    ):
        name = "_".join(["revenue_subtotals", *(spec.kind for spec in windows)])
        super().__init__(
            workspace, name, filter_valid_orders(orders).select(*ORDER_SCHEMA.names)
        )
        durations = [
            duration for spec in windows for duration in (spec.length, spec.step)
        ]
        self._pane = timedelta(microseconds=gcd(*map(micros, durations)))
        self._panes_share_windows = self._pane < max(durations)
        self._cutoff = BatchWatermark(workspace, name, "order_ts", delay)
        self._handed_on = DeliveryFeed(
            workspace.spark, workspace.path("subtotals", name), _SUBTOTAL_SCHEMA
        )
        self.jobs = [
            store_revenue_job(workspace, self._handed_on.stream(), spec, delay)
            for spec in windows
        ]

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._cutoff.advance(batch, batch_id)
        subtotals = _compute_subtotals(
            batch, self._cutoff.settled_in(batch_id), self._pane
        )
        if self._panes_share_windows:
            # Co-locate a store's adjacent panes in one file so that downstream jobs can partially
            # aggregate them before the shuffle.
            hour = F.when(
                F.col(_UNSETTLED_DIGEST_COLUMN).isNull(),
                time_bucket_start("order_ts", HOUR),
            )
            subtotals = subtotals.repartition(
                "store_id", hour, _UNSETTLED_DIGEST_COLUMN
            )
        self._handed_on.add(subtotals, batch_id)

    def run_pass(self, delivery: int | None = None) -> PassReport:
        report = super().run_pass(delivery)
        # Run one downstream pass per micro-batch so that subsequent duplicates of a settled order
        # are dropped as late.
        for batch_id in self._handed_on:
            if pending_jobs := [
                job for job in self.jobs if job.last_report().delivery != batch_id
            ]:
                run_jobs_in_parallel(*pending_jobs, delivery=batch_id)
        return report


def live_revenue_job(workspace: Workspace, orders: DataFrame) -> UpsertJob:
    """Build a job that upserts totals into `live_store_revenue` by store and business day."""
    daily_totals = compute_running_daily_totals(orders)
    return UpsertJob(
        workspace, "live_store_revenue", daily_totals, ["store_id", "order_date"]
    )


def backfill_store_revenue(
    archive: Archive, workspace: Workspace, windows: TimeWindows
) -> DataFrame:
    """Replay archived orders through the window job in successive passes and return its output."""
    with archive.replay("order_events", ORDER_SCHEMA.names) as feed:
        revenue_job = PreAggregatedRevenue(workspace, feed.stream(), windows)
        run_passes(feed, revenue_job)
    return revenue_job.jobs[0].table.read()


def gold_store_revenue_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and units per store for closed 1-minute tumbling windows.

    Orders are replayed in 8-hour passes, and those behind their pass's watermark are dropped. The
    last windows are still open when the input ends, so they are not emitted.
    """
    archive = Archive(spark, data_dir)
    return backfill_store_revenue(archive, archive.workspace("order_events"), TUMBLING)


def gold_store_revenue_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and units per store for closed 2-minute windows sliding by 30 seconds.

    Each order is counted in four windows, so these rows must not be summed. The overlap ensures
    that a short burst is fully contained in at least one window.
    """
    archive = Archive(spark, data_dir)
    return backfill_store_revenue(archive, archive.workspace("order_events"), SLIDING)


def store_revenue_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finalized hourly totals per store, rolled up from minute windows in the stream."""
    archive = Archive(spark, data_dir)
    hourly_totals = compute_hourly_store_revenue(archive.stream("order_events"))
    job = AppendJob(
        archive.workspace("order_events"), "store_revenue_hourly", hourly_totals
    )
    job.run_pass()
    return job.table.read()


def live_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update history of each store's running daily totals.

    Updates do not wait for a window to close. A pass containing only duplicates emits no updates.
    """
    archive = Archive(spark, data_dir)
    with archive.replay("order_events", ORDER_SCHEMA.names) as feed:
        job = live_revenue_job(archive.workspace("order_events"), feed.stream())
        run_passes(feed, job)
    return job.table.history().select(
        time_bucket_start("last_landed_at", BACKFILL_INTERVAL).alias("pass_start"),
        "store_id",
        "order_date",
        "order_count",
        "revenue",
        "units_sold",
    )
