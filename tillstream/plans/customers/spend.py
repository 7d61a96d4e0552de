"""Decode the flat order topic and aggregate it per customer, from a live broker or an archive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.json_messages import (
    parse_raw_fields,
    cast_fields,
    decode_utf8,
)
from tillstream.functions.times import MINUTE, from_epoch_millis
from tillstream.operators.event_time import with_cutoff
from tillstream.operators.projections import with_column_computed_once
from tillstream.operators.windows import (
    TimeWindows,
    union_by_window_type,
    aggregate_by_window,
)
from tillstream.schemas import CUSTOMER_ORDER_SCHEMA
from tillstream.sources.archive import Archive
from tillstream.sources.broker import Broker
from tillstream.storage.workspace import Workspace, new_scratch_path
from tillstream.streaming.jobs import AppendJob
from tillstream.streaming.passes import run_passes, ticks
from tillstream.streaming.tuning import get_live_input_settings

CUSTOMER_TOPIC = "customer_orders"
CUSTOMER_DELAY = timedelta(seconds=30)
CUSTOMER_TUMBLING = TimeWindows(MINUTE)
CUSTOMER_SLIDING = TimeWindows(MINUTE, slide=timedelta(seconds=30))

_REPLAY_INTERVAL = timedelta(minutes=30)


def decode_customer_orders(records_df: DataFrame) -> DataFrame:
    """Parse each record into a typed row. Malformed values become null and never fail the query."""
    raw_fields = parse_raw_fields(
        decode_utf8(F.col("record_value")), CUSTOMER_ORDER_SCHEMA
    )
    return (
        with_column_computed_once(records_df, "raw", raw_fields)
        .select(
            "partition_no",
            "offset_no",
            *cast_fields(F.col("raw"), CUSTOMER_ORDER_SCHEMA),
        )
        .withColumn("event_time", from_epoch_millis(F.col("order_ts")))
    )


def customer_totals_job(
    workspace: Workspace,
    records_df: DataFrame,
    windows: TimeWindows,
    delay: timedelta = CUSTOMER_DELAY,
) -> AppendJob:
    """Build a job appending order count and spend per customer and closed window to `customer_<kind>`."""
    orders_df = with_cutoff(decode_customer_orders(records_df), "event_time", delay)
    aggregates = [
        F.count("*").alias("order_count"),
        F.sum("amount").alias("total_amount"),
    ]
    totals_df = aggregate_by_window(
        orders_df, "event_time", windows, ["customer"], aggregates
    )
    return AppendJob(workspace, f"customer_{windows.kind}", totals_df)


def customer_window_jobs(
    workspace: Workspace, records_df: DataFrame
) -> dict[TimeWindows, AppendJob]:
    """Build tumbling and sliding jobs on one subscription, each with its own offsets and state."""
    return {
        windows: customer_totals_job(workspace, records_df, windows)
        for windows in (CUSTOMER_TUMBLING, CUSTOMER_SLIDING)
    }


def consume_topic(
    workspace: Workspace, records_df: DataFrame, passes: int, pause: timedelta
) -> DataFrame:
    """Run both window jobs `passes` times and union their tables, labelled by `window_type`."""
    jobs = customer_window_jobs(workspace, records_df)
    run_passes(ticks(passes, pause), *jobs.values())
    return union_by_window_type(
        {windows: job.table.read() for windows, job in jobs.items()}
    )


def _replay_totals(
    spark: SparkSession, data_dir: str, windows: TimeWindows
) -> DataFrame:
    archive = Archive(spark, data_dir)
    workspace = archive.workspace("customer_records")
    with archive.replay(
        "customer_records", arrival="produced_at", every=_REPLAY_INTERVAL
    ) as feed:
        job = customer_totals_job(workspace, feed.stream(), windows)
        run_passes(feed, job)
    return job.table.read()


def customer_orders_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the flat order topic's binary JSON values into typed rows with an event time."""
    archive = Archive(spark, data_dir)
    orders_df = decode_customer_orders(archive.stream("customer_records"))
    job = AppendJob(archive.workspace("customer_records"), "customer_orders", orders_df)
    job.run_pass()
    return job.table.read()


def customer_tumbling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and spend per customer for each closed one-minute tumbling window.

    The topic is replayed in 30-minute passes. Every record is counted, including duplicates,
    unless an earlier pass has already closed its window.
    """
    return _replay_totals(spark, data_dir, CUSTOMER_TUMBLING)


def customer_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and spend per customer for one-minute windows sliding every 30 seconds.

    Each record falls into two windows and is counted in those not closed by an earlier pass.
    """
    return _replay_totals(spark, data_dir, CUSTOMER_SLIDING)


def live_broker_subscription(
    spark: SparkSession,
    data_dir: str,
    broker: Broker | None = None,
    topic: str = CUSTOMER_TOPIC,
    passes: int = 6,
    pause: timedelta = timedelta(seconds=15),
    workspace_dir: str | None = None,
) -> DataFrame:
    """Consume a live topic from `broker` and return the tumbling and sliding customer totals.

    Calling it again with the same `workspace_dir` resumes from the checkpoint. `data_dir` is read
    only if no broker is given: the same jobs then make one pass over archived `customer_records`.
    """
    workspace = Workspace(spark, workspace_dir or new_scratch_path(spark))
    workspace.stream_settings = get_live_input_settings(spark, workspace.root)
    if broker is not None:
        return consume_topic(workspace, broker.stream(spark, [topic]), passes, pause)
    archive = Archive(spark, data_dir)
    workspace.stream_settings = archive.workspace("customer_records").stream_settings
    return consume_topic(workspace, archive.stream("customer_records"), 1, pause)
