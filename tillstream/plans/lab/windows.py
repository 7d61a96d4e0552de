"""Tumbling and sliding window totals, written once when the watermark reaches the window end.

Whether a late row is dropped depends on its window, not its own event time. A row older than the
watermark still counts in every open window that contains it.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.event_time import with_cutoff
from tillstream.operators.windows import (
    TimeWindows,
    union_by_window_type,
    aggregate_by_window,
)
from tillstream.plans.lab.feed import LAB_DELAY, replay_lab, with_event_time
from tillstream.storage.workspace import Workspace
from tillstream.streaming.jobs import AppendJob
from tillstream.streaming.reports import with_cutoff_time

LAB_TUMBLING = TimeWindows(timedelta(minutes=10))
LAB_SLIDING = TimeWindows(timedelta(minutes=10), slide=timedelta(minutes=5))


def totals_job(
    workspace: Workspace,
    rows: DataFrame,
    windows: TimeWindows,
    delay: timedelta = LAB_DELAY,
) -> AppendJob:
    """Build a job that appends each closed window's totals to `out_tumbling` or `out_sliding`."""
    orders = with_cutoff(with_event_time(rows), "event_time", delay)
    aggregations = [
        F.count("*").alias("order_count"),
        F.sum("amount").alias("total_amount"),
    ]
    window_totals = aggregate_by_window(orders, "event_time", windows, [], aggregations)
    return AppendJob(workspace, f"out_{windows.kind}", window_totals)


def _run_window_jobs(
    spark: SparkSession, data_dir: str, *window_configs: TimeWindows
) -> list[AppendJob]:
    job_builders = (partial(totals_job, windows=windows) for windows in window_configs)
    return replay_lab(spark, data_dir, *job_builders)


def lab_tumbling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and amount per closed 10-minute tumbling window."""
    (job,) = _run_window_jobs(spark, data_dir, LAB_TUMBLING)
    return job.table.read()


def lab_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and amount per closed 10-minute window, sliding every 5 minutes."""
    (job,) = _run_window_jobs(spark, data_dir, LAB_SLIDING)
    return job.table.read()


def lab_tumbling_vs_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the tumbling and sliding totals into one report, sorted by window type and start."""
    tumbling_job, sliding_job = _run_window_jobs(
        spark, data_dir, LAB_TUMBLING, LAB_SLIDING
    )
    report = union_by_window_type(
        {LAB_TUMBLING: tumbling_job.table.read(), LAB_SLIDING: sliding_job.table.read()}
    )
    return report.orderBy("window_type", "window_start")


def lab_pass_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report input rows, watermark, open and written windows, and late drops per tumbling pass.

    The metrics come from Spark. It drops late rows silently, so its counter is their only record.
    """
    (job,) = _run_window_jobs(spark, data_dir, LAB_TUMBLING)
    return with_cutoff_time(job.reports.read()).select(
        F.col("delivery").cast("int").alias("batch_no"),
        "rows_in",
        "cutoff",
        F.col("state_rows").alias("windows_open"),
        F.col("operators")[0]["removed"].alias("windows_written"),
        F.col("late_drops").alias("dropped_reported"),
    )
