"""Running counts, published as a full snapshot after every pass."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.dedup import distinct_by_key
from tillstream.plans.lab.feed import LAB_DELAY, filter_valid_lab_orders, replay_lab
from tillstream.storage.tables import BATCH_COLUMN
from tillstream.storage.workspace import Workspace
from tillstream.streaming.jobs import SnapshotJob


def row_count_job(workspace: Workspace, rows: DataFrame) -> SnapshotJob:
    """Build a job that counts all input rows. It has no watermark, so late rows are included."""
    return SnapshotJob(
        workspace, "running_count", rows.agg(F.count("*").alias("order_count"))
    )


def distinct_count_job(
    workspace: Workspace, rows: DataFrame, delay: timedelta = LAB_DELAY
) -> SnapshotJob:
    """Build a job that counts the distinct order ids arriving within the watermark."""
    orders = filter_valid_lab_orders(rows).select("order_id", "event_time")
    deduplicated = distinct_by_key(orders, ["order_id"], "event_time", delay)
    return SnapshotJob(
        workspace, "distinct_count", deduplicated.agg(F.count("*").alias("order_count"))
    )


def _count_after_each_batch(job: SnapshotJob) -> DataFrame:
    return (
        job.reports.read()
        .join(job.table.history(), F.col("last_batch_id") == F.col(BATCH_COLUMN))
        .select(F.col("delivery").cast("int").alias("batch_no"), "order_count")
    )


def lab_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running row count published after each batch, including late rows."""
    return _count_after_each_batch(*replay_lab(spark, data_dir, row_count_job))


def lab_dedup_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count of distinct orders published after each batch.

    A late row is dropped even if its id has never been seen, so the count can be lower than the
    number of distinct ids sent.
    """
    return _count_after_each_batch(*replay_lab(spark, data_dir, distinct_count_job))
