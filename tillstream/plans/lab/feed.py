"""Replay lab orders as a stream, one batch per pass."""

from collections.abc import Callable
from datetime import timedelta
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null
from tillstream.functions.times import parse_utc_clock
from tillstream.schemas import LAB_ORDER_SCHEMA
from tillstream.sources.archive import Archive
from tillstream.sources.landing import append_json, stream_json
from tillstream.sources.replay import temporary_replay
from tillstream.storage.workspace import Workspace
from tillstream.streaming.jobs import AppendJob, StreamJob
from tillstream.streaming.passes import run_passes

LAB_DELAY = timedelta(minutes=5)

LabJob = TypeVar("LabJob", bound=StreamJob)


def with_event_time(rows: DataFrame) -> DataFrame:
    """Parse the `event_time` string into a timestamp. Invalid values become null."""
    return rows.withColumn("event_time", parse_utc_clock(F.col("event_time")))


def filter_valid_lab_orders(rows: DataFrame) -> DataFrame:
    """Parse `event_time` and keep the rows with an order id and a valid timestamp."""
    return with_event_time(rows).filter(all_not_null("order_id", "event_time"))


def replay_lab(
    spark: SparkSession,
    data_dir: str,
    *job_builders: Callable[[Workspace, DataFrame], LabJob]
) -> list[LabJob]:
    """Build jobs on the `lab_orders` stream and run one pass of each per `batch_no`."""
    archive = Archive(spark, data_dir)
    workspace = archive.workspace("lab_orders")
    with temporary_replay(archive.read("lab_orders"), F.col("batch_no")) as feed:
        jobs = [build_job(workspace, feed.stream()) for build_job in job_builders]
        run_passes(feed, *jobs)
    return jobs


def lab_ingest_job(workspace: Workspace, landing_dir: str) -> AppendJob:
    """Build a job that appends rows from new JSON files to `lab_orders`, parsing `event_time`."""
    rows = with_event_time(stream_json(workspace.spark, landing_dir, LAB_ORDER_SCHEMA))
    return AppendJob(
        workspace,
        "lab_orders",
        rows.select("batch_no", "order_id", "event_time", "amount", "scenario"),
    )


def lab_land_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lab orders to a JSON directory batch by batch and ingest them incrementally.

    The job is stateless, so no rows are dropped. Invalid event times become null.
    """
    archive = Archive(spark, data_dir)
    workspace = archive.workspace("lab_orders")
    landing_dir = workspace.folder("landing", "lab_orders")
    job = lab_ingest_job(workspace, landing_dir)
    rows = archive.read("lab_orders")
    for batch_no in sorted(rows.agg(F.collect_set("batch_no")).first()[0]):
        append_json(rows.filter(F.col("batch_no") == batch_no), landing_dir)
        job.run_pass(batch_no)
    return job.table.read()
