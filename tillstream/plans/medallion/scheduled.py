"""Scheduled ingest: run one pass of both bronze streams and the silver order lines, then exit."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import time_bucket_index, bucket_start_from_index
from tillstream.plans.ingest.bronze import bronze_lines_job, read_quarantined_rows
from tillstream.plans.messages import explode_order_lines
from tillstream.schemas import LONG, MESSAGE_TOPICS, ORDERS, PAYMENTS, struct
from tillstream.sources.archive import Archive
from tillstream.sources.replay import temporary_replay
from tillstream.storage.journal import Journal
from tillstream.storage.lease import exclusive_run
from tillstream.storage.workspace import Workspace
from tillstream.streaming.jobs import AppendJob
from tillstream.streaming.passes import run_jobs_in_parallel
from tillstream.streaming.reports import PassReport

# ScheduledIngest and MedallionPipeline both write the bronze tables, so they share one lease.
INGEST_LEASE = "ingest"

_RUN_TOTALS_SCHEMA = struct(
    delivery=LONG,
    bronze_orders=LONG,
    bronze_payments=LONG,
    silver_lines=LONG,
    quarantined=LONG,
)


def silver_lines(orders: DataFrame) -> DataFrame:
    """Return one row per order item, with its source file, line number and order-level fields."""
    source_cols = ["file_name", "line_no"]
    order_cols = ["order_id", "store_id", "channel", "payment_method", "currency"]
    line_cols = [
        "event_time",
        "order_date",
        "item_id",
        "qty",
        "unit_price",
        "line_amount",
    ]
    return explode_order_lines(orders, *source_cols, *order_cols).select(
        *source_cols, "item_no", *order_cols, *line_cols
    )


def silver_lines_job(workspace: Workspace, orders: DataFrame) -> AppendJob:
    """Build a stateless job that appends one row per order item to `silver_order_lines`."""
    return AppendJob(workspace, "silver_order_lines", silver_lines(orders))


class ScheduledIngest:
    """Incremental ingest that a scheduler triggers every few minutes. Each run is a single pass."""

    def __init__(
        self, workspace: Workspace, raw_orders: DataFrame, raw_payments: DataFrame
    ):
        """Build the three jobs from the raw line streams of the two landing folders."""
        self.workspace = workspace
        self.orders = bronze_lines_job(workspace, raw_orders, ORDERS)
        self.payments = bronze_lines_job(workspace, raw_payments, PAYMENTS)
        self.lines = silver_lines_job(workspace, self.orders.table.stream())

    def run(self, delivery: int | None = None) -> list[PassReport]:
        """Ingest new data and report per stream. Raise `JobAlreadyRunningError` if a run is active."""
        with exclusive_run(self.workspace, INGEST_LEASE):
            bronze_reports = run_jobs_in_parallel(
                self.orders, self.payments, delivery=delivery
            )
            return [*bronze_reports, self.lines.run_pass(delivery)]

    def totals(self) -> dict[str, int]:
        """Return the current row count of each of the four tables."""
        tables = {
            "bronze_orders": self.orders.table.read(),
            "bronze_payments": self.payments.table.read(),
            "silver_lines": self.lines.table.read(),
            "quarantined": read_quarantined_rows(self.orders, self.payments),
        }
        labelled_dfs = (
            df.select(F.lit(name).alias("table")) for name, df in tables.items()
        )
        counts = (F.count_if(F.col("table") == name).alias(name) for name in tables)
        return reduce(DataFrame.unionAll, labelled_dfs).agg(*counts).first().asDict()


def silver_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item of every ingested order, with its amount and business date.

    Duplicates and late rows are retained, so the sum of these lines exceeds the windowed revenue
    total.
    """
    archive = Archive(spark, data_dir)
    job = silver_lines_job(
        archive.workspace("order_events"), archive.stream("order_events")
    )
    job.run_pass()
    return job.table.read()


def scheduled_ingest_runs(
    spark: SparkSession, data_dir: str, every: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return table row counts after each scheduled run, replaying landing data between runs."""
    archive = Archive(spark, data_dir)
    workspace = archive.workspace("landing_lines")
    # Lines from other folders go to the null partition, which neither stream reads.
    topic_folder = F.when(F.col("folder").isin(*MESSAGE_TOPICS), F.col("folder"))
    lines = archive.read("landing_lines").withColumn("folder", topic_folder)
    journal = Journal(workspace, "ingest_totals", _RUN_TOTALS_SCHEMA)
    with temporary_replay(
        lines, time_bucket_index("landed_at", every), ["folder"]
    ) as replay:
        ingest = ScheduledIngest(workspace, replay.stream(), replay.stream())
        for delivery in replay:
            ingest.run(delivery)
            journal.write({"delivery": delivery} | ingest.totals())
    bucket_start = bucket_start_from_index("delivery", every).alias("block_start")
    return journal.read().select(bucket_start, *_RUN_TOTALS_SCHEMA.names[1:])
