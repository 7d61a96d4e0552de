"""Streaming jobs that deduplicate resent and replayed orders."""

from collections.abc import Callable
from datetime import timedelta
from typing import Generic

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null
from tillstream.functions.times import time_bucket_start, millis_between
from tillstream.operators.dedup import distinct_by_key, get_first_rows
from tillstream.operators.joins import lookup_join
from tillstream.operators.ranges import filter_by_ranges
from tillstream.plans.messages import (
    ARRIVAL_ORDER_COLUMNS,
    get_first_orders,
    filter_valid_orders,
)
from tillstream.schemas import LONG, struct
from tillstream.settings import WATERMARK_DELAY
from tillstream.sources.archive import BACKFILL_INTERVAL, Archive
from tillstream.storage.tables import BATCH_COLUMN, BatchTable
from tillstream.storage.workspace import Workspace
from tillstream.streaming.cutoff import BatchWatermark
from tillstream.streaming.first_seen import FirstSeenDeduplicator, Sink
from tillstream.streaming.jobs import AppendJob, ForeachBatchJob, cached
from tillstream.streaming.passes import run_passes
from tillstream.streaming.reports import PassReport

_POSITION_COLUMNS = ["partition_no", "offset_no"]


def silver_orders_job(
    workspace: Workspace, orders: DataFrame, delay: timedelta = WATERMARK_DELAY
) -> AppendJob:
    """Build a job that appends one full row per order id to `silver_orders_by_id`, dropping late rows."""
    deduped_df = distinct_by_key(
        filter_valid_orders(orders), ["order_id"], "order_ts", delay
    )
    return AppendJob(workspace, "silver_orders_by_id", deduped_df)


class FirstArrivalDeduplicator(ForeachBatchJob, Generic[Sink]):
    """Streams the first on-time arrival of each order id into a downstream `job`.

    `silver_orders_job` is cheaper, but keeps an arbitrary on-time row from an id's first pass.
    """

    def __init__(
        self,
        workspace: Workspace,
        orders: DataFrame,
        build_job: Callable[[DataFrame], Sink],
        delay: timedelta = WATERMARK_DELAY,
    ):
        super().__init__(workspace, "first_timely_orders", filter_valid_orders(orders))
        self._cutoff = BatchWatermark(workspace, self.name, "order_ts", delay)
        self._new_ids = FirstSeenDeduplicator(
            workspace, self.name, orders.schema, ["order_id"], build_job
        )
        self.job = self._new_ids.job

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        watermark = self._cutoff.entering(batch_id)
        with cached(batch_df):
            self._cutoff.advance(batch_df, batch_id)
            on_time_df = batch_df.filter(
                watermark.isNull() | (F.col("order_ts") > watermark)
            )
            self._new_ids.offer(
                get_first_rows(on_time_df, ["order_id"], ARRIVAL_ORDER_COLUMNS),
                batch_id,
            )

    def run_pass(self, delivery: int | None = None) -> PassReport:
        report = super().run_pass(delivery)
        self._new_ids.admit()
        return report


def find_missing_orders(orders_df: DataFrame, output_df: DataFrame) -> DataFrame:
    """Return landed orders whose id is missing from `output_df`, with their source file and line."""
    lag_ms = millis_between("order_ts", "landed_at").alias("lag_ms")
    landed_df = get_first_orders(
        orders_df, "store_id", "order_total", "file_name", "line_no", lag_ms
    )
    return landed_df.join(output_df, "order_id", "left_anti")


class IdempotentBronzeIngest(ForeachBatchJob):
    """Merges landed rows into a table, keeping the first arrival of each partition and offset.

    A replay can arrive arbitrarily late, so the table itself serves as the dedup state. Each
    batch's offset ranges are saved, and a new batch is compared only with overlapping batches. Rows
    with a null partition or offset cannot be deduplicated and are all kept.
    """

    def __init__(
        self, workspace: Workspace, rows: DataFrame, name: str = "bronze_replay_free"
    ):
        super().__init__(workspace, name, rows)
        self.table = BatchTable(workspace, name, rows.schema)
        self._ranges = BatchTable(
            workspace,
            f"{name}_ranges",
            struct(partition_no=LONG, first=LONG, last=LONG),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        has_position = all_not_null(*_POSITION_COLUMNS)
        with cached(batch_df):
            records_df = batch_df.filter(has_position)
            offset_bounds = F.min("offset_no").alias("first"), F.max("offset_no").alias(
                "last"
            )
            self._ranges.write(
                records_df.groupBy("partition_no").agg(*offset_bounds), batch_id
            )
            new_records_df = get_first_rows(
                records_df, _POSITION_COLUMNS, ARRIVAL_ORDER_COLUMNS
            )
            if overlapping_batch_ids := self.overlapped_batches(batch_id):
                existing_df = self.table.read_batch(*overlapping_batch_ids).select(
                    *_POSITION_COLUMNS
                )
                ranges_df = self._ranges.read_batch(batch_id)
                in_range_df = filter_by_ranges(
                    existing_df, ranges_df, ["partition_no"], "offset_no"
                )
                new_records_df = new_records_df.join(
                    in_range_df, _POSITION_COLUMNS, "left_anti"
                )
            self.table.write(
                new_records_df.unionByName(batch_df.filter(~has_position)), batch_id
            )

    def overlapped_batches(self, batch_id: int) -> list[int]:
        """Return the ids of earlier batches whose offset ranges overlap this batch's.

        Offsets increase monotonically, so overlaps are rare.
        """
        current_ranges_df = self._ranges.read_batch(batch_id).toDF(
            "partition_no", "lowest", "highest"
        )
        ranges_overlap = (F.col("first") <= F.col("highest")) & (
            F.col("last") >= F.col("lowest")
        )
        previous_ranges_df = self._ranges.history(before=batch_id)
        overlapping_df = lookup_join(
            previous_ranges_df,
            current_ranges_df,
            ["partition_no"],
            "left_semi",
            ranges_overlap,
        )
        return sorted(overlapping_df.agg(F.collect_set(BATCH_COLUMN)).first()[0])


def backfill_silver_orders(archive: Archive, *columns: str) -> DataFrame:
    """Replay archived orders, optionally only `columns`, into a silver table deduplicated by id."""
    with archive.replay("order_events", columns) as feed:
        job = silver_orders_job(archive.workspace("order_events"), feed.stream())
        run_passes(feed, job)
    return job.table.read()


def silver_orders_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order id and the pass that emitted it, using a 2-minute watermark.

    An arbitrary on-time row from that pass is kept. An id with only late rows is dropped and
    reported by `orders_missing_from_silver`.
    """
    return backfill_silver_orders(Archive(spark, data_dir)).select(
        "order_id",
        time_bucket_start("landed_at", BACKFILL_INTERVAL).alias("pass_start"),
        "order_ts",
        "store_id",
        "order_total",
        "file_name",
    )


def orders_missing_from_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that landed but never reached the silver table, as evidence of data loss."""
    archive = Archive(spark, data_dir)
    silver_df = backfill_silver_orders(archive, "order_id", "order_ts")
    return find_missing_orders(archive.read("order_events"), silver_df)


def dedup_bridge_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order rows with bridge replays removed.

    Only a duplicate partition and offset counts as a replay. If a till sent a message twice, both
    copies are kept.
    """
    archive = Archive(spark, data_dir)
    with archive.replay("order_events") as feed:
        job = IdempotentBronzeIngest(archive.workspace("order_events"), feed.stream())
        run_passes(feed, job)
    return job.table.read().select(
        "file_name",
        "line_no",
        *_POSITION_COLUMNS,
        "order_id",
        "order_ts",
        "order_total",
    )
