"""Two streaming deduplication strategies with state bounded by the watermark."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.dedup import distinct_by_key_and_time, get_first_rows
from tillstream.plans.lab.feed import LAB_DELAY, filter_valid_lab_orders, replay_lab
from tillstream.storage.tables import BatchTable, SnapshotTable
from tillstream.storage.workspace import Workspace
from tillstream.streaming.cutoff import BatchWatermark
from tillstream.streaming.jobs import AppendJob, ForeachBatchJob, cached


def resend_removal_job(
    workspace: Workspace, rows: DataFrame, delay: timedelta = LAB_DELAY
) -> AppendJob:
    """Build a job that deduplicates on order id and event time and appends to `distinct_sends`."""
    deduplicated = distinct_by_key_and_time(
        filter_valid_lab_orders(rows), ["order_id"], "event_time", delay
    )
    return AppendJob(workspace, "distinct_sends", deduplicated)


class TtlDeduplicator(ForeachBatchJob):
    """Appends the earliest on-time row for each order id that is not already in state.

    An id expires from state once the watermark is `delay` past its emitted row's event time.
    `distinct_within_delay` uses the same rule, but emits whichever row Spark processes first and
    bases the expiry on it. Here the result does not depend on row order within a micro-batch.
    """

    def __init__(
        self, workspace: Workspace, rows: DataFrame, delay: timedelta = LAB_DELAY
    ):
        super().__init__(workspace, "expiring_dedup", filter_valid_lab_orders(rows))
        self.table = BatchTable(workspace, self.name, self.rows.schema)
        self.memory = SnapshotTable(
            workspace,
            f"{self.name}_memory",
            self.rows.select("order_id", "event_time").schema,
        )
        self._delay = delay
        self._cutoff = BatchWatermark(workspace, self.name, "event_time", delay)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        event_time = F.col("event_time")
        watermark = self._cutoff.entering(batch_id)
        previous_state = self.memory.read(before=batch_id)
        with cached(batch):
            self._cutoff.advance(batch, batch_id)
            on_time_rows = batch.filter(watermark.isNull() | (event_time > watermark))
            earliest_rows = get_first_rows(on_time_rows, ["order_id"], ["event_time"])
            self.table.write(
                earliest_rows.join(previous_state, "order_id", "left_anti"), batch_id
            )

        emitted_rows = self.table.read_batch(batch_id).select(*previous_state.columns)
        within_ttl = event_time > self._cutoff.entering(batch_id + 1) - self._delay
        self.memory.write(
            previous_state.unionByName(emitted_rows).filter(within_ttl), batch_id
        )


def dedup_key_and_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lab orders on id and event time. A repeated id with a new event time is kept."""
    (job,) = replay_lab(spark, data_dir, resend_removal_job)
    return job.table.read().select(
        "order_id", "event_time", "batch_no", "amount", "scenario"
    )


def dedup_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lab orders on id with a state TTL. An expired id can be emitted again."""
    (job,) = replay_lab(spark, data_dir, TtlDeduplicator)
    return job.table.read().select("order_id", "batch_no", "event_time")
