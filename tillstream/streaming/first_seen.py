"""Streaming deduplication that keeps the first row per key without scanning historical data."""

from collections.abc import Callable, Sequence
from typing import Generic, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillstream.sources.replay import DeliveryFeed
from tillstream.storage.workspace import Workspace
from tillstream.streaming.jobs import StreamJob

Sink = TypeVar("Sink", bound=StreamJob)


class FirstSeenDeduplicator(Generic[Sink]):
    """Takes numbered batches with one row per key and streams rows with unseen keys into `job`.

    Previously seen keys are looked up directly in the state store. Each pass processes exactly
    one batch, so the row kept for each key is deterministic.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        build_job: Callable[[DataFrame], Sink],
    ):
        self._offers = DeliveryFeed(
            workspace.spark, workspace.path("offers", name), schema
        )
        self.job = build_job(self._offers.stream().dropDuplicates(list(keys)))

    def offer(self, batch_df: DataFrame, batch_id: int | None = None) -> None:
        """Enqueue a batch as `batch_id` (default: the next ID), unless that ID already exists."""
        self._offers.add(batch_df, batch_id)

    def admit(self) -> None:
        """Process the queued batches in order."""
        last_processed_id = self.job.last_report().delivery
        for batch_id in self._offers:
            if batch_id != last_processed_id:
                self.job.run_pass(batch_id)
