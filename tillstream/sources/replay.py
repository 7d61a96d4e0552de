"""Backfill support: replay historical rows to a stream in arrival order.

A stream that reads its entire history at once treats no rows as late. To reproduce the results of
a live run, the history must be replayed one delivery (a batch of arrivals) at a time.
"""

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream.operators.sizes import estimate_size_bytes
from tillstream.storage.files import FileSystemClient
from tillstream.storage.tables import Table
from tillstream.storage.workspace import get_scratch_dir
from tillstream.streaming.tuning import (
    BATCH_WRITE_SETTINGS,
    REQUIRED_SETTINGS,
    with_isolated_session,
)

_DELIVERY_COLUMN = "delivery"

_FILES_PER_CORE = 8
_STORED_ROW_BYTES = 32
_MIN_ROWS_PER_FILE = 8000


class DeliveryFeed(Table):
    """An iterable table that publishes one pending delivery per iteration.

    Each delivery is published by a directory rename. A new instance on the same `folder` resumes
    where the previous one stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(
            spark, f"{folder}/delivered", schema, [_DELIVERY_COLUMN, *partition_by]
        )
        self._files = FileSystemClient(spark, folder)
        self._files.make_folder(self.path)
        self._waiting = f"{folder}/waiting"

    def add(self, rows: DataFrame, delivery_id: int | None = None) -> None:
        """Enqueue `rows` under `delivery_id` (default: the next ID), unless it already exists."""
        existing_ids = self.delivered() + self.waiting()
        if delivery_id is None:
            delivery_id = max(existing_ids, default=-1) + 1
        # Always evaluate the rows; otherwise a retried micro-batch would not commit its state.
        with self._files.temporary(self._waiting) as staging_dir:
            rows.select(*self.schema.names).write.parquet(staging_dir)
            if delivery_id not in existing_ids:
                self._files.publish(
                    staging_dir, f"{self._waiting}/{_DELIVERY_COLUMN}={delivery_id}"
                )

    def __iter__(self) -> Iterator[int]:
        return replay_in_lockstep(self)

    def delivered(self) -> list[int]:
        """Return the published delivery IDs in ascending order."""
        return self._files.numbers(self.path, f"{_DELIVERY_COLUMN}=")

    def waiting(self) -> list[int]:
        """Return the pending delivery IDs in ascending order."""
        return self._files.numbers(self._waiting, f"{_DELIVERY_COLUMN}=")

    def deliver(self, delivery_id: int) -> None:
        """Publish a delivery to readers if it is pending."""
        partition_dir = f"{_DELIVERY_COLUMN}={delivery_id}"
        if self._files.exists(f"{self._waiting}/{partition_dir}"):
            self._files.move(
                f"{self._waiting}/{partition_dir}", f"{self.path}/{partition_dir}"
            )


class Replay(DeliveryFeed):
    """A feed that splits `rows` into deliveries by the integer expression `delivery`.

    A single shuffle-free job writes one partition directory per delivery ID. A task only sorts
    its rows if it encounters many distinct IDs.
    """

    def __init__(
        self,
        folder: str,
        rows: DataFrame,
        delivery: Column,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(rows.sparkSession, folder, rows.schema, partition_by)
        if not self._files.exists(self._waiting):
            settings = REQUIRED_SETTINGS | BATCH_WRITE_SETTINGS
            delivery_df = with_isolated_session(
                rows.withColumn(_DELIVERY_COLUMN, delivery), settings
            )
            writer = delivery_df.write.partitionBy(_DELIVERY_COLUMN, *partition_by)
            with self._files.publishing(self._waiting) as staging_dir:
                writer.option(
                    "maxRecordsPerFile", _get_max_rows_per_file(rows)
                ).parquet(staging_dir)


@contextmanager
def temporary_replay(
    rows: DataFrame, delivery: Column, partition_by: Sequence[str] = ()
) -> Iterator[Replay]:
    """Yield a replay in the shared scratch directory and delete its files on exit."""
    scratch_dir = get_scratch_dir(rows.sparkSession)
    with FileSystemClient(rows.sparkSession, scratch_dir).temporary(
        scratch_dir, "tillstream-replay-"
    ) as folder:
        yield Replay(folder, rows, delivery, partition_by)


def replay_in_lockstep(*feeds: DeliveryFeed) -> Iterator[int]:
    """Advance several feeds in lockstep, yielding each delivery ID after publishing it.

    On restart, the last published ID is yielded again because its pass may not have completed.
    """
    delivered_ids = sorted(
        delivery_id for feed in feeds for delivery_id in feed.delivered()
    )
    pending_ids = {delivery_id for feed in feeds for delivery_id in feed.waiting()}
    for delivery_id in sorted(pending_ids.union(delivered_ids[-1:])):
        for feed in feeds:
            feed.deliver(delivery_id)
        yield delivery_id


def _get_max_rows_per_file(rows: DataFrame) -> int:
    """Return a row limit that lets each delivery use all cores. Large inputs never reach it."""
    num_files = rows.sparkSession.sparkContext.defaultParallelism * _FILES_PER_CORE
    rows_per_file = estimate_size_bytes(rows) // (_STORED_ROW_BYTES * num_files)
    return min(max(rows_per_file, _MIN_ROWS_PER_FILE), sys.maxsize)
