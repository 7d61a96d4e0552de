"""Process a table's backlog in ordered batches with a bounded row count.

Spark can limit a file-source micro-batch only by whole files, and reads them in no useful order.
This module claims the pending rows, sorts only their keys to compute batch boundaries, and reads
each batch with its key range as a scan filter. Payload columns are never shuffled.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.columns import floor_div
from tillstream.operators.joins import lookup_join
from tillstream.operators.ranges import between_keys, filter_by_ranges
from tillstream.operators.scans import with_row_index
from tillstream.schemas import TIMESTAMP, LONG, struct
from tillstream.storage.journal import Journal
from tillstream.storage.tables import BatchTable
from tillstream.storage.workspace import Workspace, materialize

MAX_POSITION = 2**63 - 1


class ProgressTracker(Protocol):
    """Tracks which input rows have been claimed for processing, using a small table."""

    def new(self, df: DataFrame, previous_claims: DataFrame | None) -> DataFrame:
        """Return a claim for all rows of `df` not covered by `previous_claims`."""

    def covered(self, df: DataFrame, claim: DataFrame) -> DataFrame:
        """Return the rows of `df` covered by `claim`, ignoring rows that arrived after it."""


@dataclass(frozen=True)
class PositionTracker:
    """Tracks progress in append-only partitions by position, such as an offset or batch ID."""

    keys: Sequence[str]
    position: str

    def new(self, df: DataFrame, previous_claims: DataFrame | None) -> DataFrame:
        if previous_claims is not None:
            unclaimed = previous_claims.groupBy(*self.keys).agg(
                (F.max("last") + 1).alias("first"), F.lit(MAX_POSITION).alias("last")
            )
            df = filter_by_ranges(
                df, materialize(unclaimed), self.keys, self.position, others=True
            )
        return df.groupBy(*self.keys).agg(
            F.min(self.position).alias("first"), F.max(self.position).alias("last")
        )

    def covered(self, df: DataFrame, claim: DataFrame) -> DataFrame:
        return filter_by_ranges(df, claim, self.keys, self.position)


@dataclass(frozen=True)
class FileTracker:
    """Tracks progress for input that arrives as whole files, identified by the `keys` columns."""

    keys: Sequence[str]

    def new(self, df: DataFrame, previous_claims: DataFrame | None) -> DataFrame:
        files = df.select(*self.keys).distinct()
        return (
            files
            if previous_claims is None
            else files.join(previous_claims, list(self.keys), "left_anti")
        )

    def covered(self, df: DataFrame, claim: DataFrame) -> DataFrame:
        return lookup_join(df, claim, self.keys, "left_semi").select(*df.columns)


@dataclass(frozen=True)
class BacklogBatch:
    """Input row count and duration of one batch."""

    batch_id: int
    rows_in: int
    duration_ms: int


class BacklogProcessor:
    """Passes each row of `source()` to `process_batch` once, in batches of at most `max_rows`.

    The `order_by` columns must be non-null and uniquely identify each row. Progress is committed
    to `log` after each batch. After a failure, `process_batch` is retried with the same rows and
    batch ID.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        source: Callable[[], DataFrame],
        tracker: ProgressTracker,
        order_by: Sequence[str],
        max_rows: int,
        process_batch: Callable[[DataFrame, int], None],
    ):
        if max_rows < 1:
            raise ValueError("a batch must be allowed at least one row")
        self.name = name
        self._source = source
        self._claims = tracker
        self._process = process_batch
        self._order = list(order_by)
        self._max_rows = max_rows

        df, folder = source(), f"backlogs/{name}"
        # Store timestamps as epoch microseconds, which round-trip through Python for any year.
        self._times = {key for key in order_by if df.schema[key].dataType == TIMESTAMP}
        key_schema = df.select(*self._plain_keys()).schema
        self._claimed = BatchTable(
            workspace, f"{folder}/claims", tracker.new(df, None).schema
        )
        self._cuts = BatchTable(
            workspace,
            f"{folder}/cuts",
            struct(batch_id=LONG, rows=LONG, first=key_schema, last=key_schema),
        )
        self.log = Journal(
            workspace, folder, struct(batch_id=LONG, rows_in=LONG, duration_ms=LONG)
        )

    def batches(self) -> Iterator[BacklogBatch]:
        """Process and yield the remaining batches of the last claim, then those of all new rows."""
        next_claim_id = self._cuts.next_batch_id()
        if next_claim_id:
            yield from self._work_off(next_claim_id - 1)
        # An interrupted run can leave a claim without batch boundaries, which excludes newer rows.
        for claim_id in range(next_claim_id, self._claimed.next_batch_id() + 1):
            self._plan(claim_id)
            yield from self._work_off(claim_id)

    def _plan(self, claim_id: int) -> None:
        previous_claims = self._claimed.read(before=claim_id) if claim_id else None
        self._claimed.write(self._claims.new(self._source(), previous_claims), claim_id)
        keys_df = self._rows_of(claim_id).select(*self._plain_keys())
        batch_id = floor_div("index", self._max_rows) + self.log.next_number()
        key = F.struct(*self._order)
        boundaries_df = (
            with_row_index(keys_df, "index", self._order)
            .groupBy(batch_id.alias("batch_id"))
            .agg(
                F.count("*").alias("rows"),
                F.min(key).alias("first"),
                F.max(key).alias("last"),
            )
        )
        self._cuts.write(boundaries_df, claim_id)

    def _work_off(self, claim_id: int) -> Iterator[BacklogBatch]:
        pending = self._cuts.read_batch(claim_id).filter(
            F.col("batch_id") >= self.log.next_number()
        )
        claimed_df = None
        for spec in pending.orderBy("batch_id").toLocalIterator():
            started = time.monotonic()
            claimed_df = self._rows_of(claim_id) if claimed_df is None else claimed_df
            bounds = (self._literals(spec.first), self._literals(spec.last))
            self._process(
                claimed_df.filter(between_keys(self._order, *bounds)), spec.batch_id
            )
            batch = BacklogBatch(
                spec.batch_id, spec.rows, int((time.monotonic() - started) * 1000)
            )
            self.log.write(asdict(batch), spec.batch_id)
            yield batch

    def _rows_of(self, claim_id: int) -> DataFrame:
        return self._claims.covered(self._source(), self._claimed.read_batch(claim_id))

    def _plain_keys(self) -> list[Column]:
        return [
            F.unix_micros(key).alias(key) if key in self._times else F.col(key)
            for key in self._order
        ]

    def _literals(self, values: Sequence) -> list[Column]:
        return [
            F.timestamp_micros(F.lit(value)) if key in self._times else F.lit(value)
            for key, value in zip(self._order, values, strict=True)
        ]
