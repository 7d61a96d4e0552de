"""Streaming jobs that combine a stream, a sink and a checkpoint, and run one pass at a time."""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.functions.times import interval_text
from tillstream.operators.event_time import unshift_watermark_ms, with_unshifted_times
from tillstream.schemas import struct
from tillstream.storage.journal import Journal
from tillstream.storage.tables import (
    BatchTable,
    KeyedTable,
    SinkTable,
    SnapshotTable,
    write_split,
)
from tillstream.storage.workspace import Workspace
from tillstream.streaming.reports import (
    PASS_REPORT_SCHEMA,
    PassReport,
    with_cutoff_time,
)
from tillstream.streaming.tuning import (
    BATCH_WRITE_SETTINGS,
    REQUIRED_SETTINGS,
    with_isolated_session,
)

logger = logging.getLogger(__name__)

_REPORTS_DIR = "pass_reports"
_POLL_SECONDS = 1


class StreamJob(ABC):
    """Base class for a named streaming job in a workspace.

    Source offsets, state and the watermark are stored in a checkpoint named after the job, so a
    job recreated by any process resumes where the last pass stopped.
    """

    output_mode = "append"

    def __init__(self, workspace: Workspace, name: str, rows: DataFrame):
        self.workspace = workspace
        self.name = name
        self.rows = with_unshifted_times(rows)
        self.reports = Journal(workspace, f"{_REPORTS_DIR}/{name}", PASS_REPORT_SCHEMA)
        self._checkpoint = workspace.path("checkpoints", name)

    def run_pass(self, delivery: int | None = None) -> PassReport:
        """Process all available data, stop, and save a report labelled with `delivery`."""
        return self.keep_report(self.process(delivery))

    def process(self, delivery: int | None = None) -> PassReport:
        """Run a pass and return its unsaved report, for callers to extend before `keep_report`."""
        query = self._start(availableNow=True)
        try:
            updates = _collect_query_progress(query)
        finally:
            query.stop()
        return self.last_report().followed_by(updates, self.cutoff_ms(), delivery)

    def keep_report(self, report: PassReport) -> PassReport:
        """Complete a pass by saving its report."""
        self.reports.write(asdict(report), report.pass_no)
        logger.info("%s", report)
        return report

    def start(self, trigger_interval: timedelta) -> StreamingQuery:
        """Start a query that runs a micro-batch every `trigger_interval` until it is stopped."""
        return self._start(processingTime=interval_text(trigger_interval))

    def last_report(self) -> PassReport:
        """Return the latest pass report, or an empty report if no pass has run."""
        record = self.reports.latest()
        return PassReport.from_record(record) if record else PassReport(self.name)

    def cutoff_ms(self) -> int | None:
        """Read the watermark for the next micro-batch from the checkpoint's commit log."""
        files = self.workspace.files
        commits_dir = f"{self._checkpoint}/commits"
        if not (committed_ids := files.numbers(commits_dir, "")):
            return None
        _, commit_json = files.read_text(f"{commits_dir}/{committed_ids[-1]}").split(
            "\n", 1
        )
        return unshift_watermark_ms(json.loads(commit_json)["nextBatchWatermarkMs"])

    @abstractmethod
    def open_sink(self, writer: DataStreamWriter) -> StreamingQuery:
        """Configure `writer` with the job's sink and start the query."""

    @cached_property
    def _stream(self) -> DataFrame:
        return with_isolated_session(
            self.rows, self.workspace.stream_settings | REQUIRED_SETTINGS
        )

    def _start(self, **trigger) -> StreamingQuery:
        return self.open_sink(
            self._stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
        )


class AppendJob(StreamJob):
    """Appends a stream, exactly once, to a Parquet table named after the job."""

    def __init__(self, workspace: Workspace, name: str, rows: DataFrame):
        super().__init__(workspace, name, rows)
        self.table = SinkTable(workspace, name, rows.schema)

    def open_sink(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.format("parquet").start(self.table.path)


class CatalogJob(StreamJob):
    """Appends a stream to a catalog table named after the job, in any table format.

    If the table does not exist, it is created as an external table in a workspace folder.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        rows: DataFrame,
        table_format: str = "parquet",
    ):
        super().__init__(workspace, name, rows)
        self.table_format = table_format
        if not workspace.spark.catalog.tableExists(name):
            schema = struct(**{field.name: field.dataType for field in rows.schema})
            workspace.spark.catalog.createTable(
                name, workspace.folder("tables", name), table_format, schema
            )

    def stream(self) -> DataFrame:
        """Read the table as a stream for downstream jobs."""
        return self.workspace.spark.readStream.table(self.name)

    def open_sink(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.format(self.table_format).toTable(self.name)

    def run_pass(self, delivery: int | None = None) -> PassReport:
        report = super().run_pass(delivery)
        # A session that has already read the table would otherwise use a stale file listing.
        self.workspace.spark.catalog.refreshTable(self.name)
        return report


class ForeachBatchJob(StreamJob):
    """Base class for jobs that process each micro-batch as a static DataFrame."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure, this is retried with the same arguments."""

    def open_sink(self, writer: DataStreamWriter) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for key, value in BATCH_WRITE_SETTINGS.items():
                batch_df.sparkSession.conf.set(key, value)
            self.write_batch(batch_df, batch_id)

        return writer.foreachBatch(process_batch).start()


class CallbackJob(ForeachBatchJob):
    """Invokes a callback with each micro-batch and its batch ID."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        rows: DataFrame,
        callback: Callable[[DataFrame, int], None],
    ):
        super().__init__(workspace, name, rows)
        self._callback = callback

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._callback(batch_df, batch_id)


class TransformJob(ForeachBatchJob):
    """Appends each transformed micro-batch to a table, for operations unsupported on streams."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(workspace, name, rows)
        self.transform = transform
        self.table = BatchTable(workspace, name, transform(self.rows).schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(self.transform(batch_df), batch_id)


class UpsertJob(ForeachBatchJob):
    """Upserts the groups of a streaming aggregation that changed in each micro-batch."""

    output_mode = "update"

    def __init__(
        self, workspace: Workspace, name: str, rows: DataFrame, keys: Sequence[str]
    ):
        super().__init__(workspace, name, rows)
        self.table = KeyedTable(workspace, name, rows.schema, keys)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)


class SnapshotJob(ForeachBatchJob):
    """Publishes the complete result of a streaming aggregation after each micro-batch."""

    output_mode = "complete"

    def __init__(self, workspace: Workspace, name: str, rows: DataFrame):
        super().__init__(workspace, name, rows)
        self.table = SnapshotTable(workspace, name, rows.schema)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)


class ViewJob(SnapshotJob):
    """A snapshot job that also exposes a small aggregate as a temp view named after the job.

    The in-memory view is refreshed after each pass. Unlike Spark's memory sink, this job rejects
    results that could exhaust driver memory, and repopulates the view after a restart.
    """

    def __init__(
        self, workspace: Workspace, name: str, rows: DataFrame, max_rows: int = 10_000
    ):
        super().__init__(workspace, name, rows)
        self.max_rows = max_rows

    def run_pass(self, delivery: int | None = None) -> PassReport:
        report = super().run_pass(delivery)
        result = self.table.read().limit(self.max_rows + 1).toArrow()
        if result.num_rows > self.max_rows:
            raise ValueError(
                f"{self.name} has over {self.max_rows} rows: read its table instead"
            )
        self.workspace.spark.createDataFrame(result).createOrReplaceTempView(self.name)
        return report


class QuarantineJob(ForeachBatchJob):
    """Splits a stream by its `reason` column, decoding each row only once.

    Rows with a null reason are written to `table` with the `accepted` columns. All other rows are
    written to `quarantine` with the `rejected` columns and their reason.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        rows: DataFrame,
        accepted: Sequence[str],
        rejected: Sequence[str],
    ):
        super().__init__(workspace, name, rows)
        self.table = BatchTable(workspace, name, rows.select(*accepted).schema)
        self.quarantine = BatchTable(
            workspace, f"quarantine/{name}", rows.select(*rejected, "reason").schema
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        write_split(
            batch_df, F.col("reason").isNotNull(), self.table, self.quarantine, batch_id
        )


def read_all_pass_reports(workspace: Workspace) -> DataFrame:
    """Read the pass reports of all jobs in a workspace."""
    return with_cutoff_time(Journal(workspace, _REPORTS_DIR, PASS_REPORT_SCHEMA).read())


def _collect_query_progress(query: StreamingQuery) -> list[dict]:
    """Poll the query to collect each micro-batch's progress update before Spark evicts it."""
    updates, terminated = {}, False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        for progress in reversed(query._jsq.recentProgress()):
            update = json.loads(progress.json())
            if "addBatch" in update["durationMs"]:
                if update["batchId"] in updates:
                    break
                updates[update["batchId"]] = update
    if updates and len(updates) <= max(updates) - min(updates):
        raise RuntimeError(
            "the pass has finished, but some of its progress updates were lost"
        )
    return [updates[batch_id] for batch_id in sorted(updates)]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the `with` block, so that multiple actions read the source once."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
