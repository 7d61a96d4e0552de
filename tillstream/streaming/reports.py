"""Metrics for one streaming pass: input rows, watermark, dropped late rows and state size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillstream.schemas import LONG, STRING, struct

PASS_REPORT_SCHEMA = struct(
    job=STRING,
    pass_no=LONG,
    delivery=LONG,
    rows_in=LONG,
    rows_settled=LONG,
    cutoff_ms=LONG,
    late_drops=LONG,
    state_rows=LONG,
    state_bytes=LONG,
    last_batch_id=LONG,
    batches=ArrayType(
        struct(
            batch_id=LONG, rows_in=LONG, duration_ms=LONG, end_offsets=ArrayType(STRING)
        )
    ),
    operators=ArrayType(
        struct(
            name=STRING,
            rows=LONG,
            bytes=LONG,
            updated=LONG,
            removed=LONG,
            late_drops=LONG,
        )
    ),
)


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one micro-batch, including the end offset of each source."""

    batch_id: int
    rows_in: int
    duration_ms: int
    end_offsets: list[str]


@dataclass(frozen=True)
class OperatorReport:
    """Metrics for one stateful operator: state size after the pass and activity during it."""

    name: str
    rows: int
    bytes: int
    updated: int
    removed: int
    late_drops: int


@dataclass(frozen=True)
class PassReport:
    """Aggregated metrics for one pass.

    `cutoff_ms` is the watermark after the pass, in epoch milliseconds because a single outlier
    event time can push it beyond Python's datetime range. `late_drops` is Spark's own counter. It
    is measured after duplicates have been combined, so it shows that rows were dropped but may
    undercount them. `rows_settled` counts the rows of `rows_in` that were fully processed before
    reaching the state store, and so appear in no operator metrics.
    """

    job: str
    pass_no: int = -1
    delivery: int | None = None
    rows_in: int = 0
    cutoff_ms: int | None = None
    late_drops: int = 0
    state_rows: int = 0
    state_bytes: int = 0
    last_batch_id: int | None = None
    batches: Sequence[BatchReport] = ()
    operators: Sequence[OperatorReport] = ()
    rows_settled: int = 0

    @classmethod
    def from_record(cls, record: dict) -> "PassReport":
        """Deserialize a report from a saved `record`."""
        nested = {
            "batches": tuple(BatchReport(**batch) for batch in record["batches"]),
            "operators": tuple(
                OperatorReport(**operator) for operator in record["operators"]
            ),
        }
        return cls(**(record | nested))

    @property
    def cutoff(self) -> datetime | None:
        """The watermark as a UTC datetime. Only years 1 to 9999 are supported."""
        if self.cutoff_ms is None:
            return None
        return datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=self.cutoff_ms)

    def followed_by(
        self, updates: Sequence[dict], watermark_ms: int | None, delivery: int | None
    ) -> "PassReport":
        """Build the report for the next pass from Spark's per-batch progress updates.

        The last update alone would be misleading, as it usually comes from a no-data batch. A
        pass that ran no batches carries over this report's state size.
        """
        if updates:
            by_operator = zip(
                *(update["stateOperators"] for update in updates), strict=True
            )
            operators = tuple(
                _build_operator_report(op_updates) for op_updates in by_operator
            )
        else:
            operators = tuple(
                replace(operator, updated=0, removed=0, late_drops=0)
                for operator in self.operators
            )
        return PassReport(
            job=self.job,
            pass_no=self.pass_no + 1,
            delivery=delivery,
            rows_in=sum(update["numInputRows"] for update in updates),
            cutoff_ms=watermark_ms,
            late_drops=sum(operator.late_drops for operator in operators),
            state_rows=sum(operator.rows for operator in operators),
            state_bytes=sum(operator.bytes for operator in operators),
            last_batch_id=updates[-1]["batchId"] if updates else self.last_batch_id,
            batches=tuple(_build_batch_report(update) for update in updates),
            operators=operators,
        )

    def __str__(self) -> str:
        watermark = (
            "none"
            if self.cutoff_ms is None
            else f"{np.datetime64(self.cutoff_ms, 'ms')}Z"
        )
        return (
            f"{self.job} pass {self.pass_no}: {self.rows_in} rows read, cutoff {watermark}, "
            f"{self.late_drops} late drops, {self.state_rows} state rows"
        )


def with_cutoff_time(reports_df: DataFrame) -> DataFrame:
    """Replace the `cutoff_ms` column of saved reports with a `cutoff` timestamp column."""
    converted_df = reports_df.withColumn("cutoff_ms", F.timestamp_millis("cutoff_ms"))
    return converted_df.withColumnRenamed("cutoff_ms", "cutoff")


def _build_batch_report(update: dict) -> BatchReport:
    return BatchReport(
        batch_id=update["batchId"],
        rows_in=update["numInputRows"],
        duration_ms=update["durationMs"]["triggerExecution"],
        end_offsets=[str(source["endOffset"]) for source in update["sources"]],
    )


def _build_operator_report(updates: Sequence[dict]) -> OperatorReport:
    return OperatorReport(
        name=updates[-1]["operatorName"],
        rows=updates[-1]["numRowsTotal"],
        bytes=updates[-1]["memoryUsedBytes"],
        updated=sum(update["numRowsUpdated"] for update in updates),
        removed=sum(update["numRowsRemoved"] for update in updates),
        late_drops=sum(update["numRowsDroppedByWatermark"] for update in updates),
    )
