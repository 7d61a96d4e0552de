"""Failed payment attempts: alerts per order and failure rates per method."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null
from tillstream.functions.money import sum_money
from tillstream.operators.dedup import (
    distinct_by_key_and_time,
    deduplicate_on_watermark,
)
from tillstream.operators.windows import TimeWindows, aggregate_by_window
from tillstream.plans.messages import (
    failed,
    is_successful_payment,
    filter_valid_payments,
)
from tillstream.schemas import PAYMENT_SCHEMA
from tillstream.settings import WATERMARK_DELAY
from tillstream.sources.archive import Archive
from tillstream.storage.tables import BatchTable, write_split
from tillstream.storage.workspace import Workspace
from tillstream.streaming.bursts import BurstRule
from tillstream.streaming.cutoff import BatchWatermark
from tillstream.streaming.jobs import AppendJob, ForeachBatchJob, CallbackJob, cached
from tillstream.streaming.reports import PassReport

RATE_WINDOWS = TimeWindows(timedelta(minutes=10))

_ATTEMPT_KEY = ("order_id", "payment_id", "payment_ts")


class _BurstCandidateJob(ForeachBatchJob):
    """Appends the timestamps of distinct failed attempts that could be part of a burst."""

    def __init__(
        self,
        workspace: Workspace,
        payments: DataFrame,
        burst_rule: BurstRule,
        delay: timedelta,
    ):
        failures = payments.filter(failed() & all_not_null(*_ATTEMPT_KEY)).select(
            *_ATTEMPT_KEY
        )
        rows = distinct_by_key_and_time(
            failures, ["order_id", "payment_id"], "payment_ts", delay
        )
        super().__init__(workspace, "failed_attempts", rows)
        self.table = BatchTable(
            workspace, self.name, burst_rule.leading_instants(rows).schema
        )
        self._burst = burst_rule
        self._delay = delay
        self._cutoff = BatchWatermark(workspace, self.name, "payment_ts", delay)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self._cutoff.advance(batch, batch_id)
            candidates = self._burst.contenders(
                self._burst.leading_instants(batch),
                newest_before=self._cutoff.entering(batch_id) + self._delay,
                cutoff=self._cutoff.entering(batch_id + 1),
            )
            self.table.write(candidates, batch_id)


class FailedPaymentAlerts:
    """Appends one alert per order whose failed attempts reach `threshold` within `span`.

    Each pass first deduplicates attempts and prunes those of hot keys in parallel across all tasks.
    Only the remaining rows reach the per-order state. If an out-of-order attempt changes an
    existing alert, the new values are written to `corrections`.
    """

    def __init__(
        self,
        workspace: Workspace,
        payments: DataFrame,
        threshold: int = 3,
        span: timedelta = timedelta(minutes=10),
        delay: timedelta = WATERMARK_DELAY,
    ):
        self.workspace = workspace
        burst_rule = BurstRule("order_id", "payment_ts", threshold, span)
        self._reduce = _BurstCandidateJob(workspace, payments, burst_rule, delay)
        alerts = burst_rule.first_per_key(
            self._reduce.table.stream(), delay
        ).withColumnsRenamed(
            {
                "reached_at": "alert_ts",
                "events": "failed_attempts",
                "began_at": "first_failed_ts",
            }
        )
        self._alert = CallbackJob(
            workspace, "failed_payment_alerts", alerts, self._write_alerts
        )
        self.table = BatchTable(workspace, self._alert.name, alerts.schema)
        self.corrections = BatchTable(
            workspace, "failed_payment_alert_corrections", alerts.schema
        )

    def run_pass(self, delivery: int | None = None) -> PassReport:
        """Process new payment attempts and return the alerting job's report."""
        self._reduce.run_pass(delivery)
        return self._alert.run_pass(delivery)

    def current(self) -> DataFrame:
        """Return the latest revision of each alert. Its values do not depend on arrival order."""
        versions = self.table.read().unionByName(self.corrections.read())
        values = F.struct(*versions.drop("order_id", "revision").columns)
        latest = versions.groupBy("order_id").agg(
            F.max_by(values, "revision").alias("latest")
        )
        return latest.select("order_id", "latest.*")

    def _write_alerts(self, batch: DataFrame, batch_id: int) -> None:
        write_split(
            batch, F.col("revision") > 0, self.table, self.corrections, batch_id
        )


def compute_failure_rates(
    payments: DataFrame,
    windows: TimeWindows = RATE_WINDOWS,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Compute attempt counts, failure rate and failed amount per payment method and window."""
    valid_payments = filter_valid_payments(payments).select(*PAYMENT_SCHEMA.names)
    aggregations = [
        F.count("*").alias("attempts"),
        F.count_if(failed()).alias("failed"),
        F.count_if(is_successful_payment()).alias("succeeded"),
        (F.count_if(failed()) / F.count("*")).alias("failure_rate"),
        sum_money("amount", failed()).alias("failed_amount"),
    ]
    attempts = deduplicate_on_watermark(valid_payments, "payment_ts", delay)
    return aggregate_by_window(
        attempts, "payment_ts", windows, ["method"], aggregations
    ).drop("window_end")


def failed_payment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with three or more failed payment attempts within 10 minutes.

    Each order is reported once, at the attempt that reached the threshold. Duplicate attempts count
    once, and a successful payment neither resets the count nor clears the alert.
    """
    archive = Archive(spark, data_dir)
    job = FailedPaymentAlerts(
        archive.workspace("payment_events"), archive.stream("payment_events")
    )
    job.run_pass()
    return job.current()


def payment_failures_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate of payment attempts per method, in closed 10-minute windows."""
    archive = Archive(spark, data_dir)
    failure_rates = compute_failure_rates(archive.stream("payment_events"))
    job = AppendJob(
        archive.workspace("payment_events"), "payment_failures_by_method", failure_rates
    )
    job.run_pass()
    return job.table.read()
