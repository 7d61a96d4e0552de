"""Early alerts for unpaid orders, confirmed or withdrawn at the payment deadline."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.interval_join import HotKeys
from tillstream.plans.messages import DIGEST_COLUMN
from tillstream.plans.payments.matching import (
    DEFAULT_MATCH_RULES,
    MatchRules,
    UnpaidOrders,
)
from tillstream.schemas import TIMESTAMP, LONG, STRING, struct
from tillstream.sources.archive import Archive
from tillstream.storage.journal import Journal
from tillstream.storage.tables import KeyedTable
from tillstream.storage.workspace import Workspace
from tillstream.streaming.reports import PassReport

ALERT_HORIZON = timedelta(minutes=5)


class EarlyUnpaidAlerts:
    """Appends an alert to `unpaid_alerts` after `horizon`, and keeps its outcome up to date.

    Alerts come from the unpaid-order join with a shorter time limit. Each pass then re-evaluates
    the alerts whose deadline the previous pass's watermark had not yet passed.
    """

    def __init__(
        self,
        workspace: Workspace,
        orders: DataFrame,
        payments: DataFrame,
        horizon: timedelta = ALERT_HORIZON,
        rules: MatchRules = DEFAULT_MATCH_RULES,
    ):
        if horizon > rules.limit:
            raise ValueError(
                "the alert horizon must not be longer than the payment limit"
            )
        self.workspace = workspace
        self._rules = rules
        self._check = UnpaidOrders(
            workspace, "unpaid_alerts", orders, payments, replace(rules, limit=horizon)
        )
        self.alerts = self._check.table
        outcome_schema = struct(self.alerts.schema, paid_ts=TIMESTAMP, outcome=STRING)
        self.outcomes = KeyedTable(
            workspace, "unpaid_alert_outcomes", outcome_schema, [DIGEST_COLUMN]
        )
        self._followed_up = Journal(
            workspace, "unpaid_alert_outcomes", struct(cutoff_ms=LONG)
        )

    def run_pass(self, delivery: int | None = None) -> PassReport:
        """Raise the alerts that are due and update the outcomes of open alerts."""
        report = self._check.run_pass(delivery)
        if report.cutoff_ms is not None:
            self._follow_up(report.cutoff_ms)
        return report

    def _follow_up(self, watermark_ms: int) -> None:
        alerts = self.alerts.read()
        staged_payments = self._check.staged_payments()
        if previous := self._followed_up.latest():
            min_open_ts = (
                F.timestamp_millis(F.lit(previous["cutoff_ms"])) - self._rules.limit
            )
            alerts = alerts.filter(F.col("order_ts") >= min_open_ts)
            staged_payments = staged_payments.filter(F.col("payment_ts") >= min_open_ts)
        watermark = F.timestamp_millis(F.lit(watermark_ms))
        self.outcomes.write(
            classify_alert_outcomes(alerts, staged_payments, self._rules, watermark)
        )
        self._followed_up.write({"cutoff_ms": watermark_ms})


def classify_alert_outcomes(
    alerts: DataFrame, staged_payments: DataFrame, rules: MatchRules, watermark: Column
) -> DataFrame:
    """Mark each alert `FALSE_ALARM` if paid in time, `CONFIRMED` if overdue, or `OPEN` otherwise.

    An alerted order had no payment for a full horizon, so its next payment is the first in a
    horizon-length time bucket. The alerting join's `staged_payments` include all such payments but
    only a few per bucket, which avoids a join explosion for ids with many alerts and payments.
    """
    hot_keys = HotKeys.found_in("order_id", alerts)
    alerts_with_payment = (
        rules.condition.join(alerts, staged_payments, "left_outer", [hot_keys])
        .groupBy(*alerts.columns)
        .agg(F.min("payment_ts").alias("paid_ts"))
    )
    outcome = (
        F.when(F.col("paid_ts").isNotNull(), "FALSE_ALARM")
        .when(F.col("order_ts") + rules.limit < watermark, "CONFIRMED")
        .otherwise("OPEN")
    )
    return alerts_with_payment.withColumn("outcome", outcome)


def early_unpaid_alerts(
    spark: SparkSession, data_dir: str, horizon: timedelta = ALERT_HORIZON
) -> DataFrame:
    """Return the orders still unpaid after `horizon`, with the outcome of each alert."""
    archive = Archive(spark, data_dir)
    job = EarlyUnpaidAlerts(
        archive.workspace("order_events", "payment_events"),
        archive.stream("order_events"),
        archive.stream("payment_events"),
        horizon,
    )
    job.run_pass()
    order_columns = ("order_id", "store_id", "order_ts", "order_total")
    alert_ts = F.col("deadline").alias("alert_ts")
    return job.outcomes.read().select(*order_columns, alert_ts, "paid_ts", "outcome")
