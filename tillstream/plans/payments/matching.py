"""Stream-stream interval joins between orders and their successful payments."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import millis_between
from tillstream.operators.dedup import deduplicate_locally
from tillstream.operators.interval_join import IntervalJoin, HotKeys
from tillstream.plans.messages import (
    DIGEST_COLUMN,
    hash_order,
    hash_payment,
    filter_successful_payments,
    filter_valid_orders,
)
from tillstream.settings import WATERMARK_DELAY, PAYMENT_TIMEOUT
from tillstream.sources.archive import Archive
from tillstream.storage.workspace import Workspace
from tillstream.streaming.jobs import AppendJob, CallbackJob, StreamJob, TransformJob
from tillstream.streaming.passes import run_jobs_in_parallel
from tillstream.streaming.reports import PassReport
from tillstream.streaming.staged_join import StagedJoin, stage_batch, drop_heartbeats

UNPAID_ORDERS_TABLE = "gold_unpaid_orders"

ORDER_COLUMNS = (
    "order_id",
    "store_id",
    "channel",
    "payment_method",
    "order_ts",
    "order_total",
)
PAYMENT_COLUMNS = ("payment_id", "payment_ts", "amount", "method")


@dataclass(frozen=True)
class MatchRules:
    """The payment time limit and the watermark delay of each stream.

    Together they bound the join state. An order is retained until the global watermark passes its
    deadline, and a payment until the watermark passes its timestamp.
    """

    limit: timedelta = PAYMENT_TIMEOUT
    order_delay: timedelta = WATERMARK_DELAY
    payment_delay: timedelta = WATERMARK_DELAY

    def __post_init__(self):
        if self.limit is None:
            raise ValueError(
                "without a time limit, no order could ever be declared unpaid"
            )
        if self.payment_delay is None:
            raise ValueError(
                "without a lateness bound on payments, one could always still be on its way"
            )
        if self.order_delay is None:
            raise ValueError(
                "without a lateness bound on orders, no payment could ever be forgotten"
            )

    @property
    def condition(self) -> IntervalJoin:
        """The join condition: same `order_id`, paid between `order_ts` and `order_ts + limit`."""
        return IntervalJoin("order_id", "order_ts", "payment_ts", self.limit)

    @property
    def payment_retention(self) -> timedelta:
        """How long a payment stays in state, in event time, provided neither stream lags."""
        return max(self.order_delay, self.payment_delay)

    @property
    def order_retention(self) -> timedelta:
        """How long an order stays in state, in event time, before it can be reported unpaid."""
        return self.limit + self.payment_retention


DEFAULT_MATCH_RULES = MatchRules()


class _PaymentJoin(ABC):
    """Base class for jobs that join orders to payments and append the result to the table `name`.

    Each pass stages the new rows of both streams, projected and partially deduplicated, and then
    joins them. Hot keys in a pass are split across tasks, and the watermark advances when either
    stream has new rows. Callers with batches instead of streams can run the same steps with
    `stage_orders`, `stage_payments` and `join.run_pass`.
    """

    _is_anti_join = False

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        orders: DataFrame,
        payments: DataFrame,
        rules: MatchRules = DEFAULT_MATCH_RULES,
    ):
        self.workspace = workspace
        self.name = name
        self.rules = rules
        orders = self.narrow_orders(orders)
        payments = self.narrow_payments(payments)
        self._staging = (
            CallbackJob(workspace, f"{name}_orders", orders, self.stage_orders),
            CallbackJob(workspace, f"{name}_payments", payments, self.stage_payments),
        )
        schemas = (orders.schema, payments.schema)
        delays = (rules.order_delay, rules.payment_delay)
        self.join = StagedJoin(
            workspace,
            name,
            rules.condition,
            schemas,
            delays,
            self._joined,
            self._writing_job,
            self._is_anti_join,
        )
        self.table = self.join.job.table
        self.reports = self.join.job.reports

    def run_pass(self, delivery: int | None = None) -> PassReport:
        """Process new rows from both streams and return the join's report."""
        self.join.recover()
        run_jobs_in_parallel(*self._staging, delivery=delivery)
        return self.join.run_pass(delivery)

    def narrow_orders(self, orders: DataFrame) -> DataFrame:
        """Filter to valid orders and select the columns the join needs."""
        return filter_valid_orders(orders).select(hash_order(), *ORDER_COLUMNS)

    def narrow_payments(self, payments: DataFrame) -> DataFrame:
        """Filter to successful payments and select the columns the join needs."""
        return filter_successful_payments(payments).select("order_id", "payment_ts")

    def stage_orders(self, batch: DataFrame, batch_id: int) -> None:
        """Stage a batch from `narrow_orders` as input to the join."""
        stage_batch(
            self.join.left, deduplicate_locally(batch, [DIGEST_COLUMN]), batch_id
        )

    def stage_payments(self, batch: DataFrame, batch_id: int) -> None:
        """Stage a batch from `narrow_payments`, at most two rows per id and `limit`-length bucket.

        This avoids a join explosion when many orders and payments share an id.
        """
        stage_batch(
            self.join.right,
            self.rules.condition.witnesses(batch, self.join.cutoff()),
            batch_id,
        )

    def staged_payments(self) -> DataFrame:
        """Return all staged payments, excluding heartbeat rows."""
        return drop_heartbeats(self.join.right.read())

    @abstractmethod
    def _joined(
        self, orders: DataFrame, payments: DataFrame, hot_keys: Sequence[HotKeys]
    ) -> DataFrame:
        """Join the staged orders and payments, given as two streams or two batches."""

    def _writing_job(self, joined: DataFrame) -> StreamJob:
        return AppendJob(self.workspace, self.name, joined)


class PaymentMatches(_PaymentJoin):
    """Emits one row per distinct pair of order and on-time payment, with the payment delay."""

    def narrow_payments(self, payments: DataFrame) -> DataFrame:
        return filter_successful_payments(payments).select(
            hash_payment(), "order_id", *PAYMENT_COLUMNS
        )

    def stage_payments(self, batch: DataFrame, batch_id: int) -> None:
        stage_batch(
            self.join.right, deduplicate_locally(batch, ["payment_digest"]), batch_id
        )

    def _joined(
        self, orders: DataFrame, payments: DataFrame, hot_keys: Sequence[HotKeys]
    ) -> DataFrame:
        matches = self.rules.condition.join(
            _deduplicate_messages(orders, DIGEST_COLUMN, "order_ts"),
            _deduplicate_messages(payments, "payment_digest", "payment_ts"),
            "inner",
            hot_keys,
        )
        order_columns = ("order_id", "store_id", "order_ts", "order_total")
        delay_ms = millis_between("order_ts", "payment_ts").alias("delay_ms")
        return matches.select(*order_columns, *PAYMENT_COLUMNS, delay_ms)


class PaidOrders(_PaymentJoin):
    """Emits each distinct order as soon as a matching payment arrives."""

    def _joined(
        self, orders: DataFrame, payments: DataFrame, hot_keys: Sequence[HotKeys]
    ) -> DataFrame:
        distinct_orders = _deduplicate_messages(orders, DIGEST_COLUMN, "order_ts")
        paid_orders = self.rules.condition.join(
            distinct_orders, payments, "left_semi", hot_keys
        )
        return paid_orders.select(*ORDER_COLUMNS)


class UnpaidOrders(_PaymentJoin):
    """Emits each distinct order that is still unpaid when the watermark passes its `deadline`.

    Duplicates of an order all expire in the same micro-batch, so the few unpaid rows are
    deduplicated after the join. This saves a shuffle and a state entry for every order.
    """

    _is_anti_join = True

    def _joined(
        self, orders: DataFrame, payments: DataFrame, hot_keys: Sequence[HotKeys]
    ) -> DataFrame:
        return self.rules.condition.join(orders, payments, "left_anti", hot_keys)

    def _writing_job(self, joined: DataFrame) -> StreamJob:
        def deduplicate_and_add_deadline(expired_orders: DataFrame) -> DataFrame:
            deadline = F.col("order_ts") + self.rules.limit
            return (
                drop_heartbeats(expired_orders)
                .distinct()
                .withColumn("deadline", deadline)
            )

        return TransformJob(
            self.workspace, self.name, joined, deduplicate_and_add_deadline
        )


def _deduplicate_messages(
    df: DataFrame, digest_column: str, time_column: str
) -> DataFrame:
    """Deduplicate a stream by a short key to limit state, or a batch by full row to skip a sort."""
    return (
        df.dropDuplicates([digest_column, time_column])
        if df.isStreaming
        else df.distinct()
    )


def _replay_payment_join(
    archive: Archive, join_class: type[_PaymentJoin], name: str
) -> DataFrame:
    tables = ("order_events", "payment_events")
    job = join_class(archive.workspace(*tables), name, *map(archive.stream, tables))
    job.run_pass()
    return job.table.read()


def gold_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that were not paid within 15 minutes, as of the current watermark.

    An order appears once the watermarks of both streams have passed its deadline. Any successful
    payment for its id counts, regardless of amount.
    """
    return _replay_payment_join(
        Archive(spark, data_dir), UnpaidOrders, UNPAID_ORDERS_TABLE
    ).drop(DIGEST_COLUMN)


def paid_orders_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order paid on time, regardless of how many payments match it."""
    return _replay_payment_join(Archive(spark, data_dir), PaidOrders, "paid_orders")


def paid_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every payment made within 15 minutes of its order, with its delay.

    An order that was charged twice produces two rows. Duplicate messages count once.
    """
    return _replay_payment_join(
        Archive(spark, data_dir), PaymentMatches, "payment_matches"
    )
