"""Correct the live unpaid orders table using the rows it dropped as late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.dedup import deduplicate_locally
from tillstream.operators.interval_join import TICK
from tillstream.plans.messages import DIGEST_COLUMN
from tillstream.plans.payments.matching import (
    DEFAULT_MATCH_RULES,
    UNPAID_ORDERS_TABLE,
    MatchRules,
    UnpaidOrders,
)
from tillstream.schemas import TIMESTAMP, ORDER_SCHEMA, STRING, struct
from tillstream.sources.archive import Archive
from tillstream.sources.replay import replay_in_lockstep
from tillstream.storage.tables import BatchTable, SnapshotTable, write_split
from tillstream.storage.workspace import Workspace, materialize
from tillstream.streaming.passes import run_passes

_ORDER_KEY_SCHEMA = struct(order_id=STRING, order_ts=TIMESTAMP)
_OUTCOME_SCHEMA = struct(_ORDER_KEY_SCHEMA, outcome=STRING, paid_ts=TIMESTAMP)


class CorrectableUnpaidOrders(UnpaidOrders):
    """An unpaid orders job that saves dropped late rows and uses them to correct its output.

    Orders are keyed by id and timestamp. `corrected` holds the result as if no row had been late,
    and `changes` lists the orders `WITHDRAWN` from or `ADDED` to the live result. Each correction
    publishes a new version of both tables.
    """

    def __init__(
        self,
        workspace: Workspace,
        orders: DataFrame,
        payments: DataFrame,
        rules: MatchRules = DEFAULT_MATCH_RULES,
    ):
        super().__init__(workspace, UNPAID_ORDERS_TABLE, orders, payments, rules)
        orders = self.narrow_orders(orders)
        payments = self.narrow_payments(payments)
        self.dropped_orders = BatchTable(workspace, "dropped_orders", orders.schema)
        self.dropped_payments = BatchTable(
            workspace, "dropped_payments", payments.schema
        )
        self.corrected = SnapshotTable(
            workspace, "corrected_unpaid_orders", _OUTCOME_SCHEMA
        )
        self.changes = SnapshotTable(workspace, "unpaid_order_changes", _OUTCOME_SCHEMA)

    def stage_orders(self, batch: DataFrame, batch_id: int) -> None:
        """Stage a batch and save its late rows, reading and hashing each message only once."""
        is_late = F.col("order_ts") <= self.join.cutoff()
        # Copy each late row for the side table. A unique id keeps the copy from being deduplicated.
        copy_ids = F.when(
            is_late, F.array(F.lit(None), F.monotonically_increasing_id())
        )
        exploded = batch.withColumn("twin", copy_ids).withColumn(
            "twin", F.explode_outer("twin")
        )
        rows = deduplicate_locally(exploded, [DIGEST_COLUMN, "twin"]).withColumn(
            TICK, F.lit(False)
        )
        write_split(
            rows, F.isnotnull("twin"), self.join.left, self.dropped_orders, batch_id
        )

    def stage_payments(self, batch: DataFrame, batch_id: int) -> None:
        late_payments = batch.filter(F.col("payment_ts") <= self.join.cutoff())
        self.dropped_payments.write(late_payments, batch_id)
        super().stage_payments(batch, batch_id)

    def correct(self) -> None:
        """Recheck unpaid and dropped orders against all payments, at most once per join batch."""
        version = self.join.job.last_report().last_batch_id
        if version is None or version in self.changes.batch_ids():
            return
        is_past_deadline = F.col("order_ts") + self.rules.limit < self.join.cutoff()
        candidates = (
            self.table.read()
            .select(*_ORDER_KEY_SCHEMA.names, F.lit(True).alias("listed"))
            .union(
                self.dropped_orders.read()
                .filter(is_past_deadline)
                .select(*_ORDER_KEY_SCHEMA.names, F.lit(False))
            )
            .groupBy(*_ORDER_KEY_SCHEMA.names)
            .agg(F.bool_or("listed").alias("listed"))
        )
        payments = self.staged_payments().unionByName(self.dropped_payments.read())
        is_listed = F.col("listed")
        is_paid = F.isnotnull("payment_ts")
        outcome = (
            F.when(~is_listed, "ADDED")
            .when(is_paid, "WITHDRAWN")
            .otherwise("CONFIRMED")
        )
        outcomes = materialize(
            self.rules.condition.first_matches(candidates, payments)
            .filter(is_listed | ~is_paid)
            .select(
                *_ORDER_KEY_SCHEMA.names,
                outcome.alias("outcome"),
                F.col("payment_ts").alias("paid_ts"),
            )
        )
        self.corrected.write(outcomes.filter(F.col("outcome") != "WITHDRAWN"), version)
        self.changes.write(outcomes.filter(F.col("outcome") != "CONFIRMED"), version)

    def verdicts(self) -> DataFrame:
        """Return the outcome of every order in the live or corrected table."""
        withdrawn = self.changes.read().filter(F.col("outcome") == "WITHDRAWN")
        return self.corrected.read().unionByName(withdrawn)


def unpaid_list_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay in 8-hour passes, then confirm, withdraw or add unpaid orders using the late rows."""
    archive = Archive(spark, data_dir)
    workspace = archive.workspace("order_events", "payment_events")
    with (
        archive.replay("order_events", ORDER_SCHEMA.names) as orders,
        archive.replay(
            "payment_events", ["order_id", "payment_ts", "status"]
        ) as payments,
    ):
        job = CorrectableUnpaidOrders(workspace, orders.stream(), payments.stream())
        run_passes(replay_in_lockstep(orders, payments), job)
    job.correct()
    return job.verdicts()
