"""Maintain one row per order with its current payment state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.dedup import deduplicate_unbounded
from tillstream.plans.messages import (
    ARRIVAL_ORDER_COLUMNS,
    failed,
    is_successful_payment,
    filter_valid_orders,
    filter_valid_payments,
)
from tillstream.sources.archive import Archive
from tillstream.sources.replay import replay_in_lockstep
from tillstream.storage.workspace import Workspace
from tillstream.streaming.jobs import UpsertJob
from tillstream.streaming.passes import run_passes

_ORDER_FIELDS = ("store_id", "order_ts", "order_total")
_ATTEMPT_KEY = ("order_id", "payment_id", "payment_ts")


def compute_order_statuses(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Classify each order as `PAID`, `FAILING` or `WAITING`, regardless of message arrival order.

    Orders and payments are unioned and aggregated by id instead of joined. A payment that arrives
    before its order is held in that id's state, and each pass processes only new rows. There is no
    watermark, so no row is dropped as late and the state keeps one small row per order.
    """
    valid_orders = filter_valid_orders(orders).select(
        "order_id", F.struct(*ARRIVAL_ORDER_COLUMNS, *_ORDER_FIELDS).alias("order")
    )
    attempts = filter_valid_payments(payments)
    successes = attempts.filter(is_successful_payment()).select(
        "order_id", F.col("payment_ts").alias("paid_ts")
    )
    failures = deduplicate_unbounded(
        attempts.filter(failed()).select(*_ATTEMPT_KEY), _ATTEMPT_KEY
    ).select("order_id", F.col("payment_ts").alias("failed_ts"))
    payment_state = (
        F.when(F.col("paid_ts").isNotNull(), "PAID")
        .when(F.col("failed_attempts") > 0, "FAILING")
        .otherwise("WAITING")
    )
    return (
        valid_orders.unionByName(successes, allowMissingColumns=True)
        .unionByName(failures, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.min("order").alias("order"),
            F.count("failed_ts").alias("failed_attempts"),
            F.min("paid_ts").alias("paid_ts"),
        )
        .filter(F.col("order").isNotNull())
        .select(
            "order_id",
            *(f"order.{name}" for name in _ORDER_FIELDS),
            "failed_attempts",
            "paid_ts",
            payment_state.alias("payment_state"),
        )
    )


def order_status_job(
    workspace: Workspace, orders: DataFrame, payments: DataFrame
) -> UpsertJob:
    """Build the job that upserts new and updated orders into `order_status`."""
    return UpsertJob(
        workspace,
        "order_status",
        compute_order_statuses(orders, payments),
        ["order_id"],
    )


def order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status table after incrementally merging all orders and payments.

    No deadline applies: a successful payment at any time marks an order `PAID`.
    """
    archive = Archive(spark, data_dir)
    with (
        archive.replay(
            "order_events", ["order_id", *_ORDER_FIELDS, *ARRIVAL_ORDER_COLUMNS]
        ) as orders,
        archive.replay("payment_events", [*_ATTEMPT_KEY, "status"]) as payments,
    ):
        workspace = archive.workspace("order_events")
        job = order_status_job(workspace, orders.stream(), payments.stream())
        run_passes(replay_in_lockstep(orders, payments), job)
    return job.table.read()
