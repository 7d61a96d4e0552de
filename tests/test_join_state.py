"""Tests for state store usage and sorting in the unpaid-orders join."""

from pathlib import Path

import pytest

from tests.messages import at, order, payment, values
from tillstream.plans.payments.matching import DEFAULT_MATCH_RULES, UnpaidOrders
from tillstream.storage.workspace import Workspace
from tillstream.streaming.tuning import (
    JOIN_STATE_FORMAT_KEY,
    STATE_STORE_PROVIDER_KEY,
    get_live_input_settings,
)


def count_state_stores_per_partition(base_dir: Path) -> int:
    state_dir = base_dir / "workspace" / "checkpoints" / "job" / "state"
    return len({snapshot.parent for snapshot in state_dir.glob("0/1/**/*.zip")})


def test_orders_before_cutoff_enter_state_only_if_unpaid(workspace, orders, payments):
    paid_ids = [f"PAID-{n}" for n in range(50)]
    order_rows = (order(order_id, "10:50") for order_id in [*paid_ids, "SLOW", "NEVER"])
    orders.deliver(*order_rows, order("X", "11:00"))
    payments.deliver(
        *(payment(order_id, "10:55") for order_id in paid_ids), payment("X", "11:00")
    )
    job = UnpaidOrders(workspace, "job", orders.stream(), payments.stream())
    report = job.run_pass()
    # State holds three orders, plus the latest payment once for each of its two hourly buckets.
    assert (report.operators[0].updated, report.state_rows, report.rows_settled) == (
        5,
        5,
        100,
    )
    assert job.table.read().isEmpty()

    orders.deliver(
        order(paid_ids[0], "10:50"), order("NEVER", "10:50"), order("Y", "12:00")
    )
    payments.deliver(payment("SLOW", "11:05"), payment("Y", "12:00"))
    job = UnpaidOrders(workspace, "job", orders.stream(), payments.stream())
    assert job.run_pass().late_drops == 2
    assert values(job.table.read(), "order_id") == ["NEVER"]


@pytest.mark.parametrize(
    ("begun_with", "stores"), [({}, 1), ({JOIN_STATE_FORMAT_KEY: "2"}, 4)]
)
def test_join_uses_one_state_store_per_partition_unless_checkpoint_has_older_format(
    spark, workspace, orders, payments, tmp_path, begun_with, stores
):
    orders.deliver(order("PAID", "10:00"), order("UNPAID", "10:00"))
    payments.deliver(payment("X", "10:00"))
    initial_workspace = Workspace(
        spark, workspace.root, workspace.stream_settings | begun_with
    )
    UnpaidOrders(
        initial_workspace, "job", orders.stream(), payments.stream()
    ).run_pass()

    orders.deliver(order("Y", "12:00"))
    payments.deliver(payment("PAID", "10:05"), payment("Y", "12:00"))
    job = UnpaidOrders(workspace, "job", orders.stream(), payments.stream())
    job.run_pass()
    assert values(job.table.read(), "order_id") == ["UNPAID"]
    assert count_state_stores_per_partition(tmp_path) == stores


def test_join_state_format_is_not_set_for_non_rocksdb_provider(spark):
    session = spark.newSession()
    session.conf.set(STATE_STORE_PROVIDER_KEY, "made.up.Provider")
    assert JOIN_STATE_FORMAT_KEY not in get_live_input_settings(session, "hdfs:/jobs")


def test_first_matches_prefilters_payments_and_sorts_by_hash_first(spark):
    order_rows = [("A", at("10:14")), ("B", at("10:14"))]
    payment_rows = [
        ("A", at("10:13")),
        ("A", at("10:29")),
        ("B", at("10:30")),
        ("C", at("10:15")),
    ]
    matched_df = DEFAULT_MATCH_RULES.condition.first_matches(
        spark.createDataFrame(order_rows, "order_id string, order_ts timestamp"),
        spark.createDataFrame(payment_rows, "order_id string, payment_ts timestamp"),
    )

    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "Sort [order_id" not in plan
    assert values(matched_df) == [
        ("A", at("10:14"), at("10:29")),
        ("B", at("10:14"), None),
    ]
