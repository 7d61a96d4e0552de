"""Tests for correcting streaming unpaid-order results when orders bypass the join state."""

from tests.messages import at, order, payment, values
from tillstream.plans.payments.correction import CorrectableUnpaidOrders
from tillstream.streaming.jobs import read_all_pass_reports


def test_correction_includes_orders_resolved_within_one_pass(
    workspace, orders, payments
):
    def run_pass() -> CorrectableUnpaidOrders:
        job = CorrectableUnpaidOrders(workspace, orders.stream(), payments.stream())
        (join_metrics,) = job.run_pass().operators
        assert (
            join_metrics.updated <= 2
        ), "only the newest order and payment have to wait"
        return job

    orders.deliver(
        *(order(order_id, "10:00") for order_id in "ABC"), order("X", "11:30")
    )
    payments.deliver(
        payment("C", "10:01"), payment("D", "10:09"), payment("Y", "11:30")
    )
    run_pass()
    orders.deliver(order("D", "10:05"), order("E", "10:05"))
    payments.deliver(payment("A", "10:03"))
    job = run_pass()
    job.correct()

    assert values(job.verdicts(), "order_id", "outcome", "paid_ts") == [
        ("A", "WITHDRAWN", at("10:03")),
        ("B", "CONFIRMED", None),
        ("E", "ADDED", None),
    ]


def test_orders_are_read_once_and_late_duplicates_are_retained(
    workspace, orders, payments
):
    orders.deliver(order("X", "11:00"))
    payments.deliver(payment("X", "11:00"))
    job = CorrectableUnpaidOrders(workspace, orders.stream(), payments.stream())
    job.run_pass()
    orders.deliver(*[order("LATE", "10:00")] * 3, *[order("Y", "11:01")] * 2)

    assert job.run_pass().late_drops == 1
    assert values(job.dropped_orders.read(), "order_id") == ["LATE"] * 3
    assert values(job.join.left.read(), "order_id") == ["LATE", "X", "Y"]
    reports_df = read_all_pass_reports(workspace)
    staging_reports_df = reports_df.filter(reports_df.job == f"{job.name}_orders")
    assert values(staging_reports_df, "pass_no", "rows_in") == [(0, 1), (1, 5)]
