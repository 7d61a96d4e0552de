"""Tests for detecting unbounded state growth from the reports of real streaming passes."""

from tests.messages import order, payment, values
from tillstream.plans.lateness.state_size import detect_state_growth
from tillstream.plans.payments.matching import UnpaidOrders
from tillstream.streaming.jobs import read_all_pass_reports


def test_join_with_bounded_state_is_not_flagged_as_traffic_grows(
    workspace, orders, payments
):
    for hour, num_pending in ((10, 1), (13, 8), (16, 40)):
        finalized_orders = (order(f"D{hour}-{n}", f"{hour}:00") for n in range(100))
        orders.deliver(
            *finalized_orders,
            *(order(f"W{n}", f"{hour + 1}:30") for n in range(num_pending)),
        )
        payments.deliver(payment("X", f"{hour + 1}:30"))
        UnpaidOrders(workspace, "job", orders.stream(), payments.stream()).run_pass()

    growth_df = detect_state_growth(read_all_pass_reports(workspace))
    assert values(
        growth_df, "rows_in", "rows_updated", "state_rows", "unbounded_growth"
    ) == [
        (102, 2, 2, False),
        (109, 9, 9, False),
        (141, 41, 41, False),
    ]
