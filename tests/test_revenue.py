"""Tests for late orders in revenue jobs: watermark drops, side outputs and corrections."""

from datetime import date

import pytest

from tests.messages import at, order, values
from tillstream.plans.lateness.recovery import DailyRevenue, LateOrderRouter
from tillstream.plans.revenue.breakdowns import aggregate_revenue_by_region_and_category
from tillstream.plans.revenue.store_windows import (
    TUMBLING,
    compute_hourly_store_revenue,
    live_revenue_job,
    compute_store_revenue,
    store_revenue_job,
)
from tillstream.sources.archive import Archive
from tillstream.streaming.drill import crash_before_commit
from tillstream.streaming.jobs import AppendJob


def test_late_order_within_watermark_delay_is_counted(workspace, orders):
    late_drops = []
    for rows in (
        [order("ON-TIME", "10:30:50", price=1)],
        [
            order("ON-TIME", "10:30:50", price=1),
            order("INSIDE", "10:30:05", price=20),
            order("ON-THE-CUTOFF", "10:28:50"),
            order("OUTSIDE", "10:05:50"),
        ],
        [order("CLOSING", "10:33")],
    ):
        job = store_revenue_job(workspace, orders.deliver(*rows).stream(), TUMBLING)
        late_drops.append(job.run_pass().late_drops)

    assert late_drops == [0, 2, 0]
    output_rows = values(job.table.read(), "window_start", "order_count", "revenue")
    assert output_rows == [(at("10:30"), 2, 21)]
    assert (
        sum(values(compute_store_revenue(orders.read(), TUMBLING), "order_count")) == 5
    )


@pytest.mark.parametrize("items", [[], None])
def test_order_without_items_advances_watermark(
    spark, workspace, orders, recorded_dir, items
):
    orders.deliver(order("A", "10:01"), order("B", "11:30", items=items))
    dimensions = map(Archive(spark, recorded_dir).read, ("stores", "menu_items"))
    job = AppendJob(
        workspace,
        "job",
        aggregate_revenue_by_region_and_category(orders.stream(), *dimensions),
    )
    job.run_pass()
    assert values(job.table.read(), "window_start", "line_count") == [(at("10:00"), 1)]


def test_minute_and_hour_window_state_survives_restart(workspace, orders):
    for rows in (
        [order("A", "10:00", price=5), order("B", "10:59", price=3)],
        [order("C", "10:59:30", price=4), order("D", "11:02")],
    ):
        job = AppendJob(
            workspace,
            "hours",
            compute_hourly_store_revenue(orders.deliver(*rows).stream()),
        )
        job.run_pass()
    assert values(job.table.read()) == [("OUT-001", at("10:00"), 3, 12, 3, 2, 7)]


def test_running_totals_include_late_orders_without_double_counting(workspace, orders):
    for rows in ([order("A", "10:00")], [order("A", "10:00")], [order("B", "01:00")]):
        job = live_revenue_job(workspace, orders.deliver(*rows).stream())
        assert crash_before_commit(job)
        job.run_pass()
    assert values(job.table.history(), "batch", "order_count") == [(0, 1), (2, 2)]
    assert values(job.table.read(), "revenue") == [20]


def test_retried_pass_routes_late_orders_using_same_watermark(workspace, orders):
    for rows in (
        [order("A", "10:00"), order("B", "10:30")],
        [
            order("A", "10:00"),
            order("C", "10:28"),
            order("D", "10:29"),
            order("E", "11:00"),
        ],
    ):
        router = LateOrderRouter(workspace, orders.deliver(*rows).stream())
        assert crash_before_commit(router)
        router.run_pass()

    assert values(router.kept.read(), "order_id") == ["A", "B", "D", "E"]
    assert values(router.captured(), "order_id", "late_by_ms", "already_counted") == [
        ("A", 28 * 60_000, True),
        ("C", 0, False),
    ]


def test_correction_upserts_only_changed_days(workspace, orders):
    today = date(2026, 3, 13)
    tomorrow = date(2026, 3, 14)
    for rows in (
        [order("A", "10:00"), order("B", "20:00")],
        [order("A", "10:00"), order("C", "11:00")],
    ):
        router = LateOrderRouter(workspace, orders.deliver(*rows).stream())
        router.run_pass()
        daily_revenue = DailyRevenue(router)
        daily_revenue.correct()
    daily_revenue.correct()

    columns = ("order_date", "recovered_orders", "corrected_revenue")
    assert values(daily_revenue.table.history().filter("batch > 0"), *columns) == [
        (today, 1, 20)
    ]
    assert values(daily_revenue.table.read(), *columns) == [
        (today, 1, 20),
        (tomorrow, 0, 10),
    ]
