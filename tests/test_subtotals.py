"""Tests comparing pre-aggregated revenue windows with windows computed directly from orders."""

from datetime import UTC, datetime, timedelta

import pytest

from tests.messages import at, order, values
from tillstream.operators.windows import TimeWindows
from tillstream.plans.revenue.reconciliation import (
    reconcile_sliding_tumbling,
    reprocess_from_scratch,
)
from tillstream.plans.revenue.store_windows import (
    SLIDING,
    TUMBLING,
    PreAggregatedRevenue,
    store_revenue_job,
)
from tillstream.sources.archive import Archive
from tillstream.streaming.drill import crash_before_commit
from tillstream.streaming.jobs import read_all_pass_reports
from tillstream.streaming.passes import run_jobs_in_parallel

UNEVEN_WINDOWS = TimeWindows(timedelta(seconds=70), slide=timedelta(seconds=21))

# Synthetic data: null keys, malformed items, clock resets and duplicates around the watermark.
EDGE_CASE_BATCHES = [
    [order(None, "12:00"), order("NO-TIME", "10:00", order_ts=None)],
    [
        *(order("A", "10:00:10", 1) for _ in range(3)),
        order("A", "10:00:10", 1, channel="CHANGED"),
        order("NO-STORE", "10:00:20", 2, store_id=None),
        order("NO-ITEMS", "10:00:40", items=None),
        order("ODD-ITEMS", "10:00:40", items=[None, {"qty": 2}]),
        order(
            "RESET", "10:00", 4, order_ts=datetime(1969, 12, 31, 23, 59, 50, tzinfo=UTC)
        ),
        order("BEFORE", "10:28:09.999999", 8),
        order("ON-THE-CUTOFF", "10:28:10", 16),
        order("AFTER", "10:28:10.000001", 32),
        order("NEWEST", "10:30:10.000900", 64),
    ],
    [],
    [
        order("A", "10:00:10", 1),
        order("BEFORE", "10:28:09.999999", 8),
        order("ON-THE-CUTOFF", "10:28:10", 16),
        order("AFTER", "10:28:10.000001", 32),
        order("NEWEST", "10:30:10.000900", 64),
        order("SAME-PANE", "10:30:11", 128),
        order("CLOSING", "11:00", items=[]),
    ],
]


@pytest.fixture
def busy_day(monkeypatch, workspace, orders, tmp_path) -> str:
    """Create a dataset with 500 orders in one minute. Queries on it use the test's workspace."""
    monkeypatch.setattr(Archive, "workspace", lambda *_: workspace)
    burst_orders = (order(f"R{i}", f"10:00:{i % 60:02}", 1) for i in range(500))
    orders.deliver(*burst_orders, order("CLOSING", "11:00"))
    return str(tmp_path)


@pytest.mark.parametrize(
    "windows", [(TUMBLING, SLIDING), (UNEVEN_WINDOWS,)], ids=["both", "uneven"]
)
def test_pre_aggregation_matches_direct_aggregation_across_crashes(
    workspace, orders, windows
):
    for rows in EDGE_CASE_BATCHES:
        orders.deliver(*rows)
        baseline_jobs = [
            store_revenue_job(workspace.child("plain"), orders.stream(), w)
            for w in windows
        ]
        baseline_reports = run_jobs_in_parallel(*baseline_jobs)
        revenue = PreAggregatedRevenue(workspace, orders.stream(), *windows)
        assert crash_before_commit(revenue)
        revenue.run_pass()

        for job, baseline_job, expected in zip(
            revenue.jobs, baseline_jobs, baseline_reports, strict=True
        ):
            assert values(job.table.read()) == values(baseline_job.table.read())
            report = job.last_report()
            assert (report.cutoff, report.late_drops) == (
                expected.cutoff,
                expected.late_drops,
            )
    assert all(report.late_drops == 3 for report in baseline_reports)


def test_deduplicates_across_micro_batches_within_a_pass(workspace, orders):
    for _ in range(2):
        orders.deliver(order("A", "10:00"), order("CLOSING", "11:00"))
    revenue = PreAggregatedRevenue(workspace, orders.stream(max_files=1), TUMBLING)
    revenue.run_pass()
    assert values(revenue.jobs[0].table.read(), "order_count") == [1]


def test_reconciliation_window_jobs_read_pre_aggregated_rows(
    spark, workspace, busy_day
):
    assert values(reconcile_sliding_tumbling(spark, busy_day)) == [
        ("OUT-001", 500, 2000, 0, 4)
    ]
    rows_in = values(
        read_all_pass_reports(workspace).filter("job LIKE 'gold%'"), "rows_in"
    )
    assert len(rows_in) == 2 and max(rows_in) < 10


def test_finalized_orders_bypass_state_in_live_run_and_rebuild(
    spark, workspace, orders, busy_day
):
    # Synthetic data: a duplicate, a reused ID and null keys, all too late for the live run.
    orders.deliver(
        order("R0", "10:00", 1, landed_at=at("17:00")),
        order("R0", "10:00", 7, landed_at=at("17:00")),
        order("NO-STORE", "10:00", store_id=None, items=None, landed_at=at("17:00")),
        order(None, "10:00", landed_at=at("17:00")),
    )
    assert values(reprocess_from_scratch(spark, busy_day)) == [
        (None, at("10:00"), 0, 0, 1, 0),
        ("OUT-001", at("10:00"), 500, 500, 501, 507),
    ]
    reports_df = read_all_pass_reports(workspace).union(
        read_all_pass_reports(workspace.child("rebuild"))
    )
    assert 0 < sum(values(reports_df.selectExpr("inline(operators)"), "updated")) < 10
