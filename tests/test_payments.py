"""Tests for matching orders to payments across multiple runs. Each run rebuilds its job."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql
from tests.messages import at, order, payment, values
from tillstream.functions.times import MINUTE
from tillstream.operators.event_time import with_cutoff
from tillstream.plans.payments.correction import CorrectableUnpaidOrders
from tillstream.plans.payments.early_alerts import EarlyUnpaidAlerts
from tillstream.plans.payments.failures import FailedPaymentAlerts
from tillstream.plans.payments.matching import (
    DEFAULT_MATCH_RULES,
    MatchRules,
    PaidOrders,
    PaymentMatches,
    UnpaidOrders,
)
from tillstream.plans.payments.status import order_status_job
from tillstream.queries import load_sql_statements
from tillstream.streaming.drill import crash_before_commit

# A is paid twice, B one minute late, C exactly at the deadline, D before its order arrives, E never.
INPUT_BATCHES = [
    (
        [
            order("A", "10:00"),
            order("B", "10:01"),
            order("C", "10:02"),
            order("E", "10:02"),
        ],
        [payment("A", "10:02"), payment("E", "10:02", "FAILED")],
    ),
    (
        [order("C", "10:02"), order("E", "10:02"), order("F", "10:20")],
        [
            payment("A", "10:03"),
            payment("B", "10:17"),
            payment("C", "10:17"),
            payment("D", "10:22"),
        ],
    ),
    (
        [order("D", "10:21"), order("E", "10:02"), order("G", "12:00")],
        [payment("X", "12:00")],
    ),
]


def collect_after_each_run(orders, payments, make_job) -> list[list[str]]:
    snapshots = []
    for new_orders, new_payments in INPUT_BATCHES:
        job = make_job(
            orders.deliver(*new_orders).stream(),
            payments.deliver(*new_payments).stream(),
        )
        report = job.run_pass()
        snapshots.append(values(job.table.read(), "order_id"))
    (join_state,) = (
        operator for operator in report.operators if "Join" in operator.name
    )
    assert (
        join_state.rows <= 3
    ), "all but the last order and payment should have been forgotten"
    return snapshots


def test_unpaid_order_is_emitted_once_after_deadline(workspace, orders, payments):
    snapshots = collect_after_each_run(
        orders, payments, lambda *streams: UnpaidOrders(workspace, "job", *streams)
    )
    assert snapshots == [[], ["B", "E"], ["B", "E", "F"]]


def test_paid_order_is_emitted_once_on_first_match(workspace, orders, payments):
    snapshots = collect_after_each_run(
        orders, payments, lambda *streams: PaidOrders(workspace, "job", *streams)
    )
    assert snapshots == [["A"], ["A", "C"], ["A", "C", "D"]]


def test_each_on_time_payment_is_matched_once(workspace, orders, payments):
    snapshots = collect_after_each_run(
        orders, payments, lambda *streams: PaymentMatches(workspace, "job", *streams)
    )
    assert snapshots == [["A"], ["A", "A", "C"], ["A", "A", "C", "D"]]


def test_late_payment_does_not_mask_on_time_payment_for_same_order(
    workspace, orders, payments
):
    orders.deliver(order("A", "09:55"), order("X", "10:05"))
    payments.deliver(payment("X", "10:05"))
    UnpaidOrders(workspace, "job", orders.stream(), payments.stream()).run_pass()
    orders.deliver(order("Y", "11:00"))
    payments.deliver(
        *(payment("A", time) for time in ("10:01", "10:08", "10:14", "11:00"))
    )

    job = UnpaidOrders(workspace, "job", orders.stream(), payments.stream())
    assert job.run_pass().late_drops > 0
    assert values(job.table.read(), "order_id") == []


def test_watermark_advances_when_input_alternates_between_streams(
    workspace, orders, payments
):
    results = []
    for new_orders, new_payments in (
        ([order("A", "10:00")], []),
        ([], [payment("X", "10:00")]),
        ([order("B", "11:00")], []),
        ([order("C", "10:10")], [payment("X", "11:00")]),
        ([order("D", "12:00")], [payment("X", "12:00")]),
    ):
        for feed, rows in ((orders, new_orders), (payments, new_payments)):
            if rows:
                feed.deliver(*rows)
        job = UnpaidOrders(workspace, "job", orders.stream(), payments.stream())
        results.append(
            (job.run_pass().cutoff, "".join(values(job.table.read(), "order_id")))
        )

    assert results[:3] == [(None, ""), (at("09:58"), ""), (at("09:58"), "")]
    assert results[3:] == [(at("10:58"), "AC"), (at("11:58"), "ABC")]


@pytest.mark.parametrize(
    ("kind", "query"),
    [(UnpaidOrders, "gold_unpaid_orders"), (PaymentMatches, "paid_order_matches")],
)
def test_new_hot_key_is_salted_while_buffered_rows_keep_their_salt(
    spark, workspace, orders, payments, tmp_path, kind, query
):
    def run_job(new_orders: list[dict], *payment_times: str):
        orders.deliver(*new_orders)
        payments.deliver(*(payment("HOT", time) for time in payment_times))
        job = kind(workspace, "job", orders.stream(), payments.stream())
        job.run_pass()
        return job

    run_job([order("HOT", "10:40")], "10:58")
    order_times = ["10:41", "10:50", "11:10", "11:20", "11:30", "11:40"]
    run_job(
        [order("HOT", order_times[price % 6], price) for price in range(1500)], "11:11"
    )
    state_reader = spark.read.format("statestore").options(
        joinSide="left", operatorId=0, path=workspace.path("checkpoints", "job")
    )
    partition_counts_df = (
        state_reader.load().groupBy("value.slot").agg(F.count_distinct("partition_id"))
    )
    assert [count for _, count in values(partition_counts_df)][-1] == 2
    run_job([order("HOT", "11:21", 1), order("HOT", "12:05", 2)], "11:25")
    job = run_job([order("LAST", "14:00")], "12:06", "14:00")

    assert [len(hot_keys.left) for hot_keys in job.join.hot] == [1, 0]
    assert_matches_sql(job.table.read(), load_sql_statements()[query], str(tmp_path))


def make_messages_per_minute(
    make_message, minutes: range, behind: int = 0
) -> list[dict]:
    """Build one message per given minute of the day, for the order placed `behind` minutes earlier."""
    return [
        make_message(f"O{n - behind}", f"{n // 60:02d}:{n % 60:02d}") for n in minutes
    ]


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        (UnpaidOrders, "gold_unpaid_orders"),
        (PaidOrders, "paid_orders_once"),
        (PaymentMatches, "paid_order_matches"),
    ],
)
def test_only_rows_near_run_boundaries_are_stored_in_state(
    workspace, orders, payments, tmp_path, kind, query
):
    minute_ranges = [
        ((0, 400), (0, 420)),
        ((400, 860), (420, 840)),
        ((860, 1400), (840, 1400)),
    ]
    for order_range, payment_range in minute_ranges:
        orders.deliver(*make_messages_per_minute(order, range(*order_range)) * 2)
        at_deadline = make_messages_per_minute(
            payment, range(*payment_range, 2), behind=15
        )
        past_deadline = make_messages_per_minute(
            payment, range(*payment_range, 3), behind=16
        )
        payments.deliver(
            *at_deadline * 2,
            *past_deadline,
            *make_messages_per_minute(payment, range(*payment_range, 5)),
        )
        job = kind(workspace, "job", orders.stream(), payments.stream())
        report = job.run_pass()
        assert (
            max(operator.updated for operator in report.operators) < report.rows_in / 4
        )

    assert_matches_sql(job.table.read(), load_sql_statements()[query], str(tmp_path))


@pytest.mark.parametrize("writes_first", [False, True])
def test_interrupted_run_completes_before_new_rows_are_matched(
    workspace, orders, payments, monkeypatch, writes_first
):
    def simulate_crash(_batch):
        if writes_first:
            crash_before_commit(job.join.job)
        raise InterruptedError

    orders.deliver(
        order("PAID", "10:00"), order("UNPAID", "10:00"), order("OPEN", "12:00")
    )
    payments.deliver(payment("PAID", "10:01"), payment("X", "12:00"))
    job = UnpaidOrders(workspace, "job", orders.stream(), payments.stream())
    monkeypatch.setattr(job.join.job, "process", simulate_crash)
    with pytest.raises(InterruptedError):
        job.run_pass()

    orders.deliver(
        order("PAID", "10:00"), order("UNPAID", "10:00"), order("LAST", "14:00")
    )
    payments.deliver(payment("X", "14:00"))
    job = UnpaidOrders(workspace, "job", orders.stream(), payments.stream())
    assert job.run_pass().late_drops == 2
    assert values(job.table.read(), "order_id") == ["OPEN", "UNPAID"]


def test_late_rows_retract_and_add_unpaid_orders_idempotently(
    workspace, orders, payments
):
    for new_orders, new_payments in (
        (
            [order("A", "10:00"), order("B", "10:00"), order("X", "11:00")],
            [payment("D", "10:09")],
        ),
        ([], [payment("X", "11:00")]),
        (
            [order(key, "10:05") for key in "CD"],
            [payment("A", f"10:0{n}") for n in (7, 3, 9)],
        ),
    ):
        streams = (
            orders.deliver(*new_orders).stream(),
            payments.deliver(*new_payments).stream(),
        )
        job = CorrectableUnpaidOrders(workspace, *streams)
        job.run_pass()
    job.correct()
    job.correct()

    assert values(job.verdicts(), "order_id", "outcome", "paid_ts") == [
        ("A", "WITHDRAWN", at("10:03")),
        ("B", "CONFIRMED", None),
        ("C", "ADDED", None),
    ]
    assert len(job.changes.batch_ids()) == 1


@pytest.mark.parametrize("missing", ["limit", "order_delay", "payment_delay"])
def test_match_rules_require_time_limit_and_watermark_delays(missing):
    with pytest.raises(ValueError, match="without a"):
        MatchRules(**{missing: None})


def test_matching_rejects_restart_with_different_time_limit(
    workspace, orders, payments
):
    EarlyUnpaidAlerts(workspace, orders.stream(), payments.stream(), 5 * MINUTE)
    with pytest.raises(ValueError, match="new workspace"):
        EarlyUnpaidAlerts(workspace, orders.stream(), payments.stream(), 3 * MINUTE)


def test_join_rejects_stream_without_watermark(orders, payments):
    watermarked_df = with_cutoff(payments.stream(), "payment_ts", 2 * MINUTE)
    with pytest.raises(ValueError, match="order_ts has no lateness bound"):
        DEFAULT_MATCH_RULES.condition.join(orders.stream(), watermarked_df, "left_anti")


def test_state_retention_is_derived_from_time_limit_and_max_delay():
    rules = MatchRules(15 * MINUTE, order_delay=8 * MINUTE, payment_delay=2 * MINUTE)
    assert (rules.order_retention, rules.payment_retention) == (23 * MINUTE, 8 * MINUTE)


def test_early_alert_is_raised_once_and_resolved_later(workspace, orders, payments):
    outcomes = []
    for new_orders, new_payments in (
        (
            [order("A", "10:00"), order("B", "10:00"), order("X", "10:08")],
            [payment("X", "10:08")],
        ),
        ([order("Y", "10:18")], [payment("A", "10:15"), payment("Y", "10:18")]),
    ):
        streams = (
            orders.deliver(*new_orders).stream(),
            payments.deliver(*new_payments).stream(),
        )
        job = EarlyUnpaidAlerts(workspace, *streams)
        job.run_pass()
        outcomes.append(values(job.outcomes.read(), "order_id", "outcome"))

    assert outcomes == [
        [("A", "OPEN"), ("B", "OPEN")],
        [("A", "FALSE_ALARM"), ("B", "CONFIRMED")],
    ]
    assert values(job.alerts.read(), "order_id") == ["A", "B"]


def test_failures_accumulate_across_runs_and_alert_once(workspace, payments):
    for attempts in (
        {"A": ["10:00", "10:04", "10:04"], "B": ["09:59", "10:04"]},
        {"A": ["10:04", "10:10"], "B": ["10:10"]},
        {"A": ["11:00", "11:01", "11:02"]},
    ):
        payments.deliver(
            *(
                payment(key, time, "FAILED")
                for key, times in attempts.items()
                for time in times
            )
        )
        job = FailedPaymentAlerts(workspace, payments.stream())
        report = job.run_pass()

    assert values(job.table.read()) == [("A", at("10:10"), 3, at("10:00"), 0)]
    assert report.state_rows == 1 and job.corrections.read().isEmpty()


def test_out_of_order_attempt_corrects_existing_alert(workspace, payments):
    for times in (["10:00", "10:01", "10:03"], ["10:02"], ["10:04", "12:00"]):
        payments.deliver(*(payment("A", time, "FAILED") for time in times))
        job = FailedPaymentAlerts(workspace, payments.stream())
        job.run_pass()

    assert values(job.table.read(), "alert_ts") == [at("10:03")]
    assert values(job.corrections.read(), "revision") == [1]
    assert values(job.current()) == [("A", at("10:02"), 3, at("10:00"))]


def test_failure_alerts_are_independent_of_batch_boundaries(
    workspace, payments, tmp_path
):
    rng = random.Random(5)
    times = [at("10:00") + timedelta(seconds=rng.randrange(2400)) for _ in range(600)]
    times.sort(key=lambda time: time + timedelta(seconds=rng.randrange(120)))
    attempts = [
        payment(f"QO-{rng.randrange(150)}", f"{time:%T}", "FAILED") for time in times
    ]
    for start in range(0, 600, 150):
        job = FailedPaymentAlerts(
            workspace, payments.deliver(*attempts[start:][:150]).stream()
        )
        job.run_pass()

    assert job.table.read().count() == job.current().count() > 20
    assert_matches_sql(
        job.current(), load_sql_statements()["failed_payment_alerts"], str(tmp_path)
    )


def test_payments_are_buffered_until_order_arrives_and_counted_once(
    workspace, orders, payments
):
    snapshots = []
    for new_orders, new_payments in (
        ([order("A", "10:00")], [payment("B", "10:01", "FAILED")]),
        (
            [order("B", "10:00")],
            [payment("B", "10:01", "FAILED"), payment("A", "23:00")],
        ),
    ):
        streams = (
            orders.deliver(*new_orders).stream(),
            payments.deliver(*new_payments).stream(),
        )
        job = order_status_job(workspace, *streams)
        assert crash_before_commit(job)
        job.run_pass()
        snapshots.append(
            values(job.table.read(), "order_id", "payment_state", "failed_attempts")
        )

    assert snapshots == [[("A", "WAITING", 0)], [("A", "PAID", 0), ("B", "FAILING", 1)]]
