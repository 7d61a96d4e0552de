"""Tests for watermarks, windows and deduplication. Each run rebuilds its job to mimic a restart."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.messages import Feed, at, record, values
from tillstream.functions.times import MINUTE
from tillstream.operators.dedup import (
    distinct_by_key,
    distinct_by_key_and_time,
    distinct_within_delay,
)
from tillstream.operators.windows import TimeWindows
from tillstream.plans.customers.spend import CUSTOMER_TUMBLING, customer_totals_job
from tillstream.plans.lab.counts import distinct_count_job, row_count_job
from tillstream.plans.lab.dedup import TtlDeduplicator
from tillstream.plans.lab.feed import filter_valid_lab_orders
from tillstream.plans.lab.windows import LAB_SLIDING, LAB_TUMBLING, totals_job
from tillstream.sources.replay import Replay, temporary_replay
from tillstream.streaming.drill import crash_before_commit
from tillstream.streaming.jobs import AppendJob, CallbackJob, CatalogJob, ViewJob
from tillstream.streaming.tuning import (
    DEFAULT_SETTINGS,
    STATE_PARTITIONS_KEY,
    STATE_STORE_PROVIDER_KEY,
    get_bounded_input_settings,
)

TOTALS_COLUMNS = ("window_start", "order_count", "total_amount")


def lab_rows(*orders: tuple[int, str]) -> list[dict]:
    """Build order rows from (order_id, time) pairs, with amount set to 100 * order_id."""
    return [
        {
            "order_id": order_id,
            "event_time": f"2026-03-13 {time}:00",
            "amount": 100 * order_id,
        }
        for order_id, time in orders
    ]


# On-time rows, a jump in event time, then late rows on either side of the watermark.
INPUT_BATCHES = [
    lab_rows((1, "10:00"), (2, "10:01"), (3, "10:02"), (4, "10:03"), (5, "10:04")),
    lab_rows((6, "10:20")),
    lab_rows((7, "10:18"), (8, "09:40")),
    lab_rows((9, "10:05"), (10, "10:08")),
    lab_rows((11, "10:12"), (12, "10:14")),
    lab_rows((13, "10:25")),
]


@pytest.fixture
def lab(spark, tmp_path) -> Feed:
    return Feed(spark, tmp_path, "lab_orders")


def test_late_rows_are_counted_without_watermark(workspace, lab):
    counts = []
    for batch in INPUT_BATCHES[:3]:
        job = row_count_job(workspace, lab.deliver(*batch).stream())
        assert job.run_pass().rows_in == len(batch)
        counts += values(job.table.read())
    assert counts == [5, 6, 8]


def test_removes_duplicates_within_and_across_runs(workspace, lab):
    counts = []
    for rows in (
        lab_rows((1, "10:00"), (2, "10:01"), (2, "10:01"), (3, "10:02")),
        lab_rows((3, "10:02"), (4, "10:06")),
    ):
        job = distinct_count_job(workspace, lab.deliver(*rows).stream())
        job.run_pass()
        counts += values(job.table.read())
    assert counts == [3, 4]


def test_tumbling_window_is_emitted_after_watermark_passes_its_end(workspace, lab):
    results = []
    for batch in INPUT_BATCHES[:3]:
        job = totals_job(workspace, lab.deliver(*batch).stream(), LAB_TUMBLING)
        report = job.run_pass()
        results.append(
            (
                report.cutoff,
                report.late_drops,
                values(job.table.read(), *TOTALS_COLUMNS),
            )
        )

    finalized = [(at("10:00"), 5, 1500)]
    assert results == [
        (at("09:59"), 0, []),
        (at("10:15"), 0, finalized),
        (at("10:15"), 1, finalized),
    ]

    idle_run = job.run_pass()
    assert (idle_run.pass_no, idle_run.rows_in, idle_run.cutoff, idle_run.batches) == (
        3,
        0,
        at("10:15"),
        (),
    )


def test_late_row_counts_only_in_open_sliding_windows(workspace, lab):
    for batch in INPUT_BATCHES:
        job = totals_job(workspace, lab.deliver(*batch).stream(), LAB_SLIDING)
        job.run_pass()

    assert values(job.table.read(), *TOTALS_COLUMNS) == [
        (at("09:55"), 5, 1500),
        (at("10:00"), 5, 1500),
        (at("10:10"), 3, 3000),
    ]
    late_drops = values(job.reports.read(), "pass_no", "late_drops")
    assert late_drops == list(enumerate([0, 0, 2, 2, 1, 0]))


@pytest.mark.parametrize(
    ("distinct", "emitted", "state_rows"),
    [
        (distinct_by_key, [1, 2, 3], 3),
        (distinct_by_key_and_time, [1, 1, 1, 2, 3], 2),
        (distinct_within_delay, [1, 1, 2, 3], 2),
    ],
)
def test_deduplication_strategies_differ_in_state_eviction(
    workspace, lab, distinct, emitted, state_rows
):
    for rows in (
        lab_rows((1, "10:00"), (2, "10:00")),
        lab_rows((1, "10:01"), (3, "10:30")),
        lab_rows((1, "10:31"), (2, "10:00"), (4, "10:10")),
    ):
        df = filter_valid_lab_orders(lab.deliver(*rows).stream())
        job = AppendJob(
            workspace, "once", distinct(df, ["order_id"], "event_time", 2 * MINUTE)
        )
        report = job.run_pass()
    assert values(job.table.read(), "order_id") == emitted
    assert (report.late_drops, report.state_rows) == (2, state_rows)


def test_ttl_state_survives_crash_and_evicts_expired_ids(workspace, lab):
    for rows in (
        lab_rows((1, "10:02"), (1, "10:00"), (2, "10:01"), (3, "10:10")),
        lab_rows((1, "10:11"), (2, "10:11")),
    ):
        job = TtlDeduplicator(workspace, lab.deliver(*rows).stream())
        assert crash_before_commit(job)
        job.run_pass()
    expected = [(1, at("10:00")), (1, at("10:11")), (2, at("10:01")), (3, at("10:10"))]
    assert values(job.table.read(), "order_id", "event_time") == expected
    assert values(job.memory.read(), "order_id") == [1, 3]


def test_on_heap_state_store_produces_same_windows(workspace, lab):
    del workspace.stream_settings[STATE_STORE_PROVIDER_KEY]
    for batch in INPUT_BATCHES[:2]:
        job = totals_job(workspace, lab.deliver(*batch).stream(), LAB_TUMBLING)
        job.run_pass()
    assert values(job.table.read(), *TOTALS_COLUMNS) == [(at("10:00"), 5, 1500)]


def test_event_time_in_wrong_unit_does_not_fail_stream(spark, workspace, tmp_path):
    topic = Feed(spark, tmp_path, "customer_records")
    for offset, order_ts in enumerate([1_773_396_000_000, 1_773_396_000_000_000]):
        topic.deliver(record(offset, b'{"order_ts": %d}' % order_ts))
        job = customer_totals_job(workspace, topic.stream(), CUSTOMER_TUMBLING)
        report = job.run_pass()
    assert values(job.table.read(), "window_start") == [at("10:00")]
    assert (
        report.cutoff_ms == 1_773_396_000_000_000 - 30_000
        and "cutoff 58166-" in str(report)
    )


def test_pre_epoch_events_are_counted_and_advance_watermark(workspace, lab):
    epoch = datetime.fromtimestamp(0, UTC)
    for minutes in ([-30, -9], [-28, -8, 20]):
        times = [f"{epoch + minute * MINUTE:%F %T}" for minute in minutes]
        lab.deliver(*({"event_time": time, "amount": 1} for time in times))
        job = totals_job(workspace, lab.stream(), TimeWindows(7 * MINUTE))
        assert job.run_pass().cutoff == epoch + (max(minutes) - 5) * MINUTE
    assert values(job.table.read(), *TOTALS_COLUMNS) == [
        (epoch - 35 * MINUTE, 1, 1),
        (epoch - 14 * MINUTE, 2, 2),
    ]


def test_report_covers_all_micro_batches_of_rate_limited_run(workspace, lab):
    for rows in INPUT_BATCHES[:3]:
        lab.deliver(*rows)
    report = AppendJob(workspace, "copy", lab.stream(max_files=1)).run_pass()
    assert (report.rows_in, sorted(batch.rows_in for batch in report.batches)) == (
        8,
        [1, 2, 5],
    )


def test_streams_write_to_catalog_tables_and_views(spark, workspace, lab):
    for batch in INPUT_BATCHES[:2]:
        lab.deliver(*batch)
        CatalogJob(workspace, "lab_copy", lab.stream()).run_pass()
        ViewJob(workspace, "lab_count", lab.stream().groupBy().count()).run_pass()
    assert (spark.table("lab_copy").count(), values(spark.table("lab_count"))) == (
        6,
        [6],
    )


def test_view_rejects_result_exceeding_max_rows(workspace, lab):
    counts_df = lab.deliver(*INPUT_BATCHES[0]).stream().groupBy("order_id").count()
    with pytest.raises(ValueError, match="over 4 rows"):
        ViewJob(workspace, "per_order", counts_df, max_rows=4).run_pass()


def test_stream_settings_do_not_leak_into_session(spark, workspace, lab):
    partitions_key = "spark.sql.shuffle.partitions"
    original_conf = spark.conf.getAll
    observed = []

    class ConfRecordingJob(CallbackJob):
        def open_sink(self, writer):
            observed.append(spark.conf.get(partitions_key))
            return super().open_sink(writer)

    def record_conf(batch_df, _):
        observed.append(batch_df.sparkSession.conf.get(partitions_key))

    ConfRecordingJob(
        workspace, "job", lab.deliver(*INPUT_BATCHES[1]).stream(), record_conf
    ).run_pass()
    assert observed == ["8", "2"] and spark.conf.getAll == original_conf


def test_input_size_sets_partition_count_only_when_not_configured(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    session = spark.newSession()

    def get_setting_per_size(key: str) -> list:
        return [
            get_bounded_input_settings(session, size, "hdfs:/jobs").get(key)
            for size in (9, 10**14)
        ]

    assert (
        get_setting_per_size(STATE_STORE_PROVIDER_KEY)
        == [DEFAULT_SETTINGS[STATE_STORE_PROVIDER_KEY]] * 2
    )
    assert get_setting_per_size(partitions_key) == ["2", "2"]
    session.conf.unset(STATE_PARTITIONS_KEY)
    assert get_setting_per_size(partitions_key) == ["8", "8"]
    session.conf.unset(partitions_key)
    assert get_setting_per_size(partitions_key) == ["2", str(10**14 // 2**27)]
    session.conf.set(STATE_STORE_PROVIDER_KEY, "made.up.Provider")
    assert get_setting_per_size(STATE_STORE_PROVIDER_KEY) == [None, None]


def test_resumed_replay_repeats_only_last_batch(spark, workspace):
    def make_replay() -> Replay:
        return Replay(workspace.path("numbers"), spark.range(-1, 3), F.col("id") * 5)

    interrupted_replay = iter(make_replay())
    assert [next(interrupted_replay), next(interrupted_replay)] == [-5, 0]
    assert values(make_replay().read()) == [-1, 0]
    assert list(make_replay()) == [0, 5, 10]


def test_temporary_replay_deletes_its_files_on_exit(spark, workspace):
    with temporary_replay(spark.range(2), F.col("id")) as replay:
        assert list(replay) == values(replay.read()) == [0, 1]
    assert not workspace.files.exists(replay.path)
