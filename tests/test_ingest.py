"""Tests for topic-to-bronze ingestion and crash recovery. All malformed messages are synthetic."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.messages import Feed, as_json, at, order, payment, record, values
from tillstream.plans.customers.spend import live_broker_subscription
from tillstream.plans.duplicates.removal import IdempotentBronzeIngest
from tillstream.plans.ingest.bridge import Bridge, IdempotentBridge
from tillstream.plans.ingest.bronze import bronze_lines_job, bronze_topic_job
from tillstream.plans.ingest.catch_up import (
    BacklogCatchUp,
    resume_consumer_job,
    build_starting_offsets,
)
from tillstream.plans.ingest.daily_load import OrderHistory
from tillstream.schemas import ORDERS, PAYMENTS
from tillstream.sources.broker import Broker, to_topic_records
from tillstream.streaming.drill import crash_before_commit
from tillstream.streaming.jobs import read_all_pass_reports


def make_offset_records(offsets) -> list[dict]:
    """Build one record per offset, with the offset as its payload."""
    return [record(offset, str(offset).encode()) for offset in offsets]


def landed_files(tmp_path: Path) -> dict[str, tuple[int, str]]:
    """Return the modification time and contents of each landed order file, keyed by file name."""
    files = (tmp_path / "landing" / "orders").rglob("*.json")
    return {file.name: (file.stat().st_mtime_ns, file.read_text()) for file in files}


def landed_offsets(tmp_path: Path) -> list[int]:
    return sorted(
        int(line)
        for _, text in landed_files(tmp_path).values()
        for line in text.split()
    )


def test_bridge_writes_text_as_single_lines_and_quarantines_other_values(
    workspace, records, landing
):
    payloads = [b"two\r\nlines", b"", None, b"\xc3(", "é ".encode(), b"", b""]
    records.deliver(
        *map(record, range(7), payloads), record(0, b"elsewhere", topic="orders_avro")
    )
    bridge = Bridge(workspace, records.stream(), landing, flush_records=2)
    bridge.run_pass()

    expected_lines = {0: "two  lines", 1: "", 4: "é ", 5: "", 6: ""}
    assert values(bridge.landed_records(), "offset_no", "line_text") == list(
        expected_lines.items()
    )
    assert values(bridge.flush_log.read(), "offsets") == [[0, 1], [4, 5], [6]]
    assert values(bridge.set_aside.read(), "offset_no") == [2, 3]


def test_bridge_replays_uncommitted_records_after_crash(
    workspace, records, landing, tmp_path
):
    records.deliver(*make_offset_records([0]))
    Bridge(workspace, records.stream(), landing).run_pass()
    records.deliver(*make_offset_records([1, 2]))
    assert crash_before_commit(Bridge(workspace, records.stream(), landing))
    files_before_restart = landed_files(tmp_path)

    restarted_bridge = Bridge(workspace, records.stream(), landing)
    restarted_bridge.run_pass()

    assert files_before_restart.items() < landed_files(tmp_path).items()
    assert landed_offsets(tmp_path) == [0, 1, 1, 2, 2]
    assert values(restarted_bridge.landed_records(), "offset_no") == [0, 1, 2]


def test_running_bridge_flushes_partial_file_on_interval(
    workspace, records, landing, tmp_path
):
    records.deliver(*make_offset_records([7]))
    query = Bridge(workspace, records.stream(), landing).start(
        timedelta(milliseconds=200)
    )
    try:
        query.processAllAvailable()
        assert query.isActive and landed_offsets(tmp_path) == [7]
    finally:
        query.stop()


def test_idempotent_bridge_deduplicates_replays_regardless_of_batching(
    workspace, records, landing, tmp_path
):
    def run_with_new_checkpoint(
        name: str, max_files: int | None = None, flush_records: int = 50
    ) -> dict:
        IdempotentBridge(
            workspace.child(name), records.stream(max_files), landing, flush_records
        ).run_pass()
        return landed_files(tmp_path)

    records.deliver(*make_offset_records(range(30, 70)))
    initial_files = run_with_new_checkpoint("halfway")
    records.deliver(*make_offset_records([*range(70, 120), *range(49_990, 50_010)]))
    all_files = run_with_new_checkpoint("complete")

    assert initial_files.items() < all_files.items()
    assert run_with_new_checkpoint("replay", max_files=1) == all_files
    assert run_with_new_checkpoint("smaller files", flush_records=7) == all_files
    assert landed_offsets(tmp_path) == [*range(30, 120), *range(49_990, 50_010)]


def test_each_landed_line_is_ingested_or_quarantined_once(workspace, landing, tmp_path):
    landing_dir = tmp_path / "landing" / "orders"
    rejection_reasons = {
        " \t": "BLANK",
        '{"order_id": "cut': "NOT_AN_OBJECT",
        '{"test": true}': "NO_ORDER_ID",
        '{"order_id": "X"}': "NO_TIME",
        '{"order_id": "X", "order_ts": "2026-03-13T10:00:00"}': "BAD_TIME",
    }
    (landing_dir / "first +1.json").write_text(
        "\n".join([*rejection_reasons, as_json(order("A", "10:00"))])
    )
    assert crash_before_commit(
        bronze_lines_job(workspace, landing.stream_lines("orders"), ORDERS)
    )
    (landing_dir / "second.json").write_text(as_json(order("A", "10:00")) + "\r\n")

    job = bronze_lines_job(workspace, landing.stream_lines("orders"), ORDERS)
    job.run_pass()

    assert values(job.table.read(), "file_name", "line_no", "event_time") == [
        ("first +1.json", 6, at("10:00")),
        ("second.json", 1, at("10:00")),
    ]
    assert values(job.quarantine.read(), "line_text", "reason") == sorted(
        rejection_reasons.items()
    )
    assert job.run_pass().rows_in == 0


def test_direct_ingestion_writes_each_offset_once(workspace, records):
    message = as_json(payment("A", "10:01")).encode()
    records.deliver(
        record(0, message, "payments"), record(1, None, "payments"), record(2, message)
    )
    assert crash_before_commit(bronze_topic_job(workspace, records.stream(), PAYMENTS))
    records.deliver(record(3, message, "payments"))

    job = bronze_topic_job(workspace, records.stream(), PAYMENTS)
    job.run_pass()

    assert values(job.table.read(), "offset_no") == [0, 3]
    assert values(job.quarantine.read(), "offset_no") == [1]


def test_consumer_resumes_from_latest_commit_and_ignores_later_commits(
    spark, workspace, records, tmp_path
):
    def make_commit(next_offset: int, commit_time: str) -> dict:
        commit_key = {"group_id": "bridge", "topic": "orders", "partition_no": 0}
        return commit_key | {
            "next_offset": next_offset,
            "committed_at": at(commit_time),
        }

    commits = Feed(spark, tmp_path, "offset_commits")
    commits.deliver(make_commit(4, "10:00"), make_commit(2, "10:01"))
    records.deliver(*make_offset_records(range(4)))
    resume_consumer_job(
        workspace, records.stream(), commits.read(), "bridge"
    ).run_pass()
    commits.deliver(make_commit(9, "10:02"))
    records.deliver(*make_offset_records([4]))

    job = resume_consumer_job(workspace, records.stream(), commits.read(), "bridge")
    job.run_pass()

    assert values(job.table.read(), "offset_no") == [2, 3, 4]

    records.deliver(record(0, b"", partition_no=10), record(0, b"", partition_no=2))
    starting_offsets = build_starting_offsets(commits.read(), records.read(), "bridge")
    options = Broker("broker.invalid:9093").source_options(["orders"], starting_offsets)
    assert options["startingOffsets"] == '{"orders":{"0":9,"2":-2,"10":-2}}'


def test_stopped_catch_up_resumes_from_next_batch(workspace, records):
    records.deliver(*make_offset_records(range(5)))
    rows_read = []
    for max_batches in (1, 1, None, None):
        job = BacklogCatchUp(workspace, records.read(), max_records=2)
        rows_read.append([report.rows_in for report in job.run(max_batches)])

    assert rows_read == [[2], [2], [1], []]
    ingested_rows = values(job.table.history(), "offset_no", "batch")
    assert ingested_rows == [(offset, offset // 2) for offset in range(5)]


def test_resumed_catch_up_includes_new_records(workspace, records):
    records.deliver(*make_offset_records(range(3)), record(7, b"", partition_no=1))
    BacklogCatchUp(workspace, records.read(), max_records=2).run(max_batches=1)
    records.deliver(*make_offset_records([3, 4]), record(0, b"", "payments"))

    job = BacklogCatchUp(workspace, records.read(), max_records=2)

    assert [report.rows_in for report in job.run()] == [2, 2, 1]
    assert values(job.table.read()) == values(records.read())
    assert values(job.table.history().groupBy("batch").count(), "count") == [1, 2, 2, 2]


def test_deduplication_checks_only_batches_with_overlapping_offset_ranges(
    workspace, orders
):
    for offsets in ([1, 2], [3, 4], [5, 6], [4, 7]):
        orders.deliver(
            *(order("A", "10:00", partition_no=0, offset_no=n) for n in offsets)
        )
        job = IdempotentBronzeIngest(workspace, orders.stream())
        job.run_pass()
    assert [job.overlapped_batches(batch_id) for batch_id in (2, 3)] == [[], [1, 2]]
    assert values(job.table.read(), "offset_no") == [1, 2, 3, 4, 5, 6, 7]


def test_deduplicates_replays_across_passes_but_keeps_producer_resends(
    workspace, orders
):
    def make_landed_order(line_no: int, offset_no: int | None) -> dict:
        return order("A", "10:00", line_no=line_no, partition_no=0, offset_no=offset_no)

    orders.deliver(
        make_landed_order(2, 7), make_landed_order(1, 7), make_landed_order(3, None)
    )
    IdempotentBronzeIngest(workspace, orders.stream()).run_pass()
    orders.deliver(
        make_landed_order(4, 7), make_landed_order(5, 8), make_landed_order(6, None)
    )
    job = IdempotentBronzeIngest(workspace, orders.stream())
    assert crash_before_commit(job)
    job.run_pass()

    assert values(job.table.read(), "line_no") == [1, 3, 5, 6]


def test_daily_load_is_idempotent_and_late_orders_keep_order_date(workspace, orders):
    next_day_landing = {"landed_at": at("18:30")}
    orders.deliver(
        order("A", "10:00"),
        order(None, "10:00"),
        order("A", "10:00", price=99, **next_day_landing),
        order("B", "18:29", **next_day_landing),
    )
    first_day = date(2026, 3, 13)
    second_day = date(2026, 3, 14)
    history = OrderHistory(workspace)
    for day in (first_day, second_day, first_day):
        history.load_day(orders.read(), day)

    assert values(
        history.table.read(), "order_id", "order_date", "load_date", "revenue"
    ) == [
        ("A", first_day, first_day, 10),
        ("B", first_day, second_day, 10),
    ]
    assert history.quarantine.read().count() == 1


def test_daily_load_deduplicates_without_scanning_history(
    workspace, orders, monkeypatch
):
    orders.deliver(order("A", "10:00"), order("A", "19:00"), order("B", "19:00"))
    OrderHistory(workspace).load_day(orders.read(), date(2026, 3, 13))
    history = OrderHistory(workspace)
    with monkeypatch.context() as patch:
        patch.setattr(history.table, "_scan", pytest.fail)
        history.load_day(orders.read(), date(2026, 3, 14))
    assert values(history.table.read(), "order_id") == ["A", "B"]


def test_live_subscription_runs_without_archive_and_resumes(spark, workspace, tmp_path):
    topic = Feed(spark, tmp_path, "customer_records")

    class StubBroker(Broker):
        def stream(self, *_):
            return topic.stream()

    for offset, order_ts in enumerate([1000, 900_000]):
        topic.deliver(record(offset, b'{"order_ts": %d}' % order_ts))
        totals_df = live_broker_subscription(
            spark,
            "nowhere",
            StubBroker("broker.invalid:9093"),
            passes=1,
            workspace_dir=workspace.root,
        )
    assert values(totals_df, "window_type") == ["SLIDING", "SLIDING", "TUMBLING"]
    assert values(read_all_pass_reports(workspace), "rows_in") == [1] * 4


def test_broker_credentials_are_escaped_and_hidden_from_repr():
    # The address and credentials are dummy values.
    broker = Broker("broker.invalid:9093", "made-up-user", 'made"up\\word')
    options = broker.source_options(["orders", "payments"], max_records=500)

    assert options["kafka.sasl.jaas.config"].endswith('password="made\\"up\\\\word";')
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == (
        "orders,payments",
        "500",
    )
    assert "word" not in repr(broker)
    with pytest.raises(ValueError, match="both"):
        Broker("broker.invalid:9093", "made-up-user")


def test_kafka_rows_are_converted_to_archive_schema(spark, records):
    kafka_df = spark.createDataFrame(
        [(None, b"5", "orders", 0, 5, at("10:00"))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    archive_df = records.deliver(*make_offset_records([5])).read()
    assert to_topic_records(kafka_df).dtypes == archive_df.dtypes
    assert values(to_topic_records(kafka_df)) == values(archive_df)
