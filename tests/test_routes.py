"""Tests for discovering landing files via bridge notifications instead of directory listing."""

from tests.messages import as_json, order, record, values
from tillstream.functions.times import HOUR, time_bucket_index
from tillstream.plans.ingest.bridge import Bridge
from tillstream.plans.ingest.routes import RouteComparison
from tillstream.sources.replay import temporary_replay
from tillstream.streaming.drill import crash_before_commit
from tillstream.streaming.jobs import AppendJob
from tillstream.streaming.passes import run_jobs_in_parallel


def test_file_notifications_and_directory_listing_yield_same_lines(
    workspace, records, landing
):
    # Synthetic payloads that deliberately include empty and multiline values.
    payloads = [b"one", b"", "tw\u00f6\nlines".encode(), b"four", b""]
    records.deliver(*map(record, range(5), payloads), record(0, b"other", "payments"))
    bridge = Bridge(workspace, records.stream(), landing, flush_records=2)
    flush_log_df = bridge.flush_log.stream()
    listing_job = AppendJob(workspace, "listed", landing.stream_lines("orders"))
    notification_job = AppendJob(
        workspace, "announced", landing.stream_lines("orders", announced=flush_log_df)
    )
    for run_bridge in (crash_before_commit, Bridge.run_pass):
        run_bridge(bridge)
        run_jobs_in_parallel(listing_job, notification_job)

    lines = values(notification_job.table.read())
    assert len(lines) == 10 and lines == values(listing_job.table.read())


def test_route_comparison_avoids_listing_landing_files_and_broadcasting_records(
    workspace, records, tmp_path, capsys
):
    records.deliver(record(0, as_json(order("A", "10:00")).encode()))
    with temporary_replay(
        records.read(), time_bucket_index("produced_at", HOUR)
    ) as replay:
        comparison = RouteComparison(workspace, replay, HOUR)
        comparison.run()

    (source_log,) = tmp_path.glob(
        "workspace/bridged/checkpoints/bronze_orders/sources/0/0"
    )
    assert "/landing/" not in source_log.read_text()
    latencies_df = comparison.latencies(records.read())
    latencies_df.explain()
    broadcasts = [
        line for line in capsys.readouterr().out.split("\n") if "BroadcastHash" in line
    ]
    assert not any("file_name" in line or "offset_no" in line for line in broadcasts)
    assert values(latencies_df, "route", "copies") == [("bridge", 2), ("direct", 1)]
