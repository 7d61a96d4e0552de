"""Tests for tables, journals, leases and scratch storage."""

import time
from datetime import date, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.messages import order, values
from tillstream.schemas import DATE, LONG, STRING, struct
from tillstream.storage import maintenance
from tillstream.storage.journal import Journal
from tillstream.storage.lease import JobAlreadyRunningError, exclusive_run
from tillstream.storage.maintenance import delete_superseded_files, compact_table
from tillstream.storage.tables import BatchTable, KeyedTable, SnapshotTable, write_split
from tillstream.storage.workspace import Workspace, materialize, new_scratch_path
from tillstream.streaming.jobs import AppendJob

KEY_VALUE_SCHEMA = struct(key=STRING, value=LONG)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, KEY_VALUE_SCHEMA).coalesce(1)


def test_batch_writes_are_idempotent(workspace, pairs):
    table = BatchTable(workspace, "pairs", KEY_VALUE_SCHEMA)
    table.write(pairs(("a", 1)), 0)
    table.write(pairs(("a", 99)), 0)
    table.write(pairs(("b", 2)))
    assert values(table.history()) == [("a", 1, 0), ("b", 2, 1)]
    assert values(table.read(before=1)) == [("a", 1)]


def test_failed_write_publishes_nothing(workspace, pairs, tmp_path):
    with pytest.raises(RuntimeError), workspace.files.publishing(
        f"{tmp_path}/out/table"
    ) as staging_path:
        pairs(("a", 1)).write.parquet(staging_path)
        raise RuntimeError
    assert not list((tmp_path / "out").iterdir())


def test_snapshot_reads_are_isolated_from_later_writes(workspace, pairs):
    table = SnapshotTable(workspace, "pairs", KEY_VALUE_SCHEMA)
    assert values(table.read()) == []
    table.write(pairs(("a", 1)))
    snapshot_df = table.read()
    table.write(pairs(("b", 2)))
    assert (values(snapshot_df), values(table.read())) == ([("a", 1)], [("b", 2)])


def test_keyed_table_returns_latest_row_per_key(workspace, pairs):
    table = KeyedTable(workspace, "pairs", KEY_VALUE_SCHEMA, ["key"])
    table.write(pairs(("a", 1), ("b", 1), (None, 1)))
    table.write(pairs(("a", None), (None, 2)))
    assert values(table.read()) == [(None, 2), ("a", None), ("b", 1)]


def test_write_split_recovers_from_partial_write(workspace, pairs):
    main_table = BatchTable(workspace, "main", struct(key=STRING))
    side_table = BatchTable(workspace, "side", KEY_VALUE_SCHEMA)
    df = pairs(("a", 1), ("b", -1), ("c", None))
    is_negative = F.col("value") < 0
    main_table.write(df.filter("key <> 'b'"), 0)

    write_split(df, is_negative, main_table, side_table, 0)
    write_split(pairs(("d", 4)), is_negative, main_table, side_table, 1)

    assert (values(main_table.read()), values(side_table.read())) == (
        ["a", "c", "d"],
        [("b", -1)],
    )
    assert side_table.batch_ids() == [0, 1]


def test_maintenance_does_not_disrupt_batch_or_streaming_reads(spark, workspace):
    table = BatchTable(workspace, "days", struct(day=DATE, value=LONG), ["day"])

    def write_batch(batch_id: int, *days: int) -> None:
        rows = [(date(2026, 3, day), batch_id) for day in days for _ in range(4)]
        table.write(spark.createDataFrame(rows, table.schema), batch_id)

    copy_job = AppendJob(workspace, "copy", table.stream())
    write_batch(0, 10, 12)
    copy_job.run_pass()
    write_batch(1, 12, 13)
    retained_rows = values(table.history().filter("day > '2026-03-10'"))

    actions = compact_table(table, rows_per_file=4, keep=timedelta(days=1))
    assert list(actions.values()) == ["EXPIRED", "COMPACTED", "OPEN"]
    assert values(table.history()) == retained_rows
    assert (
        len(table.retired_paths()) == 3
        and delete_superseded_files(table, copy_job) == []
    )
    assert values(table.history()) == retained_rows and table.retired_paths() == []
    files = sorted(table.read().inputFiles())
    assert sum("_merged" in file for file in files) == 2

    compact_table(table, rows_per_file=4, keep=timedelta(days=1))
    write_batch(1, 12, 13)
    assert sorted(table.read().inputFiles()) == files
    write_batch(2, 12)
    copy_job.run_pass()
    assert (table.read().count(), table.read_batch(1).count()) == (16, 8)
    assert copy_job.table.read().count() == 20


@pytest.mark.parametrize("kind", [KeyedTable, SnapshotTable])
def test_maintenance_drops_superseded_versions(workspace, pairs, kind):
    table = kind(
        workspace, "pairs", KEY_VALUE_SCHEMA, *([["key"]] if kind is KeyedTable else [])
    )
    for version in range(4):
        table.write(pairs(("a", version), (str(version), None)))
    before = values(table.read()), values(table.read(before=3))

    compact_table(table)
    delete_superseded_files(table)

    assert (values(table.read()), values(table.read(before=3))) == before
    assert values(table.history().filter("key = 'a'"), "value") == [2, 3]


def test_stream_resumes_after_file_sink_compaction(workspace, orders):
    job = AppendJob(workspace, "copy", orders.stream())
    for order_id in "ABC":
        orders.deliver(order(order_id, "10:00"))
        job.run_pass()

    compact_table(job.table)
    for path in delete_superseded_files(job.table):
        Path(path.removeprefix("file:")).unlink()
    orders.deliver(order("D", "10:00"))
    job.run_pass()

    assert values(job.table.read(), "order_id") == [*"ABCD"]
    assert len(workspace.files.names(job.table.path)) == 2


def test_files_from_previous_run_are_listed_but_not_deleted(spark, workspace, pairs):
    for value in range(3):
        BatchTable(workspace, "pairs", KEY_VALUE_SCHEMA).write(pairs(("a", value)))
    table = BatchTable(Workspace(spark, workspace.root), "pairs", KEY_VALUE_SCHEMA)
    compact_table(table)
    assert delete_superseded_files(table) == [table.batch_path(0), table.batch_path(1)]
    assert table.batch_ids() == values(table.read(), "value") == [0, 1, 2]


def test_compaction_aborts_on_row_loss(workspace, pairs, monkeypatch):
    table = BatchTable(workspace, "pairs", KEY_VALUE_SCHEMA)
    original_with_row_index = maintenance.with_row_index
    table.write(pairs(("a", 1), ("a", 1)))
    monkeypatch.setattr(
        maintenance,
        "with_row_index",
        lambda *args: original_with_row_index(*args).limit(1),
    )
    with pytest.raises(RuntimeError, match="nothing was replaced"):
        compact_table(table)
    assert (table.merged_parts(), table.read().count()) == ({}, 2)


def test_journal_entries_are_numerically_ordered_and_immutable(workspace, monkeypatch):
    monkeypatch.setattr("tillstream.storage.journal._ENTRIES_PER_PAGE", 3)
    journal = Journal(workspace, "counts", struct(value=LONG))
    assert journal.latest() is None
    for value in range(11):
        journal.write({"value": value})
    journal.write({"value": -1}, 10)
    assert (journal.latest(), journal.latest(before=3)) == ({"value": 10}, {"value": 2})
    assert values(journal.read()) == list(range(11))


def test_lease_is_renewed_while_running_and_released_on_failure(workspace):
    with pytest.raises(KeyError), exclusive_run(workspace, "job", timedelta(seconds=1)):
        time.sleep(1.2)
        with pytest.raises(JobAlreadyRunningError), exclusive_run(workspace, "job"):
            pass
        raise KeyError
    with exclusive_run(workspace, "job"):
        pass


def test_lease_from_killed_run_expires(workspace):
    workspace.folder("leases", "job", "claim-of-a-killed-run", "until-1000")
    with exclusive_run(workspace, "job"):
        pass


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}))
