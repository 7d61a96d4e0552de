"""Compaction and retention for workspace tables, one date partition at a time.

Each partition is compacted into a hidden directory and validated against the original rows. A
single journal entry then switches readers over atomically, so they never see duplicate or missing
rows. Streams do not see the compacted files, so nothing is reprocessed.
"""

from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillstream.functions.columns import floor_div
from tillstream.operators.scans import with_row_index
from tillstream.storage.tables import (
    BATCH_COLUMN,
    COMPACTED_DIR,
    CompactedPartition,
    StoredTable,
)
from tillstream.streaming.passes import Job

OPEN = "OPEN"
COMPACTED = "COMPACTED"
EXPIRED = "EXPIRED"
ROWS_PER_FILE = 500_000


def compact_table(
    table: StoredTable,
    rows_per_file: int = ROWS_PER_FILE,
    keep: timedelta | None = None,
) -> dict[str, str]:
    """Compact a table and return each partition's status, keyed by date (`""` if unpartitioned).

    In a date-partitioned table, the latest date is still `OPEN` and is skipped, and dates more
    than `keep` before it are `EXPIRED`. The rest are `COMPACTED` into as few files as
    `rows_per_file` allows, dropping superseded versions. Partitions unchanged since their last
    compaction are not rewritten.

    Replaced files remain until `delete_superseded_files` is called.
    """
    end_batch = table.first_open_batch()
    history_df = table.history(before=end_batch)
    # Safe to collect: the result has at most one row per date.
    max_batches = dict(
        history_df.groupBy(table.part()).agg(F.max(BATCH_COLUMN)).collect()
    )
    actions = {
        day: _get_partition_action(day, max(max_batches), keep)
        for day in sorted(max_batches)
    }

    for day, action in actions.items():
        compacted = table.merged_parts().get(day)
        if action == EXPIRED:
            table.replace_part(day, CompactedPartition(end_batch - 1, None))
        elif action == COMPACTED and (
            compacted is None or max_batches[day] > compacted.last_batch
        ):
            folder = f"{COMPACTED_DIR}/{uuid4().hex}"
            current_df = table.without_superseded(
                history_df.filter(table.part() == day)
            )
            _write_compacted_files(table, current_df, folder, rows_per_file)
            table.replace_part(day, CompactedPartition(end_batch - 1, folder))
    return actions


def delete_superseded_files(table: StoredTable, *consumers: Job) -> list[str]:
    """Delete superseded files written by this run and return the remaining superseded paths.

    The jobs streaming from the table (`consumers`) run a pass first so that they miss no data. The
    library only deletes files it has just written; the storage owner must clean up the rest.
    """
    superseded_paths = table.retired_paths()
    for consumer in consumers:
        consumer.run_pass()
    return [path for path in superseded_paths if not table.files.remove_if_own(path)]


def _get_partition_action(day: str, latest_day: str, keep: timedelta | None) -> str:
    if not day:
        return COMPACTED
    age = date.fromisoformat(latest_day) - date.fromisoformat(day)
    return (
        OPEN if not age else EXPIRED if keep is not None and age > keep else COMPACTED
    )


def _write_compacted_files(
    table: StoredTable, rows: DataFrame, folder: str, rows_per_file: int
) -> None:
    checksum = _compute_checksum(rows)
    file_id = floor_div("row_index", rows_per_file).cast("int")
    num_files = -(-checksum.rows // rows_per_file)
    output_df = (
        with_row_index(rows, "row_index")
        .repartitionById(num_files, file_id)
        .drop("row_index")
    )
    with table.files.publishing(f"{table.path}/{folder}") as staging_dir:
        output_df.write.option("maxRecordsPerFile", 0).parquet(staging_dir)
        if (
            _compute_checksum(
                rows.sparkSession.read.schema(rows.schema).parquet(staging_dir)
            )
            != checksum
        ):
            raise RuntimeError(
                f"the compacted rows of {table.path} differ; nothing was replaced"
            )


def _compute_checksum(rows: DataFrame) -> Row:
    """Compute an order-independent checksum. The JSON hash captures which columns are null."""
    hashes = (F.xxhash64(*rows.columns), F.xxhash64(F.to_json(F.struct("*"))))
    sums = (F.sum(row_hash.cast("decimal(38,0)")) for row_hash in hashes)
    return rows.agg(F.count("*").alias("rows"), *sums).first()
