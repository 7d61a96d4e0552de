"""Parquet tables with idempotent micro-batch writes.

`foreachBatch` may retry a batch that it has already written, so each batch is published atomically
to its own write-once directory, `batch=<number>`. The three batch table types differ only in how
they read those directories.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillstream.schemas import LONG, STRING, struct
from tillstream.storage.files import FileSystemClient
from tillstream.storage.journal import Journal
from tillstream.storage.workspace import Workspace

BATCH_COLUMN = "batch"

# Hidden subdirectory that holds a table's compacted files.
COMPACTED_DIR = "_merged"

_COMPACTION_LOG_SCHEMA = struct(
    parts=ArrayType(struct(part=STRING, last_batch=LONG, folder=STRING))
)


class CompactedPartition(NamedTuple):
    """Location of a partition's rows through `last_batch`. `folder` is None if they have expired."""

    last_batch: int
    folder: str | None


class Table:
    """A Parquet dataset with an explicit schema that supports batch and streaming reads.

    `partition_cols` are encoded in nested directory names. Any that are not in the schema are
    treated as longs and omitted from the returned rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_cols: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        # Drop field metadata so that the writer's watermark delay does not propagate to readers.
        column_types = {field.name: field.dataType for field in schema}
        self.schema = struct(**column_types)
        partition_types = {
            name: column_types.pop(name, LONG) for name in partition_cols
        }
        self._stored_schema = struct(**column_types, **partition_types)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._scan().select(*self.schema.names)

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream each file once, with at most `max_files` files per micro-batch."""
        reader = self.spark.readStream.schema(self._stored_schema)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        path = self.path
        if FileSystemClient(self.spark, path).is_file(path):
            # The file source accepts a directory or a glob, but not a single file path.
            path = re.sub(r"\w$", r"[\g<0>]", path)
        return reader.parquet(path).select(*self.schema.names)

    def _scan(self) -> DataFrame:
        return self._written()

    def _written(self) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(self.path)


class StoredTable(Table, ABC):
    """A workspace table that is written in batches and supports compaction.

    After compaction, batch reads get older rows from the compacted files. Streams read only the
    original batch files, so they must be started before those files are deleted.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: StructType,
        partition_cols: Sequence[str] = (),
    ):
        super().__init__(
            workspace.spark, workspace.folder("tables", name), schema, partition_cols
        )
        self.files = workspace.files
        self.partition_by = [
            column for column in partition_cols if column != BATCH_COLUMN
        ]
        self._merges = Journal(workspace, f"merges/{name}", _COMPACTION_LOG_SCHEMA)

    def history(self, before: int | None = None) -> DataFrame:
        """Return all rows with their `batch` ID, optionally limited to batches below `before`."""
        df = self._scan().select(*self.schema.names, BATCH_COLUMN)
        return df if before is None else df.filter(F.col(BATCH_COLUMN) < before)

    def part(self) -> Column:
        """Return the maintenance partition key: the date as a string, or `""` if unpartitioned."""
        return F.concat_ws("", *self.partition_by[:1])

    def merged_parts(self) -> dict[str, CompactedPartition]:
        """Return the partitions that have been compacted or have expired."""
        entries = (self._merges.latest() or {"parts": []})["parts"]
        return {entry.pop("part"): CompactedPartition(**entry) for entry in entries}

    def replace_part(self, partition: str, compacted: CompactedPartition) -> None:
        """Atomically switch subsequent reads of a partition to its compacted version."""
        partitions = self.merged_parts() | {partition: compacted}
        self._merges.write(
            {"parts": [{"part": key} | partitions[key]._asdict() for key in partitions]}
        )

    def retired_paths(self) -> list[str]:
        """Return the superseded files and directories that new readers no longer use."""
        partitions = self.merged_parts()
        active_dirs = {partition.folder for partition in partitions.values()}
        all_dirs = (
            f"{COMPACTED_DIR}/{name}"
            for name in self.files.names(f"{self.path}/{COMPACTED_DIR}")
        )
        stale_paths = [
            f"{self.path}/{folder}" for folder in all_dirs if folder not in active_dirs
        ]
        return [*stale_paths, *self._replaced_paths(partitions)]

    def without_superseded(self, history_df: DataFrame) -> DataFrame:
        """Return the rows of `history_df` that are still current as of its latest batch."""
        return history_df

    @abstractmethod
    def first_open_batch(self) -> int:
        """Return the exclusive upper bound on batch IDs eligible for maintenance."""

    @abstractmethod
    def _replaced_paths(
        self, partitions: Mapping[str, CompactedPartition]
    ) -> Iterator[str]:
        """Yield the batch files or directories superseded by `partitions`."""

    def _scan(self) -> DataFrame:
        partitions = self.merged_parts()
        df = self._written()
        if partitions:
            last_batches = F.array(
                *(F.lit(p.last_batch).cast(LONG) for p in partitions.values())
            )
            is_replaced = (
                F.col(BATCH_COLUMN)
                <= F.map_from_arrays(F.lit(list(partitions)), last_batches)[self.part()]
            )
            df = df.filter(~F.coalesce(is_replaced, F.lit(False)))
        if compacted_dirs := [
            f"{self.path}/{p.folder}" for p in partitions.values() if p.folder
        ]:
            df = df.unionByName(
                self.spark.read.schema(df.schema).parquet(*compacted_dirs)
            )
        return df


class SinkTable(StoredTable):
    """A table written by Spark's file sink. `batch` is the file's modification time in ms."""

    def first_open_batch(self) -> int:
        # With coarse clock resolution, the next file could share the latest file's timestamp.
        return self.history().agg(F.max(BATCH_COLUMN)).first()[0] or 0

    def _written(self) -> DataFrame:
        mtime_ms = F.unix_millis("_metadata.file_modification_time")
        return super()._written().withColumn(BATCH_COLUMN, mtime_ms)

    def _replaced_paths(
        self, partitions: Mapping[str, CompactedPartition]
    ) -> Iterator[str]:
        if partitions:
            files_df = self.spark.read.format("binaryFile").load(f"{self.path}/part-*")
            replaced_df = files_df.filter(
                F.unix_millis("modificationTime") <= partitions[""].last_batch
            )
            yield from (
                row.path for row in replaced_df.select("path").toLocalIterator()
            )


class BatchTable(StoredTable):
    """An append-only table that is the union of its batches. Supports one writer at a time."""

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(workspace, name, schema, [BATCH_COLUMN, *partition_by])

    def batch_ids(self) -> list[int]:
        """Return the published batch IDs in ascending order."""
        return self.files.numbers(self.path, f"{BATCH_COLUMN}=")

    def next_batch_id(self) -> int:
        """Return the next batch ID, or 0 for a new table."""
        return max(self.batch_ids(), default=-1) + 1

    def write(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Publish `df` under `batch_id` (default: the next ID), unless it already exists."""
        if batch_id is None:
            batch_id = self.next_batch_id()
        # Evaluate retried batches too; otherwise the stream would not commit its state.
        with self.files.publishing(self.batch_path(batch_id)) as staging_dir:
            df.select(*self.schema.names).write.partitionBy(self.partition_by).parquet(
                staging_dir
            )

    def write_many(self, df: DataFrame, batch_id_col: Column) -> None:
        """Publish one batch per `batch_id_col` value in a single job, skipping existing batches."""
        batched_df = df.select(*self.schema.names, batch_id_col.alias(BATCH_COLUMN))
        with self.files.temporary(self.path) as staging_dir:
            batched_df.write.partitionBy(BATCH_COLUMN, *self.partition_by).parquet(
                staging_dir
            )
            for batch_id in self.files.numbers(staging_dir, f"{BATCH_COLUMN}="):
                self.files.publish(
                    f"{staging_dir}/{BATCH_COLUMN}={batch_id}",
                    self.batch_path(batch_id),
                )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table or, for retry-safe reads, its state prior to batch `before`."""
        return self.history(before).drop(BATCH_COLUMN)

    def read_batch(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, avoiding a full table listing where possible."""
        if any(min(batch_ids) <= p.last_batch for p in self.merged_parts().values()):
            return (
                self.history()
                .filter(F.col(BATCH_COLUMN).isin(*batch_ids))
                .drop(BATCH_COLUMN)
            )
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*map(self.batch_path, batch_ids)).select(
            *self.schema.names
        )

    def batch_path(self, batch_id: int) -> str:
        """Return the directory path for a batch."""
        return f"{self.path}/{BATCH_COLUMN}={batch_id}"

    def first_open_batch(self) -> int:
        return self.next_batch_id()

    def _replaced_paths(
        self, partitions: Mapping[str, CompactedPartition]
    ) -> Iterator[str]:
        # Keep the latest batch directory because it serves as that batch's commit marker.
        batch_ids = self.batch_ids()
        for batch_id in batch_ids if self.partition_by else batch_ids[:-1]:
            batch_dir = self.batch_path(batch_id)
            for name in self.files.names(batch_dir) if self.partition_by else [""]:
                compacted = partitions.get(name.partition("=")[2])
                if compacted and batch_id <= compacted.last_batch:
                    yield f"{batch_dir}/{name}".rstrip("/")


class _VersionedTable(BatchTable):
    def first_open_batch(self) -> int:
        # The latest batch may be retried, and would then need the versions that it superseded.
        return self.next_batch_id() - 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or those that were current prior to batch `before`."""
        return self.without_superseded(self.history(before)).drop(BATCH_COLUMN)


class SnapshotTable(_VersionedTable):
    """A table where each batch is a full snapshot. Readers keep the version they started with."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally prior to batch `before`; empty if none exists."""
        versions = [
            version
            for version in self.batch_ids()
            if before is None or version < before
        ]
        if versions:
            return self.read_batch(versions[-1])
        # Compaction retains one earlier snapshot, whose batch directory may have been deleted.
        return (
            super().read(before)
            if self.merged_parts()
            else self.history().drop(BATCH_COLUMN).limit(0)
        )

    def without_superseded(self, history_df: DataFrame) -> DataFrame:
        return history_df.filter(
            F.col(BATCH_COLUMN) == history_df.agg(F.max(BATCH_COLUMN)).first()[0]
        )


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key. Each batch contains only its upserts.

    Filters on key columns are pushed down to the file scan.
    """

    def __init__(
        self, workspace: Workspace, name: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(workspace, name, schema)
        self.keys = list(keys)

    def read_where(
        self, condition: Column, history_df: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows matching `condition`, which may use columns added to `history_df`.

        The oldest batch supersedes nothing, so its rows can be filtered before the shuffle.
        """
        history_df = self.history() if history_df is None else history_df
        min_batch_id = history_df.agg(F.min(BATCH_COLUMN)).first()[0]
        candidates_df = history_df.filter(
            condition | (F.col(BATCH_COLUMN) > min_batch_id)
        )
        return (
            self.without_superseded(candidates_df).filter(condition).drop(BATCH_COLUMN)
        )

    def without_superseded(self, history_df: DataFrame) -> DataFrame:
        value_cols = [name for name in history_df.columns if name not in self.keys]
        return (
            history_df.groupBy(*self.keys)
            .agg(F.max_by(F.struct(*value_cols), BATCH_COLUMN).alias("latest"))
            .select(*self.keys, "latest.*")
            .select(*history_df.columns)
        )


def open_table(
    workspace: Workspace, name: str, keys: Sequence[str] = ()
) -> StoredTable:
    """Open an existing table, inferring its schema. Pass `keys` to open it as a `KeyedTable`."""
    spark = workspace.spark
    fs = workspace.files
    path = workspace.path("tables", name)
    compacted_dirs = [
        f"{path}/{COMPACTED_DIR}/{folder}"
        for folder in fs.names(f"{path}/{COMPACTED_DIR}")
    ]
    schema = spark.read.parquet([path, *compacted_dirs][-1]).drop(BATCH_COLUMN).schema
    if not (batch_ids := fs.numbers(path, f"{BATCH_COLUMN}=")):
        return SinkTable(workspace, name, schema)
    if keys:
        return KeyedTable(workspace, name, schema, keys)
    entries = (
        entry
        for batch_id in batch_ids
        for entry in fs.names(f"{path}/{BATCH_COLUMN}={batch_id}")
    )
    partition_col, is_partitioned, _ = next(entries, "").partition("=")
    return BatchTable(
        workspace, name, schema, [partition_col] if is_partitioned else []
    )


def write_split(
    df: DataFrame,
    side_condition: Column,
    main: BatchTable,
    side: BatchTable,
    batch_id: int,
) -> None:
    """Route rows matching `side_condition` to `side` and the rest to `main` in a single scan.

    Separate writes would require recomputing or caching `df`. Instead, one partitioned write
    produces two directories, which are published as the tables' batches. Both tables must have the
    same partitioning. A column declared by only one table is all null in the other's files.
    """
    is_side_row = F.coalesce(side_condition, F.lit(False))

    def nullify_if_undeclared(name: str) -> Column:
        in_schema = F.when(is_side_row, name in side.schema.names).otherwise(
            name in main.schema.names
        )
        return F.when(in_schema, F.col(name)).alias(name)

    column_names = dict.fromkeys([*main.schema.names, *side.schema.names])
    routed_df = df.select(
        *map(nullify_if_undeclared, column_names), is_side_row.alias("diverted")
    )
    fs = main.files
    with fs.temporary(main.path) as staging_dir:
        routed_df.write.partitionBy("diverted", *main.partition_by).parquet(staging_dir)
        for table, folder in (
            (main, f"{staging_dir}/diverted=false"),
            (side, f"{staging_dir}/diverted=true"),
        ):
            fs.make_folder(folder)
            fs.publish(folder, table.batch_path(batch_id))
