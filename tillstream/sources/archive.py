"""Archived tables, each stored as a `<name>.parquet` file or directory under a common root."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.times import time_bucket_index
from tillstream.schemas import ARCHIVE_TABLE_SCHEMAS
from tillstream.sources.replay import Replay, temporary_replay
from tillstream.storage.files import FileSystemClient
from tillstream.storage.tables import Table
from tillstream.storage.workspace import Workspace, new_scratch_path
from tillstream.streaming.tuning import get_bounded_input_settings

# Range of arrival time covered by each backfill pass.
BACKFILL_INTERVAL = timedelta(hours=8)


class Archive:
    """Reads the archived tables in `folder` as batch DataFrames, streams or incremental replays."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> Table:
        """Return an archived table with its declared schema."""
        return Table(
            self.spark, f"{self.folder}/{name}.parquet", ARCHIVE_TABLE_SCHEMAS[name]
        )

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.table(name).read()

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream. All rows are available at the start, so none is late."""
        return self.table(name).stream()

    def replay(
        self,
        name: str,
        columns: Sequence[str] = (),
        arrival: str = "landed_at",
        every: timedelta = BACKFILL_INTERVAL,
    ) -> AbstractContextManager[Replay]:
        """Replay a table with one delivery per UTC time bucket of the `arrival` column.

        If `columns` is given, only those columns and `arrival` are selected.
        """
        df = self.read(name)
        if columns:
            df = df.select(*dict.fromkeys([*columns, arrival]))
        return temporary_replay(df, time_bucket_index(arrival, every))

    def workspace(self, *table_names: str) -> Workspace:
        """A new workspace in the shared scratch folder, sized for streaming the named tables."""
        workspace = Workspace(self.spark, new_scratch_path(self.spark))
        fs = FileSystemClient(self.spark, self.folder)
        input_bytes = sum(fs.size(self.table(name).path) for name in table_names)
        workspace.stream_settings = get_bounded_input_settings(
            self.spark, input_bytes, workspace.root
        )
        return workspace
