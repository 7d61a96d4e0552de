"""An append-only log of small records, such as pass reports, written without a Spark job."""

import json
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillstream.storage.workspace import Workspace

_ENTRY_PREFIX = "entry-"
_PAGE_PREFIX = "page-"
_ENTRIES_PER_PAGE = 1000


class Journal:
    """Numbered, write-once JSON records that can also be read as a DataFrame.

    Entries are stored 1,000 per directory, so finding the latest does not require a full listing.
    """

    def __init__(self, workspace: Workspace, name: str, schema: StructType):
        self._workspace = workspace
        self._schema = schema
        self.path = workspace.path("journals", name)

    def next_number(self) -> int:
        """Return the next entry ID, or 0 if the journal is empty."""
        return next(self._numbers_downwards(), -1) + 1

    def write(self, record: dict, entry_id: int | None = None) -> None:
        """Write `record` under `entry_id` (default: the next ID), unless it already exists."""
        if entry_id is None:
            entry_id = self.next_number()
        line = json.dumps(record, default=datetime.isoformat)
        self._workspace.files.write_text(self._entry(entry_id), line + "\n")

    def latest(self, before: int | None = None) -> dict | None:
        """Return the latest record, if any, optionally limited to entry IDs below `before`."""
        for entry_id in self._numbers_downwards():
            if before is None or entry_id < before:
                return json.loads(
                    self._workspace.files.read_text(self._entry(entry_id))
                )
        return None

    def read(self) -> DataFrame:
        """Read all records as a DataFrame."""
        self._workspace.files.make_folder(self.path)
        reader = self._workspace.spark.read.schema(self._schema)
        return reader.json(self.path, recursiveFileLookup=True)

    def _numbers_downwards(self) -> Iterator[int]:
        fs = self._workspace.files
        for page in reversed(fs.numbers(self.path, _PAGE_PREFIX)):
            yield from reversed(
                fs.numbers(f"{self.path}/{_PAGE_PREFIX}{page}", _ENTRY_PREFIX)
            )

    def _entry(self, entry_id: int) -> str:
        return f"{self.path}/{_PAGE_PREFIX}{entry_id // _ENTRIES_PER_PAGE}/{_ENTRY_PREFIX}{entry_id}"
