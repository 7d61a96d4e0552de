"""Bridge jobs that copy the order and payment topics into immutable landing files.

Each file holds one block of consecutive offsets from one partition. This bounds file size without
sorting or counting a partition, and distributes even a single partition across all tasks. Each
topic's files are grouped into subfolders by offset range, so no folder grows too large to list.
"""

from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from tillstream.functions.columns import floor_div
from tillstream.functions.json_messages import decode_utf8
from tillstream.operators.dedup import get_first_rows
from tillstream.schemas import TIMESTAMP, LONG, MESSAGE_TOPICS, STRING, struct
from tillstream.sources.archive import Archive
from tillstream.sources.landing import LandingArea
from tillstream.storage.tables import BatchTable
from tillstream.storage.workspace import Workspace, materialize
from tillstream.streaming.jobs import ForeachBatchJob, cached

FLUSH_RECORDS = 50
FLUSH_INTERVAL = timedelta(seconds=10)

FLUSH_LOG_SCHEMA = struct(
    topic=STRING,
    partition_no=LONG,
    file_name=STRING,
    path=STRING,
    record_count=LONG,
    offsets=ArrayType(LONG),
    first_produced_at=TIMESTAMP,
)

_OFFSETS_PER_FOLDER = 50_000
_RECORD_KEY = ("topic", "partition_no", "offset_no")
_OFFSET_FILE_PATTERN = r"^(.+)-p(-?\d+)-from(-?\d+)-to(-?\d+)\.json$"


class Bridge(ForeachBatchJob):
    """Writes each record as one line of a landing file, with at-least-once semantics.

    The checkpoint is committed only after the files are written. A crash in between causes the
    same records to be rewritten under new file names. Values that are not UTF-8 text are
    quarantined in `set_aside`, and every file is recorded in `flush_log`.
    """

    def __init__(
        self,
        workspace: Workspace,
        records_df: DataFrame,
        landing: LandingArea,
        flush_records: int = FLUSH_RECORDS,
    ):
        super().__init__(
            workspace, "bridge", records_df.filter(F.col("topic").isin(*MESSAGE_TOPICS))
        )
        self.landing = landing
        self.flush_records = flush_records
        self.flush_log = BatchTable(workspace, "bridge_flush_log", FLUSH_LOG_SCHEMA)
        self.set_aside = BatchTable(workspace, "quarantine/bridge", records_df.schema)

    def start(self, trigger_interval: timedelta = FLUSH_INTERVAL) -> StreamingQuery:
        """Start the query with the given trigger interval. Each micro-batch also flushes partial blocks."""
        return super().start(trigger_interval)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        text = decode_utf8(F.col("record_value"))
        with cached(batch_df):
            self.set_aside.write(batch_df.filter(text.isNull()), batch_id)
            lines_df = batch_df.filter(text.isNotNull()).select(
                *_RECORD_KEY,
                "produced_at",
                _build_subfolder_path().alias("subfolder"),
                self._block("offset_no").alias("block"),
                F.regexp_replace(text, r"[\r\n]", " ").alias("line"),
            )
            files_df = _group_into_files(self._to_land(lines_df)).withColumn(
                "file_name", self._file_name()
            )
            path = F.concat_ws("/", "subfolder", "file_name")
            self.flush_log.write(self.landing.write(files_df.withColumn("path", path)))

    def landed_records(self) -> DataFrame:
        """Return the landed lines with their offsets from the flush log, deduplicated by record key."""
        files_df = self.landing.with_lines(self.flush_log.read())
        exploded_lines = F.inline(F.arrays_zip("offsets", "lines")).alias(
            "offset_no", "line_text"
        )
        records_df = files_df.select(
            "topic", "partition_no", exploded_lines, "file_name"
        )
        return get_first_rows(records_df, _RECORD_KEY, ["file_name"])

    def _block(self, offset_col: str) -> Column:
        return floor_div(offset_col, self.flush_records)

    def _to_land(self, lines_df: DataFrame) -> DataFrame:
        return lines_df

    def _file_name(self) -> Column:
        # The suffix changes between micro-batch attempts but is stable across task retries.
        suffix = F.md5(
            F.concat_ws("/", F.lit(uuid4().hex), "partition_no", F.array_min("offsets"))
        )
        now = datetime.now(UTC).strftime("%Y%m%dT%H%M%SZ")
        return F.format_string(f"%s-{now}-%s.json", "topic", suffix)


class IdempotentBridge(Bridge):
    """Writes each record exactly once, even if the checkpoint is lost.

    File names encode their offset range, so a folder listing shows what has been written. Records
    in an existing range are skipped, regardless of how a replay is split into micro-batches. Only
    the subfolders that a batch would write to are listed.
    """

    def landed_files(self) -> DataFrame:
        """Return one row per existing file, with its offset range and line count."""
        files_df = _with_offsets_from_file_name(
            self.landing.files_in(self.landing.subfolders())
        )
        return self.landing.with_lines(files_df).select(
            "topic",
            "partition_no",
            "first_offset",
            "last_offset",
            F.array_size("lines").cast(LONG).alias("record_count"),
            "file_name",
        )

    def _to_land(self, lines_df: DataFrame) -> DataFrame:
        blocks = F.sequence(self._block("first_offset"), self._block("last_offset"))
        existing_files_df = self.landing.files_in(
            lines_df.select(F.col("subfolder").alias("path")).distinct()
        )
        landed_ranges_df = materialize(
            _with_offsets_from_file_name(existing_files_df).withColumn(
                "block", F.explode(blocks)
            )
        )
        join_conditions = [
            lines_df[key] == landed_ranges_df[key]
            for key in ("topic", "partition_no", "block")
        ]
        join_conditions.append(
            F.col("offset_no").between(F.col("first_offset"), F.col("last_offset"))
        )
        return lines_df.join(landed_ranges_df, join_conditions, "left_anti")

    def _file_name(self) -> Column:
        return F.format_string(
            "%s-p%d-from%019d-to%019d.json",
            "topic",
            "partition_no",
            F.array_min("offsets"),
            F.array_max("offsets"),
        )


def _build_subfolder_path() -> Column:
    folder_index = floor_div("offset_no", _OFFSETS_PER_FOLDER)
    return F.concat_ws(
        "", "topic", F.lit("/p"), "partition_no", F.lit("-"), folder_index
    )


def _group_into_files(lines_df: DataFrame) -> DataFrame:
    return (
        lines_df.groupBy("topic", "partition_no", "subfolder", "block")
        .agg(
            F.sort_array(F.collect_set(F.struct("offset_no", "line"))).alias("records"),
            F.min("produced_at").alias("first_produced_at"),
        )
        .withColumns(
            {
                "record_count": F.array_size("records").cast(LONG),
                "offsets": F.col("records.offset_no"),
                "content": F.concat(F.array_join("records.line", "\n"), F.lit("\n")),
            }
        )
        .drop("records")
    )


def _with_offsets_from_file_name(files_df: DataFrame) -> DataFrame:
    def extract_group(group_index: int) -> Column:
        return F.regexp_extract("file_name", _OFFSET_FILE_PATTERN, group_index)

    return files_df.filter(F.col("file_name").rlike(_OFFSET_FILE_PATTERN)).withColumns(
        {
            "topic": extract_group(1),
            "partition_no": extract_group(2).try_cast(LONG),
            "first_offset": extract_group(3).try_cast(LONG),
            "last_offset": extract_group(4).try_cast(LONG),
        }
    )


def bridge_topics_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the order and payment topics to JSON Lines landing files and read them back.

    Returns one row per UTF-8 record, including malformed messages. Line breaks become spaces.
    """
    archive = Archive(spark, data_dir)
    workspace = archive.workspace("topic_records")
    landing = LandingArea(spark, workspace.path("landing"))
    bridge = Bridge(workspace, archive.stream("topic_records"), landing)
    bridge.run_pass()
    return bridge.landed_records()
