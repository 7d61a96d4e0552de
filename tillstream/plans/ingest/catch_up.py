"""Resume topics from committed offsets and process backlogs in bounded batches."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import sum_count
from tillstream.operators.joins import lookup_join
from tillstream.operators.ranges import filter_by_ranges
from tillstream.plans.ingest.bronze import TOPIC_POSITION_COLUMNS
from tillstream.schemas import LONG, MESSAGE_TOPICS
from tillstream.sources.archive import Archive
from tillstream.storage.tables import BATCH_COLUMN, BatchTable, SnapshotTable
from tillstream.storage.workspace import Workspace, materialize
from tillstream.streaming.backlog import (
    MAX_POSITION,
    BacklogProcessor,
    BacklogBatch,
    PositionTracker,
)
from tillstream.streaming.jobs import AppendJob

_PARTITION_KEY = ["topic", "partition_no"]

# The broker's sentinel value for the earliest available offset.
_EARLIEST_OFFSET = -2


def get_latest_commits(commits_df: DataFrame) -> DataFrame:
    """Return the last committed offset per consumer group and partition, even if it was a rewind."""
    latest_commit = F.max(F.struct("committed_at", "next_offset"))
    return commits_df.groupBy("group_id", *_PARTITION_KEY).agg(
        latest_commit["next_offset"].alias("resumed_from")
    )


def resume_consumer_job(
    workspace: Workspace, records_df: DataFrame, commits_df: DataFrame, group_id: str
) -> AppendJob:
    """Build a job that appends a stopped consumer group's unread records to `resumed_records`.

    The group's offsets are saved when the job is first built. After that, the job uses its own
    checkpoint and ignores the group's later commits.
    """
    offsets_df = get_latest_commits(
        commits_df.filter(F.col("group_id") == group_id)
    ).drop("group_id")
    offsets_table = SnapshotTable(workspace, "resumed_from", offsets_df.schema)
    if not offsets_table.batch_ids():
        offsets_table.write(offsets_df)
    return AppendJob(
        workspace,
        "resumed_records",
        filter_unread_records(records_df, offsets_table.read()),
    )


def filter_unread_records(records_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Return records at or after each partition's `resumed_from`. The scan skips earlier offsets."""
    ranges_df = offsets_df.withColumns(
        {"first": F.col("resumed_from"), "last": F.lit(MAX_POSITION)}
    )
    unread_df = filter_by_ranges(
        records_df, ranges_df, _PARTITION_KEY, "offset_no", others=True
    )
    return lookup_join(unread_df, offsets_df, _PARTITION_KEY)


def starting_offsets(
    commits_df: DataFrame, records_df: DataFrame, topics: Sequence[str] = MESSAGE_TOPICS
) -> DataFrame:
    """Return the `starting_offsets` a subscription needs to resume from each consumer group.

    Covers every partition of `topics` found in `records_df` or in any group's commits. Partitions
    for which the group has no commit start at the earliest offset.
    """
    is_subscribed = F.col("topic").isin(list(topics))
    offsets_df = materialize(get_latest_commits(commits_df.filter(is_subscribed)))
    records_df = records_df.filter(is_subscribed).select(*_PARTITION_KEY, "offset_no")
    partition_sizes_df = (
        records_df.unionByName(
            offsets_df.select(*_PARTITION_KEY), allowMissingColumns=True
        )
        .groupBy(*_PARTITION_KEY)
        .agg(F.count("offset_no").alias("records"))
    )
    is_consumed = F.col("offset_no") < F.col("resumed_from")
    skipped_counts_df = (
        lookup_join(records_df, offsets_df, _PARTITION_KEY, "inner", is_consumed)
        .groupBy("group_id", *_PARTITION_KEY)
        .agg(F.count("*").alias("skipped"))
    )
    # Each group's result lists every partition anyway, so collecting them into one array is safe.
    partitions = partition_sizes_df.agg(F.collect_list(F.struct("*"))).scalar()
    start_offset = F.coalesce("resumed_from", F.lit(_EARLIEST_OFFSET))
    count_cols = ("partition_count", "from_earliest", "records_to_read")
    return (
        commits_df.select("group_id")
        .distinct()
        .withColumn("partitions", partitions)
        .select("group_id", F.inline_outer("partitions"))
        .join(offsets_df, ["group_id", *_PARTITION_KEY], "left")
        .join(skipped_counts_df, ["group_id", *_PARTITION_KEY], "left")
        .groupBy("group_id", "topic")
        .agg(
            _build_sorted_map("partition_no", start_offset).alias("offsets"),
            F.count("partition_no").alias("partition_count"),
            (F.count("partition_no") - F.count("resumed_from")).alias("from_earliest"),
            (sum_count("records") - sum_count("skipped")).alias("records_to_read"),
        )
        .groupBy("group_id")
        .agg(
            F.to_json(_build_sorted_map("topic", F.col("offsets"))).alias(
                "starting_offsets"
            ),
            *(sum_count(col_name).alias(col_name) for col_name in count_cols),
        )
    )


def build_starting_offsets(
    commits_df: DataFrame,
    records_df: DataFrame,
    group_id: str,
    topics: Sequence[str] = MESSAGE_TOPICS,
) -> str:
    """Return the starting offsets JSON for `Broker.stream` to resume from a consumer group.

    An existing checkpoint takes precedence over these offsets.
    """
    offsets_df = starting_offsets(commits_df, records_df, topics)
    if not (group_row := offsets_df.filter(F.col("group_id") == group_id).first()):
        raise LookupError(f"the group {group_id!r} has never committed")
    return group_row.starting_offsets


class BacklogCatchUp:
    """Copies a backlog of records to `caught_up_records`, at most `max_records` per batch.

    Each partition is processed in offset order. Later runs resume from the saved offsets and
    include newly arrived records. For a live topic, use the `max_records` option of
    `Broker.stream` instead.
    """

    def __init__(self, workspace: Workspace, records_df: DataFrame, max_records: int):
        self.table = BatchTable(workspace, "caught_up_records", records_df.schema)
        self._backlog = BacklogProcessor(
            workspace,
            "caught_up_records",
            lambda: records_df,
            PositionTracker(_PARTITION_KEY, "offset_no"),
            [*_PARTITION_KEY, "offset_no"],
            max_records,
            self.table.write,
        )

    def run(self, max_batches: int | None = None) -> list[BacklogBatch]:
        """Process the whole backlog, or up to `max_batches`, and return a report per batch."""
        return list(islice(self._backlog.batches(), max_batches))


def _build_sorted_map(key: str, value: Column) -> Column:
    entries = F.collect_list(
        F.when(F.isnotnull(key), F.struct(key, value.alias("value")))
    )

    def compare_keys(left: Column, right: Column) -> Column:
        return (
            F.when(left[key] < right[key], -1)
            .when(left[key] > right[key], 1)
            .otherwise(0)
        )

    return F.map_from_entries(F.array_sort(entries, compare_keys))


def _get_value_bytes() -> Column:
    return F.octet_length("record_value").cast(LONG).alias("value_bytes")


def topic_resume_from_commits(
    spark: SparkSession, data_dir: str, group_id: str = "bridge"
) -> DataFrame:
    """Read order and payment records starting from a consumer group's committed offsets."""
    archive = Archive(spark, data_dir)
    records_df = archive.stream("topic_records").filter(
        F.col("topic").isin(*MESSAGE_TOPICS)
    )
    job = resume_consumer_job(
        archive.workspace("topic_records"),
        records_df,
        archive.read("offset_commits"),
        group_id,
    )
    job.run_pass()
    return job.table.read().select(
        *TOPIC_POSITION_COLUMNS, _get_value_bytes(), "resumed_from"
    )


def takeover_starting_offsets(
    spark: SparkSession, data_dir: str, topics: Sequence[str] = MESSAGE_TOPICS
) -> DataFrame:
    """Return the starting offsets and backlog size for a live stream resuming from each group."""
    archive = Archive(spark, data_dir)
    return starting_offsets(
        archive.read("offset_commits"), archive.read("topic_records"), topics
    )


def backlog_catch_up(
    spark: SparkSession, data_dir: str, max_records: int | None = None
) -> DataFrame:
    """Copy all records in batches and return them with their batch id.

    `max_records` defaults to a quarter of the record count, rounded up.
    """
    archive = Archive(spark, data_dir)
    records_df = archive.read("topic_records")
    if max_records is None:
        max_records = max(1, (records_df.count() + 3) // 4)
    catch_up = BacklogCatchUp(
        archive.workspace("topic_records"), records_df, max_records
    )
    catch_up.run()
    return catch_up.table.history().select(
        *TOPIC_POSITION_COLUMNS,
        _get_value_bytes(),
        F.col(BATCH_COLUMN).alias("batch_id"),
    )
