"""Consumer group lag over time."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null
from tillstream.functions.times import time_bucket_start
from tillstream.operators.as_of import join_as_of_backward
from tillstream.operators.scans import BLOCK_SIZE
from tillstream.sources.archive import Archive
from tillstream.storage.workspace import materialize

CHECK_INTERVAL = timedelta(minutes=10)

_PARTITION_KEY = ["topic", "partition_no"]
_CONSUMER_PARTITION_KEY = ["group_id", *_PARTITION_KEY]

# Sentinel offset for a partition in which a group has not committed yet.
_MIN_OFFSET = -(2**63)


def get_committed_offsets_at_checks(
    records: DataFrame, commits: DataFrame, interval: timedelta
) -> DataFrame:
    """Return each group's `committed_offset` per partition of its topics and check time.

    Checks are numbered and occur at the end of each time bucket in which any record was produced.
    """
    active_buckets = materialize(
        records.select(
            *_PARTITION_KEY, _get_next_check_time("produced_at", interval)
        ).distinct()
    )
    check_times = active_buckets.agg(F.sort_array(F.collect_set("checked_at"))).scalar()
    check_grid = (
        commits.select("group_id", "topic")
        .distinct()
        .join(active_buckets.select(*_PARTITION_KEY).distinct(), "topic")
        .withColumn("checks", check_times)
        .select(
            *_CONSUMER_PARTITION_KEY,
            F.posexplode("checks").alias("check_no", "checked_at"),
        )
    )
    latest_commits = commits.groupBy(
        *_CONSUMER_PARTITION_KEY, _get_next_check_time("committed_at", interval)
    ).agg(
        F.max(F.struct("committed_at", "next_offset"))["next_offset"].alias(
            "next_offset"
        )
    )

    committed_offset = F.last("next_offset", ignorenulls=True).over(
        _build_check_window()
    )
    return (
        check_grid.unionByName(latest_commits, allowMissingColumns=True)
        .withColumn("committed_offset", committed_offset)
        .filter(all_not_null("check_no"))
        .drop("next_offset")
    )


def compute_lag_at_checks(
    records: DataFrame, commits: DataFrame, interval: timedelta = CHECK_INTERVAL
) -> DataFrame:
    """Count unconsumed records per consumer group, partition and check time.

    Subtracting offsets would be wrong when they have gaps or are out of time order, so records are
    counted. Committed offsets split a partition into offset ranges (`stretch`), and records are
    grouped into cohorts by range and check time. A cohort adds to the lag when it is produced, and
    changes it again only when a group crosses its range, so a stalled group adds no work per check.
    """
    records = records.select(*_PARTITION_KEY, "offset_no", "produced_at")
    range_index = F.dense_rank().over(
        Window.partitionBy(*_PARTITION_KEY).orderBy("committed_offset")
    )
    committed_offsets = materialize(
        get_committed_offsets_at_checks(records, commits, interval).withColumn(
            "stretch", range_index
        )
    )
    range_start = F.coalesce("committed_offset", F.lit(_MIN_OFFSET)).alias("mark")
    offset_ranges = committed_offsets.select(
        *_PARTITION_KEY, range_start, "stretch"
    ).distinct()
    cohorts = materialize(
        join_as_of_backward(
            records,
            offset_ranges,
            F.col("offset_no"),
            F.col("mark"),
            BLOCK_SIZE,
            _PARTITION_KEY,
        )
        .fillna({"stretch": 0})
        .groupBy(
            *_PARTITION_KEY, "stretch", _get_next_check_time("produced_at", interval)
        )
        .agg(F.count("*").alias("records"), F.min("produced_at").alias("oldest"))
    )
    produced_counts = cohorts.groupBy(*_PARTITION_KEY, "checked_at").agg(
        F.sum("records").alias("produced")
    )
    lag_delta = F.coalesce("produced", F.lit(0)) - F.coalesce("read", F.lit(0))
    oldest_produced_at = F.col("oldest")
    return (
        committed_offsets.join(produced_counts, [*_PARTITION_KEY, "checked_at"], "left")
        .join(
            _count_consumed_at_checks(committed_offsets, cohorts),
            [*_CONSUMER_PARTITION_KEY, "checked_at"],
            "left",
        )
        .join(
            _get_oldest_produced_times(offset_ranges, cohorts),
            [*_PARTITION_KEY, "stretch"],
        )
        .select(
            *_CONSUMER_PARTITION_KEY,
            "checked_at",
            "committed_offset",
            F.sum(lag_delta).over(_build_check_window()).alias("lag_records"),
            F.when(oldest_produced_at < F.col("checked_at"), oldest_produced_at).alias(
                "oldest_waiting_at"
            ),
        )
    )


def find_offset_range_crossings(committed_offsets: DataFrame) -> DataFrame:
    """Return the offset ranges each group crossed between checks. `step` is 1, or -1 on rewind."""
    current_range = F.col("stretch")
    previous_range = F.col("before")
    crossed_ranges = F.sequence(
        F.least(current_range, previous_range),
        F.greatest(current_range, previous_range) - 1,
    )
    return (
        committed_offsets.withColumn(
            "before", F.lag(current_range, default=0).over(_build_check_window())
        )
        .filter(current_range != previous_range)
        .select(
            *_CONSUMER_PARTITION_KEY,
            F.col("checked_at").alias("crossed_at"),
            F.when(current_range > previous_range, 1).otherwise(-1).alias("step"),
            F.explode(crossed_ranges).alias("stretch"),
        )
    )


def _count_consumed_at_checks(
    committed_offsets: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Count newly consumed records at each check.

    A record in a range the group has already crossed counts as consumed when it is produced.
    """
    return (
        find_offset_range_crossings(committed_offsets)
        .join(cohorts, [*_PARTITION_KEY, "stretch"])
        .groupBy(
            *_CONSUMER_PARTITION_KEY,
            F.greatest("crossed_at", "checked_at").alias("checked_at"),
        )
        .agg(F.sum(F.col("step") * F.col("records")).alias("read"))
    )


def _get_oldest_produced_times(
    offset_ranges: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Return the earliest `produced_at` in or after each offset range."""
    descending_window = Window.partitionBy(*_PARTITION_KEY).orderBy(F.desc("stretch"))
    return (
        cohorts.unionByName(offset_ranges, allowMissingColumns=True)
        .groupBy(*_PARTITION_KEY, "stretch")
        .agg(F.min(F.min("oldest")).over(descending_window).alias("oldest"))
    )


def _build_check_window() -> WindowSpec:
    return Window.partitionBy(*_CONSUMER_PARTITION_KEY).orderBy("checked_at")


def _get_next_check_time(time_column: str, interval: timedelta) -> Column:
    return (time_bucket_start(time_column, interval) + interval).alias("checked_at")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer group's lag in records at 10-minute intervals."""
    archive = Archive(spark, data_dir)
    return compute_lag_at_checks(
        archive.read("topic_records"), archive.read("offset_commits")
    )
