"""Crash recovery drill comparing two bronze ingestion routes: direct and via landing files."""

import time
from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tillstream.functions.columns import floor_to, latency_quantiles
from tillstream.functions.times import (
    HOUR,
    time_bucket_index,
    micros,
    bucket_start_from_index,
)
from tillstream.operators.joins import lookup_join
from tillstream.plans.ingest.bridge import FLUSH_INTERVAL, Bridge
from tillstream.plans.ingest.bronze import bronze_lines_job, bronze_topic_job
from tillstream.schemas import LONG, MESSAGE_KINDS, STRING, struct
from tillstream.settings import SCHEDULE_INTERVAL
from tillstream.sources.archive import Archive
from tillstream.sources.landing import LandingArea
from tillstream.sources.replay import Replay
from tillstream.storage.journal import Journal
from tillstream.storage.workspace import Workspace
from tillstream.streaming.drill import crash_before_commit
from tillstream.streaming.jobs import ForeachBatchJob
from tillstream.streaming.passes import run_jobs_in_parallel, run_in_parallel

_TIMING_SCHEMA = struct(
    route=STRING, delivery=LONG, crashed=BooleanType(), reading_ms=LONG, loading_ms=LONG
)
_RECORD_KEY = ["topic", "partition_no", "offset_no"]


class RouteComparison:
    """Measures latency and duplicates for both routes on the same input, with one crash each.

    `feed` delivers topic records bucketed by produce time into intervals of length `every`.
    """

    def __init__(self, workspace: Workspace, feed: Replay, every: timedelta):
        self._spark = workspace.spark
        self._every = every
        self._feed = feed
        self._timings = Journal(workspace, "route_timings", _TIMING_SCHEMA)

        direct_workspace = workspace.child("direct")
        bridged_workspace = workspace.child("bridged")
        landing = LandingArea(self._spark, bridged_workspace.path("landing"))
        self._direct = [
            bronze_topic_job(direct_workspace, self._feed.stream(), kind)
            for kind in MESSAGE_KINDS
        ]
        self._bridge = Bridge(bridged_workspace, self._feed.stream(), landing)
        flushed_files = self._bridge.flush_log.stream()
        self._bridged = [
            bronze_lines_job(
                bridged_workspace,
                landing.stream_lines(kind.name, announced=flushed_files),
                kind,
            )
            for kind in MESSAGE_KINDS
        ]

    def run(self) -> None:
        """Replay all deliveries, crashing each topic reader once during the last one."""
        last_delivery = max(self._feed.waiting(), default=None)
        for delivery in self._feed:
            self._time(
                "direct", self._direct, [], delivery, crash=delivery == last_delivery
            )
            self._time(
                "bridge",
                [self._bridge],
                self._bridged,
                delivery,
                crash=delivery == last_delivery,
            )

    def latencies(
        self,
        records: DataFrame,
        poll_interval: timedelta = FLUSH_INTERVAL,
        schedule_interval: timedelta = SCHEDULE_INTERVAL,
    ) -> DataFrame:
        """Return the number of `copies` and end-to-end latency per route and bronze record.

        Starting at `produced_at`, a record waits for the next topic poll (every `poll_interval`),
        which is also when the bridge flushes. Bridged records then wait for the next scheduled run
        (every `schedule_interval`). Wait times are derived from each record's timestamp, while
        processing times are those measured for its delivery.
        """
        produced_at_ms = F.unix_millis("produced_at")
        read_at_ms = _get_next_trigger_ms(produced_at_ms, poll_interval) + F.col(
            "reading_ms"
        )
        loaded_at_ms = _get_next_trigger_ms(read_at_ms, schedule_interval) + F.col(
            "loading_ms"
        )
        visible_at_ms = F.when(F.col("route") == "bridge", loaded_at_ms).otherwise(
            read_at_ms
        )
        copy_counts = (
            self._bronze_positions()
            .groupBy("route", *_RECORD_KEY)
            .agg(F.count("*").alias("copies"))
            .join(
                records.select(*_RECORD_KEY, "produced_at").hint("merge"), _RECORD_KEY
            )
            .withColumn("delivery", time_bucket_index("produced_at", self._every))
        )
        with_timings = lookup_join(
            copy_counts, self._timings.read(), ["route", "delivery"]
        )
        return with_timings.select(
            *copy_counts.columns, (visible_at_ms - produced_at_ms).alias("latency_ms")
        )

    def results(self, records: DataFrame) -> DataFrame:
        """Return record counts, duplicate counts and latency percentiles per route and delivery."""
        metrics = (
            self.latencies(records)
            .groupBy("route", "delivery")
            .agg(
                F.count("*").alias("records"),
                F.sum(F.col("copies") - 1).alias("duplicate_rows"),
                *latency_quantiles("latency_ms"),
                F.max("latency_ms").alias("max_ms"),
            )
        )
        return (
            self._timings.read()
            .join(metrics, ["route", "delivery"], "left")
            .fillna(0, ["records", "duplicate_rows"])
            .select(
                "route",
                bucket_start_from_index("delivery", self._every).alias("block_start"),
                "crashed",
                (F.col("reading_ms") + F.col("loading_ms")).alias("processing_ms"),
                *metrics.columns[2:],
            )
        )

    def _time(
        self,
        route: str,
        readers: Sequence[ForeachBatchJob],
        loaders: Sequence[ForeachBatchJob],
        delivery: int,
        crash: bool,
    ) -> None:
        start_time = time.monotonic()
        if crash:
            run_in_parallel(
                self._spark, [partial(crash_before_commit, job) for job in readers]
            )
        run_jobs_in_parallel(*readers, delivery=delivery)
        read_end = load_end = time.monotonic()
        if loaders:
            run_jobs_in_parallel(*loaders, delivery=delivery)
            load_end = time.monotonic()
        durations = {
            "reading_ms": read_end - start_time,
            "loading_ms": load_end - read_end,
        }
        self._timings.write(
            {"route": route, "delivery": delivery, "crashed": crash}
            | {name: int(seconds * 1000) for name, seconds in durations.items()}
        )

    def _bronze_positions(self) -> DataFrame:
        direct_keys = (job.table.read().select(*_RECORD_KEY) for job in self._direct)
        line_keys = (
            job.table.read().select("file_name", "line_no") for job in self._bridged
        )
        # Force a sort-merge join: both sides grow with the record count, but compress well enough
        # that Spark could mistake them for small tables and broadcast them.
        bridged_offsets = (
            reduce(DataFrame.unionByName, line_keys)
            .join(self._bridge.flush_log.read().hint("merge"), "file_name")
            .select(
                "topic",
                "partition_no",
                F.element_at("offsets", F.col("line_no").cast("int")).alias(
                    "offset_no"
                ),
                F.lit("bridge").alias("route"),
            )
        )
        direct_offsets = reduce(DataFrame.unionByName, direct_keys).withColumn(
            "route", F.lit("direct")
        )
        return direct_offsets.unionByName(bridged_offsets)


def _get_next_trigger_ms(timestamp_ms: Column, every: timedelta) -> Column:
    interval_ms = micros(every) // 1000
    return floor_to(timestamp_ms, interval_ms) + interval_ms


def direct_vs_bridge_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare end-to-end latency and post-crash duplicates for direct and bridged ingestion."""
    archive = Archive(spark, data_dir)
    with archive.replay("topic_records", arrival="produced_at", every=HOUR) as feed:
        comparison = RouteComparison(archive.workspace("topic_records"), feed, HOUR)
        comparison.run()
    return comparison.results(archive.read("topic_records"))
