"""Stateful burst detection: the first time a key reaches an event threshold in a sliding window.

Fixed windows cannot express this, as the window may start at any time and must fire only once.
"""

import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import timedelta

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from tillstream.functions.times import time_bucket_index, micros
from tillstream.operators.event_time import shifted_back, with_cutoff
from tillstream.schemas import LONG, struct

# Pickle the state function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BURST_SCHEMA = struct(reached_at=LONG, events=LONG, began_at=LONG, revision=LONG)
_STATE_SCHEMA = struct(reports=LONG, instants=ArrayType(LONG), events=ArrayType(LONG))


@dataclass(frozen=True)
class BurstRule:
    """Defines a burst as at least `threshold` events for one `key` within `span`, inclusive."""

    key: str
    event_time: str
    threshold: int
    span: timedelta

    def leading_instants(self, events_df: DataFrame) -> DataFrame:
        """Count a batch's events per key and timestamp, keeping the earliest in each time bucket.

        A key with `threshold` timestamps in one span-sized bucket has fired by the last of them,
        so later timestamps in that bucket cannot change its first burst. Even a hot key keeps only
        a few rows per bucket, and they are selected before the shuffle.
        """
        bucket_window = Window.partitionBy(
            self.key, time_bucket_index(self.event_time, self.span)
        )
        return (
            events_df.groupBy(self.key, self.event_time)
            .agg(F.count("*").alias("events"))
            .withColumn(
                "rank", F.row_number().over(bucket_window.orderBy(self.event_time))
            )
            .where(F.col("rank") <= self.threshold)
            .drop("rank")
        )

    def contenders(
        self, counts_df: DataFrame, newest_before: Column, cutoff: Column
    ) -> DataFrame:
        """Filter a micro-batch's `leading_instants` to rows that could be part of a burst.

        A row is kept if its key reaches the threshold within the batch, or if it is within one
        span of another batch: of the previous maximum event time (`newest_before`) or of the
        watermark after this batch (`cutoff`). Only a small part of a large backlog then needs to
        be processed in Python.
        """
        ts = F.col(self.event_time)
        near_other_batch = (ts - self.span <= newest_before) | (
            ts + self.span >= cutoff
        )
        return (
            counts_df.withColumn(
                "in_batch", F.sum("events").over(Window.partitionBy(self.key))
            )
            .where((F.col("in_batch") >= self.threshold) | near_other_batch)
            .drop("in_batch")
        )

    def first_per_key(self, counts_df: DataFrame, delay: timedelta) -> DataFrame:
        """Detect the first burst for each key in a stream of `leading_instants`.

        A burst is emitted immediately as `key`, `reached_at`, `events` and `began_at`, with
        `revision` 0. Until the watermark passes it, an on-time event can still move it earlier,
        in which case it is emitted again with the next revision. A key's state holds the
        timestamps that could still contribute. Once its burst is final, only that fact is kept.
        """
        schema = struct(struct(key=counts_df.schema[self.key].dataType), _BURST_SCHEMA)
        tracker = _BurstTracker(self.threshold, micros(self.span))
        watermarked = with_cutoff(counts_df, self.event_time, delay)
        # Spark requires the watermark column, but pandas cannot hold its values, so pass nulls.
        nulls = F.when(F.isnull(self.event_time), F.col(self.event_time))
        return (
            watermarked.select(
                self.key,
                "events",
                F.unix_micros(self.event_time).alias("instant"),
                nulls.alias(
                    self.event_time,
                    metadata=watermarked.schema[self.event_time].metadata,
                ),
            )
            .groupBy(self.key)
            .applyInPandasWithState(
                tracker.update,
                schema,
                _STATE_SCHEMA,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
            .select(
                F.col("key").alias(self.key),
                shifted_back(F.timestamp_micros("reached_at")).alias("reached_at"),
                "events",
                shifted_back(F.timestamp_micros("began_at")).alias("began_at"),
                "revision",
            )
        )


class _BurstTracker:
    """Updates per-key burst state. Timestamps and the span are in microseconds."""

    def __init__(self, threshold: int, span: int):
        self.threshold = threshold
        self.span = span

    def update(
        self, key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        num_emitted, timestamps, event_counts = (
            state.get if state.exists else (0, [], [])
        )
        if state.hasTimedOut:
            if num_emitted:
                state.update((num_emitted, [], []))
            else:
                state.remove()
            return
        counts = Counter(dict(zip(timestamps, event_counts, strict=True)))
        previous_burst = self._first_burst(sorted(counts.items()))
        for pdf in pdf_iter:
            for ts, count in zip(pdf["instant"], pdf["events"], strict=True):
                counts[ts] += count
        if num_emitted and not previous_burst:
            return

        watermark_ms = state.getCurrentWatermarkMs()
        burst = self._first_burst(sorted(counts.items()))
        if burst != previous_burst:
            yield pd.DataFrame(
                [(*key, *burst, num_emitted)], columns=["key", *_BURST_SCHEMA.names]
            )
            num_emitted += 1
        retain_until = burst[0] if burst else max(counts) + self.span
        retained = [
            ts for ts in counts if watermark_ms * 1000 - self.span <= ts <= retain_until
        ]
        state.update((num_emitted, retained, [counts[ts] for ts in retained]))
        state.setTimeoutTimestamp(max(retain_until // 1000, watermark_ms) + 1)

    def _first_burst(
        self, counts: list[tuple[int, int]]
    ) -> tuple[int, int, int] | None:
        start_index, window_count = 0, 0
        for ts, count in counts:
            window_count += count
            while counts[start_index][0] < ts - self.span:
                window_count -= counts[start_index][1]
                start_index += 1
            if window_count >= self.threshold:
                return ts, window_count, counts[start_index][0]
        return None
