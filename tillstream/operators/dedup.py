"""Batch and streaming deduplication.

Spark's streaming `dropDuplicates` shuffles every row, so a message stuck in a retry loop would
overload one task. All operators here deduplicate map-side before the shuffle.

Operators that take a `delay` return a stream watermarked by `with_cutoff`.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.event_time import with_cutoff


def get_first_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key of a batch DataFrame, ordered by the `order_by` columns."""
    value_cols = [name for name in rows.columns if name not in keys]
    sort_struct = F.struct(
        *order_by, *(name for name in value_cols if name not in order_by)
    )
    return (
        rows.groupBy(*keys)
        .agg(F.min(sort_struct).alias("first"))
        .select(*keys, "first.*")
        .select(*rows.columns)
    )


def deduplicate_unbounded(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key without a watermark. No row is late, and state grows with each new key."""
    return deduplicate_locally(rows, keys).dropDuplicates(list(keys))


def distinct_by_key(
    rows: DataFrame, keys: Sequence[str], event_time: str, delay: timedelta
) -> DataFrame:
    """Drop late rows and deduplicate by key, no matter how far apart the duplicates arrive.

    State is unbounded: Spark cannot evict it because the event time is not part of the key.
    """
    deduped_df = pre_deduplicate_with_watermark(
        rows, keys, event_time, delay
    ).dropDuplicates(list(keys))
    # Unless something downstream uses the event time, the optimizer prunes it before the
    # deduplication, which then lets late rows through.
    return deduped_df.filter(F.col(event_time).isNotNull())


def distinct_by_key_and_time(
    rows: DataFrame, keys: Sequence[str], event_time: str, delay: timedelta
) -> DataFrame:
    """Drop late rows and deduplicate by key and event time, emitting each pair on first arrival.

    A pair's state is evicted once the watermark passes it, as further duplicates would be late.
    """
    dedup_keys = [*keys, event_time]
    return pre_deduplicate_with_watermark(
        rows, dedup_keys, event_time, delay
    ).dropDuplicates(dedup_keys)


def distinct_within_delay(
    rows: DataFrame, keys: Sequence[str], event_time: str, delay: timedelta
) -> DataFrame:
    """Drop late rows from a stream and deduplicate by key within the watermark delay.

    A key stays in state until the watermark is `delay` past its emitted row. This bounds the
    state, but a key that reappears after eviction is emitted again.
    """
    pre_deduped_df = pre_deduplicate_with_watermark(rows, keys, event_time, delay)
    return pre_deduped_df.dropDuplicatesWithinWatermark(list(keys))


def deduplicate_on_watermark(
    rows: DataFrame, event_time: str, delay: timedelta
) -> DataFrame:
    """Drop late rows and emit each distinct row once, when the watermark passes it.

    This is an aggregation, so Spark combines duplicates before the shuffle. It adds no latency
    upstream of a window aggregation, since the window cannot close any sooner.
    """
    watermarked_df = with_cutoff(rows, event_time, delay)
    return watermarked_df.groupBy(*rows.columns).count().drop("count")


def pre_deduplicate_with_watermark(
    rows: DataFrame, keys: Sequence[str], event_time: str, delay: timedelta
) -> DataFrame:
    """Set the watermark and drop most duplicates of a hot key, without a shuffle or any state.

    The latest duplicate is kept: it is late only if all of them are, and it advances the
    watermark as far as the full set would.
    """
    return with_cutoff(
        deduplicate_locally(rows, keys, newest_by=event_time), event_time, delay
    )


def deduplicate_locally(
    rows: DataFrame, keys: Sequence[str], newest_by: str | None = None
) -> DataFrame:
    """Keep one row per key within each Arrow batch of a few thousand rows."""
    keys = list(keys)
    sort_cols = [] if newest_by is None or newest_by in keys else [newest_by]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = pa.array(np.arange(batch.num_rows))
            key_table = pa.table(batch.select(keys + sort_cols)).append_column(
                "_at", row_indices
            )
            if sort_cols:
                key_table = key_table.sort_by([(newest_by, "descending")])
            first_rows = key_table.group_by(keys, use_threads=False).aggregate(
                [("_at", "first")]
            )
            yield batch.take(first_rows["_at_first"].combine_chunks().sort())

    return rows.mapInArrow(deduplicate_batches, rows.schema)
