"""Interval joins that match events to subsequent events with the same key within a time limit."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.times import time_bucket_index
from tillstream.operators.event_time import has_watermark, unshift_time
from tillstream.operators.joins import find_hot_key_hashes, get_salt_bucket_count
from tillstream.schemas import STRING

# Optional flag for heartbeat rows, which only advance their side's watermark and never match.
TICK = "tick"

# A time bucket spans this many join intervals. One right row in that many is stored in two buckets.
_INTERVALS_PER_BUCKET = 4
_MIN_BUCKET = -(2**63)
_KEY_HASH = "join_key_hash"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys that account for a large share of a join's left or right rows.

    Starting at time bucket `first_slot`, a hot key's rows are spread across `lanes` salt buckets,
    and its rows on the other side are replicated to each of them.
    """

    left: Sequence[int] = ()
    right: Sequence[int] = ()
    lanes: int = 1
    first_slot: int = _MIN_BUCKET

    @classmethod
    def found_in(cls, key: str, left: DataFrame) -> "HotKeys":
        """Detect the hot keys in a batch of left rows."""
        return cls(
            find_hot_key_hashes(left, [key]),
            (),
            get_salt_bucket_count(left.sparkSession),
        )

    def lanes_of(self, key: str, salt: Column, is_left: bool) -> Column:
        """Return a row's salt buckets. Any left and right row of the same key share exactly one."""
        # Keep the salt non-nullable: it is part of the state key, and checkpointed state cannot be read if that key becomes nullable.
        own_salt = F.array(F.coalesce(F.pmod(salt, F.lit(self.lanes)), F.lit(0)))
        all_salts = F.sequence(F.lit(0), F.lit(self.lanes - 1))
        return (
            F.when(
                F.xxhash64(key).isin(list(self.left)),
                own_salt if is_left else all_salts,
            )
            .when(
                F.xxhash64(key).isin(list(self.right)),
                all_salts if is_left else own_salt,
            )
            .otherwise(F.array(F.lit(0)))
        )


@dataclass(frozen=True)
class IntervalJoin:
    """A join on `key` where `left_time <= right_time <= left_time + limit`."""

    key: str
    left_time: str
    right_time: str
    limit: timedelta

    def __post_init__(self):
        if self.limit is None or self.limit <= timedelta(0):
            raise ValueError(
                "the join needs a positive time limit: without one any future row could still "
                "match, so no row could be forgotten or declared unmatched"
            )

    @property
    def slot(self) -> timedelta:
        """The width of the `left_time` buckets used in the join key."""
        return self.limit * _INTERVALS_PER_BUCKET

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        how: str,
        hot_keys: Sequence[HotKeys] = (),
    ) -> DataFrame:
        """Join two streams or two batches: `inner`, `left_outer`, `left_semi` or `left_anti`.

        The time bucket is part of the join key, so a row is compared only with rows close in time
        instead of its key's whole history. Hot keys are also salted: each entry of `hot_keys`
        applies from its `first_slot` until that of the next entry.
        """
        self._require_bound(left, self.left_time)
        self._require_bound(right, self.right_time)
        if how != "inner":
            # A replicated left row would count as matched or unmatched once per salt bucket.
            hot_keys = [replace(entry, right=()) for entry in hot_keys]

        left_ts = unshift_time(left, self.left_time)
        right_ts = unshift_time(right, self.right_time)
        right_buckets = F.sequence(
            *(
                time_bucket_index(bound, self.slot)
                for bound in (right_ts - self.limit, right_ts)
            )
        )
        keyed_left = self._keyed(
            left, time_bucket_index(left_ts, self.slot), hot_keys, is_left=True
        )
        keyed_right = self._keyed(
            right, F.explode(right_buckets), hot_keys, is_left=False
        )
        keyed_left, keyed_right, keys = self._sortable(keyed_left, keyed_right)
        right_names = {name: f"right_{name}" for name in (*keys, "slot", "lane")}
        right_names[self.key] = "right_key"
        keyed_right = keyed_right.drop(TICK).withColumnsRenamed(right_names)

        left_time = F.col(self.left_time)
        right_time = F.col(self.right_time)
        condition = (right_time >= left_time) & (right_time <= left_time + self.limit)
        for name, right_name in right_names.items():
            condition &= F.col(name) == F.col(right_name)
        if how == "left_anti":
            # Spark has no stream-stream anti join. An outer join emits the same rows on eviction.
            joined_df = keyed_left.join(keyed_right, condition, "left_outer")
            return joined_df.filter(F.col("right_key").isNull()).select(*left.columns)
        joined_df = keyed_left.join(keyed_right, condition, how)
        return joined_df.drop(_KEY_HASH, "slot", "lane", *right_names.values())

    def witnesses(self, right: DataFrame, watermark: Column) -> DataFrame:
        """Reduce a batch to the earliest and latest right time per key and `limit`-wide bucket.

        A join interval that contains any row of a bucket also contains its first or last row.
        Joining only those keeps a semi or anti join linear, however many rows share a key.
        Rows at or before `watermark` are grouped separately, because the join will drop them
        as late.
        """
        time_col = F.col(self.right_time)
        return (
            right.groupBy(
                self.key, time_bucket_index(time_col, self.limit), time_col <= watermark
            )
            .agg(
                F.array_distinct(F.array(F.min(time_col), F.max(time_col))).alias(
                    "ends"
                )
            )
            .select(self.key, F.explode("ends").alias(self.right_time))
        )

    def first_matches(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Add the earliest matching `right_time`, or null, to a batch unique by key and time.

        To avoid a pairwise join, each key's distinct times are sorted within `limit`-wide buckets,
        together with the earliest right time of the next bucket. Right rows with no left row in
        the same or the previous bucket are filtered out first.
        """
        left_time = F.col(self.left_time)
        right_time = F.col(self.right_time)
        bucket = F.col("block")
        left, right, keys = self._sortable(left, right.select(self.key, right_time))
        left = left.withColumn("block", time_bucket_index(left_time, self.limit))
        candidate_buckets_df = left.select(
            keys[0], F.explode(F.array(bucket, bucket + 1))
        ).toDF("lead", "near")
        is_candidate = F.col(keys[0]).eqNullSafe(F.col("lead")) & (
            bucket == F.col("near")
        )
        # Keep each distinct time in its own bucket, and copy the earliest to the previous bucket.
        bucket_assignments = F.stack(
            F.lit(2), bucket, right_time, bucket - 1, F.lit(None)
        ).alias("block", "own")
        right_times_df = (
            right.withColumn("block", time_bucket_index(right_time, self.limit))
            .join(
                candidate_buckets_df.distinct().hint("merge"), is_candidate, "left_semi"
            )
            .select(*keys, right_time, bucket_assignments)
            .groupBy(*keys, "block", "own")
            .agg(F.min(right_time).alias(self.right_time))
            .drop("own")
        )
        descending_window = Window.partitionBy(*keys, "block").orderBy(
            F.coalesce(left_time, right_time).desc()
        )
        next_time = F.min(right_time).over(descending_window)
        return (
            left.unionByName(right_times_df, allowMissingColumns=True)
            .withColumn(
                self.right_time, F.when(next_time <= left_time + self.limit, next_time)
            )
            .filter(left_time.isNotNull())
            .drop("block", _KEY_HASH)
        )

    def _sortable(
        self, left: DataFrame, right: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return both sides and their key columns, with a leading hash for batch string keys.

        Sorting is fast only when the first eight bytes differ, and IDs often share a prefix.
        """
        sides = (left, right)
        if any(
            df.isStreaming or df.schema[self.key].dataType != STRING for df in sides
        ):
            return left, right, [self.key]
        left, right = (df.withColumn(_KEY_HASH, F.xxhash64(self.key)) for df in sides)
        return left, right, [_KEY_HASH, self.key]

    def _keyed(
        self,
        df: DataFrame,
        time_bucket: Column,
        hot_keys: Sequence[HotKeys],
        is_left: bool,
    ) -> DataFrame:
        salts = F.array(F.lit(0))
        for entry in hot_keys:
            entry_salts = entry.lanes_of(self.key, F.hash(*df.columns), is_left)
            salts = F.when(F.col("slot") >= entry.first_slot, entry_salts).otherwise(
                salts
            )
        if TICK in df.columns:
            salts = F.when(
                F.col(TICK), F.array(F.lit(-1 if is_left else -2))
            ).otherwise(salts)
        return df.withColumn("slot", time_bucket).withColumn("lane", F.explode(salts))

    @staticmethod
    def _require_bound(df: DataFrame, event_time: str) -> None:
        # Spark accepts an outer join without a watermark on its left side, but then never emits
        # unmatched rows.
        if df.isStreaming and not has_watermark(df, event_time):
            raise ValueError(
                f"{event_time} has no lateness bound: without `with_cutoff` on both streams the "
                "join cannot know that no match is still to come, and its state grows forever"
            )
