"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.sizes import can_broadcast
from tillstream.session import SHUFFLE_PARTITIONS

# A hot key accounts for at least 1/N of the rows, so there are at most N hot keys.
_HOT_KEY_SHARE_DIVISOR = 1000
_HOT_KEY_MIN_ROWS = 1000
_SKETCH_COUNTERS = 16384
_SALT_BUCKETS_PER_PARTITION = 8
_MAX_SALT_BUCKETS = 4096
_STREAM_SALT_BUCKETS = 32


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join a batch or streaming `df` with `lookup_df`, which has few rows per key.

    A lookup table within the broadcast threshold is broadcast to avoid shuffling `df`. A larger
    one uses a salted shuffle join. Hot keys are detected by scanning `df`, or `keys_like` if
    given, which should have the same keys and be cheaper to read.
    """
    if can_broadcast(lookup_df):
        return _join(df, F.broadcast(lookup_df), keys, how, condition)
    return _salted_join(df, lookup_df, keys, how, condition, keys_like)


def aggregate_matches(
    base_df: DataFrame, events_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each distinct row of `base_df` with `aggregates` over the events matching its keys.

    The aggregates may use columns from both sides. They must ignore the null event columns that
    the outer join produces, as `min`, `max`, `sum` and `count` of an event column do.
    """
    if can_broadcast(events_df):
        joined_df = base_df.join(events_df, list(keys), "left")
    else:
        joined_df = _salted_join(events_df, base_df, keys, "right")
    return joined_df.groupBy(*base_df.columns).agg(*aggregates)


def aggregate_hot_key_hashes(keys: Sequence[str]) -> Column:
    """Build an aggregate expression that finds hot key hashes using a fixed-size sketch."""
    top_keys = F.call_function(
        "approx_top_k",
        F.xxhash64(*keys),
        F.lit(_HOT_KEY_SHARE_DIVISOR),
        F.lit(_SKETCH_COUNTERS),
    )
    min_count = F.greatest(
        F.count("*") / _HOT_KEY_SHARE_DIVISOR, F.lit(_HOT_KEY_MIN_ROWS)
    )
    return F.filter(top_keys, lambda candidate: candidate["count"] >= min_count)["item"]


def find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the hot keys, using a single scan of the key columns."""
    return df.agg(aggregate_hot_key_hashes(keys)).first()[0]


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return a salt bucket count that spreads a key roughly evenly over all shuffle partitions."""
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return min(_SALT_BUCKETS_PER_PARTITION * num_partitions, _MAX_SALT_BUCKETS)


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join by salting the hot keys of `df` and replicating their lookup rows to every salt bucket.

    Adaptive query execution is not enough here. Its skew handling skips stateful streams and
    joins in which one side is already grouped by the key.
    """
    if df.isStreaming:
        is_hot = F.lit(True)
        num_salts = _STREAM_SALT_BUCKETS
    else:
        hot_hashes = find_hot_key_hashes(df if keys_like is None else keys_like, keys)
        if not hot_hashes:
            return _join(df, lookup_df, keys, how, condition)
        is_hot = F.xxhash64(*keys).isin(hot_hashes)
        num_salts = get_salt_bucket_count(df.sparkSession)

    # Include the input partition ID in the salt so that exact duplicates are spread out too.
    salt = F.pmod(
        F.xxhash64(*_get_hashable_columns(df), F.spark_partition_id()), F.lit(num_salts)
    ).cast("int")
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    return _join(
        df.withColumn("lane", F.when(is_hot, salt).otherwise(0)),
        lookup_df.withColumn("lane", F.explode(all_salts)),
        [*keys, "lane"],
        how,
        condition,
    ).drop("lane")


def _get_hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, JSON-encoding any containing maps or variants, which Spark can't hash."""
    return [
        (
            F.to_json(F.struct(name))
            if "map<" in dtype or "variant" in dtype
            else F.col(name)
        )
        for name, dtype in df.dtypes
    ]


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return left.join(right, list(keys), how)
    right_names = {key: f"matched_{key}" for key in keys}
    for key, right_name in right_names.items():
        condition &= F.col(key) == F.col(right_name)
    return left.join(right.withColumnsRenamed(right_names), condition, how).drop(
        *right_names.values()
    )
