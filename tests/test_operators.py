"""Tests for the generic operators, checked against brute-force results on random, skewed data."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.messages import at, values
from tillstream.functions.times import MINUTE
from tillstream.operators.as_of import join_as_of_backward, join_as_of_forward
from tillstream.operators.components import connected_components
from tillstream.operators.dedup import pre_deduplicate_with_watermark
from tillstream.operators.interval_join import IntervalJoin, HotKeys
from tillstream.operators.joins import aggregate_matches, lookup_join
from tillstream.operators.ranges import filter_by_ranges
from tillstream.operators.scans import with_previous_max, with_row_index
from tillstream.operators.windows import TimeWindows, explode_windows


@pytest.fixture
def dice() -> random.Random:
    return random.Random(7)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join_strategy(request) -> None:
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")


def rows_with_hot_key(spark, num_rows: int):
    """Return sequentially numbered rows in which every third row has the hot key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(num_rows, numPartitions=4).withColumn("key", key)


@pytest.mark.usefixtures("either_join_strategy")
def test_as_of_joins_find_nearest_match(spark, dice):
    left_rows = [(i, dice.choice("aabc"), dice.randrange(-60, 60)) for i in range(300)]
    right_rows = [
        (dice.choice("aab"), dice.randrange(-40, 40, 5), i) for i in range(30)
    ]
    join_args = (
        spark.createDataFrame(left_rows, "row_no int, key string, position long"),
        spark.createDataFrame(right_rows, "key string, since long, entry_no long"),
        F.col("position"),
        F.col("since"),
        7,
        ["key"],
        F.col("entry_no"),
    )

    def find_nearest(agg_fn, compare) -> list[tuple]:
        return [
            (row_no, agg_fn(candidates, default=(None, None))[1])
            for row_no, key, position in left_rows
            for candidates in [
                [r[1:] for r in right_rows if r[0] == key and compare(r[1], position)]
            ]
        ]

    assert values(
        join_as_of_backward(*join_args), "row_no", "entry_no"
    ) == find_nearest(max, int.__le__)
    assert values(join_as_of_forward(*join_args), "row_no", "entry_no") == find_nearest(
        min, int.__ge__
    )


def test_connected_components_handles_long_chains_and_stars(spark, dice):
    chain = dice.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 140)),
        (500, 500),
    ]
    edges += [(dice.randrange(200, 300), dice.randrange(200, 300)) for _ in range(50)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    result_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )

    expected = sorted(
        (node, min(nodes)) for node, nodes in components.items() if len(nodes) > 1
    )
    assert values(result_df, "node", "root") == expected


def test_prefix_scans_continue_across_block_boundaries(spark, dice):
    rows = sorted(
        (key, position, dice.randrange(1000))
        for key, num_rows in (("a", 150), ("b", 1), ("c", 20))
        for position in dice.sample(range(-200, 200), num_rows)
    )
    df = spark.createDataFrame(rows, "key string, position long, value int")

    previous_max_df = with_previous_max(
        df, "highest", F.col("value"), ["key"], "position", 16
    )
    indexed_df = with_row_index(df, "index", ["key", "position"])

    assert values(previous_max_df) == [
        (
            *row,
            max(
                (value for key, _, value in rows[:index] if key == row[0]), default=None
            ),
        )
        for index, row in enumerate(rows)
    ]
    assert values(indexed_df) == [(*row, index) for index, row in enumerate(rows)]


@pytest.mark.usefixtures("no_broadcast")
def test_shuffle_join_spreads_hot_key_across_partitions(spark):
    skewed_df = rows_with_hot_key(spark, 900_000)
    lookup_df = spark.range(0, 900_000, 2).select(
        F.col("id").alias("key"), F.lit(1).alias("known")
    )

    joined_df = lookup_join(skewed_df, lookup_df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_stats_df = joined_df.groupBy("task").agg(
        F.count("*").alias("rows"), F.count("known"), F.count_if(F.col("key") == 0)
    )

    _, row_counts, match_counts, hot_key_counts = zip(
        *values(partition_stats_df), strict=True
    )
    assert (sum(row_counts), sum(match_counts), sum(hot_key_counts)) == (
        900_000,
        600_000,
        300_000,
    )
    assert max(hot_key_counts) < sum(hot_key_counts) / 2


@pytest.mark.usefixtures("no_broadcast")
def test_skewed_join_supports_map_and_variant_columns(spark):
    skewed_df = spark.range(3000).select(
        F.lit(0).alias("key"),
        F.struct(F.create_map(F.lit("id"), "id").alias("tags")).alias("nested"),
        F.parse_json(F.col("id").cast("string")).alias("extra"),
    )
    lookup_df = spark.createDataFrame([(0, "found")], "key int, label string")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"])
    assert values(joined_df.groupBy("label").count(), "label", "count") == [
        ("found", 3000)
    ]


@pytest.mark.usefixtures("either_join_strategy")
def test_matches_are_aggregated_once_per_left_row(spark):
    left_df = spark.createDataFrame([(0,), (1,), (3,)], "key long")
    counts_df = aggregate_matches(
        left_df, rows_with_hot_key(spark, 9000), ["key"], F.count("id")
    )
    assert values(counts_df) == [(0, 3000), (1, 1), (3, 0)]


def test_pre_deduplication_keeps_latest_duplicate_per_partition(spark):
    skewed_df = rows_with_hot_key(spark, 12_000).withColumn(
        "time", F.timestamp_seconds("id")
    )
    deduplicated_df = pre_deduplicate_with_watermark(skewed_df, ["key"], "time", MINUTE)
    assert values(deduplicated_df.filter("key = 0"), "id") == [2997, 5997, 8997, 11_997]
    assert deduplicated_df.filter("key <> 0").count() == 8000


@pytest.mark.parametrize(("hot_left", "hot_right"), [("", ""), ("a", "ab")])
def test_inner_semi_and_anti_interval_joins_match_brute_force(
    spark, dice, hot_left, hot_right
):
    def hash_keys(keys: str) -> list[int]:
        return [
            spark.range(1).select(F.xxhash64(F.lit(key))).first()[0] for key in keys
        ]

    def make_events(count: int) -> list[tuple]:
        minutes = (
            dice.choice([dice.randrange(400), dice.randrange(30)]) for _ in range(count)
        )
        return sorted(
            (dice.choice("aaabc"), at("10:00") + minute * MINUTE) for minute in minutes
        )

    left_rows = make_events(150)
    right_rows = make_events(80)
    left_df = spark.createDataFrame(left_rows, "key string, placed timestamp")
    right_df = spark.createDataFrame(right_rows, "key string, paid timestamp")
    interval_join = IntervalJoin("key", "placed", "paid", 15 * MINUTE)
    reduced_right_df = interval_join.witnesses(right_df, F.lit(None).cast("timestamp"))

    expected_pairs = sorted(
        (key, placed_ts, paid_ts)
        for key, placed_ts in left_rows
        for right_key, paid_ts in right_rows
        if key == right_key and placed_ts <= paid_ts <= placed_ts + interval_join.limit
    )
    matched_rows = {pair[:2] for pair in expected_pairs}
    noon_slot = int(at("12:00").timestamp() // interval_join.slot.total_seconds())
    hot_keys = [
        HotKeys(hash_keys(hot_left), hash_keys(hot_right), 5),
        HotKeys(hash_keys(hot_right), (), 3, noon_slot),
    ]
    assert (
        values(interval_join.join(left_df, right_df, "inner", hot_keys))
        == expected_pairs
    )
    for how, keep_matched in (("left_semi", True), ("left_anti", False)):
        expected = [row for row in left_rows if (row in matched_rows) == keep_matched]
        assert (
            values(interval_join.join(left_df, reduced_right_df, how, hot_keys))
            == expected
        )
    assert reduced_right_df.count() < len(set(right_rows))
    assert values(interval_join.first_matches(left_df.distinct(), right_df)) == [
        (
            *row,
            min((pair[2] for pair in expected_pairs if pair[:2] == row), default=None),
        )
        for row in sorted(set(left_rows))
    ]


@pytest.mark.parametrize("others", [False, True])
@pytest.mark.parametrize("listed", [50, 4096])
def test_range_filter_is_exact_for_any_pushdown_limit(
    spark, dice, monkeypatch, others, listed
):
    monkeypatch.setattr("tillstream.operators.ranges._LISTED_PARTITIONS", listed)
    rows = sorted(
        (dice.choice("ab"), dice.randrange(60), dice.randrange(20)) for _ in range(900)
    )
    ranges = {
        (key, n): sorted(dice.sample(range(20), 2))
        for key in "ab"
        for n in range(5, 55)
    }
    result_df = filter_by_ranges(
        spark.createDataFrame(rows, "topic string, part long, position long"),
        spark.createDataFrame(
            [(*key, *bounds) for key, bounds in ranges.items()],
            "topic string, part long, first long, last long",
        ),
        ["topic", "part"],
        "position",
        others,
    )

    def should_keep(row: tuple) -> bool:
        bounds = ranges.get(row[:2])
        return bounds[0] <= row[2] <= bounds[1] if bounds else others

    assert values(result_df) == list(filter(should_keep, rows))


@pytest.mark.parametrize(
    ("slide_minutes", "clock", "starts"),
    [
        (5, "10:05", ["10:00", "10:05"]),
        (5, "10:12", ["10:05", "10:10"]),
        (4, "10:05", ["09:56", "10:00", "10:04"]),
        (4, "10:06", ["10:00", "10:04"]),
    ],
)
def test_event_is_assigned_to_every_containing_window(
    spark, slide_minutes, clock, starts
):
    df = spark.createDataFrame([(at(clock),)], "time timestamp")
    windows = TimeWindows(10 * MINUTE, slide_minutes * MINUTE)
    assert values(explode_windows(df, "time", windows), "window_start") == list(
        map(at, starts)
    )


@pytest.mark.parametrize("slide", [timedelta(0), 2 * MINUTE])
def test_windows_reject_slide_that_is_zero_or_exceeds_duration(slide):
    with pytest.raises(ValueError, match="slide"):
        TimeWindows(MINUTE, slide)
