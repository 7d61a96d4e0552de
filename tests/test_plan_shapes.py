"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.messages import values
from tillstream.plans.delivery.lag import find_offset_range_crossings
from tillstream.plans.dimensions.enrichment import enrich_lines
from tillstream.plans.duplicates.trace import trace_orders
from tillstream.plans.ingest.bronze import parse_and_validate_messages
from tillstream.plans.ingest.catch_up import filter_unread_records
from tillstream.plans.messages import get_first_orders, explode_order_lines
from tillstream.queries import QUERIES
from tillstream.schemas import ORDERS
from tillstream.sources.archive import Archive
from tillstream.streaming.backlog import BacklogProcessor, PositionTracker


@pytest.fixture
def archive(spark, recorded_dir) -> Archive:
    return Archive(spark, recorded_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def enriched_lines(archive: Archive) -> DataFrame:
    lines_df = explode_order_lines(archive.read("order_events"), "store_id")
    return enrich_lines(lines_df, archive.read("stores"), archive.read("menu_items"))


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_first_orders_use_partial_aggregation_and_pruned_scan(archive, plan_of):
    plan = plan_of(get_first_orders(archive.read("order_events"), "channel"))
    assert count_shuffles(plan) == 1 and "partial_min" in plan
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(order_ts)]" in plan
    assert "items" not in plan


def test_messages_are_parsed_once_without_python_udfs(archive, plan_of):
    parsed_df = parse_and_validate_messages(
        archive.read("landing_lines"), F.col("line_text"), ORDERS
    )
    plan = plan_of(parsed_df.filter(F.col("reason").isNull()))
    assert plan.count("from_json") == 1
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_committed_offset_filter_is_pushed_down(spark, archive, plan_of):
    offsets_df = spark.createDataFrame(
        [("orders", 0, 777)], "topic string, partition_no long, resumed_from long"
    )
    plan = plan_of(filter_unread_records(archive.read("topic_records"), offsets_df))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(offset_no,777\)", plan)


def test_backlog_batch_uses_filter_pushdown_without_shuffle(
    archive, workspace, plan_of
):
    keys, plans = ["topic", "partition_no"], []
    backlog = BacklogProcessor(
        workspace,
        "records",
        archive.table("topic_records").read,
        PositionTracker(keys, "offset_no"),
        [*keys, "offset_no"],
        50,
        lambda batch_df, _: plans.append(plan_of(batch_df)),
    )
    assert next(backlog.batches()).rows_in == 50
    assert count_shuffles(plans[0]) == 0 and re.search(
        r"PushedFilters: .*LessThan\(offset_no", plans[0]
    )


def test_trace_pushes_down_order_id_filter(archive, plan_of):
    orders_df = archive.read("order_events")
    plan = plan_of(trace_orders(orders_df, orders_df, ["QO-1"]))
    assert count_shuffles(plan) == 0 and "EqualTo(order_id,QO-1)" in plan


def test_stalled_consumer_group_adds_no_rows_per_lag_check(spark):
    partition_cols = [F.lit(0).alias(name) for name in ("topic", "partition_no")]
    checks_df = spark.range(1, 5001).select(
        *partition_cols, F.col("id").alias("checked_at")
    )
    offsets_df = checks_df.select(
        "*", F.lit("stalled").alias("group_id"), F.lit(1).alias("stretch")
    )
    offsets_df = offsets_df.union(checks_df.select("*", F.lit("reading"), "checked_at"))
    crossing_counts_df = (
        find_offset_range_crossings(offsets_df).groupBy("group_id").count()
    )
    assert values(crossing_counts_df) == [("reading", 5000), ("stalled", 1)]


def test_small_dimensions_are_joined_without_shuffle(archive, plan_of):
    assert count_shuffles(plan_of(enriched_lines(archive))) == 0


@pytest.mark.usefixtures("no_broadcast")
def test_dimensions_above_size_threshold_are_not_broadcast(archive, plan_of):
    assert "Broadcast" not in plan_of(enriched_lines(archive))


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name",
    ["hop_latency", "stale_dimension_impact", "consumer_lag", "unpaid_order_reasons"],
)
def test_range_joins_are_planned_as_equi_joins(spark, recorded_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, recorded_dir))
    assert not re.search("Cartesian|NestedLoop|Broadcast", plan)
