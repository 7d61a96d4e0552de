"""Tests for dimension loading, change merging and stream enrichment."""

from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from tests.messages import at, order, values
from tillstream.plans.dimensions.backfill import StoreLocationBackfill
from tillstream.plans.dimensions.enrichment import (
    enrich_lines,
    refreshing_enrichment_job,
)
from tillstream.plans.dimensions.tables import Dimensions
from tillstream.plans.messages import explode_order_lines
from tillstream.schemas import STORE_SCHEMA, STORE_CHANGE_SCHEMA
from tillstream.streaming.jobs import AppendJob

STORES_CSV = 'store_id,city,region\nOUT-001,"Old ""Town"", East",\nOUT-002,"", Nāv \n'
MENU_CSV = 'item_id,item_name,category,price\nMNU-1,"Two\nlines\\",Wraps,0.10\n'


@pytest.fixture
def csv_paths(tmp_path) -> list[str]:
    files = {tmp_path / "stores.csv": STORES_CSV, tmp_path / "menu.csv": MENU_CSV}
    for path, text in files.items():
        path.write_text(text, encoding="utf-8")
    return list(map(str, files))


@pytest.fixture
def dimensions(workspace, csv_paths) -> Dimensions:
    dimension_tables = Dimensions(workspace)
    dimension_tables.load_csv(*csv_paths)
    return dimension_tables


def make_store_change(
    spark, store_id: str, city: str | None, change_id: int, change_time: str
):
    return spark.createDataFrame(
        [(store_id, city, None, change_id, at(change_time))], STORE_CHANGE_SCHEMA
    )


def test_csv_reload_overwrites_tables_and_preserves_values(dimensions, csv_paths):
    dimensions.load_csv(*csv_paths)
    assert values(dimensions.stores.read(), *STORE_SCHEMA.names) == [
        ("OUT-001", 'Old "Town", East', None),
        ("OUT-002", "", " Nāv "),
    ]
    menu_rows = values(dimensions.menu_items.read())
    assert menu_rows == [("MNU-1", "Two\nlines\\", "Wraps", Decimal("0.10"))]


def test_csv_header_mismatch_leaves_tables_unchanged(dimensions, csv_paths):
    with pytest.raises(Py4JJavaError, match="header"):
        dimensions.load_csv(*reversed(csv_paths))
    assert values(dimensions.stores.read(), "store_id") == ["OUT-001", "OUT-002"]


def test_older_change_does_not_overwrite_newer_change(spark, dimensions):
    for city, change_id, change_time in (
        (None, 5, "12:00"),
        ("Older", 9, "11:00"),
        ("Tied", 4, "12:00"),
    ):
        dimensions.merge_store_changes(
            make_store_change(spark, "OUT-001", city, change_id, change_time)
        )
    assert values(dimensions.stores.read(), "store_id", "city", "change_id") == [
        ("OUT-001", None, 5),
        ("OUT-002", "", None),
    ]


def test_only_refreshing_enrichment_picks_up_new_stores(spark, dimensions, orders):
    lines_df = explode_order_lines(orders.stream(), "order_id", "store_id")
    snapshot_enriched_df = enrich_lines(
        lines_df, dimensions.stores.read(), dimensions.menu_items.read()
    )
    stale_job = AppendJob(dimensions.workspace, "stale", snapshot_enriched_df)
    refreshing_job = refreshing_enrichment_job(dimensions, lines_df)

    for order_id in ("BEFORE", "AFTER"):
        orders.deliver(order(order_id, "10:00", store_id="OUT-009"))
        stale_job.run_pass()
        refreshing_job.run_pass()
        dimensions.merge_store_changes(
            make_store_change(spark, "OUT-009", "Newtown", 1, "10:00")
        )

    assert values(stale_job.table.read(), "city") == [None, None]
    enriched_rows = values(refreshing_job.table.read(), "order_id", "city")
    assert enriched_rows == [("AFTER", "Newtown"), ("BEFORE", None)]


@pytest.mark.usefixtures("no_broadcast")
def test_stream_enrichment_works_without_broadcast_join(dimensions, orders):
    orders.deliver(
        *(
            order("A", "10:00", store_id=store_id)
            for store_id in [None] + ["OUT-002"] * 8
        )
    )
    lines_df = explode_order_lines(orders.stream(), "order_id", "store_id")
    enriched_df = enrich_lines(
        lines_df, dimensions.stores.read(), dimensions.menu_items.read()
    )
    job = AppendJob(dimensions.workspace, "enriched", enriched_df)
    job.run_pass()
    enriched_rows = values(job.table.read(), "region", "category")
    assert enriched_rows == [(None, "Wraps")] + [(" Nāv ", "Wraps")] * 8


def test_backfill_writes_only_changed_lines_and_is_idempotent(spark, workspace, orders):
    stores_df = spark.createDataFrame([("OUT-001", "Old Town", "North")], STORE_SCHEMA)
    changes_df = spark.createDataFrame(
        [("OUT-001", "New Town", None, 1, at("11:00"))], STORE_CHANGE_SCHEMA
    )
    backfill = StoreLocationBackfill(workspace)
    backfill.add(
        orders.deliver(order("A", "10:59"), order("B", "11:00")).read(), stores_df
    )
    for _ in range(2):
        backfill.repair(stores_df, changes_df)

    assert values(backfill.table.history(), "batch", "order_id") == [
        (0, "A"),
        (0, "B"),
        (1, "B"),
    ]
    locations = values(backfill.table.read(), "city", "region")
    assert locations == [("New Town", None), ("Old Town", "North")]


def test_changed_lines_are_filtered_before_shuffle(spark, workspace, orders, capsys):
    stores_df = spark.createDataFrame([("OUT-001", "Old Town", "North")], STORE_SCHEMA)
    changes = [("OUT-001", "New Town", None, 1, at("11:00"))]
    backfill = StoreLocationBackfill(workspace)
    orders.deliver(order("A", "10:00"), *[order("B", "11:00")] * 2, order("C", "12:00"))
    backfill.add(orders.read(), stores_df)
    backfill.repair(stores_df, spark.createDataFrame(changes, STORE_CHANGE_SCHEMA))
    assert values(backfill.changed(), "order_id") == ["B", "C"]

    changes.append(("OUT-001", "Old Town", "North", 2, at("12:00")))
    backfill.repair(stores_df, spark.createDataFrame(changes, STORE_CHANGE_SCHEMA))
    assert values(backfill.changed(), "order_id") == ["B"]
    backfill.changed().explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "+- Filter" in pre_shuffle_plan
