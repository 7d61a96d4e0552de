"""Tests for verifying catalog tables incrementally after each pass, without rescanning history."""

from decimal import Decimal
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException

from tests.messages import order, values
from tillstream.plans.medallion.named_tables import (
    CatalogPipeline,
    load_catalog_dimensions,
)
from tillstream.schemas import MENU_ITEM_SCHEMA, STORE_SCHEMA
from tillstream.streaming.drill import crash_before_commit


@pytest.fixture
def schema(spark, workspace) -> str:
    schema_name = f"shop_{uuid4().hex}"
    stores_df, menu_df = (
        spark.createDataFrame([], table_schema)
        for table_schema in (STORE_SCHEMA, MENU_ITEM_SCHEMA)
    )
    load_catalog_dimensions(workspace, schema_name, stores_df, menu_df)
    return schema_name


def test_verification_reads_each_row_once_across_restarts(workspace, schema, orders):
    # Synthetic edge cases: null keys, duplicate IDs, and missing or incomplete items.
    edge_case_items = [None, {"qty": 2}, {"qty": -1, "unit_price": Decimal(3)}]
    input_batches = [
        [order("A", "10:00", 5), order("A", "10:00", 6), order(None, "10:00")],
        [
            order("A", "10:01", 7),
            order("B", "10:01", store_id=None, items=edge_case_items),
            order("C", "10:30", items=None),
            order("LATE", "09:00", 100),
        ],
        [],
    ]
    rows_read = []
    for pass_no, rows in enumerate(input_batches):
        pipeline = CatalogPipeline(workspace, schema, orders.deliver(*rows).stream())
        pipeline.run_pass(pass_no)
        assert not any(
            f"/{schema}." in path for path in pipeline.verification().inputFiles()
        )
        rows_read.append(sum(values(pipeline.additions.reports.read(), "rows_in")))

    expected = [
        ("bronze_orders", 6, 115),
        ("gold_enriched_order_lines", 4, 2),
        ("gold_store_revenue_sliding", 8, 8),
        ("gold_store_revenue_tumbling", 2, 2),
        ("silver_order_lines", 4, 2),
        ("silver_orders", 3, 2),
    ]
    assert values(pipeline.checks.read_batch(0), "row_count") == [0, 0, 1, 1, 1, 2]
    assert (
        values(pipeline.checks.read_batch(1))
        == values(pipeline.checks.read_batch(2))
        == expected
    )
    assert rows_read == [5, 27, 27]


def test_interrupted_verification_does_not_double_count_rows(workspace, schema, orders):
    pipeline = CatalogPipeline(workspace, schema, orders.stream())
    pipeline.run_pass()
    assert values(pipeline.checks.read(), "row_count", "revenue") == [(0, 0)] * 6

    orders.deliver(order("A", "10:00", 5))
    pipeline.bronze.run_pass()
    assert crash_before_commit(pipeline.additions)
    assert values(pipeline.verification())[0] == ("bronze_orders", 1, 5)


def test_verification_fails_if_the_view_disagrees_with_silver(
    spark, workspace, schema, orders
):
    pipeline = CatalogPipeline(workspace, schema, orders.stream())
    spark.sql("SELECT 1 AS order_count").createOrReplaceTempView(pipeline.view.name)
    with pytest.raises(PySparkException, match="disagrees with silver_orders"):
        pipeline.verification().collect()
