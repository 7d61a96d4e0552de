"""Tests for the scheduled pipeline entry points and the CLI that invokes them."""

from itertools import islice

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql
from tests.messages import Feed, as_json, order, payment, record, values
from tillstream.cli import EXIT_BUSY, main
from tillstream.plans.dimensions.tables import Dimensions
from tillstream.plans.medallion.chain import MedallionPipeline
from tillstream.plans.medallion.named_tables import (
    CatalogPipeline,
    load_catalog_dimensions,
)
from tillstream.plans.medallion.outage import OutageCatchUp
from tillstream.plans.medallion.scheduled import INGEST_LEASE
from tillstream.queries import QUERIES, load_sql_statements
from tillstream.schemas import STORE_SCHEMA
from tillstream.sources.archive import Archive
from tillstream.storage.lease import exclusive_run
from tillstream.streaming.drill import crash_before_commit
from tillstream.streaming.passes import run_jobs_in_parallel


@pytest.fixture
def tillstream(spark, workspace, capsys):
    """Provide a function that runs a CLI command in the test workspace and returns its stdout."""

    def run_command(command: str, *args) -> str:
        assert main([command, "--workspace", workspace.root, *map(str, args)]) == 0
        return capsys.readouterr().out

    return run_command


def table(workspace, name: str):
    return workspace.spark.read.parquet(workspace.path("tables", name))


def test_interrupted_pipeline_completes_on_next_run(spark, workspace, recorded_dir):
    archive = Archive(spark, recorded_dir)

    def make_pipeline() -> MedallionPipeline:
        return MedallionPipeline(
            workspace, *(archive.stream("landing_lines") for _ in range(2))
        )

    interrupted_pipeline = make_pipeline()
    interrupted_pipeline.dimensions.replace_stores(archive.read("stores"))
    assert crash_before_commit(interrupted_pipeline.bronze_payments)
    interrupted_pipeline.bronze_orders.run_pass()
    interrupted_pipeline.silver_orders.run_pass()
    run_jobs_in_parallel(
        interrupted_pipeline.silver_lines, interrupted_pipeline.tumbling
    )
    assert crash_before_commit(interrupted_pipeline.enriched)

    pipeline = make_pipeline()
    pipeline.run()

    assert_matches_sql(
        pipeline.summary(), load_sql_statements()["landing_to_gold"], recorded_dir
    )
    assert (
        pipeline.enriched.table.read().count()
        == pipeline.silver_lines.table.read().count()
        > 0
    )
    assert {report.rows_in for report in pipeline.run()} == {0}


def test_cli_processes_records_from_topics_to_gold(
    tillstream, workspace, records, tmp_path
):
    order_rows = [
        order("PAID", "10:00"),
        order("UNPAID", "10:01"),
        order("NEWEST", "11:00"),
    ]
    payment_rows = [payment("PAID", "10:01"), payment("NEWEST", "11:01")]
    for topic, rows in (
        ("orders", order_rows + order_rows[:1]),
        ("payments", payment_rows),
    ):
        records.deliver(
            *(record(n, as_json(row).encode(), topic) for n, row in enumerate(rows))
        )
    stores_csv = tmp_path / "stores.csv"
    menu_csv = tmp_path / "menu.csv"
    landing_dir = tmp_path / "landing"
    stores_csv.write_text("store_id,city,region\nOUT-001,Hilltown,North\n")
    menu_csv.write_text("item_id,item_name,category,price\n")

    tillstream("load-dimensions", "--stores", stores_csv, "--menu-items", menu_csv)
    assert "6 rows read" in tillstream(
        "bridge", "--data", tmp_path, "--landing", landing_dir
    )
    tillstream("refine", "--landing", landing_dir)

    assert values(table(workspace, "gold_unpaid_orders"), "order_id") == ["UNPAID"]
    assert values(table(workspace, "gold_store_revenue_tumbling"), "revenue") == [
        10,
        10,
    ]
    assert (
        sum(values(table(workspace, "gold_store_revenue_sliding"), "revenue")) == 4 * 20
    )
    assert (
        values(table(workspace, "gold_enriched_order_lines"), "city")
        == ["Hilltown"] * 3
    )
    assert "gold_unpaid_orders" in tillstream("reports")


def test_order_resent_with_changes_is_deduplicated_by_id_and_traceable(
    tillstream, workspace, landing, tmp_path
):
    files = {
        "a": [order("A", "10:00", 5), order("A", "10:00", 6)],
        "b": [order("A", "10:01")],
    }
    for name, rows in files.items():
        (tmp_path / "landing" / "orders" / f"{name}.json").write_text(
            "\n".join(map(as_json, rows))
        )
        tillstream("refine", "--landing", landing.root, "--dedup-by-id")
    assert values(table(workspace, "silver_orders"), "order_total") == [5]

    assert "RETIRED" in tillstream("compact", "bronze_orders")
    stdout = tillstream("trace", "A")
    assert (stdout.count("KEPT"), stdout.count("DUPLICATE"), stdout.count("true")) == (
        5,
        10,
        15,
    )
    assert "KEPT" not in tillstream("trace", "UNKNOWN")


def test_interrupted_catch_up_resumes_without_data_loss_and_reads_new_files(
    tillstream, workspace, landing, tmp_path
):
    def write_file(name: str, *rows: dict) -> None:
        (tmp_path / "landing" / f"{name}.json").write_text(
            "\n".join(map(as_json, rows))
        )

    write_file(
        "orders/a",
        order("NEWEST", "12:00"),
        order("PAID", "10:00"),
        order("OLDEST", "08:00"),
    )
    write_file("payments/a", payment("NEWEST", "12:00"), payment("PAID", "10:01"))
    completed = list(
        islice(OutageCatchUp(workspace, landing.read_lines, max_rows=2).batches(), 4)
    )
    assert [stage for stage, _ in completed] == ["bronze"] * 3 + ["silver"]
    write_file(
        "orders/b", order("OLDEST", "08:00", price=99), order("MEANWHILE", "09:00")
    )
    dimensions = Dimensions(workspace)
    store_rows = [("OUT-001", "Hilltown", "North")]
    dimensions.replace_stores(workspace.spark.createDataFrame(store_rows, STORE_SCHEMA))

    tillstream("catch-up", "--landing", landing.root, "--max-rows", 2)

    catch_up = OutageCatchUp(
        workspace, landing.read_lines, max_rows=2, dimensions=dimensions
    )
    assert values(catch_up.unpaid.table.read(), "order_id") == ["MEANWHILE", "OLDEST"]
    assert values(catch_up.revenue.table.read(), "revenue") == [10, 10, 10]
    assert (
        values(table(workspace, "gold_store_revenue_sliding"), "revenue") == [10] * 12
    )
    assert values(catch_up.enriched.table.read(), "city") == ["Hilltown"] * 4
    assert values(catch_up.summary(), "stage", "rows_read", "largest_batch") == [
        ("bronze", 7, 2),
        ("enriched", 4, 2),
        ("revenue", 4, 2),
        ("silver", 5, 2),
        ("unpaid", 6, 2),
    ]


def test_catalog_tables_are_queryable_across_restarts(
    spark, workspace, orders, recorded_dir
):
    stores_df, menu_df = map(
        Archive(spark, recorded_dir).read, ("stores", "menu_items")
    )
    batches = {
        "Old": [order("A", "10:00", 5)],
        "New": [order("A", "10:01", 6), order("B", "10:30")],
    }
    for city, rows in (batches | {"Unused": []}).items():
        load_catalog_dimensions(
            workspace, "shop", stores_df.withColumn("city", F.lit(city)), menu_df
        )
        CatalogPipeline(workspace, "shop", orders.deliver(*rows).stream()).run_pass()

    assert values(spark.sql("SELECT order_total FROM shop.silver_orders")) == [5, 10]
    assert (
        values(spark.sql("SELECT revenue FROM shop.gold_store_revenue_sliding"))
        == [5] * 4
    )
    assert values(spark.sql("SELECT city FROM shop.gold_enriched_order_lines")) == [
        "New",
        "Old",
    ]
    assert values(spark.sql("SELECT * FROM shop_order_count")) == [2]


def test_scheduled_ingest_reads_only_new_files(
    tillstream, workspace, landing, tmp_path
):
    for name in ("A", "B"):
        (tmp_path / "landing" / "orders" / f"{name}.json").write_text(
            as_json(order(name, "10:00"))
        )
        assert (
            tillstream("ingest", "--landing", landing.root).count(": 1 rows read") == 2
        )
    assert tillstream("ingest", "--landing", landing.root).count(": 0 rows read") == 3
    assert values(table(workspace, "silver_order_lines"), "order_id") == ["A", "B"]


def test_concurrent_run_is_rejected(workspace, landing, capsys):
    with exclusive_run(workspace, INGEST_LEASE):
        exit_code = main(
            ["ingest", "--workspace", workspace.root, "--landing", landing.root]
        )
    assert exit_code == EXIT_BUSY
    assert "another run" in capsys.readouterr().err


def test_cli_reads_directly_from_topics(
    spark, tillstream, workspace, records, tmp_path
):
    records.deliver(record(0, as_json(order("A", "10:00")).encode()))
    payloads = [b'{"customer": "walk-in", "order_ts": 1000}', b'{"order_ts": 900000}']
    Feed(spark, tmp_path, "customer_records").deliver(*map(record, range(2), payloads))

    tillstream("ingest-topics", "--data", tmp_path)
    stdout = tillstream("customers", "--data", tmp_path, "--passes", 2, "--pause", 0)

    assert values(table(workspace, "bronze_orders"), "order_id") == ["A"]
    assert len(stdout.splitlines()) == 4
    assert values(table(workspace, "customer_sliding"), "customer") == ["walk-in"] * 2


def test_cli_raises_alerts_and_recovers_late_orders(
    tillstream, workspace, records, tmp_path
):
    def ingest(topic: str, *rows: dict) -> None:
        records.deliver(
            *(record(row["line_no"], as_json(row).encode(), topic) for row in rows)
        )
        tillstream("ingest-topics", "--data", tmp_path)

    failed_payments = [
        payment("FAILING", time, "FAILED") for time in ("10:01", "10:02", "10:03")
    ]
    ingest("payments", *failed_payments, payment("PAID", "10:05"))
    ingest("orders", order("FAILING", "10:00"), order("PAID", "10:05"))
    tillstream("alerts", "--horizon", 120)
    tillstream("recover")
    ingest("orders", order("LATE", "09:00"))
    tillstream("recover")

    assert values(table(workspace, "unpaid_alerts"), "order_id") == ["FAILING"]
    assert values(table(workspace, "failed_payment_alerts"), "order_id") == ["FAILING"]
    assert values(table(workspace, "late_orders"), "order_id") == ["LATE"]
    assert values(table(workspace, "daily_revenue"), "corrected_revenue") == [20, 30]


def test_daily_load_includes_only_requested_day(
    tillstream, workspace, orders, tmp_path
):
    orders.deliver(order("TODAY", "18:29"), order("TOMORROW", "18:30"))
    tillstream("load-day", "--data", tmp_path, "--day", "2026-03-13")
    assert values(table(workspace, "order_history"), "order_id") == ["TODAY"]


def test_cli_lists_queries_and_saves_results(spark, recorded_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        QUERIES
    )

    output_path = str(tmp_path / "result")
    assert (
        main(["query", "flush_log", "--data", recorded_dir, "--output", output_path])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path),
        load_sql_statements()["flush_log"],
        recorded_dir,
    )
