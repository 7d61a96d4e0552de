"""Publish the medallion layers as catalog tables that can be queried by name in SQL."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import sum_count, sum_money
from tillstream.functions.times import bucket_start_from_index
from tillstream.plans.dimensions.enrichment import ENRICHED_LINES_TABLE, enrich_lines
from tillstream.plans.duplicates.removal import FirstArrivalDeduplicator
from tillstream.plans.messages import explode_order_lines, filter_valid_orders
from tillstream.plans.revenue.store_windows import (
    SLIDING,
    TUMBLING,
    get_revenue_table_name,
    compute_revenue_from_deduplicated,
)
from tillstream.schemas import LONG, MONEY_SUM, STRING, struct
from tillstream.sources.archive import BACKFILL_INTERVAL, Archive
from tillstream.storage.tables import BATCH_COLUMN, BatchTable, SnapshotTable
from tillstream.storage.workspace import Workspace
from tillstream.streaming.jobs import CatalogJob, TransformJob, ViewJob
from tillstream.streaming.passes import run_jobs_in_parallel, run_in_parallel

_ORDER_REVENUE_SQL = """aggregate(
    items, 0::DECIMAL(28, 2),
    (total, item) -> (total + coalesce(item.qty * item.unit_price, 0))::DECIMAL(28, 2)
)"""

# SQL expression for the per-row revenue of each table.
_REVENUE_SQL_BY_TABLE = {
    "bronze_orders": _ORDER_REVENUE_SQL,
    "silver_orders": _ORDER_REVENUE_SQL,
    "silver_order_lines": "line_amount",
    ENRICHED_LINES_TABLE: "line_amount",
    get_revenue_table_name(TUMBLING): "revenue",
    get_revenue_table_name(SLIDING): "revenue",
}


def load_catalog_dimensions(
    workspace: Workspace, schema: str, stores: DataFrame, menu_items: DataFrame
) -> None:
    """Replace `dim_stores` and `dim_menu_items`, creating the catalog schema if needed."""
    spark = workspace.spark
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {_quote_sql_string(workspace.path('catalog'))}"
    )
    for name, df in (
        (f"{schema}.dim_stores", stores),
        (f"{schema}.dim_menu_items", menu_items),
    ):
        # Point the table at a new snapshot so that active readers can still access the old files.
        snapshots = SnapshotTable(workspace, name, df.schema)
        snapshots.write(df)
        latest_path = snapshots.batch_path(snapshots.batch_ids()[-1])
        if spark.catalog.tableExists(name):
            spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(latest_path)}"
            )
        else:
            spark.catalog.createTable(name, latest_path, "parquet", snapshots.schema)


def _quote_sql_string(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _stream_appended_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Stream the `table_name` and `revenue` of each row appended to the six tables."""
    queries = (
        f"SELECT '{name}' AS table_name, {revenue_sql} AS revenue FROM STREAM {schema}.{name}"
        for name, revenue_sql in _REVENUE_SQL_BY_TABLE.items()
    )
    return spark.sql(" UNION ALL ".join(queries))


def _compute_totals_per_table(rows: DataFrame) -> DataFrame:
    return rows.groupBy("table_name").agg(
        F.count("*").alias("row_count"), F.sum("revenue").alias("revenue")
    )


class CatalogPipeline:
    """Streams `orders` into six tables in the catalog schema that holds the two dimension tables.

    Silver is deduplicated by order id, and the view `<schema>_order_count` exposes its row count.
    `checks` records each table's row count and revenue after every pass. The tables are
    append-only, so these totals are summed from `additions`, which reads each row only once.
    """

    def __init__(self, workspace: Workspace, schema: str, orders: DataFrame):
        self.workspace = workspace
        self.schema = schema
        spark = workspace.spark

        def make_job(name: str, rows: DataFrame) -> CatalogJob:
            return CatalogJob(workspace, f"{schema}.{name}", rows)

        self.bronze = make_job("bronze_orders", filter_valid_orders(orders))
        self.silver = FirstArrivalDeduplicator(
            workspace,
            self.bronze.stream(),
            lambda rows: make_job("silver_orders", rows),
        )
        silver = self.silver.job
        lines = explode_order_lines(silver.stream(), "order_id", "store_id", "channel")
        self.lines = make_job("silver_order_lines", lines)
        dimensions = (
            spark.table(f"{schema}.dim_{name}") for name in ("stores", "menu_items")
        )
        self.enriched = make_job(
            ENRICHED_LINES_TABLE, enrich_lines(self.lines.stream(), *dimensions)
        )
        self.revenue = [
            make_job(
                get_revenue_table_name(spec),
                compute_revenue_from_deduplicated(silver.stream(), spec),
            )
            for spec in (TUMBLING, SLIDING)
        ]
        count_df = silver.stream().agg(F.count("*").alias("order_count"))
        self.view = ViewJob(
            workspace, f"{schema.replace('.', '_')}_order_count", count_df
        )
        self.additions = TransformJob(
            workspace,
            "table_additions",
            _stream_appended_rows(spark, schema),
            _compute_totals_per_table,
        )
        self.checks = BatchTable(
            workspace,
            "table_checks",
            struct(table_name=STRING, row_count=LONG, revenue=MONEY_SUM),
        )

    def run_pass(self, delivery: int | None = None) -> None:
        """Process new rows through all tables and record the verification results."""

        def run_line_jobs() -> None:
            self.lines.run_pass(delivery)
            self.enriched.run_pass(delivery)

        def run_aggregation_jobs() -> None:
            run_jobs_in_parallel(*self.revenue, self.view, delivery=delivery)

        self.bronze.run_pass(delivery)
        self.silver.run_pass(delivery)
        run_in_parallel(self.workspace.spark, [run_line_jobs, run_aggregation_jobs])
        self.checks.write(self.verification(), delivery)

    def verification(self) -> DataFrame:
        """Return each catalog table's row count and revenue; fail if the view disagrees with silver."""
        spark = self.workspace.spark
        self.additions.run_pass()
        # Empty tables have no rows in `additions` but must still appear in the result.
        table_names = spark.sql(
            "SELECT explode(:names) AS table_name",
            {"names": list(_REVENUE_SQL_BY_TABLE)},
        )
        totals = (
            self.additions.table.read()
            .unionByName(table_names, allowMissingColumns=True)
            .groupBy("table_name")
            .agg(
                sum_count("row_count").alias("row_count"),
                sum_money("revenue").alias("revenue"),
            )
        )
        view_count_sql = f"(SELECT coalesce(sum(order_count), 0) FROM {self.view.name})"
        validated_count_sql = f"""if(table_name <> 'silver_orders' OR row_count = {view_count_sql}, row_count,
            raise_error('{self.view.name} disagrees with silver_orders'))"""
        return totals.withColumn("row_count", F.expr(validated_count_sql))


def named_tables_verification(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Return the row count and revenue of each catalog table after every 8-hour pass.

    The tables remain in the catalog schema `schema`, which defaults to a newly created one.
    """
    archive = Archive(spark, data_dir)
    workspace = archive.workspace("order_events")
    schema = schema or f"tillstream_{uuid4().hex}"
    load_catalog_dimensions(
        workspace, schema, archive.read("stores"), archive.read("menu_items")
    )
    with archive.replay("order_events") as replay:
        pipeline = CatalogPipeline(workspace, schema, replay.stream())
        for delivery in replay:
            pipeline.run_pass(delivery)
    pass_start = bucket_start_from_index(BATCH_COLUMN, BACKFILL_INTERVAL).alias(
        "pass_start"
    )
    return pipeline.checks.history().select(pass_start, *pipeline.checks.schema.names)
