"""End-to-end medallion pipeline: raw landing data, bronze, silver and the four gold tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import sum_money
from tillstream.operators.dedup import distinct_by_key_and_time
from tillstream.operators.joins import lookup_join
from tillstream.plans.dimensions.enrichment import refreshing_enrichment_job
from tillstream.plans.dimensions.tables import Dimensions
from tillstream.plans.duplicates.removal import FirstArrivalDeduplicator
from tillstream.plans.ingest.bronze import bronze_lines_job
from tillstream.plans.medallion.scheduled import INGEST_LEASE, silver_lines_job
from tillstream.plans.messages import DIGEST_COLUMN, hash_order
from tillstream.plans.payments.matching import UNPAID_ORDERS_TABLE, UnpaidOrders
from tillstream.plans.revenue.store_windows import (
    SLIDING,
    TUMBLING,
    get_revenue_table_name,
    compute_revenue_from_deduplicated,
)
from tillstream.schemas import ORDERS, PAYMENTS
from tillstream.settings import WATERMARK_DELAY
from tillstream.sources.archive import Archive
from tillstream.storage.lease import exclusive_run
from tillstream.storage.workspace import Workspace
from tillstream.streaming.jobs import AppendJob
from tillstream.streaming.passes import run_jobs_in_parallel
from tillstream.streaming.reports import PassReport


class MedallionPipeline:
    """Pipeline in which each layer streams from its upstream table with its own checkpoint.

    An interrupted run needs no cleanup, because the next run resumes each layer where it stopped.
    Unlike `ScheduledIngest`, this builds the silver order lines from deduplicated orders, so the
    two must use separate workspaces.
    """

    def __init__(
        self,
        workspace: Workspace,
        raw_orders: DataFrame,
        raw_payments: DataFrame,
        dedup_by_id: bool = False,
    ):
        """Build all jobs from the raw line streams of the two landing folders.

        By default, silver drops exact duplicate messages. With `dedup_by_id`, it keeps only the
        first message per order id, so an order resent with a changed field is not counted twice.
        """
        self.workspace = workspace
        self.dimensions = Dimensions(workspace)

        self.bronze_orders = bronze_lines_job(
            workspace, raw_orders, ORDERS, "landed_at"
        )
        self.bronze_payments = bronze_lines_job(
            workspace, raw_payments, PAYMENTS, "landed_at"
        )

        bronze_stream = self.bronze_orders.table.stream()
        make_silver_job = partial(AppendJob, workspace, "silver_orders")
        if dedup_by_id:
            self._dedup = FirstArrivalDeduplicator(
                workspace, bronze_stream, make_silver_job
            )
            self.silver_orders = self._dedup.job
        else:
            hashed = bronze_stream.select("*", hash_order())
            deduplicated = distinct_by_key_and_time(
                hashed, [DIGEST_COLUMN], "order_ts", WATERMARK_DELAY
            )
            self._dedup = self.silver_orders = make_silver_job(
                deduplicated.drop(DIGEST_COLUMN)
            )
        orders = self.silver_orders.table
        self.silver_lines = silver_lines_job(workspace, orders.stream())

        self.tumbling, self.sliding = (
            AppendJob(
                workspace,
                get_revenue_table_name(spec),
                compute_revenue_from_deduplicated(orders.stream(), spec),
            )
            for spec in (TUMBLING, SLIDING)
        )
        self.enriched = refreshing_enrichment_job(
            self.dimensions, self.silver_lines.table.stream()
        )
        payments = self.bronze_payments.table
        self.unpaid = UnpaidOrders(
            workspace, UNPAID_ORDERS_TABLE, orders.stream(), payments.stream()
        )

    def run(self) -> list[PassReport]:
        """Run one pass of each layer in order. Raise `JobAlreadyRunningError` if a run is active."""
        with exclusive_run(self.workspace, INGEST_LEASE):
            return [
                *run_jobs_in_parallel(self.bronze_orders, self.bronze_payments),
                self._dedup.run_pass(),
                *run_jobs_in_parallel(
                    self.silver_lines, self.tumbling, self.sliding, self.unpaid
                ),
                self.enriched.run_pass(),
            ]

    def summary(self) -> DataFrame:
        """Summarize orders, closed-window revenue and unpaid orders per store from the output tables."""
        orders = self.silver_orders.table.read().select("store_id", "order_id")
        minute_revenue = self.tumbling.table.read().select("store_id", "revenue")
        unpaid = self.unpaid.table.read().select("store_id", "deadline")
        totals = (
            orders.unionByName(minute_revenue, allowMissingColumns=True)
            .unionByName(unpaid, allowMissingColumns=True)
            .groupBy("store_id")
            .agg(
                F.count("order_id").alias("order_count"),
                sum_money("revenue").alias("closed_revenue"),
                F.count("deadline").alias("unpaid_count"),
            )
        )
        store_cities = self.dimensions.stores.read().select("store_id", "city")
        return lookup_join(totals, store_cities, ["store_id"]).select(
            "store_id", "city", "order_count", "closed_revenue", "unpaid_count"
        )


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing data through every layer and return a summary per store."""
    archive = Archive(spark, data_dir)
    lines = archive.table("landing_lines")
    pipeline = MedallionPipeline(
        archive.workspace("landing_lines"), lines.stream(), lines.stream()
    )
    pipeline.dimensions.replace_stores(archive.read("stores"))
    pipeline.dimensions.replace_menu_items(archive.read("menu_items"))
    pipeline.run()
    return pipeline.summary()
