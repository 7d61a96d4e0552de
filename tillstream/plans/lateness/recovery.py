"""Capture orders the watermark would drop in a side output and merge them into daily revenue."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import order_revenue, sum_money
from tillstream.functions.times import time_bucket_start, business_date, millis_between
from tillstream.operators.joins import lookup_join
from tillstream.plans.messages import hash_order, filter_valid_orders
from tillstream.schemas import (
    DATE,
    TIMESTAMP,
    LONG,
    MONEY_SUM,
    ORDER_SCHEMA,
    STRING,
    struct,
)
from tillstream.settings import WATERMARK_DELAY
from tillstream.sources.archive import BACKFILL_INTERVAL, Archive
from tillstream.storage.journal import Journal
from tillstream.storage.tables import BATCH_COLUMN, BatchTable, KeyedTable, write_split
from tillstream.storage.workspace import Workspace, materialize
from tillstream.streaming.cutoff import BatchWatermark
from tillstream.streaming.jobs import ForeachBatchJob
from tillstream.streaming.passes import run_passes

DAILY_REVENUE_SCHEMA = struct(
    order_date=DATE,
    store_id=STRING,
    streamed_orders=LONG,
    recovered_orders=LONG,
    streamed_revenue=MONEY_SUM,
    recovered_revenue=MONEY_SUM,
    corrected_revenue=MONEY_SUM,
)


class LateOrderRouter(ForeachBatchJob):
    """Routes each valid order row, with all its columns, to `kept_orders` or `late_orders`.

    Both tables are partitioned by business date, so a correction reads only the affected days.
    """

    def __init__(
        self,
        workspace: Workspace,
        orders: DataFrame,
        delay: timedelta = WATERMARK_DELAY,
    ):
        rows = filter_valid_orders(orders).withColumn(
            "order_date", business_date("order_ts")
        )
        super().__init__(workspace, "late_order_split", rows)
        self.kept = BatchTable(workspace, "kept_orders", rows.schema, ["order_date"])
        self.late = BatchTable(
            workspace,
            "late_orders",
            struct(rows.schema, cutoff=TIMESTAMP),
            ["order_date"],
        )
        self._cutoff = BatchWatermark(workspace, self.name, "order_ts", delay)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("cutoff", self._cutoff.entering(batch_id))
        write_split(
            rows, F.col("order_ts") <= F.col("cutoff"), self.kept, self.late, batch_id
        )
        self._cutoff.advance(self.kept.read_batch(batch_id), batch_id)

    def captured(self) -> DataFrame:
        """Return each late row with its lateness and whether an earlier pass had kept its id."""
        late_orders = self.late.history()
        late_ids = materialize(late_orders.select("order_id").distinct())
        kept_ids = self.kept.history().select("order_id", BATCH_COLUMN)
        first_kept_batches = materialize(
            lookup_join(kept_ids, late_ids, ["order_id"], "left_semi")
            .groupBy("order_id")
            .agg(F.min(BATCH_COLUMN).alias("first_kept_in"))
        )
        already_counted = F.coalesce(
            F.col("first_kept_in") < F.col(BATCH_COLUMN), F.lit(False)
        )
        return lookup_join(late_orders, first_kept_batches, ["order_id"]).select(
            *self.late.schema.names,
            millis_between("order_ts", "cutoff").alias("late_by_ms"),
            already_counted.alias("already_counted"),
        )


class DailyRevenue:
    """The `daily_revenue` table: streamed and recovered order totals per business day and store."""

    def __init__(self, router: LateOrderRouter):
        workspace = router.workspace
        self.table = KeyedTable(
            workspace, "daily_revenue", DAILY_REVENUE_SCHEMA, ["order_date", "store_id"]
        )
        self._split = router
        self._progress = Journal(workspace, "daily_revenue", struct(next_batch=LONG))

    def correct(self) -> None:
        """Update the totals with the batches the router has written since the last correction.

        Only days with new rows are recomputed, and only changed rows are upserted. The totals are
        absolute values rather than deltas, so the operation is idempotent.
        """
        # The late table is written last, so any batch it contains is complete in both tables.
        end_batch_id = self._split.late.next_batch_id()
        start_batch_id = (self._progress.latest() or {"next_batch": 0})["next_batch"]
        if start_batch_id == end_batch_id:
            return
        kept_orders = self._split.kept.history(before=end_batch_id).withColumn(
            "kept", F.lit(True)
        )
        late_orders = self._split.late.history(before=end_batch_id).withColumn(
            "kept", F.lit(False)
        )
        rows = kept_orders.unionByName(late_orders.drop("cutoff"))

        new_rows = rows.filter(F.col(BATCH_COLUMN) >= start_batch_id)
        is_affected_date = F.col("order_date").isin(
            new_rows.agg(F.collect_set("order_date")).first()[0]
        )
        current_totals = self.table.read().filter(is_affected_date)
        self.table.write(
            compute_daily_totals(rows.filter(is_affected_date)).subtract(current_totals)
        )
        self._progress.write({"next_batch": end_batch_id})


def compute_daily_totals(rows: DataFrame) -> DataFrame:
    """Aggregate distinct orders by day and store: streamed if any copy was `kept`, else recovered."""
    is_streamed = F.col("streamed")
    return (
        rows.groupBy(
            hash_order(), "order_date", "store_id", order_revenue().alias("revenue")
        )
        .agg(F.bool_or("kept").alias("streamed"))
        .groupBy("order_date", "store_id")
        .agg(
            F.count_if(is_streamed).alias("streamed_orders"),
            F.count_if(~is_streamed).alias("recovered_orders"),
            sum_money("revenue", is_streamed).alias("streamed_revenue"),
            sum_money("revenue", ~is_streamed).alias("recovered_revenue"),
            sum_money("revenue").alias("corrected_revenue"),
        )
    )


def late_order_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row that would be silently dropped, with its watermark and lateness.

    `already_counted` flags duplicates, which could have been dropped without losing data.
    """
    archive = Archive(spark, data_dir)
    with archive.replay("order_events") as feed:
        router = LateOrderRouter(archive.workspace("order_events"), feed.stream())
        run_passes(feed, router)
    return router.captured().select(
        "file_name",
        "line_no",
        "order_id",
        "store_id",
        "order_ts",
        "order_total",
        time_bucket_start("landed_at", BACKFILL_INTERVAL).alias("pass_start"),
        "cutoff",
        "late_by_ms",
        "already_counted",
    )


def corrected_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store, including recovered late orders.

    The split between streamed and recovered orders depends on pass boundaries; the total does not.
    """
    archive = Archive(spark, data_dir)
    with archive.replay("order_events", ORDER_SCHEMA.names) as feed:
        router = LateOrderRouter(archive.workspace("order_events"), feed.stream())
        run_passes(feed, router)
    daily_revenue = DailyRevenue(router)
    daily_revenue.correct()
    return daily_revenue.table.read()
