"""Outage recovery: run the full pipeline in bounded batches without dropping backlog rows as late."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import sum_count
from tillstream.operators.dedup import get_first_rows
from tillstream.operators.windows import TimeWindows
from tillstream.plans.dimensions.enrichment import refreshing_enrichment_job
from tillstream.plans.dimensions.tables import Dimensions
from tillstream.plans.ingest.bronze import bronze_lines_job
from tillstream.plans.medallion.scheduled import silver_lines
from tillstream.plans.messages import ARRIVAL_ORDER_COLUMNS, build_order_value_columns
from tillstream.plans.payments.matching import UNPAID_ORDERS_TABLE, UnpaidOrders
from tillstream.plans.revenue.store_windows import (
    TUMBLING,
    compute_revenue_from_order_values,
    get_revenue_table_name,
)
from tillstream.schemas import MESSAGE_KINDS, MESSAGE_TOPICS, ORDERS, PAYMENTS
from tillstream.sources.archive import Archive
from tillstream.storage.tables import BATCH_COLUMN, BatchTable
from tillstream.storage.workspace import Workspace
from tillstream.streaming.backlog import (
    BacklogProcessor,
    BacklogBatch,
    FileTracker,
    PositionTracker,
)
from tillstream.streaming.first_seen import FirstSeenDeduplicator
from tillstream.streaming.jobs import AppendJob, QuarantineJob, TransformJob
from tillstream.streaming.passes import run_jobs_in_parallel, run_in_parallel

_BY_FILE = FileTracker(["folder", "file_name"])
_BY_BATCH = PositionTracker(["source"], BATCH_COLUMN)
_EVENT_TIME_SORT_COLUMNS = ("event_time", "source", "file_name", "line_no")


class OutageCatchUp:
    """Processes the backlog from `read_landing()` stage by stage, at most `max_rows` per batch.

    Bronze and silver process rows in arrival order, so deduplication keeps the first row per order
    id. Revenue and unpaid orders process rows in event-time order, so no batch can advance the
    watermark past a later one. Like the other pipelines, this one needs its own workspace.

    Revenue is aggregated per minute and over any other window types in `extra_windows`. If
    `dimensions` is given, a final stage enriches the order lines with store and menu attributes.
    """

    def __init__(
        self,
        workspace: Workspace,
        read_landing: Callable[[], DataFrame],
        max_rows: int,
        extra_windows: Sequence[TimeWindows] = (),
        dimensions: Dimensions | None = None,
    ):
        self.workspace = workspace

        def read_lines() -> DataFrame:
            return read_landing().filter(F.col("folder").isin(*MESSAGE_TOPICS))

        self.bronze_orders, self.bronze_payments = (
            job.table for job in self._bronze(read_lines())
        )
        self._new_ids = FirstSeenDeduplicator(
            workspace,
            "silver_orders",
            self.bronze_orders.schema,
            ["order_id"],
            lambda df: TransformJob(
                workspace, "silver_orders", df, lambda batch: batch
            ),
        )
        self.silver = self._new_ids.job.table
        orders = self.silver.read()
        self._valued = BatchTable(workspace, "staged/revenue", _valued(orders).schema)
        self.revenue, *self._more_revenue = map(
            self._revenue_job, (TUMBLING, *extra_windows)
        )
        self.unpaid = UnpaidOrders(
            workspace, UNPAID_ORDERS_TABLE, orders, self.bronze_payments.read()
        )

        def make_stage(
            name: str, read_source, tracker, sort_cols, process_batch
        ) -> BacklogProcessor:
            return BacklogProcessor(
                workspace,
                name,
                read_source,
                tracker,
                sort_cols,
                max_rows,
                process_batch,
            )

        read_bronze = _make_history_reader(orders=self.bronze_orders)
        read_silver = _make_history_reader(orders=self.silver)
        read_join_inputs = _make_history_reader(
            orders=self.silver, payments=self.bronze_payments
        )
        self.stages = [
            make_stage(
                "bronze",
                read_lines,
                _BY_FILE,
                [*ARRIVAL_ORDER_COLUMNS, "folder"],
                self._parse,
            ),
            make_stage(
                "silver",
                read_bronze,
                _BY_BATCH,
                ARRIVAL_ORDER_COLUMNS,
                self._keep_first,
            ),
            make_stage(
                "revenue", read_silver, _BY_BATCH, _EVENT_TIME_SORT_COLUMNS, self._total
            ),
            make_stage(
                "unpaid",
                read_join_inputs,
                _BY_BATCH,
                _EVENT_TIME_SORT_COLUMNS,
                self._match,
            ),
        ]
        self.enriched = None
        if dimensions:
            self.enriched = refreshing_enrichment_job(dimensions, silver_lines(orders))
            self.stages.append(
                make_stage(
                    "enriched",
                    read_silver,
                    _BY_BATCH,
                    ARRIVAL_ORDER_COLUMNS,
                    self._enrich,
                )
            )

    def batches(self) -> Iterator[tuple[str, BacklogBatch]]:
        """Drain the stages in order, yielding each completed batch. Safe to stop after any batch."""
        for stage in self.stages:
            for batch in stage.batches():
                yield stage.name, batch

    def summary(self) -> DataFrame:
        """Return each stage's batch statistics from its log and output counts from its tables."""
        one, zero = F.lit(1), F.lit(0)
        outputs = [
            ("bronze", self.bronze_orders, one),
            ("bronze", self.bronze_payments, zero),
            ("silver", self.silver, one),
            ("revenue", self.revenue.table, F.col("order_count")),
            ("unpaid", self.unpaid.table, one),
        ]
        if self.enriched:
            outputs.append(
                ("enriched", self.enriched.table, (F.col("item_no") == 1).cast("int"))
            )
        stage_names = F.explode(F.lit([stage.name for stage in self.stages])).alias(
            "stage"
        )
        dfs = [self.workspace.spark.range(1).select(stage_names)]
        dfs += [
            stage.log.read().withColumn("stage", F.lit(stage.name))
            for stage in self.stages
        ]
        dfs += [
            table.read().select(
                F.lit(stage_name).alias("stage"), order_count.alias("orders")
            )
            for stage_name, table, order_count in outputs
        ]
        return (
            _union_by_name(dfs)
            .groupBy("stage")
            .agg(
                sum_count("rows_in").alias("rows_read"),
                F.count("orders").alias("rows_written"),
                sum_count("orders").alias("orders_covered"),
                F.count("rows_in").alias("batch_count"),
                F.coalesce(F.max("rows_in"), F.lit(0)).alias("largest_batch"),
            )
        )

    def _bronze(self, lines: DataFrame) -> list[QuarantineJob]:
        workspace = self.workspace
        return [
            bronze_lines_job(workspace, lines, kind, "landed_at")
            for kind in MESSAGE_KINDS
        ]

    def _revenue_job(self, windows: TimeWindows) -> AppendJob:
        totals = compute_revenue_from_order_values(self._valued.stream(), windows)
        return AppendJob(self.workspace, get_revenue_table_name(windows), totals)

    def _parse(self, lines: DataFrame, batch_id: int) -> None:
        write_tasks = [
            partial(job.write_batch, job.rows, batch_id) for job in self._bronze(lines)
        ]
        run_in_parallel(self.workspace.spark, write_tasks)

    def _keep_first(self, orders: DataFrame, batch_id: int) -> None:
        self._new_ids.offer(
            get_first_rows(orders, ["order_id"], ARRIVAL_ORDER_COLUMNS), batch_id
        )
        self._new_ids.admit()

    def _total(self, orders: DataFrame, batch_id: int) -> None:
        self._valued.write(_valued(orders), batch_id)
        run_jobs_in_parallel(self.revenue, *self._more_revenue, delivery=batch_id)

    def _enrich(self, orders: DataFrame, batch_id: int) -> None:
        self.enriched.write_batch(silver_lines(orders), batch_id)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        job = self.unpaid
        orders = job.narrow_orders(batch_df.filter(F.col("source") == ORDERS.name))
        payments = job.narrow_payments(
            batch_df.filter(F.col("source") == PAYMENTS.name)
        )
        join_sides = ((job.stage_orders, orders), (job.stage_payments, payments))
        run_in_parallel(
            self.workspace.spark, [partial(*side, batch_id) for side in join_sides]
        )
        job.join.run_pass(batch_id)


def _make_history_reader(**tables: BatchTable) -> Callable[[], DataFrame]:
    return lambda: _union_by_name(
        table.history().withColumn("source", F.lit(name))
        for name, table in tables.items()
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _valued(orders: DataFrame) -> DataFrame:
    return orders.select("order_ts", "store_id", *build_order_value_columns())


def outage_catch_up_to_gold(
    spark: SparkSession, data_dir: str, max_rows: int | None = None
) -> DataFrame:
    """Process the landing backlog in bounded batches and return read and write counts per stage.

    `max_rows` defaults to one eighth of the landing line count, rounded up.
    """
    archive = Archive(spark, data_dir)
    lines = archive.table("landing_lines")
    if max_rows is None:
        max_rows = max(1, (lines.read().count() + 7) // 8)
    catch_up = OutageCatchUp(archive.workspace("landing_lines"), lines.read, max_rows)
    for _ in catch_up.batches():
        pass
    return catch_up.summary()
