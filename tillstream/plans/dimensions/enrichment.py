"""Enrich order lines with store and menu item attributes.

A stream-static join is stateless and needs no watermark. However, the static side is pinned to
the version read when the stream was built, so a long-running stream must reload the dimension for
each micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.times import time_bucket_start
from tillstream.operators.joins import lookup_join
from tillstream.plans.dimensions.tables import Dimensions, StoreChangeJob
from tillstream.plans.messages import explode_order_lines
from tillstream.sources.archive import BACKFILL_INTERVAL, Archive
from tillstream.sources.replay import replay_in_lockstep
from tillstream.streaming.jobs import AppendJob, TransformJob

ENRICHED_LINES_TABLE = "gold_enriched_order_lines"

_LINEAGE_COLUMNS = ("file_name", "line_no", "order_id", "store_id")


def enrich_lines(
    lines: DataFrame, stores: DataFrame, menu_items: DataFrame
) -> DataFrame:
    """Add `city`, `region`, `item_name` and `category`. Lines with unknown ids get nulls."""
    lines_with_stores = lookup_join(
        lines, stores.select("store_id", "city", "region"), ["store_id"]
    )
    enriched_lines = lookup_join(
        lines_with_stores,
        menu_items.select("item_id", "item_name", "category"),
        ["item_id"],
    )
    return enriched_lines.select(
        *lines.columns, "city", "region", "item_name", "category"
    )


def refreshing_enrichment_job(dimensions: Dimensions, lines: DataFrame) -> TransformJob:
    """Build a job that appends enriched lines, reloading the dimensions for each micro-batch."""

    def enrich_batch(batch: DataFrame) -> DataFrame:
        return enrich_lines(
            batch, dimensions.stores.read(), dimensions.menu_items.read()
        )

    return TransformJob(dimensions.workspace, ENRICHED_LINES_TABLE, lines, enrich_batch)


def gold_enriched_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed order line with its city, region, item name and category.

    The dimensions are read once, at startup. Enrichment never adds or removes a line.
    """
    archive = Archive(spark, data_dir)
    lines = explode_order_lines(
        archive.stream("order_events"), *_LINEAGE_COLUMNS
    ).select(
        "file_name",
        "line_no",
        "item_no",
        "order_id",
        "store_id",
        "event_time",
        "order_date",
        "item_id",
        "qty",
        "unit_price",
        "line_amount",
    )
    enriched_lines = enrich_lines(
        lines, archive.read("stores"), archive.read("menu_items")
    )
    job = AppendJob(
        archive.workspace("order_events"), ENRICHED_LINES_TABLE, enriched_lines
    )
    job.run_pass()
    return job.table.read()


def enriched_lines_refreshed_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines enriched from a store dimension that is refreshed between passes.

    Before each 8-hour pass, that interval's store changes are merged into the dimension.
    Previously written lines keep their original city and region.
    """
    archive = Archive(spark, data_dir)
    dimensions = Dimensions(archive.workspace("order_events"))
    dimensions.replace_stores(archive.read("stores"))
    pass_start = time_bucket_start("landed_at", BACKFILL_INTERVAL).alias("pass_start")
    with (
        archive.replay("store_changes", arrival="changed_at") as changes,
        archive.replay(
            "order_events", [*_LINEAGE_COLUMNS, "order_ts", "items"]
        ) as orders,
    ):
        merge_job = StoreChangeJob(dimensions, changes.stream())
        enrichment_job = refreshing_enrichment_job(
            dimensions,
            explode_order_lines(orders.stream(), *_LINEAGE_COLUMNS, pass_start),
        )
        for delivery in replay_in_lockstep(changes, orders):
            merge_job.run_pass(delivery)
            enrichment_job.run_pass(delivery)
    return enrichment_job.table.read().select(
        "file_name",
        "line_no",
        "item_no",
        "order_id",
        "store_id",
        "item_id",
        "line_amount",
        "pass_start",
        "city",
        "region",
    )
