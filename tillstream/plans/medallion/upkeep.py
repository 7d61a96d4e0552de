"""Compaction and retention for the bronze table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import money_or_zero, sum_money
from tillstream.functions.times import DAY, HOUR, time_bucket_index, business_date
from tillstream.sources.archive import Archive
from tillstream.storage.maintenance import (
    ROWS_PER_FILE,
    delete_superseded_files,
    compact_table,
)
from tillstream.storage.tables import BatchTable
from tillstream.storage.workspace import materialize


def summarize_daily_storage(bronze: BatchTable, suffix: str) -> DataFrame:
    """Return the row count, `order_total` sum and active data file count per `landing_date`."""
    return (
        bronze.read()
        .groupBy("landing_date", F.input_file_name())
        .agg(F.count("*").alias("rows"), F.sum("order_total").alias("total"))
        .groupBy("landing_date")
        .agg(
            F.sum("rows").alias(f"rows_{suffix}"),
            sum_money("total").alias(f"total_{suffix}"),
            F.count("*").alias(f"files_{suffix}"),
        )
    )


def table_compaction_retention(
    spark: SparkSession,
    data_dir: str,
    keep: timedelta = DAY,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Run maintenance on a bronze table written hourly and report the effect per date partition.

    The latest day stays open, days more than `keep` before it expire, and the rest are compacted.
    """
    archive = Archive(spark, data_dir)
    orders = archive.read("order_events").withColumn(
        "landing_date", business_date("landed_at")
    )
    bronze = BatchTable(
        archive.workspace(), "bronze_orders", orders.schema, ["landing_date"]
    )
    bronze.write_many(orders, time_bucket_index("landed_at", HOUR))
    stats_before = materialize(summarize_daily_storage(bronze, "before"))

    actions = compact_table(bronze, rows_per_file, keep)
    delete_superseded_files(bronze)

    action_by_date = F.create_map(
        *(F.lit(text) for entry in actions.items() for text in entry)
    )
    action = action_by_date.cast("map<string,string>")[
        F.col("landing_date").cast("string")
    ]
    return stats_before.join(
        summarize_daily_storage(bronze, "after"), "landing_date", "left"
    ).select(
        "landing_date",
        action.alias("action"),
        "rows_before",
        F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
        money_or_zero("total_after").alias("total_after"),
        "files_before",
        F.coalesce("files_after", F.lit(0)).alias("files_after"),
    )
