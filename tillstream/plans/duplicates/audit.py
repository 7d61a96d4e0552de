"""Audit duplicate orders: their counts, their causes, and how they were dropped.

The first row of each group is found with an aggregation and a join, because ranking with a window
function would sort all copies of an order in a single task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null
from tillstream.functions.money import sum_money
from tillstream.functions.times import MINUTE, time_bucket_start, millis_between
from tillstream.operators.joins import lookup_join
from tillstream.plans.lateness.timeline import build_pass_timeline, with_pass_watermark
from tillstream.plans.messages import (
    ARRIVAL_ORDER_COLUMNS,
    DIGEST_COLUMN,
    get_first_orders,
    hash_order,
    filter_valid_orders,
)
from tillstream.settings import WATERMARK_DELAY, SCHEDULE_INTERVAL
from tillstream.sources.archive import Archive
from tillstream.storage.workspace import materialize


def count_duplicates_per_minute(orders_df: DataFrame) -> DataFrame:
    """Return per-minute counts and order totals, before and after deduplication by order id."""
    valid_df = filter_valid_orders(orders_df).select(
        "order_ts", "order_total", F.lit(False).alias("original")
    )
    originals_df = get_first_orders(orders_df, "order_total").select(
        "order_ts", "order_total", F.lit(True)
    )
    is_original = F.col("original")
    return (
        valid_df.unionAll(originals_df)
        .groupBy(time_bucket_start("order_ts", MINUTE).alias("window_start"))
        .agg(
            F.count_if(~is_original).alias("row_count"),
            F.count_if(is_original).alias("order_count"),
            (F.count_if(~is_original) - F.count_if(is_original)).alias(
                "duplicate_count"
            ),
            sum_money("order_total", ~is_original).alias("raw_total"),
            sum_money("order_total", is_original).alias("deduped_total"),
        )
    )


def classify_duplicate_causes(orders_df: DataFrame) -> DataFrame:
    """Return each duplicate order row with its cause and a reference to the original row.

    A repeated offset is a `BRIDGE` replay, and a new offset is an `APPLICATION` resend. Once a row
    for that order id has arrived without an offset, the latter is classified as `AMBIGUOUS`.
    """
    record_key = ["order_id", "partition_no", "offset_no"]
    arrival = F.col("arrival")
    first_arrival = F.col("original")
    arrivals_df = orders_df.filter(all_not_null("order_id")).withColumn(
        "arrival", F.struct(*ARRIVAL_ORDER_COLUMNS)
    )
    duplicate_ids_df = _repeated(
        arrivals_df,
        ["order_id"],
        F.min(arrival).alias("original"),
        F.min(F.when(~all_not_null(*record_key), arrival)).alias(
            "first_without_offset"
        ),
    )
    # Restrict the remaining steps to order ids that have duplicates.
    copies_df = materialize(
        lookup_join(arrivals_df, duplicate_ids_df, ["order_id"], "inner").select(
            *record_key, arrival, first_arrival, "first_without_offset", hash_order()
        )
    )
    replayed_df = _repeated(
        copies_df.filter(all_not_null(*record_key)),
        record_key,
        F.min(arrival).alias("first_at_offset"),
    )
    originals_df = copies_df.filter(arrival == first_arrival).select(
        "order_id", F.col(DIGEST_COLUMN).alias("original_digest")
    )
    duplicates_df = lookup_join(
        copies_df.filter(arrival > first_arrival), replayed_df, record_key
    )
    cause = (
        F.when(arrival > F.col("first_at_offset"), "BRIDGE")
        .when(arrival >= F.col("first_without_offset"), "AMBIGUOUS")
        .otherwise("APPLICATION")
    )
    return lookup_join(duplicates_df, originals_df, ["order_id"]).select(
        "arrival.file_name",
        "arrival.line_no",
        "order_id",
        F.col("original.file_name").alias("original_file_name"),
        F.col("original.line_no").alias("original_line_no"),
        millis_between("original.landed_at", "arrival.landed_at").alias("delay_ms"),
        (F.col(DIGEST_COLUMN) == F.col("original_digest")).alias("same_message"),
        cause.alias("cause"),
    )


def classify_resend_outcomes(
    orders_df: DataFrame,
    pass_interval: timedelta = SCHEDULE_INTERVAL,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Classify each duplicate order id and timestamp as dropped by dedup state or the watermark.

    The two are indistinguishable in the output. State expiry never lets an identical resend
    through, because by then the watermark already drops it as late.
    """
    valid_df = filter_valid_orders(orders_df).select(
        "order_id", "order_ts", *ARRIVAL_ORDER_COLUMNS
    )
    watermarked_df = with_pass_watermark(
        valid_df, build_pass_timeline(valid_df, pass_interval), pass_interval, delay
    )
    # The watermark never decreases, so the first copy is late only if all copies are.
    originals_df = _repeated(
        watermarked_df,
        ["order_id", "order_ts"],
        F.min(F.struct(*ARRIVAL_ORDER_COLUMNS)).alias("first_arrival"),
        F.bool_and("late").alias("original_late"),
    )
    outcome = (
        F.when(F.col("original_late"), "ORIGINAL_LATE")
        .when(~F.col("late"), "REMEMBERED")
        .when(F.col("cutoff") >= F.col("order_ts") + delay, "LATE_AFTER_EXPIRY")
        .otherwise("LATE_BEFORE_EXPIRY")
    )
    return (
        lookup_join(watermarked_df, originals_df, ["order_id", "order_ts"], "inner")
        .filter(F.struct(*ARRIVAL_ORDER_COLUMNS) > F.col("first_arrival"))
        .select("file_name", "line_no", "order_id", "cutoff", outcome.alias("fate"))
    )


def _repeated(df: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Compute `aggregates` for keys that have more than one row."""
    aggregated_df = df.groupBy(*keys).agg(F.count("*").alias("copies"), *aggregates)
    return materialize(aggregated_df.filter(F.col("copies") > 1).drop("copies"))


def duplicate_counts_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and totals per one-minute window, before and after deduplication."""
    return count_duplicates_per_minute(Archive(spark, data_dir).read("order_events"))


def duplicate_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each duplicate order row to the application or the bridge."""
    return classify_duplicate_causes(Archive(spark, data_dir).read("order_events"))


def duplicate_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether dedup state or the watermark dropped each identical resend."""
    return classify_resend_outcomes(Archive(spark, data_dir).read("order_events"))
