"""Bridge and broker diagnostics derived from landed offsets."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null
from tillstream.functions.times import MINUTE, time_bucket_start, millis_between
from tillstream.operators.scans import with_previous_max
from tillstream.plans.messages import union_orders_and_payments
from tillstream.schemas import DELIVERY
from tillstream.settings import WATERMARK_DELAY
from tillstream.sources.archive import Archive

RECORD_KEY = ("topic", "partition_no", "offset_no")


def summarize_flushes(landed_rows: DataFrame) -> DataFrame:
    """Return one row per topic, file and partition, with its offset range and file-level totals."""
    file_window = Window.partitionBy("topic", "file_name")
    return landed_rows.groupBy("topic", "file_name", "partition_no").agg(
        F.count("*").alias("record_count"),
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        F.sum(F.count("*")).over(file_window).alias("file_records"),
        F.min(F.min("landed_at")).over(file_window).alias("landed_at"),
    )


def find_offset_gaps(landed_rows: DataFrame) -> DataFrame:
    """Return the ranges of missing offsets between landed offsets in each partition."""
    records = (
        landed_rows.filter(all_not_null(*RECORD_KEY))
        .groupBy(*RECORD_KEY)
        .agg(F.min("landed_at").alias("landed_at"))
    )
    offset = F.col("offset_no")
    previous_offset = F.col("below.offset_no")
    return (
        with_previous_max(
            records,
            "below",
            F.struct(offset, "landed_at"),
            ["topic", "partition_no"],
            "offset_no",
        )
        .filter(offset > previous_offset + 1)
        .select(
            "topic",
            "partition_no",
            (previous_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - previous_offset - 1).alias("missing_count"),
            F.col("below.landed_at").alias("landed_before"),
            F.col("landed_at").alias("landed_after"),
        )
    )


def measure_out_of_order_events(
    order_rows: DataFrame, watermark_delay: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Measure, per partition, how often and how far event time lags the max at lower offsets."""
    records = (
        order_rows.filter(all_not_null("partition_no", "offset_no", "order_ts"))
        .groupBy("partition_no", "offset_no")
        .agg(F.min("order_ts").alias("order_ts"))
    )
    order_ts = F.col("order_ts")
    previous_max_ts = F.col("newest")
    return (
        with_previous_max(records, "newest", order_ts, ["partition_no"], "offset_no")
        .groupBy("partition_no")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(order_ts < previous_max_ts).alias("out_of_order"),
            F.count_if(order_ts + watermark_delay <= previous_max_ts).alias(
                "beyond_delay"
            ),
            F.max(
                F.greatest(millis_between(order_ts, previous_max_ts), F.lit(0))
            ).alias("max_behind_ms"),
        )
    )


def compute_backlog_per_minute(landed_rows: DataFrame) -> DataFrame:
    """Count records produced and first landed per topic and minute, with the running backlog."""
    records = (
        landed_rows.filter(all_not_null(*RECORD_KEY, "produced_at"))
        .groupBy(*RECORD_KEY)
        .agg(
            time_bucket_start(F.min("produced_at"), MINUTE).alias("produced"),
            time_bucket_start(F.min("landed_at"), MINUTE).alias("landed"),
        )
    )
    # The running sum is over per-minute aggregates, not individual records.
    cumulative_window = Window.partitionBy("topic").orderBy("minute_start")
    return (
        records.unpivot("topic", ["produced", "landed"], "step", "minute_start")
        .groupBy("topic", "minute_start")
        .agg(
            *(
                F.count_if(F.col("step") == step).alias(step)
                for step in ("produced", "landed")
            )
        )
        .withColumn(
            "backlog",
            F.sum(F.col("produced") - F.col("landed")).over(cumulative_window),
        )
    )


def read_landed_rows(archive: Archive) -> DataFrame:
    """Read the delivery fields and `topic` of every landed order and payment row."""
    orders = archive.read("order_events")
    payments = archive.read("payment_events")
    return union_orders_and_payments(orders, payments, *DELIVERY.names)


def flush_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the bridge's flush log from the landed rows.

    A replayed record is counted in every file that contains it, so the log covers all landed rows.
    """
    return summarize_flushes(read_landed_rows(Archive(spark, data_dir)))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges that never landed, violating at-least-once delivery."""
    return find_offset_gaps(read_landed_rows(Archive(spark, data_dir)))


def partition_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-order event times within each partition of the order topic.

    The broker guarantees only offset order. This shows how much watermark delay is needed even
    with a single partition.
    """
    return measure_out_of_order_events(Archive(spark, data_dir).read("order_events"))


def bridge_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute backlog of records produced but not yet landed by the bridge."""
    return compute_backlog_per_minute(read_landed_rows(Archive(spark, data_dir)))
