"""Audit how the watermark affected each row and window under the live schedule.

Late rows are dropped silently, so these analyses reconstruct the outcomes from the landed history.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import sum_count
from tillstream.functions.times import MINUTE, time_bucket_start, millis_between
from tillstream.plans.lateness.timeline import (
    build_join_timeline,
    build_pass_timeline,
    with_first_pass_reaching,
    with_pass_watermark,
)
from tillstream.plans.messages import filter_valid_orders, filter_valid_payments
from tillstream.settings import WATERMARK_DELAY, SCHEDULE_INTERVAL
from tillstream.sources.archive import Archive
from tillstream.storage.workspace import materialize


def classify_lateness(
    rows: DataFrame,
    interval: timedelta = SCHEDULE_INTERVAL,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Label each order row `ON_TIME`, `LATE_INSIDE` (within the watermark) or `LATE_OUTSIDE`."""
    orders = filter_valid_orders(rows)
    window_start = time_bucket_start("order_ts", MINUTE)
    lateness = (
        F.when(F.col("late"), "LATE_OUTSIDE")
        .when(F.col("order_ts") < F.col("cutoff") + delay, "LATE_INSIDE")
        .otherwise("ON_TIME")
    )
    return with_pass_watermark(
        orders, build_pass_timeline(orders, interval), interval, delay
    ).select(
        "file_name",
        "line_no",
        "order_id",
        "pass_start",
        "cutoff",
        millis_between("order_ts", "landed_at").alias("lag_ms"),
        window_start.alias("window_start"),
        lateness.alias("lateness"),
        F.coalesce(window_start + MINUTE <= F.col("cutoff"), F.lit(False)).alias(
            "window_closed"
        ),
    )


def summarize_window_finalization(
    rows: DataFrame,
    interval: timedelta = SCHEDULE_INTERVAL,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Return each non-empty 1-minute window's closing pass and row counts before and after it."""
    arrivals = materialize(
        filter_valid_orders(rows)
        .groupBy(
            time_bucket_start("order_ts", MINUTE).alias("window_start"),
            time_bucket_start("landed_at", interval).alias("landing_pass"),
        )
        .agg(F.count("*").alias("row_count"), F.max("order_ts").alias("order_ts"))
    )
    timeline = build_pass_timeline(arrivals, interval, "landing_pass")
    window_end = F.col("window_start") + MINUTE
    closing_pass = F.col("closing_pass")
    wait_seconds = F.unix_seconds(closing_pass + interval) - F.unix_seconds(window_end)
    arrived_after_close = F.coalesce(F.col("landing_pass") > closing_pass, F.lit(False))
    return (
        with_first_pass_reaching(
            arrivals,
            "closing_pass",
            window_end + delay,
            timeline,
            F.col("newest"),
            interval,
        )
        .groupBy("window_start", "closing_pass", wait_seconds.alias("wait_seconds"))
        .agg(
            sum_count("row_count", ~arrived_after_close).alias("rows_before"),
            sum_count("row_count", arrived_after_close).alias("rows_after"),
        )
    )


def late_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each order row as on time, late within the watermark, or late beyond it.

    Passes follow the live 2-minute schedule. `window_closed` indicates whether the row's 1-minute
    window had already been written.
    """
    return classify_lateness(Archive(spark, data_dir).read("order_events"))


def late_cutoff_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermarks of the order stream, payment stream and their join after every pass.

    Watermarks never decrease. The join uses the minimum of the two input watermarks, so a stalled
    stream blocks all detection of unpaid orders.
    """
    archive = Archive(spark, data_dir)
    orders = filter_valid_orders(archive.read("order_events"))
    payments = filter_valid_payments(archive.read("payment_events"))
    return build_join_timeline(orders, payments, SCHEDULE_INTERVAL, WATERMARK_DELAY)


def window_closing_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pass that finalized each 1-minute window and how many rows arrived after it."""
    return summarize_window_finalization(Archive(spark, data_dir).read("order_events"))
