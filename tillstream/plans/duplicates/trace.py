"""Trace an order by id, reporting the landing file and outcome of each copy."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.times import millis_between
from tillstream.operators.joins import lookup_join
from tillstream.operators.windows import union_by_window_type, explode_windows
from tillstream.plans.duplicates.removal import backfill_silver_orders
from tillstream.plans.lateness.timeline import build_pass_timeline, with_pass_watermark
from tillstream.plans.messages import ARRIVAL_ORDER_COLUMNS, filter_valid_orders
from tillstream.plans.revenue.store_windows import SLIDING, TUMBLING
from tillstream.settings import WATERMARK_DELAY
from tillstream.sources.archive import BACKFILL_INTERVAL, Archive
from tillstream.storage.workspace import materialize

_TRACE_COLUMNS = (
    "order_id",
    "file_name",
    "line_no",
    "store_id",
    "order_ts",
    "landed_at",
)


def trace_orders(
    landed_df: DataFrame,
    silver_df: DataFrame,
    order_ids: Sequence[str],
    pass_interval: timedelta = BACKFILL_INTERVAL,
    delay: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Return each landed row for `order_ids`, once per revenue window containing its event time.

    Assuming one pass per `pass_interval`, `fate` is `LATE`, `KEPT` (an id's first on-time row) or
    `DUPLICATE`. `in_silver` is looked up in `silver_df`. Both scans are filtered by `order_ids`,
    and unknown ids produce no rows.
    """
    is_requested = F.col("order_id").isin(list(order_ids))
    valid_df = filter_valid_orders(landed_df).select(*_TRACE_COLUMNS)
    watermarked_df = with_pass_watermark(
        valid_df.filter(is_requested),
        build_pass_timeline(valid_df, pass_interval),
        pass_interval,
        delay,
    )
    arrival = F.struct(*ARRIVAL_ORDER_COLUMNS)
    order_status_df = materialize(
        watermarked_df.filter(~F.col("late"))
        .select("order_id", arrival.alias("arrival"))
        .unionByName(
            silver_df.filter(is_requested).select("order_id"), allowMissingColumns=True
        )
        .groupBy("order_id")
        .agg(
            F.min("arrival").alias("first_timely"),
            F.bool_or(F.isnull("arrival")).alias("found"),
        )
    )
    outcome = F.when(F.col("late"), "LATE").when(
        arrival == F.col("first_timely"), "KEPT"
    )
    trace_df = lookup_join(watermarked_df, order_status_df, ["order_id"]).select(
        *_TRACE_COLUMNS,
        millis_between("order_ts", "landed_at").alias("lag_ms"),
        "cutoff",
        outcome.otherwise("DUPLICATE").alias("fate"),
        F.coalesce("found", F.lit(False)).alias("in_silver"),
    )
    windowed_dfs = {
        window: explode_windows(trace_df, "order_ts", window)
        for window in (TUMBLING, SLIDING)
    }
    return union_by_window_type(windowed_dfs).select(
        *trace_df.columns, "window_type", "window_start", "window_end"
    )


def find_outlier_order_ids(landed_df: DataFrame) -> list[str]:
    """Return the id with the most rows and the id with the highest lag, breaking ties by lowest id."""
    order_stats_df = (
        filter_valid_orders(landed_df)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("rows"),
            F.max(millis_between("order_ts", "landed_at")).alias("lag"),
        )
    )
    outlier_exprs = (
        F.min(F.struct(-F.col(metric), "order_id"))["order_id"]
        for metric in ("rows", "lag")
    )
    return [
        order_id
        for order_id in order_stats_df.agg(*outlier_exprs).first()
        if order_id is not None
    ]


def order_trace(
    spark: SparkSession, data_dir: str, order_id: str = "QO-1000000412"
) -> DataFrame:
    """Trace the given order, the most duplicated order, and the order with the highest lag."""
    archive = Archive(spark, data_dir)
    landed_df = archive.read("order_events")
    silver_df = backfill_silver_orders(archive, "order_id", "order_ts")
    return trace_orders(
        landed_df, silver_df, [order_id, *find_outlier_order_ids(landed_df)]
    )
