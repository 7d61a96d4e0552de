"""Per-hop order latency from the till to the silver table."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null, latency_quantiles
from tillstream.functions.times import micros, millis_between
from tillstream.operators.as_of import join_as_of_forward
from tillstream.plans.messages import (
    ARRIVAL_ORDER_COLUMNS,
    union_orders_and_payments,
    get_first_orders,
    filter_valid_orders,
)
from tillstream.schemas import ORDERS, PAYMENTS
from tillstream.sources.archive import Archive

# Maps each hop to its start and end timestamp columns.
HOPS = {
    "send": ("order_ts", "produced_at"),
    "consume": ("produced_at", "consumed_at"),
    "upload": ("consumed_at", "landed_at"),
    "wait": ("landed_at", "started_at"),
    "ingest": ("started_at", "finished_at"),
}
_LATENCY_SPANS = HOPS | {"total": ("order_ts", "finished_at")}

# Wide enough to span a few scheduled runs.
_RUN_BUCKET_WIDTH = timedelta(minutes=10)


def with_ingesting_run(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the id and times of the first successful run that started at or after `landed_at`."""
    successful_runs = runs.filter(
        (F.col("outcome") == "SUCCEEDED") & all_not_null("finished_at")
    )
    return join_as_of_forward(
        rows,
        successful_runs.drop("outcome"),
        F.unix_micros("landed_at"),
        F.unix_micros("started_at"),
        micros(_RUN_BUCKET_WIDTH),
        tie_break=F.col("run_id"),
    )


def compute_hop_latencies(order_rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each order's ingest run and per-hop latency in milliseconds."""
    valid_orders = filter_valid_orders(order_rows).select(
        "order_id", "order_ts", "produced_at", "consumed_at", *ARRIVAL_ORDER_COLUMNS
    )
    orders_with_runs = with_ingesting_run(valid_orders, runs)
    latencies = (
        millis_between(*time_columns).alias(f"{name}_ms")
        for name, time_columns in _LATENCY_SPANS.items()
    )
    max_latency = F.greatest(*(f"{name}_ms" for name in HOPS))
    slowest_hop = F.coalesce(
        *(F.when(F.col(f"{name}_ms") == max_latency, name) for name in HOPS)
    )
    return (
        get_first_orders(orders_with_runs, "run_id", *latencies)
        .drop("order_ts")
        .withColumn("slowest_hop", slowest_hop)
    )


def compute_hop_percentiles(hop_latencies: DataFrame) -> DataFrame:
    """Return per-hop and end-to-end min, max and percentiles of `compute_hop_latencies` output."""
    return (
        hop_latencies.select(
            *(F.col(f"{name}_ms").alias(name) for name in _LATENCY_SPANS)
        )
        .unpivot([], list(_LATENCY_SPANS), "hop", "ms")
        .filter(all_not_null("ms"))
        .groupBy("hop")
        .agg(
            F.count("*").alias("order_count"),
            F.min("ms").alias("min_ms"),
            F.max("ms").alias("max_ms"),
            *latency_quantiles("ms"),
        )
    )


def compute_run_workloads(
    order_rows: DataFrame, payment_rows: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the ingested row counts and the longest row wait time for each scheduled run.

    Failed and skipped runs ingest nothing, so their rows count towards the next successful run.
    """
    topic = F.col("topic")
    run_metrics = (
        with_ingesting_run(
            union_orders_and_payments(order_rows, payment_rows, "landed_at"), runs
        )
        .groupBy("run_id")
        .agg(
            F.count_if(topic == ORDERS.name).alias("order_rows"),
            F.count_if(topic == PAYMENTS.name).alias("payment_rows"),
            F.max(millis_between("landed_at", "started_at")).alias("longest_wait_ms"),
        )
    )
    duration = millis_between("started_at", "finished_at").alias("duration_ms")
    return (
        runs.select("run_id", "started_at", "outcome", duration)
        .join(run_metrics, "run_id", "left")
        .fillna(0, ["order_rows", "payment_rows"])
    )


def hop_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's hop latencies from till to silver table, and its slowest hop.

    A latency is null if either timestamp is missing, and can be negative if a till's clock is ahead.
    """
    archive = Archive(spark, data_dir)
    return compute_hop_latencies(
        archive.read("order_events"), archive.read("ingest_runs")
    )


def hop_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hop's latency range and percentiles to identify the end-to-end bottleneck."""
    return compute_hop_percentiles(hop_latency(spark, data_dir))


def ingest_run_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled job's run history with ingested row counts."""
    archive = Archive(spark, data_dir)
    return compute_run_workloads(
        archive.read("order_events"),
        archive.read("payment_events"),
        archive.read("ingest_runs"),
    )
