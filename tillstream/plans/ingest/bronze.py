"""Ingest JSON messages into bronze tables, from landing files or directly from the topics.

Bronze keeps duplicates and late rows. It rejects only messages that no downstream job could use:
those missing an order id or an event time.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.json_messages import (
    parse_raw_fields,
    cast_fields,
    decode_utf8,
)
from tillstream.functions.times import parse_iso_instant
from tillstream.operators.projections import with_column_computed_once
from tillstream.schemas import MESSAGE_KINDS, ORDERS, PAYMENTS, MessageKind
from tillstream.sources.archive import Archive
from tillstream.storage.tables import BatchTable
from tillstream.storage.workspace import Workspace
from tillstream.streaming.jobs import QuarantineJob
from tillstream.streaming.passes import run_jobs_in_parallel

TOPIC_POSITION_COLUMNS = ("topic", "partition_no", "offset_no", "produced_at")


def parse_and_validate_messages(
    df: DataFrame, json_col: Column, kind: MessageKind, quoted_numbers: bool = False
) -> DataFrame:
    """Parse `json_col` and add the message fields, `event_time`, `ingested_at` and `reason`.

    `reason` holds the rejection reason, or null for a valid message.
    """
    raw_fields = F.col("raw")
    event_time = parse_iso_instant(raw_fields[kind.time_field])
    rejection_reason = (
        F.when(json_col.rlike(r"^[ \t]*\z"), "BLANK")
        .when(raw_fields.isNull(), "NOT_AN_OBJECT")
        .when(raw_fields["order_id"].isNull(), "NO_ORDER_ID")
        .when(raw_fields[kind.time_field].isNull(), "NO_TIME")
        .when(event_time.isNull(), "BAD_TIME")
    )
    return with_column_computed_once(
        df, "raw", parse_raw_fields(json_col, kind.schema)
    ).select(
        *df.columns,
        *cast_fields(raw_fields, kind.schema, quoted_numbers),
        event_time.alias("event_time"),
        F.current_timestamp().alias("ingested_at"),
        rejection_reason.alias("reason"),
    )


def bronze_lines_job(
    workspace: Workspace, lines_df: DataFrame, kind: MessageKind, *passthrough_cols: str
) -> QuarantineJob:
    """Build a job that loads `bronze_orders` or `bronze_payments` from its landing folder.

    `lines_df` is a stream from the `landing_lines` table or `LandingArea.stream_lines`. Files may
    be edited or exported by hand, so quoted numbers are parsed as numbers. `passthrough_cols` are
    copied from the input to the bronze table.
    """
    folder_lines_df = lines_df.filter(F.col("folder") == kind.name)
    return QuarantineJob(
        workspace,
        _get_table_name(kind),
        parse_and_validate_messages(
            folder_lines_df, F.col("line_text"), kind, quoted_numbers=True
        ),
        accepted=[
            "file_name",
            "line_no",
            *passthrough_cols,
            *_get_message_columns(kind),
        ],
        rejected=["file_name", "line_no", "folder", "line_text"],
    )


def bronze_topic_job(
    workspace: Workspace, records_df: DataFrame, kind: MessageKind
) -> QuarantineJob:
    """Build a job that loads `bronze_orders` or `bronze_payments` from its topic.

    Each offset is ingested exactly once. `records_df` is a stream from the `topic_records` table
    or `Broker.stream`.
    """
    topic_records_df = records_df.filter(F.col("topic") == kind.name)
    return QuarantineJob(
        workspace,
        _get_table_name(kind),
        parse_and_validate_messages(
            topic_records_df, decode_utf8(F.col("record_value")), kind
        ),
        accepted=[*TOPIC_POSITION_COLUMNS, *_get_message_columns(kind)],
        rejected=records_df.columns,
    )


def get_bronze_table(workspace: Workspace, kind: MessageKind) -> BatchTable:
    """Return a workspace's bronze table with only the message fields, regardless of its source."""
    return BatchTable(workspace, _get_table_name(kind), kind.schema)


def read_quarantined_rows(*jobs: QuarantineJob) -> DataFrame:
    """Return the union of the rows quarantined by bronze jobs that share a source."""
    return reduce(DataFrame.unionByName, (job.quarantine.read() for job in jobs))


def _get_table_name(kind: MessageKind) -> str:
    return f"bronze_{kind.name}"


def _get_message_columns(kind: MessageKind) -> list[str]:
    return [*kind.schema.names, "event_time", "ingested_at"]


def _ingest_lines(
    spark: SparkSession, data_dir: str, *kinds: MessageKind
) -> list[QuarantineJob]:
    archive = Archive(spark, data_dir)
    workspace = archive.workspace("landing_lines")
    jobs = [
        bronze_lines_job(workspace, archive.stream("landing_lines"), kind)
        for kind in kinds
    ]
    run_jobs_in_parallel(*jobs)
    return jobs


def bronze_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed orders and return the bronze table, with source file and ingestion time."""
    (job,) = _ingest_lines(spark, data_dir, ORDERS)
    return job.table.read()


def bronze_payments_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed payments and return the bronze table, with source file and ingestion time."""
    (job,) = _ingest_lines(spark, data_dir, PAYMENTS)
    return job.table.read()


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing lines quarantined during bronze ingestion, with their rejection reason.

    The reason is the first match of `BLANK`, `NOT_AN_OBJECT`, `NO_ORDER_ID`, `NO_TIME`, `BAD_TIME`.
    """
    return read_quarantined_rows(*_ingest_lines(spark, data_dir, *MESSAGE_KINDS))


def direct_topic_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both bronze tables directly from the topics and return their union.

    Spark stores the offsets in its checkpoint, so unlike the bridge this introduces no duplicates.
    `amount` is an order's total or a payment's amount.
    """
    archive = Archive(spark, data_dir)
    workspace = archive.workspace("topic_records")
    orders_job = bronze_topic_job(workspace, archive.stream("topic_records"), ORDERS)
    payments_job = bronze_topic_job(
        workspace, archive.stream("topic_records"), PAYMENTS
    )
    run_jobs_in_parallel(orders_job, payments_job)
    common_cols = [*TOPIC_POSITION_COLUMNS, "order_id", "event_time"]
    return (
        orders_job.table.read()
        .select(*common_cols, F.col("order_total").alias("amount"), "store_id")
        .unionByName(
            payments_job.table.read().select(*common_cols, "amount", "status"),
            allowMissingColumns=True,
        )
    )
