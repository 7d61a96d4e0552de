"""Ingest Avro order messages with multiple schema versions into a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillstream.functions.avro import decode_avro
from tillstream.schemas import TIMESTAMP, LONG, MONEY, STRING, struct
from tillstream.sources.archive import Archive
from tillstream.storage.workspace import Workspace
from tillstream.streaming.jobs import QuarantineJob

AVRO_TOPIC = "orders_avro"

# The union of the fields in all schema versions, each with its widest type.
COMMON_ORDER_SCHEMA = struct(
    order_id=STRING,
    store_id=STRING,
    channel=STRING,
    payment_method=STRING,
    order_ts=TIMESTAMP,
    currency=STRING,
    order_total=MONEY,
    coupon_code=STRING,
    items=ArrayType(struct(item_id=STRING, qty=LONG, unit_price=MONEY)),
)

# Wire format header: a zero magic byte, then the 4-byte big-endian writer schema id.
_HEADER_BYTES = 5

# Limit the total size of the writer schemas, since they are serialized with every task.
_MAX_SCHEMA_BYTES = 64 << 20


def parse_and_validate_avro_orders(
    records_df: DataFrame, writer_schemas_df: DataFrame
) -> DataFrame:
    """Add `schema_id`, the `COMMON_ORDER_SCHEMA` fields, and a `reason` if decoding fails."""
    schemas_by_id = _collect_schemas_by_id(writer_schemas_df)
    value = F.col("record_value")
    has_valid_header = (F.octet_length(value) >= _HEADER_BYTES) & (
        F.substring(value, 1, 1) == F.lit(b"\0")
    )
    schema_id = F.when(
        has_valid_header, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast(LONG)
    )
    payload = F.substr(value, F.lit(_HEADER_BYTES + 1))
    rejection_reason = (
        F.when(value.isNull(), "NO_VALUE")
        .when(F.col("schema_id").isNull(), "BAD_HEADER")
        .when(~F.col("schema_id").isin(list(schemas_by_id)), "UNKNOWN_SCHEMA")
        .when(F.col("order").isNull(), "BAD_BODY")
    )
    return (
        records_df.withColumn("schema_id", schema_id)
        .withColumn(
            "order",
            decode_avro(
                payload, F.col("schema_id"), schemas_by_id, COMMON_ORDER_SCHEMA
            ),
        )
        .select(
            *records_df.columns,
            "schema_id",
            "order.*",
            rejection_reason.alias("reason"),
        )
    )


def _collect_schemas_by_id(writer_schemas_df: DataFrame) -> dict[int, str]:
    size = (
        writer_schemas_df.agg(F.sum(F.octet_length("schema_json") + 8)).first()[0] or 0
    )
    if size > _MAX_SCHEMA_BYTES:
        raise ValueError(
            f"the writer schemas take {size} bytes: pass only those of the topic"
        )
    return dict(writer_schemas_df.select("schema_id", "schema_json").collect())


def bronze_avro_job(
    workspace: Workspace, records_df: DataFrame, writer_schemas_df: DataFrame
) -> QuarantineJob:
    """Build a job that loads `bronze_orders_avro` from its topic, each offset exactly once."""
    return QuarantineJob(
        workspace,
        f"bronze_{AVRO_TOPIC}",
        parse_and_validate_avro_orders(
            records_df.filter(F.col("topic") == AVRO_TOPIC), writer_schemas_df
        ),
        accepted=["partition_no", "offset_no", "schema_id", *COMMON_ORDER_SCHEMA.names],
        rejected=records_df.columns,
    )


def avro_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest Avro orders of all schema versions and return the bronze table.

    Fields are matched by name, and are null where a version lacks them. Records that cannot be
    decoded are quarantined.
    """
    archive = Archive(spark, data_dir)
    job = bronze_avro_job(
        archive.workspace("topic_records"),
        archive.stream("topic_records"),
        archive.read("message_schemas"),
    )
    job.run_pass()
    return job.table.read()
