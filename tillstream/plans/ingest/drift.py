"""Schema drift detection: compare incoming messages with the declared schemas."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.json_messages import infer_field_types
from tillstream.schemas import MESSAGE_KINDS, MESSAGE_TOPICS
from tillstream.sources.archive import Archive


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Profile top-level JSON fields by folder, field name and type.

    Reports the line count, first and last landing time, and whether the field is declared.
    Ingestion ignores unknown fields and nulls out mismatched types, so drift surfaces here instead.
    """
    is_declared = reduce(
        or_,
        (
            (F.col("folder") == kind.name) & F.col("field_name").isin(kind.schema.names)
            for kind in MESSAGE_KINDS
        ),
    )
    return (
        lines.filter(F.col("folder").isin(*MESSAGE_TOPICS))
        .select("folder", "landed_at", F.inline(infer_field_types(F.col("line_text"))))
        .groupBy("folder", "field_name", "json_type")
        .agg(
            F.count("*").alias("line_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("declared", is_declared)
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types found in landed lines against the declared schemas."""
    return profile_json_fields(Archive(spark, data_dir).read("landing_lines"))
