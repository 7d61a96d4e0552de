"""Detect bridge crash loops by grouping files that share replayed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null
from tillstream.operators.components import connected_components
from tillstream.operators.joins import lookup_join
from tillstream.plans.delivery.offsets import RECORD_KEY, read_landed_rows
from tillstream.sources.archive import Archive
from tillstream.storage.workspace import materialize


def find_incidents(landed_rows: DataFrame) -> DataFrame:
    """Return one row per connected component of files that share records.

    Each file containing a record is linked to that record's first file. This gives the same
    components as linking the files pairwise, with only one edge per row.
    """
    valid_rows = landed_rows.filter(all_not_null(*RECORD_KEY)).select(
        *RECORD_KEY, "file_name", "landed_at"
    )
    replayed_records = materialize(
        valid_rows.groupBy(*RECORD_KEY)
        .agg(
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .filter(F.col("first_file") != F.col("last_file"))
        .drop("last_file")
    )
    edges = lookup_join(valid_rows, replayed_records, RECORD_KEY, "inner").select(
        F.struct("topic", "file_name").alias("file"),
        F.struct("topic", F.col("first_file").alias("file_name")).alias("first"),
    )
    components = connected_components(edges, "file", "first").select(
        "node.*", F.col("root.file_name").alias("first_file")
    )
    record_count = F.count_distinct("partition_no", "offset_no")
    return (
        lookup_join(valid_rows, components, ["topic", "file_name"], "inner")
        .groupBy("topic", "first_file")
        .agg(
            F.count_distinct("file_name").alias("file_count"),
            record_count.alias("record_count"),
            (F.count("*") - record_count).alias("extra_rows"),
            F.min("landed_at").alias("started_at"),
            F.max("landed_at").alias("ended_at"),
        )
    )


def replay_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group landing files that share replayed records into incidents."""
    return find_incidents(read_landed_rows(Archive(spark, data_dir)))
