"""Message key distribution and skew across topic partitions.

The broker guarantees ordering only within a partition, and each partition has one consumer. A key
that spans partitions therefore loses its ordering, and a hot key limits consumer scaling.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.money import sum_count
from tillstream.sources.archive import Archive


def compute_key_distribution(records: DataFrame) -> DataFrame:
    """Summarize each partition's topic share, key count, hottest key and cross-partition keys."""
    has_key = F.col("record_key").isNotNull()
    key_window = Window.partitionBy("topic", "record_key")
    topic_window = Window.partitionBy("topic")
    return (
        records.groupBy("topic", "record_key", "partition_no")
        .agg(F.count("*").alias("records"))
        .withColumn("partitions", F.count("*").over(key_window))
        .groupBy("topic", "partition_no")
        .agg(
            F.sum("records").alias("record_count"),
            (F.sum("records") / F.sum(F.sum("records")).over(topic_window)).alias(
                "topic_share"
            ),
            sum_count("records", ~has_key).alias("keyless_records"),
            F.count_if(has_key).alias("key_count"),
            F.count_if(has_key & (F.col("partitions") > 1)).alias("scattered_keys"),
            F.max(F.when(has_key, F.col("records"))).alias("hottest_key_records"),
        )
    )


def partition_key_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's partition skew and whether any keys span multiple partitions."""
    return compute_key_distribution(Archive(spark, data_dir).read("topic_records"))
