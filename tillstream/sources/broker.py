"""Kafka streaming source. Requires the `spark-sql-kafka-0-10` package."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"


@dataclass(frozen=True)
class Broker:
    """Kafka connection settings. The caller always supplies the bootstrap servers and credentials.

    With a username and password, the connection uses SASL/PLAIN over TLS. `options` override the
    generated Kafka source options, so they can configure any other authentication mechanism.
    """

    servers: str
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if not self.servers:
            raise ValueError("a broker needs at least one host:port address")
        if (self.username is None) != (self.password is None):
            raise ValueError("give both a username and a password, or neither")

    def source_options(
        self,
        topics: Sequence[str],
        starting_offsets: str = "earliest",
        max_records: int | None = None,
    ) -> dict[str, str]:
        """Build the Spark Kafka source options for `topics`.

        `starting_offsets` applies only to a job without a checkpoint. `max_records` limits the size
        of each micro-batch so that a backlog is processed incrementally.
        """
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": starting_offsets,
        }
        if max_records is not None:
            options["maxOffsetsPerTrigger"] = str(max_records)
        if self.username is not None:
            credentials = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
            options["kafka.security.protocol"] = "SASL_SSL"
            options["kafka.sasl.mechanism"] = "PLAIN"
            options["kafka.sasl.jaas.config"] = (
                f"{_PLAIN_LOGIN_MODULE} required {credentials};"
            )
        return options | dict(self.options)

    def stream(
        self,
        spark: SparkSession,
        topics: Sequence[str],
        starting_offsets: str = "earliest",
        max_records: int | None = None,
    ) -> DataFrame:
        """Subscribe to `topics` and return a stream with the `topic_records` table schema."""
        options = self.source_options(topics, starting_offsets, max_records)
        return to_topic_records(
            spark.readStream.format("kafka").options(**options).load()
        )


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Map Spark's Kafka source columns to the `topic_records` schema used by the jobs."""
    return kafka_df.select(
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("produced_at"),
        "topic",
    )


def _quote_jaas_value(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
