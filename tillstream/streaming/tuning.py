"""Spark settings for individual streaming queries, each of which runs in an isolated session."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import SHUFFLE_PARTITIONS

# The number of state store partitions, if it should differ from the shuffle partition count.
STATE_PARTITIONS_KEY = "spark.tillstream.statePartitions"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
JOIN_STATE_FORMAT_KEY = "spark.sql.streaming.join.stateFormatVersion"

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
_CHECKPOINT_FILE_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"

# Settings required by every streaming query in this library.
REQUIRED_SETTINGS = {
    # The no-data micro-batch at the end of a pass emits the windows that the pass closed.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    # A join has to wait for the slower of its two streams.
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    # A running pass polls for progress updates every second; retain enough to cover that interval.
    "spark.sql.streaming.numRecentProgressUpdates": "1000",
    # Do not reject messages that contain duplicate JSON keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default, INT96, has no min/max statistics, so timestamp filters cannot skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Settings for a job's own batch writes, applied in the stream's cloned session.
BATCH_WRITE_SETTINGS = {
    # Lets a task write to several partition directories at once without sorting by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Defaults that apply unless the session overrides them.
DEFAULT_SETTINGS = {
    # Keeps state on the executors' disks instead of their heaps.
    STATE_STORE_PROVIDER_KEY: f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    # A finished pass's state stores hold memory and file handles until the next maintenance run.
    "spark.sql.streaming.stateStore.maintenanceInterval": "15s",
    # With isolation on, every pass gets a new class loader and recompiles all its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}
_ROCKSDB_DEFAULTS = {
    # A join uses one state store per partition instead of four. Existing jobs keep their format.
    JOIN_STATE_FORMAT_KEY: "3",
}
_MOUNTED_DISK_DEFAULTS = {
    # The default checkpoint file manager spawns subprocesses for every rename.
    _CHECKPOINT_FILE_MANAGER_KEY: f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager",
    # Hadoop already writes a checksum alongside each file on the local file system.
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

_MIN_PARTITION_BYTES = 2**20
_MAX_PARTITION_BYTES = 128 * 2**20


def get_live_input_settings(spark: SparkSession, root: str) -> dict[str, str]:
    """Return settings for streams under `root`, respecting values already set on the session."""
    defaults = DEFAULT_SETTINGS | (
        _MOUNTED_DISK_DEFAULTS if root.startswith("file:") else {}
    )
    if spark.conf.get(STATE_STORE_PROVIDER_KEY, None) in (
        None,
        DEFAULT_SETTINGS[STATE_STORE_PROVIDER_KEY],
    ):
        defaults |= _ROCKSDB_DEFAULTS
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if num_partitions := spark.conf.get(
        STATE_PARTITIONS_KEY, spark.conf.get(SHUFFLE_PARTITIONS, None)
    ):
        settings[SHUFFLE_PARTITIONS] = num_partitions
    return settings


def get_bounded_input_settings(
    spark: SparkSession, input_bytes: int, root: str
) -> dict[str, str]:
    """Return the live input settings, sized for a total of `input_bytes` of Parquet input.

    Adaptive query execution does not resize stateful shuffles, so if the session sets no partition
    count, one is derived from the input size before the first pass.
    """
    parallelism = min(
        input_bytes // _MIN_PARTITION_BYTES, spark.sparkContext.defaultParallelism
    )
    num_partitions = max(2, parallelism, input_bytes // _MAX_PARTITION_BYTES)
    return {SHUFFLE_PARTITIONS: str(num_partitions)} | get_live_input_settings(
        spark, root
    )


def with_isolated_session(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Rebind `df` to a cloned session with `settings` applied, leaving the original unchanged."""
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    conf = cloned_session.conf()
    for key, value in settings.items():
        conf.set(key, value)
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(cloned_session, df._jdf.logicalPlan()), spark)
