"""Shared root directory for the tables, checkpoints and reports of a set of jobs."""

import tempfile
from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillstream.session import is_local
from tillstream.storage.files import FileSystemClient


class Workspace:
    """A root directory on shared storage. Jobs created on the same root resume from its state.

    `stream_settings` are Spark config overrides for this workspace's streams. They do not modify
    the session's config.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stream_settings: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.files = FileSystemClient(spark, root)
        self.root = self.files.qualified(root)
        self.stream_settings = dict(stream_settings or {})

    def path(self, *parts: str) -> str:
        """Return a path under the workspace root."""
        return "/".join((self.root, *parts))

    def folder(self, *parts: str) -> str:
        """Return a directory path under the workspace root, creating it if missing."""
        path = self.path(*parts)
        self.files.make_folder(path)
        return path

    def child(self, name: str) -> "Workspace":
        """Return a nested workspace with its own isolated tables and checkpoints."""
        return Workspace(self.spark, self.path(name), self.stream_settings)


def get_scratch_dir(spark: SparkSession) -> str:
    """The cluster's shared `spark.checkpoint.dir`.

    Only a local session, whose tasks all see one disk, may do without that setting.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstream-"))
        scratch_dir = sc.getCheckpointDir()
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/tillstream-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet to the shared scratch directory and read it back.

    The result has no lineage, survives executor loss and has size statistics, which Spark can use
    to decide whether to broadcast it in a later join.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
