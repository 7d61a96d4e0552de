"""Landing zone of small, immutable JSON Lines files, with one directory per topic."""

from collections.abc import Iterator
from functools import cache, reduce
from posixpath import dirname
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillstream.schemas import LANDING_LINE_SCHEMA, LONG, MESSAGE_TOPICS, STRING, struct
from tillstream.storage.files import FileSystemClient


class LandingArea:
    """Manages the `<root>/orders` and `<root>/payments` directories, creating them if missing.

    Files may be nested in subdirectories, and each `path` is relative to the root. The file count
    grows with data volume, so writing, listing and reading all run on the executors.
    """

    def __init__(self, spark: SparkSession, root: str):
        fs = FileSystemClient(spark, root)
        self.spark = spark
        self.root = fs.qualified(root)
        self._arrow_uri = quote(self.root.replace("s3a://", "s3://", 1), safe=":/@")
        for topic in MESSAGE_TOPICS:
            fs.make_folder(f"{self.root}/{topic}")

    def write(self, files_df: DataFrame) -> DataFrame:
        """Write one file per row, using the `path` and `content` columns.

        Returns `files_df` without `content`, emitting each row only after its file exists. Writes
        are atomic and never overwrite, so task retries are idempotent.
        """
        uri = self._arrow_uri

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            ensure_dir = cache(fs.create_dir)
            for batch in batches:
                for row in batch.select(["path", "content"]).to_pylist():
                    target = f"{root}/{row['path']}"
                    if fs.get_file_info(target).type == FileType.NotFound:
                        ensure_dir(dirname(target))
                        staging_path = f"{dirname(target)}/_draft-{uuid4().hex}"
                        with fs.open_output_stream(staging_path) as stream:
                            stream.write(row["content"].encode())
                        fs.move(staging_path, target)
                yield batch.drop_columns(["content"])

        return files_df.mapInArrow(write_files, files_df.drop("content").schema)

    def subfolders(self) -> DataFrame:
        """Return the `path` of each immediate subdirectory of the topic directories."""
        topics_df = self.spark.range(1).select(
            F.explode(F.lit(list(MESSAGE_TOPICS))).alias("path")
        )
        return self._entries(topics_df, FileType.Directory)

    def files_in(self, dirs_df: DataFrame) -> DataFrame:
        """Return the `path` and `file_name` of each file in the `dirs_df.path` directories."""
        files_df = self._entries(dirs_df, FileType.File)
        return files_df.withColumn("file_name", F.substring_index("path", "/", -1))

    def with_lines(self, files_df: DataFrame) -> DataFrame:
        """Read the file at each row's `path` into a `lines` array column."""
        uri = self._arrow_uri

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)

            def read_bytes(path: str) -> bytes:
                with fs.open_input_stream(f"{root}/{path}") as stream:
                    return stream.read()

            for batch in batches:
                contents = pa.array(
                    map(read_bytes, batch["path"].to_pylist()), pa.string()
                )
                yield batch.append_column("content", contents)

        content_df = files_df.mapInArrow(
            read_files, struct(files_df.schema, content=STRING)
        )
        return content_df.withColumn("lines", _split_lines("content")).drop("content")

    def stream_lines(
        self,
        topic: str,
        max_files: int | None = None,
        announced: DataFrame | None = None,
    ) -> DataFrame:
        """Stream the numbered lines of a topic's new files, using the `landing_lines` schema.

        Each file is read whole so that its lines can be numbered. `max_files` limits the number
        of files per micro-batch.

        To discover new files, Spark collects the status of every file in one process on each pass.
        To avoid this listing, pass `announced`, a stream of file notifications with a `path` column.
        """
        if announced is not None:
            if max_files is not None:
                raise ValueError(
                    "announced files come in the batches of their own stream"
                )
            return self._announced_lines(announced, topic)
        reader = self.spark.readStream
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return self._lines(reader, topic)

    def read_lines(self) -> DataFrame:
        """Batch-read the lines of all files landed so far, using the `landing_lines` schema."""
        topic_dfs = (self._lines(self.spark.read, topic) for topic in MESSAGE_TOPICS)
        return reduce(DataFrame.unionByName, topic_dfs)

    def _lines(
        self, reader: DataFrameReader | DataStreamReader, topic: str
    ) -> DataFrame:
        # Spark URI-encodes the file name. Escape "+" so that it is not decoded as a space.
        file_name = F.url_decode(
            F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
        )
        return _explode_numbered_lines(
            reader.text(
                f"{self.root}/{topic}", wholetext=True, recursiveFileLookup=True
            ),
            file_name,
            topic,
            F.col("_metadata.file_modification_time"),
            _split_lines("value"),
        )

    def _announced_lines(self, announced: DataFrame, topic: str) -> DataFrame:
        uri = self._arrow_uri

        def add_modification_time(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                paths = [f"{root}/{path}" for path in batch["path"].to_pylist()]
                mtimes_ms = [
                    entry.mtime_ns // 10**6 for entry in fs.get_file_info(paths)
                ]
                yield batch.append_column("landed_ms", pa.array(mtimes_ms, pa.int64()))

        files_df = (
            announced.select("path")
            .filter(F.col("path").startswith(f"{topic}/"))
            .repartition(self.spark.sparkContext.defaultParallelism, "path")
            .mapInArrow(add_modification_time, struct(path=STRING, landed_ms=LONG))
        )
        return _explode_numbered_lines(
            self.with_lines(files_df),
            F.substring_index("path", "/", -1),
            topic,
            F.timestamp_millis("landed_ms"),
            F.col("lines"),
        )

    def _entries(self, dirs_df: DataFrame, file_type: FileType) -> DataFrame:
        uri = self._arrow_uri

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                for folder in batch["path"].to_pylist():
                    selector = FileSelector(f"{root}/{folder}", allow_not_found=True)
                    infos = fs.get_file_info(selector)
                    paths = [
                        f"{folder}/{info.base_name}"
                        for info in infos
                        if info.type == file_type
                    ]
                    yield pa.record_batch({"path": pa.array(paths, pa.string())})

        # Repartition explicitly: size-based partitioning would put these few rows in a single task.
        paths_df = dirs_df.select("path").repartition(
            self.spark.sparkContext.defaultParallelism
        )
        return paths_df.mapInArrow(list_entries, struct(path=STRING))


def append_json(df: DataFrame, path: str) -> None:
    """Append `df` to a directory as new JSON Lines files, leaving existing files unchanged."""
    df.write.mode("append").json(path)


def stream_json(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Stream new JSON Lines files from a directory using an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.json(path)


def _explode_numbered_lines(
    files_df: DataFrame, file_name: Column, topic: str, landed_at: Column, lines: Column
) -> DataFrame:
    return (
        files_df.select(
            file_name.alias("file_name"),
            F.lit(topic).alias("folder"),
            landed_at.alias("landed_at"),
            F.posexplode(lines).alias("position", "line_text"),
        )
        .withColumn("line_no", F.col("position").cast("long") + 1)
        .select(*LANDING_LINE_SCHEMA.names)
    )


def _split_lines(text_col: str) -> Column:
    return F.split(F.regexp_replace(text_col, r"\r?\n\z", ""), r"\r?\n")
