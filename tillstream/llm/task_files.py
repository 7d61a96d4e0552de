"""Read and write binary files on shared storage from Spark tasks, using Arrow file systems."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tillstream.storage.files import FileSystemClient


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its full URI. Raise `FileExistsError` if not empty."""
    fs = FileSystemClient(spark, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)
    return fs.qualified(folder)


def is_supported_uri(uri: str) -> bool:
    """Return whether Arrow can resolve a file system for `uri`."""
    try:
        _resolve_filesystem(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def read_parquet(folder: str, predicate: pc.Expression) -> pa.Table:
    """Read the rows matching `predicate` from the Parquet files in a folder."""
    fs, path = _resolve_filesystem(folder)
    return pq.read_table(
        path, filesystem=fs, filters=predicate, partitioning=None, use_threads=False
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename on success, so failed tasks publish no partial file."""
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop returns unescaped paths, while Arrow expects a percent-encoded URI.
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
