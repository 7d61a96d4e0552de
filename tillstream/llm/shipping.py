"""Distribute this library to the executors, so that it only needs to be installed on the driver."""

import io
import threading
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

import tillstream
from tillstream.storage.files import FileSystemClient
from tillstream.storage.workspace import new_scratch_path

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors. Call this before defining tasks that use it."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _shipped_app_ids:
            zip_path = f"{new_scratch_path(spark)}.zip"
            fs = FileSystemClient(spark, zip_path)
            fs.write_bytes(zip_path, _zip_sources())
            sc.addPyFile(fs.qualified(zip_path))
            _shipped_app_ids.add(sc.applicationId)


def _zip_sources() -> bytes:
    package_dir = Path(tillstream.__file__).parent
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
