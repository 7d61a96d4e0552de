"""Basic file operations for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the file system that contains `location`.

    Publishing relies on an atomic rename, as Spark's own streaming checkpoints do.
    """

    def __init__(self, spark: SparkSession, location: str):
        apache = spark._jvm.org.apache
        self._path = apache.hadoop.fs.Path
        self._paths_of = apache.hadoop.fs.FileUtil.stat2Paths
        self._as_text = apache.commons.lang3.ArrayUtils.toString
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)
        self._published: set[str] = set()

    def qualified(self, path: str) -> str:
        """Return `path` fully qualified with its scheme, so it resolves the same on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` is a file."""
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size of a file or directory tree in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists(directory):
            return []
        paths = self._paths_of(self._system.listStatus(self._path(directory)))
        # Fetching a "{path,path}" string takes one Py4J call; iterating takes several per entry.
        listing = "," + self._as_text(paths)[1:-1]
        names = listing.split(f",{self.qualified(directory)}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbers(self, directory: str, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named `<prefix><number>` in ascending order."""
        names = (name for name in self.names(directory) if name.startswith(prefix))
        return sorted(int(name.removeprefix(prefix)) for name in names)

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def publish(self, staging_path: str, target: str) -> None:
        """Rename `staging_path` to `target`, unless an earlier attempt already published it."""
        if not self.exists(target):
            self.move(staging_path, target)
            self._published.add(target)

    def remove_if_own(self, path: str) -> bool:
        """Delete `path` only if this instance published it or its parent directory."""
        is_owned = not self._published.isdisjoint((path, path.rpartition("/")[0]))
        return is_owned and self._system.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically write a small UTF-8 file, unless `path` already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically write a small file, unless `path` already exists."""
        with self.publishing(path) as staging_path:
            stream = self._system.create(self._path(staging_path), False)
            try:
                stream.write(content)
            finally:
                stream.close()

    @contextmanager
    def temporary(self, directory: str, prefix: str = "_draft-") -> Iterator[str]:
        """Yield a unique temporary path in `directory` and delete it recursively on exit."""
        path = f"{directory}/{prefix}{uuid4().hex}"
        try:
            yield path
        finally:
            self._system.delete(self._path(path), True)

    @contextmanager
    def publishing(self, target: str) -> Iterator[str]:
        """Yield a hidden staging path, then atomically rename it to `target`.

        Readers never see partial output. If `target` exists by then, it is left unchanged.
        """
        with self.temporary(target.rsplit("/", 1)[0]) as staging_path:
            yield staging_path
            self.publish(staging_path, target)
