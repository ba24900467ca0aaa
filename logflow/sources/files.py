"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        """Return a child location. An empty name refers to this folder itself."""
        child = copy.copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def children(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Transfer all paths to Python as a single string, because each Py4J call is slow.
        statuses = self._files.listStatus(self._path)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def modified(self) -> int:
        """Return the modification time in epoch milliseconds, or 0 if the path does not exist."""
        with self._unless_missing():
            return self._files.getFileStatus(self._path).getModificationTime()
        return 0

    def touch(self) -> None:
        """Create an empty file if it does not already exist."""
        self._files.createNewFile(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def read(self) -> bytes:
        """Return the contents of a small file, or empty bytes if it does not exist."""
        if self.exists():
            with self._unless_missing(), closing(
                self._files.open(self._path)
            ) as stream:
                return bytes(stream.readAllBytes())
        return b""

    def write(self, content: bytes) -> None:
        """Atomically create a small file if it does not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            self._files.delete(temp_path, False)

    def make_folder(self) -> None:
        """Create the folder and any missing parents, if it does not already exist."""
        self._files.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Move a file or folder created by this run to an unused path in an existing folder."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.qualified()} to {target.qualified()}")

    def remove(self) -> None:
        """Recursively delete a file or folder created by this run."""
        self._files.delete(self._path, True)

    @contextmanager
    def _unless_missing(self) -> Iterator[None]:
        """Suppress JVM errors if the path does not exist or was deleted concurrently."""
        try:
            yield
        except Py4JJavaError:
            if self.exists():
                raise
