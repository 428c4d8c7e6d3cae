"""Directory and small-file operations on any Spark-accessible storage, using the Hadoop FileSystem API."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._path, name))

    def has_file(self, name: str) -> bool:
        return (
            self.has(name)
            and self._files.getFileStatus(self._to_path(self._path, name)).isFile()
        )

    def n_bytes(self) -> int:
        """Return the total size of the directory's contents in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a new text file by writing a temporary file and renaming it."""
        temp_path = self._to_path(self._path, f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._to_path(self._path, name)
        ):
            raise FileExistsError(f"another writer has published {self._path}/{name}")

    def move_into(self, target: "Folder") -> None:
        """Recursively move files into ``target``, preserving relative paths and skipping any that already exist."""
        if not self._files.exists(target._path):
            self._move(self._path, target._path)
            return
        for name in self.names():
            if not target.has(name):
                self._move(
                    self._to_path(self._path, name), self._to_path(target._path, name)
                )
            elif not self.has_file(name):
                Folder(self._spark, f"{self._path}/{name}").move_into(
                    Folder(self._spark, f"{target._path}/{name}")
                )

    def create_temporary(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self._files.exists(self._path):
            raise FileExistsError(str(self._path))
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    @contextmanager
    def temporary(self) -> Iterator[None]:
        """Create the directory, which must not already exist, and delete it when the context exits."""
        self.create_temporary()
        try:
            yield
        finally:
            self._files.delete(self._path, True)

    def _move(self, source, destination) -> None:
        if not self._files.rename(source, destination):
            raise OSError(f"can't move {source} to {destination}")
