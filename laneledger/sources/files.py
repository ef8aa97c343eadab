"""Read and write small text files on any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the same Hadoop FileSystem client that Spark uses."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._file_system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which does not depend on the working directory."""
        return self._file_system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._file_system.exists(self._path):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._path_class(self._path, name))

    def sizes(self, names: Iterable[str]) -> list[int]:
        """Return the size in bytes of each named entry."""
        return [
            self._file_system.getContentSummary(
                self._path_class(self._path, name)
            ).getLength()
            for name in names
        ]

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path_class(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(
            temp_path, self._path_class(self._path, name)
        ):
            raise FileExistsError(f"Another writer has created {self.uri()}/{name}")
