"""Read and write small control files, such as manifests and model parameters, on any file system Spark supports."""

import json
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A path bound to its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def count_matches(self, pattern: str) -> int:
        """Count the paths under this directory that match a glob pattern."""
        return len(self._system.globStatus(self._path.suffix(f"/{pattern}")))

    def size(self) -> int:
        """Return the total size of this file or directory tree in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def write_bytes(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        self.write_bytes(json.dumps(content, indent=2).encode())

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def remove(self) -> None:
        self._system.delete(self._path, True)
