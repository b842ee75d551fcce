"""Directory listing and small marker file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._new_path(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._path.toString()

    def exists(self, name: str | None = None) -> bool:
        """Return whether this path, or its child ``name`` if given, exists."""
        return self._fs.exists(self._new_path(self._path, name) if name else self._path)

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current job."""
        self._fs.delete(self._path, True)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        if not self.exists():
            return []
        statuses = self._fs.listStatus(self._path)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the sorted partition values of the immediate ``column=value`` subdirectories."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.subfolders()
            if name.startswith(prefix)
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        target_path = self._new_path(self._path, name)
        temp_path = self._new_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, target_path):
            raise OSError(f"Could not create {target_path.toString()}.")
