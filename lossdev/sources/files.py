"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class Folder:
    """A folder on the Hadoop file system resolved from its path and the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders, or an empty list if this folder does not exist."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._location)
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def has(self, name: str) -> bool:
        return self._system.exists(self._location.suffix(f"/{name}"))

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._location.suffix(f"/{name}"), False).close()

    def discard_on_exit(self) -> None:
        """Delete the folder when the application exits. Use only on folders created by this application."""
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the folder recursively. Use only on folders created by this application."""
        self._system.delete(self._location, True)
