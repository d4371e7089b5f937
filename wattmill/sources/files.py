"""Basic directory operations for any file system supported by Spark."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = location.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Folder:
        """Return the child path `name` under this directory."""
        return Folder(self._spark, f"{self.location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def file_version(self) -> tuple[int, int] | None:
        """Return the size and modification time, or None if this path is not a file."""
        if not self._file_system.isFile(self._path):
            return None
        status = self._file_system.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def is_committed(self) -> bool:
        """Return whether this directory has the `_SUCCESS` marker of a completed write."""
        return self.child("_SUCCESS").exists()

    def mark_committed(self) -> None:
        """Create the `_SUCCESS` marker to record a completed write."""
        self.child("_SUCCESS").touch()

    def names(self, prefix: str = "") -> list[str]:
        """List the entries whose name starts with `prefix`, in ascending order."""
        if not self.exists():
            return []
        entries = [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._path)
        ]
        return sorted(name for name in entries if name.startswith(prefix))

    def glob(self, pattern: str) -> list[str]:
        """List the names of the entries matching the glob `pattern`, relative to this directory."""
        entries = self._file_system.globStatus(self.child(pattern)._path)
        return [entry.getPath().getName() for entry in entries]

    def partition_numbers(self, column: str) -> list[int]:
        """List the integer values of the `<column>=<number>` partitions, in ascending order."""
        return sorted(int(name.partition("=")[2]) for name in self.names(f"{column}="))

    def touch(self) -> None:
        """Create an empty file at this path."""
        self._file_system.create(self._path).close()

    def remove(self) -> None:
        """Delete this directory recursively. Only the code that created it should call this."""
        self._file_system.delete(self._path, True)

    def move_into(self, target: Folder) -> None:
        """Move this directory into `target`, keeping its name."""
        self.move_to(target.child(self._path.getName()))

    def move_to(self, target: Folder) -> None:
        """Rename this directory to `target`, which must not already exist."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.location} to {target.location}.")
