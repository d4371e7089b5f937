"""Direct file I/O from Spark tasks, on any filesystem that PyArrow supports."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from wattmill.sources.files import Folder


def require_new_manifest_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path for a folder's manifest, raising `FileExistsError` if it already exists."""
    manifest = Folder(spark, folder).child(name)
    if manifest.exists():
        raise FileExistsError(f"{manifest.location} exists. Write to a new folder.")
    return manifest.location


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to a PyArrow filesystem and path."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random access. Local files are memory-mapped for zero-copy reads."""
    filesystem, folder = resolve_filesystem(folder_uri)
    path = f"{folder}/{name}"
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return pa.memory_map(path) if is_local else filesystem.open_input_file(path)


class AtomicFileWriter:
    """Writes to a temporary file and then renames it, so failed tasks publish no partial files."""

    def __init__(self, folder_uri: str):
        self._store, self._folder = resolve_filesystem(folder_uri)
        self._store.create_dir(self._folder)
        self._path = f"{self._folder}/.draft-{uuid.uuid4().hex}"
        self._stream = self._store.open_output_stream(self._path, compression=None)
        self.size = 0

    def __enter__(self) -> AtomicFileWriter:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if not self._stream.closed:
            self._stream.close()
            self._store.delete_file(self._path)

    def write(self, data: bytes | pa.Buffer) -> None:
        """Append bytes."""
        self.size += self._stream.write(data)

    def publish(self, name: str) -> None:
        """Close the temporary file and rename it to `name`."""
        self._stream.close()
        self._store.move(self._path, f"{self._folder}/{name}")
