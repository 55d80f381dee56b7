"""Small-file I/O on any Hadoop-compatible file system (local, HDFS, object stores)."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

# Spark's readers skip names that start with an underscore.
REPLACED = "_replaced"
REPLACING = "_replacing"


def join_path(folder: str, *names: str) -> str:
    """Join `folder` and `names` into a slash-separated path."""
    return "/".join([str(folder).rstrip("/"), *names])


def unique_name(prefix: str) -> str:
    """Generate a file name that is unique across runs and threads."""
    return f"{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class FileInfo:
    is_file: bool
    length: int
    modified_ms: int


class FileSystemClient:
    """Hadoop file system operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_class = self._jvm.org.apache.hadoop.fs.Path

    def locate(self, path: str) -> tuple[Any, Any]:
        """Resolve `path` to its Hadoop `FileSystem` and `Path` objects."""
        hadoop_path = self._path_class(str(path))
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def info(self, path: str) -> FileInfo:
        fs, hadoop_path = self.locate(path)
        status = fs.getFileStatus(hadoop_path)
        return FileInfo(status.isFile(), status.getLen(), status.getModificationTime())

    def total_bytes(self, folder: str) -> int:
        fs, hadoop_path = self.locate(folder)
        return fs.getContentSummary(hadoop_path).getLength()

    def names_in(self, folder: str) -> list[str]:
        """List the entry names directly under `folder`, or return an empty list if it does not exist."""
        fs, hadoop_path = self.locate(folder)
        return (
            [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
            if fs.exists(hadoop_path)
            else []
        )

    def first_line(self, path: str) -> str | None:
        """Read only the first line of a plain or compressed text file. Return None if the file is empty."""
        fs, hadoop_path = self.locate(path)
        codec = self._codecs.getCodec(hadoop_path)
        stream = (
            codec.createInputStream(fs.open(hadoop_path))
            if codec
            else fs.open(hadoop_path)
        )
        try:
            return self._jvm.java.io.BufferedReader(
                self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            ).readLine()
        finally:
            stream.close()

    @cached_property
    def _codecs(self) -> Any:
        return self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._conf
        )

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self.locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_bytes(path))

    def write_json(self, path: str, content: Any) -> None:
        """Write `content` as JSON to `path` in place. Dates are serialized in ISO format."""
        self.write_bytes(path, json.dumps(content, indent=2, default=str).encode())

    def publish_json(self, path: str, content: Any) -> bool:
        """Atomically write `content` as JSON to `path`. Return False if the path already exists."""
        fs, hadoop_path = self.locate(path)
        if fs.exists(hadoop_path):
            return False
        staging_path = join_path(
            hadoop_path.getParent().toString(), unique_name("_draft")
        )
        self.write_json(staging_path, content)
        return fs.rename(self._path_class(staging_path), hadoop_path)

    def replace_folder(
        self, parent: str, name: str, write: Callable[[str], None]
    ) -> str:
        """Call `write` on a staging folder, swap it in as `<parent>/<name>` and return that path.

        If `write` fails, readers still see the previous data. That data is backed up in `<parent>/_replacing` during
        the swap and then archived under `<parent>/_replaced`, so a bad run can be rolled back. If a run is interrupted
        mid-swap, the next one restores the backup first.
        """
        staging_path = join_path(parent, unique_name("_draft"))
        target = join_path(parent, name)
        self._settle(parent, name)
        write(staging_path)
        try:
            if self.exists(target):
                self._move(target, join_path(parent, REPLACING, name))
            self._move(staging_path, target)
        finally:
            self._settle(parent, name)
        return target

    def half_replaced(self, parent: str) -> list[str]:
        """Return the backup paths of folders that were moved out of `parent` but have not been replaced yet."""
        backups = self.names_in(join_path(parent, REPLACING))
        return [
            join_path(parent, REPLACING, name)
            for name in backups
            if not self.exists(join_path(parent, name))
        ]

    def _settle(self, parent: str, name: str) -> None:
        backup = join_path(parent, REPLACING, name)
        target = join_path(parent, name)
        if self.exists(backup):
            self._move(
                backup,
                (
                    join_path(parent, REPLACED, unique_name(name))
                    if self.exists(target)
                    else target
                ),
            )

    def _move(self, source: str, target: str) -> None:
        fs, hadoop_path = self.locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path_class(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")


class FolderAllocator:
    """Allocates unique folder names under `parent`. Deletes folders on request, but only those it allocated."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._files = FileSystemClient(spark)
        self._parent = parent
        self._made: dict[str, str] = {}

    def new_name(self, prefix: str) -> str:
        name = unique_name(prefix)
        self._made[name] = self.path(name)
        return name

    def path(self, name: str) -> str:
        return join_path(self._parent, name)

    def qualified(self, name: str) -> str:
        """Return the fully qualified path of `name`, including the file system scheme."""
        fs, hadoop_path = self._files.locate(self.path(name))
        return fs.makeQualified(hadoop_path).toString()

    def free(self, name: str) -> None:
        if name in self._made:
            fs, hadoop_path = self._files.locate(self._made.pop(name))
            fs.delete(hadoop_path, True)
