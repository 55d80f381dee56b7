"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cartcast.storage.files import FolderAllocator, join_path, unique_name

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def _get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint folder. Local mode falls back to the warehouse if none is configured."""
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            shared_root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
            if shared_root is None and not (
                sc.master == "local" or sc.master.startswith("local[")
            ):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
                )
            sc.setCheckpointDir(
                shared_root
                or join_path(spark.conf.get("spark.sql.warehouse.dir"), "checkpoints")
            )
        return sc.getCheckpointDir()


def get_shared_folder(spark: SparkSession, name: str) -> str:
    """Return a path under the checkpoint root that is stable across applications with the same configuration."""
    return join_path(_get_checkpoint_folder(spark).rpartition("/")[0], "cartcast", name)


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path on the shared file system."""
    return join_path(_get_checkpoint_folder(spark), unique_name(prefix))


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, so that its data and partitioning are fixed and survive executor loss."""
    _get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached_on_disk(frames: Sequence[DataFrame]) -> Iterator[None]:
    """Lazily cache `frames` on disk within the `with` block. DataFrames with the same plan share one cache entry."""
    cached = [
        df.persist(StorageLevel.DISK_ONLY)
        for df in frames
        if df.storageLevel == StorageLevel.NONE
    ]
    try:
        yield
    finally:
        for df in cached:
            df.unpersist()


def materialize_parquet(
    df: DataFrame, path: str, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Write `df` as Parquet to a path that must not exist yet, and read it back.

    Unlike a checkpoint, the result has size statistics, so Spark broadcasts it when it is small, and downstream reads
    benefit from column pruning.
    """
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager for temporary tables on the shared file system, stored in a new folder deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._parent = FolderAllocator(spark, _get_checkpoint_folder(spark))
        self._name = self._parent.new_name("scratch")
        self._folders = FolderAllocator(spark, self._parent.path(self._name))
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._parent.free(self._name)

    def new_path(self) -> str:
        return self._folders.path(self._folders.new_name("folder"))

    def write(
        self, df: DataFrame, partition_by: str | list[str] | None = None
    ) -> DataFrame:
        """Write `df` to a temporary table and read it back."""
        name = self._folders.new_name("table")
        table = materialize_parquet(df, self._folders.path(name), partition_by)
        self._names[table] = name
        return table

    def release(self, table: DataFrame) -> None:
        """Delete a table returned by `write` to free its storage before the context exits."""
        self._folders.free(self._names.pop(table))
