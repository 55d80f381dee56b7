"""Streaming file source for the behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartcast.sources.schemas import ACTIONS
from cartcast.storage.files import FileSystemClient

# Process a backlog in batches of this size to limit reprocessing after a failure.
MAX_BYTES_PER_BATCH = 512 * 2**30
# By default Spark ignores files over a week older than the newest one, which could skip restored or copied files.
MAX_FILE_AGE = "36500d"


def read_action_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet log at `path`, which is either a folder that receives new files or a single file."""
    fs = FileSystemClient(spark)
    if fs.exists(path) and fs.info(path).is_file:
        # The file source only accepts folders and globs, so convert a single file to a glob that matches only it.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BYTES_PER_BATCH}
    )
    return (
        spark.readStream.schema(ACTIONS)
        .options(maxFileAge=MAX_FILE_AGE, **limit)
        .parquet(path)
    )


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """Trigger every `interval`, such as "5 minutes". Without an interval, process all available data and stop."""
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all `queries` to terminate. If one fails, stop the others and raise its error."""
    try:
        while any([not query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
