"""Base class for live tables, which aggregate each micro-batch and upsert the result into a persisted table."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartcast.domain import USER_SKU_KEY
from cartcast.sources.schemas import ACTIONS
from cartcast.sources.summaries import summary_table
from cartcast.sources.tables import ShopTables
from cartcast.storage.files import join_path
from cartcast.storage.merge_table import MergeTable
from cartcast.streaming.source import read_action_stream, await_all, with_trigger

# How long superseded files are retained, so that in-flight queries on a live table can finish.
READER_GRACE_SECONDS = 3600


class LiveTable(ABC):
    """A table updated incrementally from the log in `tables` and stored under `path` with its streaming checkpoint.

    Writes are idempotent: each batch ID is committed together with the batch's rows, so a batch replayed after a
    restart is detected and skipped. The product catalogue is reloaded for each batch, so a long-running stream picks
    up SKUs added after it started.
    """

    def __init__(self, tables: ShopTables, path: str, definition: str) -> None:
        self.spark = tables.spark
        self.tables = tables
        self.path = str(path)
        self.table = MergeTable(
            self.spark,
            join_path(path, "table"),
            self.combine,
            definition=definition,
            grace_seconds=READER_GRACE_SECONDS,
        )

    def relevant(self, actions: DataFrame) -> DataFrame:
        """Select the required rows and columns. This is applied to the stream, so it is pushed down to the scan."""
        return actions.select(*USER_SKU_KEY, "action_time", "type")

    @abstractmethod
    def summarise(self, actions: DataFrame) -> DataFrame:
        """Aggregate a batch of filtered actions to one row per key, in the persisted table's schema."""

    @abstractmethod
    def combine(self, aggregates: DataFrame) -> DataFrame:
        """Merge partial aggregates. The result must match aggregating all their actions in a single batch."""

    def present(self, state_df: DataFrame) -> DataFrame:
        """Transform the persisted state into the output returned to readers."""
        return state_df

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        last_id = -1 if self.table.progress is None else self.table.progress
        if batch_id == last_id + 1:
            self.table.merge(self.summarise(batch_df), batch_id)
        elif batch_id != last_id:
            raise RuntimeError(
                f"the table in {self.path} is at batch {last_id}, but its checkpoint at batch {batch_id}"
            )

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start streaming the log, resuming from the checkpoint under `path` if one exists."""
        actions = read_action_stream(
            self.spark, self.tables.paths["actions"], files_per_batch
        )
        writer = self.relevant(actions).writeStream.foreachBatch(self.take_in)
        return with_trigger(writer, interval).start(
            checkpointLocation=join_path(self.path, "checkpoint")
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available data and return the result."""
        await_all(self.start(files_per_batch=files_per_batch))
        return self.read()

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        if self.table.exists:
            return self.present(self.table.read())
        return self.present(self.summarise(summary_table(self.spark, [], ACTIONS)))
