"""Streams the log into a table partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from cartcast.functions.events import action_date
from cartcast.periods import Period
from cartcast.sources.schemas import ACTIONS
from cartcast.storage.files import join_path
from cartcast.streaming.source import await_all, with_trigger

ARCHIVE_SCHEMA = StructType([StructField("action_date", DateType()), *ACTIONS.fields])


class ActionArchive:
    """Archives each log row exactly once by event date, including late data. Rows without a timestamp are quarantined.

    Spark's file sink records the files of each committed batch, and readers see only those, so a batch replayed after
    a restart creates no duplicates.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def start(
        self, actions: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume archiving the `actions` stream."""
        # Rebalancing coalesces a low-volume day into one file while splitting a high-volume day across many tasks.
        dated = actions.filter("action_time IS NOT NULL").withColumn(
            "action_date", action_date()
        )
        archive_writer = dated.hint("rebalance", "action_date").writeStream.partitionBy(
            "action_date"
        )
        quarantine_writer = (
            actions.filter("action_time IS NULL").hint("rebalance").writeStream
        )
        return [
            self._start(archive_writer, "archive", interval),
            self._start(quarantine_writer, "quarantine", interval),
        ]

    def catch_up(self, actions: DataFrame) -> DataFrame:
        """Archive all available data and return the archive."""
        await_all(*self.start(actions))
        return self.read()

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the archived actions, pruning to the partitions in `period` if given."""
        df = (
            self.spark.read.schema(ARCHIVE_SCHEMA)
            .parquet(join_path(self.path, "archive"))
            .select(*ARCHIVE_SCHEMA.names)
        )
        return df if period is None else df.filter(period.holds_date("action_date"))

    def quarantined(self) -> DataFrame:
        return self.spark.read.schema(ACTIONS).parquet(
            join_path(self.path, "quarantine")
        )

    def _start(
        self, writer: DataStreamWriter, name: str, interval: str | None
    ) -> StreamingQuery:
        checkpoint = join_path(self.path, "checkpoints", name)
        return with_trigger(writer, interval).start(
            join_path(self.path, name), "parquet", checkpointLocation=checkpoint
        )
