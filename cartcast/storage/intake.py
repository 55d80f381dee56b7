"""Incremental ingestion: identifies log rows that have not yet been merged into a table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.periods import date_sql
from cartcast.storage.files import FolderAllocator
from cartcast.storage.merge_table import MergeTable
from cartcast.storage.workspace import materialize_parquet

INGEST_BATCH_KEYS = ["log_file", "load_date"]


@dataclass(frozen=True)
class PendingBatches:
    """Batches added since the last merge. The merge that ingests them must include `progress` in its own progress."""

    lots: DataFrame
    load_dates: list[date]
    progress: dict[str, str]

    def may_be_new(self) -> Column:
        """Return a pushdown predicate that matches all new rows, and possibly some already ingested ones."""
        return F.expr(
            f"load_date IN ({', '.join(map(date_sql, self.load_dates))})"
            if self.load_dates
            else "false"
        )

    def flagged(self, actions: DataFrame) -> DataFrame:
        """Add an `is_new` flag to `actions`, which must be read directly from the log."""
        with_file = actions.withColumn("log_file", F.input_file_name())
        return with_file.join(self.lots, INGEST_BATCH_KEYS, "left").selectExpr(
            *actions.columns, "is_new IS NOT NULL AS is_new"
        )

    def new_rows(self, actions: DataFrame) -> DataFrame:
        return (
            self.flagged(actions.filter(self.may_be_new()))
            .filter("is_new")
            .drop("is_new")
        )


class LogIngestTracker:
    """Maintains a ledger of batches ingested into `table`. A batch is the rows of one log file for one load date.

    The table's commit references the ledger, so the two stay consistent. New files are detected regardless of load
    date or age, and old files may expire. A rewritten log is rejected, as its old and new rows are indistinguishable.
    """

    def __init__(self, table: MergeTable) -> None:
        self._table = table
        self._folders = FolderAllocator(table.spark, table.path)

    @contextmanager
    def arrivals(
        self, actions: DataFrame, max_load_date: date = date.max
    ) -> Iterator[PendingBatches]:
        """Yield the pending batches loaded on or before `max_load_date`. `actions` must be the full log."""
        previous_name = self._ledger_name()
        name = self._folders.new_name("ledger")
        loaded = actions.filter(f"load_date <= {date_sql(max_load_date)}")
        batches = loaded.selectExpr(
            "input_file_name() AS log_file",
            "load_date",
            "1L AS found",
            "bigint(NULL) AS known",
        )
        if previous_name:
            schema = "log_file STRING, load_date DATE, found BIGINT, known BIGINT"
            previous_ledger = actions.sparkSession.read.schema(schema).parquet(
                self._folders.path(previous_name)
            )
            batches = batches.union(
                previous_ledger.selectExpr(
                    *INGEST_BATCH_KEYS, "NULL", "coalesce(known, found)"
                )
            )
        try:
            row_counts = batches.groupBy(*INGEST_BATCH_KEYS).agg(
                F.expr("sum(found) AS found"), F.expr("sum(known) AS known")
            )
            ledger = materialize_parquet(row_counts, self._folders.path(name))
            new_batches = ledger.filter("known IS NULL").selectExpr(
                *INGEST_BATCH_KEYS, "true AS is_new"
            )
            yield PendingBatches(
                new_batches, self._new_load_dates(ledger), {"ledger": name}
            )
        finally:
            for unused_name in {previous_name, name} - {self._ledger_name()}:
                self._folders.free(unused_name)

    def _ledger_name(self) -> str | None:
        return self._table.progress["ledger"] if self._table.exists else None

    def _new_load_dates(self, ledger: DataFrame) -> list[date]:
        conditions = ("known IS NULL", "found IS NULL", "found != known")
        added, removed, changed = ledger.selectExpr(
            *[f"collect_set(IF({cond}, load_date, NULL))" for cond in conditions]
        ).first()
        if rewritten := {*changed, *set(added).intersection(removed)}:
            raise ValueError(
                f"the log of {min(rewritten)} was rewritten after {self._table.path} took it in"
            )
        return sorted(added)
