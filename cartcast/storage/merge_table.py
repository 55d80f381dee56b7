"""Upserts on plain Parquet, which has no native MERGE support."""

from __future__ import annotations

import math
import time
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartcast.storage.commits import CommitLog
from cartcast.storage.files import FileSystemClient, FolderAllocator

MAX_PARTS = 8


class MergeTable:
    """A single-writer, merge-on-read table with one row per key.

    `combine` reduces rows with the table's schema to one per key, for example by summing counts or keeping the latest
    record. It must be commutative and associative. A table created with a different `definition`, such as a different
    date range, is rejected.

    If the key includes a date column, pass it as `day_col`. Files are then sorted by it, so date filters skip most
    Parquet pages, and only days affected by later changes are shuffled and combined, regardless of history length.

    A merge writes only the changed keys as a new part, so its cost scales with the changes rather than the table.
    Parts are combined on read and compacted once the newer parts together reach the size of an older one. Each step is
    published through one versioned commit file that also records the writer's `progress`. The data and progress
    therefore stay consistent after an interruption, and the writer can tell which changes were already applied.

    Superseded parts written by this instance are deleted after `grace_seconds`, giving concurrent readers time to
    finish. Parts backing a DataFrame returned by this instance are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        day_col: str | None = None,
        definition: str = "",
        grace_seconds: float = 0,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self._combine = combine
        self._day_col = day_col
        self._grace_seconds = grace_seconds
        self._log = CommitLog(
            spark, self.path, definition, empty={"parts": [], "progress": None}
        )
        self._folders = FolderAllocator(spark, self.path)
        self._kept_until: dict[str, float] = {}

    @property
    def exists(self) -> bool:
        return bool(self._log.latest()["parts"])

    @property
    def progress(self) -> Any:
        """The progress value committed with the last merge, or None before the first merge."""
        return self._log.latest()["progress"]

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the latest commit, unaffected by later merges."""
        parts = self._log.latest()["parts"]
        if not parts:
            raise FileNotFoundError(f"nothing has been merged into {self.path} yet")
        self._kept_until |= {part["name"]: math.inf for part in parts}
        return self._rows(parts) if len(parts) == 1 else self._combined(parts)

    def merge(
        self, changes: DataFrame, progress: Any = None, rewrite: bool = False
    ) -> None:
        """Upsert `changes`, which must have one row per key. Existing keys are combined and new keys are inserted.

        With `rewrite`, the whole table is rewritten in the same pass, which is cheaper when most keys change.
        """
        parts = self._log.latest()["parts"]
        if rewrite and parts:
            changes = self._combine(self._rows(parts).unionByName(changes))
            parts = []
        self._publish(parts, changes, progress)

        sizes = [part["bytes"] for part in self._log.latest()["parts"]]
        compaction_candidates = (
            i for i, size in enumerate(sizes) if sum(sizes[i + 1 :]) >= size
        )
        self._fold(min(next(compaction_candidates, len(sizes)), MAX_PARTS - 1))

    def compact(self) -> None:
        """Compact all parts into one, so that reads are a plain scan."""
        self._fold(0)

    def _fold(self, start_index: int) -> None:
        parts = self._log.latest()["parts"]
        if len(parts) - start_index > 1:
            self._publish(
                parts[:start_index], self._combined(parts[start_index:]), self.progress
            )

    def _combined(self, parts: list[dict[str, Any]]) -> DataFrame:
        """Combine `parts` into one row per key. Days found only in the first (largest) part pass through unchanged."""
        df, day_col = self._rows(parts), self._day_col
        if day_col is None:
            return self._combine(df)
        # Collect dates as epoch days, since Spark supports dates outside Python's range.
        (epoch_days,) = (
            self._rows(parts[1:])
            .selectExpr(f"sort_array(collect_set(unix_date({day_col})))")
            .first()
        )
        days_sql = ", ".join(
            f"date_from_unix_date({epoch_day})" for epoch_day in epoch_days
        )
        is_affected = (
            f"{day_col} IS NULL OR {day_col} IN ({days_sql})"
            if days_sql
            else f"{day_col} IS NULL"
        )
        return (
            self._rows(parts[:1])
            .filter(f"NOT ({is_affected})")
            .unionByName(self._combine(df.filter(is_affected)))
        )

    def _rows(self, parts: list[dict[str, Any]]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self._log.latest()["schema"])
        )
        return reader.parquet(*[self._folders.path(part["name"]) for part in parts])

    def _publish(
        self, retained_parts: list[dict[str, Any]], df: DataFrame, progress: Any
    ) -> None:
        previous_parts = self._log.latest()["parts"]
        name = self._folders.new_name("part")
        (df.sortWithinPartitions(self._day_col) if self._day_col else df).write.parquet(
            self._folders.path(name)
        )
        part = {
            "name": name,
            "bytes": FileSystemClient(self.spark).total_bytes(self._folders.path(name)),
        }
        self._log.commit(
            {
                "parts": [*retained_parts, part],
                "progress": progress,
                "schema": df.schema.jsonValue(),
            }
        )

        now = time.monotonic()
        for superseded_part in previous_parts[len(retained_parts) :]:
            self._kept_until.setdefault(
                superseded_part["name"], now + self._grace_seconds
            )
        for expired_name in [
            name for name, expires_at in self._kept_until.items() if expires_at <= now
        ]:
            self._folders.free(expired_name)
            del self._kept_until[expired_name]
