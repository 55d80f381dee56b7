"""Incrementally update the four input tables from delivered files so that datasets can be refreshed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.concurrency import map_concurrently
from cartcast.domain import USER_SKU_KEY, PRODUCT_ATTRIBUTES
from cartcast.functions.arithmetic import INFINITY
from cartcast.operators.joins import stack
from cartcast.plans.datasets import FORECAST_INPUTS, NUMERIC_FEATURES
from cartcast.sources.deliveries import (
    select_accepted_records,
    validate_lines,
    select_rejected_lines,
)
from cartcast.sources.schemas import CSV_COLUMNS
from cartcast.sources.tables import ShopTables
from cartcast.storage.files import join_path, unique_name
from cartcast.storage.merge_table import MergeTable
from cartcast.storage.workspace import Scratch

# Primary keys of the tables that are upserted. The other tables are append-only.
RECORD_KEYS = {"users": "user_id", "products": "sku_id"}
# Row lineage, with fields in the order used to pick the latest record. Null for rows from the initial snapshot.
LINEAGE_SCHEMA = "struct<delivered_at: TIMESTAMP_NTZ, file_id: BIGINT, line_no: BIGINT>"
# Absolute tolerance for floating-point differences caused by summation order.
TOLERANCE = 1e-9


class ShopReplica(ShopTables):
    """Replicas of the four input tables under `path`, limited to forecast columns and updated by merging files.

    Every row stores its lineage, so applying files is idempotent and order-independent. A table's version changes only
    when its rows do, so only the blocks that depend on a changed table are rebuilt.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, {feed: join_path(path, feed) for feed in FORECAST_INPUTS}
        )
        self._tables = {
            feed: MergeTable(spark, table_path, partial(_combine, feed))
            for feed, table_path in self.paths.items()
        }
        self._rejected = {
            feed: MergeTable(
                spark, f"{table_path}_rejected", lambda lines: lines.distinct()
            )
            for feed, table_path in self.paths.items()
        }

    def read(self, name: str) -> DataFrame:
        return self._tables[name].read().select(*CSV_COLUMNS[name].names)

    def version(self, name: str, before: date = date.max) -> str:
        return self._tables[name].progress

    def rejected(self) -> DataFrame:
        """Return the rejected lines from all files applied so far."""
        return stack(table.read() for table in self._rejected.values())

    def start_from(self, source: ShopTables) -> None:
        """Initialize missing tables from `source`, preserving their versions so that stored blocks remain valid."""

        def initialize_table(feed: str) -> None:
            if not self._tables[feed].exists:
                rows = source.read(feed).selectExpr(
                    *CSV_COLUMNS[feed].names,
                    f"CAST(NULL AS {LINEAGE_SCHEMA}) AS origin",
                )
                self._tables[feed].merge(rows, source.version(feed))

        map_concurrently(self.spark, initialize_table, FORECAST_INPUTS)

    def apply_files(self, files: DataFrame) -> None:
        """Merge the valid records in `files` that have not been applied yet, and quarantine the invalid lines."""
        map_concurrently(self.spark, partial(self._apply_feed, files), FORECAST_INPUTS)

    def _apply_feed(self, files: DataFrame, feed: str) -> None:
        table = self._tables[feed]
        key = RECORD_KEYS.get(feed)
        with Scratch(self.spark) as scratch:
            validated = scratch.write(validate_lines(files, feed))
            self._rejected[feed].merge(select_rejected_lines(validated))
            incoming = select_accepted_records(validated, feed).selectExpr(
                *CSV_COLUMNS[feed].names,
                "struct(delivered_at, file_id, line_no) AS origin",
            )
            ingested = table.read().filter("origin.file_id IS NOT NULL")
            if key:
                existing = ingested.selectExpr(
                    f"{key} AS stored_key", "origin AS stored_origin"
                )
                already_applied = f"{key} = stored_key AND origin <= stored_origin"
            else:
                existing, already_applied = (
                    ingested.selectExpr("origin.file_id AS stored").distinct(),
                    "origin.file_id = stored",
                )
            changes = scratch.write(
                _combine(feed, incoming).join(
                    existing.hint("rebalance"), F.expr(already_applied), "anti"
                )
            )
            if not changes.isEmpty():
                table.merge(changes, unique_name(feed))


def _combine(feed: str, rows: DataFrame) -> DataFrame:
    if feed not in RECORD_KEYS:
        return rows
    latest_record = F.max_by(F.struct(*rows.columns), F.struct("origin")).alias(
        "newest"
    )
    return rows.groupBy(RECORD_KEYS[feed]).agg(latest_record).select("newest.*")


def diff_training_tables(
    before: DataFrame, after: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """For each row of the training table `after`, return the sum of its finite features and a diff against `before`."""
    exact_columns = ["label", *PRODUCT_ATTRIBUTES]
    array_exprs = [
        f"array({', '.join(exact_columns)})",
        f"CAST(array({', '.join(features)}) AS ARRAY<DOUBLE>)",
    ]
    old_df = before.selectExpr(*USER_SKU_KEY, *array_exprs).toDF(
        *USER_SKU_KEY, "old_codes", "old_numbers"
    )
    new_df = after.selectExpr(*USER_SKU_KEY, *exact_columns, *array_exprs).toDF(
        *USER_SKU_KEY, *exact_columns, "codes", "numbers"
    )
    diff_flags_sql = (
        "concat(zip_with(codes, old_codes, (a, b) -> a != b),"
        f" zip_with(numbers, old_numbers, (a, b) -> a != b AND abs(a - b) > {TOLERANCE}D))"
    )
    return new_df.join(old_df.hint("merge"), list(USER_SKU_KEY), "left").selectExpr(
        *USER_SKU_KEY,
        *exact_columns,
        f"aggregate(numbers, 0D, (total, value) -> total + IF(abs(value) < {INFINITY}, value, 0)) AS feature_sum",
        "old_codes IS NULL AS is_new",
        f"array_size(array_remove({diff_flags_sql}, false)) AS n_changed",
    )
