"""Tables that are updated incrementally from new deliveries instead of being rebuilt from the full log.

Tables derived from the action log track the files and load dates they have ingested, so each row is processed exactly
once, regardless of which file or run it arrives in.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.concurrency import run_concurrently
from cartcast.domain import USER_SKU_KEY, PRODUCT_ATTRIBUTES, TYPE_COUNT_COLUMNS
from cartcast.functions.events import action_date
from cartcast.operators.counts import type_sum_exprs, sum_exprs, pre_aggregate_actions
from cartcast.operators.dimensions import build_product_dimension
from cartcast.operators.joins import drop_null_keys
from cartcast.operators.labels import select_labelled_candidates, compute_label_evidence
from cartcast.periods import Cutoff, Period, date_sql
from cartcast.sources.deliveries import (
    select_accepted_records,
    validate_lines,
    select_rejected_lines,
)
from cartcast.storage.files import join_path
from cartcast.storage.intake import LogIngestTracker
from cartcast.storage.merge_table import MergeTable
from cartcast.storage.workspace import Scratch


class DailyCounts:
    """Action counts per day, user and SKU. Late-arriving rows are counted under their event date."""

    KEYS = ("action_date", *USER_SKU_KEY)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(spark, path, self._add_up, day_col="action_date")
        self._intake = LogIngestTracker(self.table)

    def merge_delivery(self, actions: DataFrame, through: date = date.max) -> None:
        """Ingest the rows loaded up to `through`. Previously ingested rows are skipped, so replays are idempotent."""
        with self._intake.arrivals(actions, through) as batch:
            if batch.load_dates or not self.table.exists:
                self.table.merge(self._count(batch.new_rows(actions)), batch.progress)

    def read(self) -> DataFrame:
        return self.table.read()

    def _count(self, actions: DataFrame) -> DataFrame:
        dated_actions = drop_null_keys(actions, ["action_time"]).withColumn(
            "action_date", action_date()
        )
        grouped = pre_aggregate_actions(
            dated_actions, self.KEYS, load_date=F.col("load_date")
        ).groupBy(*self.KEYS)
        return grouped.agg(
            *type_sum_exprs(), F.expr("max(load_date) AS last_load_date")
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.KEYS).agg(
            *sum_exprs(TYPE_COUNT_COLUMNS),
            F.expr("max(last_load_date) AS last_load_date"),
        )


class RollingCounts:
    """Action counts per user and SKU over a sliding window covering the `days` before the cutoff."""

    COUNTS = ("n_actions", *TYPE_COUNT_COLUMNS)

    def __init__(self, spark: SparkSession, path: str, days: int) -> None:
        self.days = days
        self.table = MergeTable(spark, path, self._add_up)
        self._intake = LogIngestTracker(self.table)

    def move_to(self, actions: DataFrame, cutoff: date) -> None:
        """Advance the window to `cutoff`, adding the days that enter it and subtracting those that expire.

        Overlapping days are not reread, except for rows that arrived since the last update. These are added wherever
        they fall in the new window, and are never subtracted because the previous window did not count them.
        """
        window = Period.before(cutoff, self.days)
        checkpoint = self.table.progress
        prev_window = Period(window.start, window.start)
        if checkpoint is not None:
            prev_window = Period(
                date.fromisoformat(checkpoint["start"]),
                date.fromisoformat(checkpoint["end"]),
            )
        if window.start < prev_window.start or window.end < prev_window.end:
            raise ValueError(
                f"the counts cover {prev_window} and cannot move back to {window}"
            )

        with self._intake.arrivals(actions) as batch:
            if window == prev_window and not batch.load_dates:
                return
            is_entering = Period(
                max(prev_window.end, window.start), window.end
            ).holds_time()
            is_expiring = Period(
                prev_window.start, min(prev_window.end, window.start)
            ).holds_time()
            flagged_actions = batch.flagged(
                actions.filter(
                    is_entering
                    | is_expiring
                    | (window.holds_time() & batch.may_be_new())
                )
            )
            is_added = is_entering | (F.col("is_new") & window.holds_time())
            is_removed = is_expiring & ~F.col("is_new")
            changes = flagged_actions.filter(is_added | is_removed).withColumn(
                "n", F.when(is_added, 1).otherwise(-1)
            )
            pair_deltas = (
                drop_null_keys(changes, USER_SKU_KEY)
                .groupBy(*USER_SKU_KEY)
                .agg(F.expr("sum(n) AS n_actions"), *type_sum_exprs())
            )
            self.table.merge(
                pair_deltas.withColumn("since", F.expr(date_sql(cutoff))),
                {"start": window.start, "end": window.end, **batch.progress},
                rewrite=True,
            )

    def read(self) -> DataFrame:
        """Return the counts, with `is_new` flagging the pairs inserted at the current cutoff."""
        df = self.table.read()
        cutoff = date.fromisoformat(self.table.progress["end"])
        return df.selectExpr(
            *USER_SKU_KEY, *self.COUNTS, f"since = {date_sql(cutoff)} AS is_new"
        )

    def _add_up(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*USER_SKU_KEY)
            .agg(*sum_exprs(self.COUNTS), F.expr("min(since) AS since"))
            .filter("n_actions > 0")
        )


class IncrementalLabels:
    """Labelled candidates for one cutoff. Late-arriving rows can add candidates or turn labels positive.

    Purchases by non-candidate pairs are also stored, so an update only needs to read the late-arriving rows.
    """

    def __init__(self, spark: SparkSession, path: str, cutoff: Cutoff) -> None:
        self.cutoff = cutoff
        self.table = MergeTable(
            spark, path, self._strongest, definition=f"labels for {cutoff}"
        )
        self._intake = LogIngestTracker(self.table)

    def merge_delivery(
        self, actions: DataFrame, products: DataFrame, through: date = date.max
    ) -> None:
        """Ingest the rows loaded up to `through`. The first call writes the labels, and later calls upsert them."""
        initial_label = F.expr(
            "int(NULL)" if self.table.exists else "IF(is_candidate, label, NULL)"
        )
        with self._intake.arrivals(actions, through) as batch:
            if batch.load_dates or not self.table.exists:
                evidence = compute_label_evidence(
                    batch.new_rows(actions), products, [self.cutoff]
                )
                self.table.merge(
                    evidence.drop("cutoff").withColumn("old_label", initial_label),
                    batch.progress,
                )

    def read(self) -> DataFrame:
        """Return the candidates with their current label, initial label and change type (`repair`)."""
        change_type = F.expr(
            "IF(old_label IS NULL, 'inserted', IF(old_label = label, 'unchanged', 'updated'))"
        )
        return select_labelled_candidates(self.table.read()).withColumn(
            "repair", change_type
        )

    @staticmethod
    def _strongest(df: DataFrame) -> DataFrame:
        return df.groupBy(*USER_SKU_KEY).agg(
            *[
                F.max(name).alias(name)
                for name in ("is_candidate", "label", "old_label")
            ]
        )


class Catalogue:
    """A replica of the product catalogue, maintained by upserting delivered product files.

    Each SKU stores the lineage of its latest update, and a record only overwrites older ones. Applying files is
    therefore idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = MergeTable(spark, join_path(path, "products"), self._newest)
        self.rejected = MergeTable(
            spark, join_path(path, "rejected"), lambda lines: lines.distinct()
        )

    def start_from(self, products: DataFrame) -> None:
        """Load `products` as the initial snapshot, unless the catalogue already exists."""
        if not self.table.exists:
            null_lineage = [
                "NULL::TIMESTAMP_NTZ AS delivered_at",
                "NULL::BIGINT AS file_id",
                "NULL::BIGINT AS line_no",
            ]
            self.table.merge(
                build_product_dimension(products).selectExpr(
                    "*", *null_lineage, "false AS is_new"
                )
            )

    def apply_files(self, files: DataFrame) -> None:
        """Upsert the valid records from the product files in `files`, and quarantine their invalid lines."""
        with Scratch(self.spark) as scratch:
            validated = scratch.write(validate_lines(files, "products"))
            changes = self._newest(
                select_accepted_records(validated, "products").withColumn(
                    "is_new", F.lit(True)
                )
            )
            run_concurrently(
                self.spark,
                lambda: self.table.merge(changes),
                lambda: self.rejected.merge(select_rejected_lines(validated)),
            )

    def read(self) -> DataFrame:
        """Return each SKU's attributes, their source file, and whether the SKU was added after the initial snapshot."""
        return self.table.read().select(
            "sku_id", *PRODUCT_ATTRIBUTES, "file_id", "is_new"
        )

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        lineage_columns = ("delivered_at", "file_id", "line_no")
        latest_record = F.max_by(
            F.struct(*PRODUCT_ATTRIBUTES, *lineage_columns), F.struct(*lineage_columns)
        ).alias("winner")
        deduplicated = df.groupBy("sku_id").agg(
            latest_record, F.expr("every(is_new) AS is_new")
        )
        return deduplicated.select("sku_id", "winner.*", "is_new")
