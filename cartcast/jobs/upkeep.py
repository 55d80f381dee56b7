"""Jobs that incrementally update persisted tables from the previous week's state, one batch at a time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartcast.concurrency import run_concurrently
from cartcast.jobs.calendar import PREVIOUS_CUTOFF, CURRENT_CUTOFF, get_weekly_cutoffs
from cartcast.jobs.features import user_category_counts
from cartcast.periods import Cutoff
from cartcast.plans.datasets import Datasets
from cartcast.plans.maintenance import (
    Catalogue,
    DailyCounts,
    IncrementalLabels,
    RollingCounts,
)
from cartcast.plans.refresh import ShopReplica, diff_training_tables
from cartcast.sources.tables import ShopTables
from cartcast.storage.snapshots import SnapshotStore
from cartcast.storage.workspace import new_folder_path


def feature_snapshot_store(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[Cutoff] = (PREVIOUS_CUTOFF, CURRENT_CUTOFF),
    output_dir: str | None = None,
) -> DataFrame:
    """Save the user-category counts for each cutoff, overwriting its existing snapshot, and return all snapshots."""
    store = SnapshotStore(spark, output_dir or new_folder_path(spark, "snapshots"))
    for cutoff in cutoffs:
        store.save(cutoff.day, user_category_counts(spark, data_dir, cutoff))
    return store.read()


def daily_counts_upsert(
    spark: SparkSession,
    data_dir: str,
    deliveries: Sequence[date] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert daily counts per user and SKU from newly loaded actions, and return the table.

    To process a backlog in batches, pass each batch's last load date in `deliveries`. Rows loaded later are merged
    in a final batch. Merges are idempotent, so repeating a date (for example, on retry) has no effect.
    """
    actions = ShopTables.in_folder(spark, data_dir).actions
    counts = DailyCounts(spark, output_dir or new_folder_path(spark, "daily_counts"))
    for max_load_date in (*deliveries, date.max):
        counts.merge_delivery(actions, max_load_date)
    return counts.read()


def trailing_counts_roll_forward(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = CURRENT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Roll the candidate-window counts forward to `cutoff`, initialising an empty store from the previous week."""
    actions = ShopTables.in_folder(spark, data_dir).actions
    counts = RollingCounts(
        spark,
        output_dir or new_folder_path(spark, "rolling_counts"),
        cutoff.candidate_days,
    )
    for weekly_cutoff in get_weekly_cutoffs(cutoff, 1 if counts.table.exists else 2):
        counts.move_to(actions, weekly_cutoff.day)
    return counts.read()


def late_label_repair(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = PREVIOUS_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Save labels as of the end of their week, merge late-arriving rows, and return labels with their repair status."""
    tables = ShopTables.in_folder(spark, data_dir)
    labels = IncrementalLabels(
        spark, output_dir or new_folder_path(spark, "labels"), cutoff
    )
    labels.merge_delivery(tables.actions, tables.products, through=cutoff.labels.end)
    labels.merge_delivery(tables.actions, tables.products)
    return labels.read()


def product_catalogue_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming product files into a persisted copy of the catalogue, keeping each SKU's latest attributes."""
    tables = ShopTables.in_folder(spark, data_dir)
    catalogue = Catalogue(spark, output_dir or new_folder_path(spark, "catalogue"))
    catalogue.start_from(tables.products)
    catalogue.apply_files(tables.export_files)
    return catalogue.read()


def training_set_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = PREVIOUS_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge incoming files into replicas of the input tables, refresh the training set, and return the diff.

    Only feature blocks whose inputs changed are rebuilt. Each candidate row includes the sum of its finite features,
    an `is_new` flag and, for existing candidates, the number of columns changed by the refresh.
    """
    tables = ShopTables.in_folder(spark, data_dir)
    replica = ShopReplica(spark, output_dir or new_folder_path(spark, "stored_shop"))

    def rebuild_training_set() -> DataFrame:
        replica.start_from(tables)
        replica.apply_files(tables.export_files)
        return Datasets(replica, original_datasets.store).training_set(cutoff)

    original_datasets = Datasets(tables)
    return diff_training_tables(
        *run_concurrently(
            spark, lambda: original_datasets.training_set(cutoff), rebuild_training_set
        )
    )
