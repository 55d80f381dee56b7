"""Streaming jobs that process all available action log data into a persisted result, then stop.

When rerun with the same `output_dir`, each job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs.calendar import CURRENT_CUTOFF, get_weekly_cutoffs
from cartcast.jobs.scoring import threshold_select
from cartcast.operators.scores import DEFAULT_SCORE_THRESHOLD
from cartcast.periods import Cutoff
from cartcast.sources.tables import ShopTables
from cartcast.storage.workspace import new_folder_path
from cartcast.streaming.archive import ActionArchive
from cartcast.streaming.features import (
    LiveCandidateLabels,
    LiveCategoryWindows,
    LiveDecayedCounts,
    LiveProductConversion,
)
from cartcast.streaming.monitoring import LiveForecastScore
from cartcast.streaming.source import read_action_stream


def stream_action_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the action log by date to enable partition pruning; rows without a timestamp are quarantined."""
    actions = read_action_stream(
        spark, ShopTables.in_folder(spark, data_dir).paths["actions"]
    )
    return ActionArchive(
        spark, output_dir or new_folder_path(spark, "archive")
    ).catch_up(actions)


def stream_product_conversion(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = CURRENT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain per-SKU action counts and conversion ratios from `cutoff.history_start` onwards."""
    tables = ShopTables.in_folder(spark, data_dir)
    path = output_dir or new_folder_path(spark, "live_conversion")
    return LiveProductConversion(tables, path, cutoff.history_start).catch_up()


def stream_category_sliding_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain category counts over seven-day sliding windows ending each midnight; late rows update their windows."""
    tables = ShopTables.in_folder(spark, data_dir)
    path = output_dir or new_folder_path(spark, "live_categories")
    return LiveCategoryWindows(tables, path).catch_up()


def stream_decayed_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain time-decayed counts per user, category and shop, handling out-of-order actions."""
    tables = ShopTables.in_folder(spark, data_dir)
    path = output_dir or new_folder_path(spark, "live_decay")
    return LiveDecayedCounts(tables, path).catch_up()


def stream_candidate_labels(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = CURRENT_CUTOFF,
    weeks: int = 4,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain labelled candidates for the last `weeks` cutoffs so training can start as soon as a week ends."""
    tables = ShopTables.in_folder(spark, data_dir)
    path = output_dir or new_folder_path(spark, "live_labels")
    return LiveCandidateLabels(
        tables, path, get_weekly_cutoffs(cutoff, weeks)
    ).catch_up()


def stream_forecast_f_score(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = CURRENT_CUTOFF,
    threshold: Decimal = DEFAULT_SCORE_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Track the cumulative F-score of the week's external forecast by day to detect poor performance early."""
    tables = ShopTables.in_folder(spark, data_dir)
    path = output_dir or new_folder_path(spark, "live_f_score")
    selected_triples = threshold_select(spark, data_dir, cutoff, threshold)
    return LiveForecastScore(tables, path, selected_triples, cutoff.labels).catch_up()
