"""Jobs that profile the input tables and datasets to catch data quality issues before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartcast.jobs.calendar import PREVIOUS_CUTOFF, CURRENT_CUTOFF
from cartcast.operators import comparison, conversion, correlation, quality, sketches
from cartcast.periods import Cutoff
from cartcast.plans.datasets import NUMERIC_FEATURES, Datasets
from cartcast.sources.tables import ShopTables


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows, nulls, orphaned foreign keys and invalid values in each of the four input tables."""
    tables = ShopTables.in_folder(spark, data_dir)
    return quality.build_quality_report(
        tables.actions, tables.users, tables.products, tables.reviews
    )


def daily_type_coverage(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = CURRENT_CUTOFF
) -> DataFrame:
    """Report missing and late-arriving data per history day and action type, since gaps distort window counts."""
    return quality.compute_daily_type_coverage(
        ShopTables.in_folder(spark, data_dir).actions, cutoff.history
    )


def action_summary(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Count a week's actions, users and user-category keys by type; purchase counts guide the selection size."""
    tables = ShopTables.in_folder(spark, data_dir)
    return quality.summarize_actions(tables.actions, tables.products, cutoff.labels)


def approx_category_reach(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = CURRENT_CUTOFF
) -> DataFrame:
    """Estimate the number of distinct users and user-shop pairs per category, by action type."""
    tables = ShopTables.in_folder(spark, data_dir)
    return sketches.estimate_category_reach(
        tables.actions, tables.products, cutoff.history
    )


def approx_conversion_quantiles(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Estimate the percentiles of the user and product conversion ratios, and count their infinite values."""
    actions_df = ShopTables.in_folder(spark, data_dir).actions
    user_conversion_df = conversion.user_conversion(actions_df, cutoff.history)
    product_conversion_df = conversion.product_conversion(actions_df, cutoff.history)
    return sketches.compute_ratio_percentiles(
        user_conversion_df, conversion.conversion_columns("user")
    ).unionByName(
        sketches.compute_ratio_percentiles(
            product_conversion_df, conversion.conversion_columns("product")
        )
    )


def feature_drift(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Measure drift in each numeric feature between a training set and the next week's scoring set."""
    training_df, scoring_df = Datasets.in_folder(
        spark, data_dir
    ).training_and_scoring_sets(cutoff)
    return comparison.compute_feature_drift(training_df, scoring_df, NUMERIC_FEATURES)


def feature_correlation(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Compute pairwise correlations of the numeric features and label to detect redundancy and target leakage."""
    training_df = Datasets.in_folder(spark, data_dir).training_set(cutoff)
    return correlation.compute_pairwise_correlation(
        training_df, [*NUMERIC_FEATURES, "label"]
    )
