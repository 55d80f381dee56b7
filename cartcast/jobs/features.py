"""Jobs that compute feature blocks and datasets. Results built through `Datasets` are materialized and reused."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartcast.domain import USER_CATE_KEY
from cartcast.jobs.calendar import PREVIOUS_CUTOFF, CURRENT_CUTOFF
from cartcast.operators import conversion, decay, dimensions, shares
from cartcast.operators.counts import filter_by_period, count_by_type
from cartcast.periods import Cutoff
from cartcast.plans.datasets import Datasets
from cartcast.sources.tables import ShopTables


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension used by the model, filling missing attributes with 0."""
    return dimensions.build_user_dimension(ShopTables.in_folder(spark, data_dir).users)


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with each SKU's brand, shop and category."""
    return dimensions.build_product_dimension(
        ShopTables.in_folder(spark, data_dir).products
    )


def action_window(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Materialize the raw log rows in the feature window."""
    return Datasets.in_folder(spark, data_dir).action_window(cutoff.features)


def weighted_actions(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Enrich feature-window actions with product attributes, type indicators and recency weights for aggregation."""
    tables = ShopTables.in_folder(spark, data_dir)
    return decay.build_weighted_actions(
        tables.actions, tables.products, cutoff.features
    )


def user_sku_counts(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Count actions by type per user and SKU in the feature window."""
    return Datasets.in_folder(spark, data_dir).user_sku_counts(cutoff.features)


def user_sku_trailing(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Count actions by type per user and SKU over nine lookback windows to capture recency of interest."""
    return Datasets.in_folder(spark, data_dir).user_sku_trailing(cutoff)


def category_counts(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Count actions by type per category in the feature window."""
    tables = ShopTables.in_folder(spark, data_dir)
    return count_by_type(
        filter_by_period(tables.actions, cutoff.features), ["cate"], tables.products
    )


def category_trailing(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Count actions by type per category over the feature window and six lookback windows to capture trends."""
    return Datasets.in_folder(spark, data_dir).category_trailing(cutoff)


def user_category_counts(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Count actions by type per user and category in the feature window."""
    tables = ShopTables.in_folder(spark, data_dir)
    return count_by_type(
        filter_by_period(tables.actions, cutoff.features),
        USER_CATE_KEY,
        tables.products,
    )


def user_category_trailing(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Count actions by type per user and category over the feature window and six lookback windows."""
    return Datasets.in_folder(spark, data_dir).user_category_trailing(cutoff)


def decayed_counts(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Compute recency-weighted action counts by type per user, category and shop."""
    return Datasets.in_folder(spark, data_dir).decayed_counts(cutoff)


def review_rates(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Compute review counts and positive and negative review rates per SKU in the feature window."""
    return Datasets.in_folder(spark, data_dir).review_rates(cutoff)


def user_conversion(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Compute each user's conversion ratios (purchases per action of each other type) over the full history."""
    return Datasets.in_folder(spark, data_dir).user_conversion(cutoff)


def product_conversion(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Compute each SKU's conversion ratios (purchases per action of each other type) over the full history."""
    return Datasets.in_folder(spark, data_dir).product_conversion(cutoff)


def shop_conversion(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Compute conversion ratios and review rates per category and shop, matching the forecast grain."""
    tables = ShopTables.in_folder(spark, data_dir)
    return conversion.compute_shop_conversion(
        tables.actions, tables.products, tables.reviews, cutoff.history, cutoff.features
    )


def share_of_user(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Compute each SKU's share of a user's actions, by action type."""
    return Datasets.in_folder(spark, data_dir).share_of_user(cutoff)


def share_of_user_category(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Compute each SKU's share of a user's actions within its category, by action type."""
    datasets = Datasets.in_folder(spark, data_dir)
    return shares.compute_user_category_shares(
        datasets.pair_activity(cutoff), datasets.tables.products
    )


def share_of_product(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Compute each user's share of a SKU's traffic, by action type."""
    return Datasets.in_folder(spark, data_dir).share_of_product(cutoff)


def product_share_of_category(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Compute each catalogue SKU's share of its category's traffic, by action type."""
    datasets = Datasets.in_folder(spark, data_dir)
    return shares.compute_product_category_shares(
        datasets.pair_activity(cutoff), datasets.tables.products
    )


def candidate_share_features(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Return the labelled candidates with all 20 share features, ready to join to the training set."""
    return Datasets.in_folder(spark, data_dir).candidate_share_features(cutoff)


def training_set(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Build the training set: one row per candidate pair with its label and the 109 model features."""
    return Datasets.in_folder(spark, data_dir).training_set(cutoff)


def scoring_set(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = CURRENT_CUTOFF
) -> DataFrame:
    """Build the scoring set: the forecast week's candidate pairs with the 109 model features."""
    return Datasets.in_folder(spark, data_dir).scoring_set(cutoff)
