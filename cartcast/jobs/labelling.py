"""Jobs that generate, label, split, sample and weight candidates for training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.concurrency import run_concurrently
from cartcast.domain import USER_SKU_KEY
from cartcast.jobs.calendar import PREVIOUS_CUTOFF, CURRENT_CUTOFF
from cartcast.models.encoding import TargetEncoder, fold_of_pair
from cartcast.models.purchase_model import WHOLE_SHOP
from cartcast.models.settings import PRODUCTION
from cartcast.operators import comparison, labels, sampling
from cartcast.operators.counts import filter_by_period
from cartcast.operators.joins import with_product_attributes_or_zero
from cartcast.operators.related import NUM_NEIGHBOURS
from cartcast.periods import Cutoff
from cartcast.plans.datasets import CATEGORICAL_FEATURES, Datasets
from cartcast.sources.exports import overwrite_parquet, write_report
from cartcast.sources.tables import ShopTables
from cartcast.storage.workspace import new_folder_path

CANDIDATE_LOOKBACKS = (1, 2, 3, 5, 7, 10, 15, 20, 21, 30)


def candidates(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = CURRENT_CUTOFF
) -> DataFrame:
    """Return the recently active user-SKU pairs to score for the forecast week."""
    return Datasets.in_folder(spark, data_dir).candidates(cutoff)


def labelled_candidates(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Label each pair active shortly before the cutoff by whether it had a purchase in the following week."""
    return Datasets.in_folder(spark, data_dir).labelled_candidates(cutoff)


def ground_truth(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Return a week's actual purchases by user, category and shop for forecast evaluation."""
    return Datasets.in_folder(spark, data_dir).ground_truth(cutoff)


def candidate_lookback_recall(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = PREVIOUS_CUTOFF,
    lookbacks: Sequence[int] = CANDIDATE_LOOKBACKS,
) -> DataFrame:
    """Compare the number of candidate pairs to score with the maximum achievable recall for each lookback window."""
    tables = ShopTables.in_folder(spark, data_dir)
    return labels.compute_lookback_recall(
        tables.actions, tables.products, cutoff, lookbacks
    )


def related_sku_candidates(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = PREVIOUS_CUTOFF,
    k: int = NUM_NEIGHBOURS,
    output_dir: str | None = None,
) -> DataFrame:
    """Generate extra candidates from the top `k` co-viewed SKUs for each SKU a user interacted with.

    SKUs are co-viewed when they are viewed in the same session. `n_sources` is the number of the user's SKUs that
    produced a candidate, and `affinity` is their total co-view count. The report gives the recall of the week's
    purchased pairs with and without the extra candidates.
    """
    datasets = Datasets.in_folder(spark, data_dir)
    related_df = datasets.related_candidates(cutoff, k)
    baseline_df = datasets.labelled_candidates(cutoff)
    purchases_df = labels.filter_purchases(
        filter_by_period(datasets.tables.actions, cutoff.labels)
    )
    purchased_pairs_df = labels.filter_label_eligible(
        purchases_df.select(*USER_SKU_KEY).distinct(), datasets.tables.products
    )
    n_purchased, n_baseline_hits, n_related_hits = run_concurrently(
        spark,
        purchased_pairs_df.count,
        baseline_df.filter("label = 1").count,
        related_df.filter("label = 1").count,
    )
    recall_metrics = {
        "reached_without": n_baseline_hits / max(n_purchased, 1),
        "reached_with": (n_baseline_hits + n_related_hits) / max(n_purchased, 1),
    }
    write_report(
        spark,
        output_dir or new_folder_path(spark, "related"),
        {"n_bought": n_purchased, **recall_metrics},
    )
    return related_df


def downsample_negatives(
    spark: SparkSession,
    data_dir: str,
    cutoff: Cutoff = PREVIOUS_CUTOFF,
    ratio: float = 1,
    output_dir: str | None = None,
) -> DataFrame:
    """Flag all positives and `ratio` times as many random negatives as `kept`, and write that sample to Parquet."""
    flagged_df = sampling.with_balanced_sample(
        labelled_candidates(spark, data_dir, cutoff), ratio
    )
    overwrite_parquet(
        flagged_df.filter("kept").drop("kept"),
        output_dir or new_folder_path(spark, "sample"),
        "balanced_candidates",
    )
    return flagged_df


def stratified_split(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Flag the models' 20% holdout sets, stratified by label both overall and within each category."""
    candidates_df = _get_labelled_candidates(
        Datasets.in_folder(spark, data_dir), cutoff, ["cate"]
    )
    return sampling.with_holdouts(
        candidates_df, {"is_valid": ["label"], "is_valid_in_cate": ["cate", "label"]}
    )


def class_weights(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Add class weights that balance positive and negative candidates, overall and within each category."""
    weighted_df = sampling.with_class_weights(
        _get_labelled_candidates(Datasets.in_folder(spark, data_dir), cutoff, ["cate"])
    )
    return sampling.with_class_weights(weighted_df, ["cate"], "cate_weight")


def trainable_categories(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """List categories with candidates at this cutoff and the next, flagging those eligible for a per-category model."""
    return comparison.find_shared_categories(
        *_get_training_and_scoring_candidates(
            Datasets.in_folder(spark, data_dir), cutoff, ["cate"]
        )
    )


def categorical_level_stats(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Count candidates and positives per user, category, shop and brand, including levels seen only in scoring."""
    training_df, scoring_df = _get_training_and_scoring_candidates(
        Datasets.in_folder(spark, data_dir), cutoff, ["cate", "shop_id", "brand"]
    )
    return comparison.compute_level_stats(training_df, scoring_df, CATEGORICAL_FEATURES)


def encode_categoricals(
    spark: SparkSession, data_dir: str, cutoff: Cutoff = PREVIOUS_CUTOFF
) -> DataFrame:
    """Apply the classifier's out-of-fold target encoding to user, category, shop and brand."""
    candidates_df = _get_labelled_candidates(
        Datasets.in_folder(spark, data_dir), cutoff, ["cate", "shop_id", "brand"]
    )
    with_folds_df = candidates_df.withColumns(
        {
            "segment": F.lit(WHOLE_SHOP).cast("long"),
            "fold": fold_of_pair(PRODUCTION.seed),
        }
    )
    encoder = TargetEncoder.fit(
        with_folds_df, CATEGORICAL_FEATURES, new_folder_path(spark, "encodings")
    )
    return encoder.transform(with_folds_df).select(
        *candidates_df.columns,
        "fold",
        *[f"{name}_lift" for name in CATEGORICAL_FEATURES],
    )


def _get_labelled_candidates(
    datasets: Datasets, cutoff: Cutoff, attributes: Sequence[str]
) -> DataFrame:
    return datasets.labelled_with_products(cutoff).select(
        "user_id", "sku_id", *attributes, "label"
    )


def _get_training_and_scoring_candidates(
    datasets: Datasets, cutoff: Cutoff, attributes: Sequence[str]
) -> list[DataFrame]:
    return run_concurrently(
        datasets.spark,
        lambda: _get_labelled_candidates(datasets, cutoff, attributes),
        lambda: with_product_attributes_or_zero(
            datasets.candidates(cutoff.shifted(1)), datasets.tables.products, attributes
        ),
    )
