"""Scoring, ranking and selection of user-category-shop triples from user-SKU probabilities.

Scores keep the type of the probabilities they are summed from, so decimal probabilities give exact sums and ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.domain import USER_SKU_KEY, USER_CATE_SHOP_KEY
from cartcast.operators.joins import skew_aware_left_join, drop_null_keys
from cartcast.operators.labels import (
    filter_label_eligible,
    explode_by_cutoff,
    filter_purchases,
)
from cartcast.operators.ranking import first_rows, with_rank
from cartcast.periods import Period, date_sql

SELECTION_SIZE = 20_001
DEFAULT_SCORE_THRESHOLD = Decimal("0.5")


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Drop rows where scoring failed, indicated by a null `pred_prob`."""
    return drop_null_keys(predictions, ["pred_prob"])


def get_predictions_for_cutoff(predictions: DataFrame, cutoff: date) -> DataFrame:
    """Return the valid predictions for the window that starts on `cutoff`."""
    return filter_valid_predictions(predictions.filter(f"cutoff = {date_sql(cutoff)}"))


def aggregate_triple_scores(
    predictions: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate predictions per triple into `n_rows`, `score` and, if the column is present, a summed `label`.

    The score is the sum of the probabilities, i.e. the expected number of SKUs purchased, and may exceed 1.
    """
    agg_exprs = [F.expr("count(*) AS n_rows"), F.expr("sum(pred_prob) AS score")]
    if "label" in predictions.columns:
        agg_exprs.append(F.expr("sum(label) AS label"))
    return (
        filter_valid_predictions(predictions)
        .groupBy(*group_keys, *USER_CATE_SHOP_KEY)
        .agg(*agg_exprs)
    )


def with_purchase_label(
    predictions: DataFrame,
    actions: DataFrame,
    products: DataFrame,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add `label`: 1 if `actions` contains a purchase for the user-SKU pair and the SKU is in the catalogue, else 0."""
    join_keys = [*group_keys, *USER_SKU_KEY]
    # Deduplicate before the join: doing it after would reuse the join's partitioning and stop Spark splitting hot SKUs.
    positives = filter_label_eligible(
        filter_purchases(actions).select(*join_keys).distinct(), products
    ).withColumn("label", F.lit(1))
    return skew_aware_left_join(predictions, positives, join_keys).fillna(0, ["label"])


def assign_prediction_cutoffs(
    actions: DataFrame, predictions: DataFrame, label_days: int
) -> DataFrame:
    """Explode each action into one row per prediction `cutoff` whose label window contains it.

    There is at most one cutoff per calendar day. Collecting them first lets the scan skip the rest of the log.
    """
    cutoffs = (
        filter_valid_predictions(predictions).select("cutoff").distinct().collect()
    )
    return explode_by_cutoff(
        actions,
        {row.cutoff: Period.starting(row.cutoff, label_days) for row in cutoffs},
    )


def ranking_order() -> list[Column | str]:
    """Return the sort order for ranking: descending score, with the key as a deterministic tie-breaker."""
    return [F.desc("score"), *USER_CATE_SHOP_KEY]


def with_score_rank(scores: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Add `score_rank`, a unique, consecutive rank starting at 1 in each group."""
    return with_rank(scores, ranking_order(), "score_rank", group_keys)


def top_k(scores: DataFrame, k: int = SELECTION_SIZE) -> DataFrame:
    """Return exactly the `k` highest-scoring triples, or all of them if there are fewer."""
    return first_rows(scores, ranking_order(), k)


def meets_threshold(threshold: Decimal | float | None) -> Column:
    """Return a predicate for `score >= threshold`, which is always false if `threshold` is None."""
    return F.lit(False) if threshold is None else F.col("score") >= F.lit(threshold)
