"""Evaluation metrics: weighted F-score against actual purchases, and AUC and log-loss of predicted probabilities.

`truth` has one row per purchase. Recall is distinct hits divided by that row count, so repeat purchases keep it below
1, and rows with a null key count as purchases that can never be matched. With `distinct_truth=True`, the denominator
is the number of distinct purchased keys instead, so a perfect forecast scores 1.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.domain import USER_SKU_KEY, USER_CATE_SHOP_KEY, USER_CATE_KEY
from cartcast.functions.arithmetic import f_measure, divide_or_null, divide_or_zero
from cartcast.operators.counts import sum_exprs
from cartcast.operators.joins import skew_aware_left_join, stack
from cartcast.operators.scores import meets_threshold, filter_valid_predictions

# (precision, recall) weights for each F-measure.
USER_WEIGHTS = (5, 1)
USER_CATE_WEIGHTS = (2, 1)
TRIPLE_WEIGHTS = (2, 3)
# The overall score is a weighted average of the coarse-grained f11 and the fine-grained f12.
F11_WEIGHT = 0.4
F12_WEIGHT = 0.6

GRAINS = {"user_cate": USER_CATE_KEY, "triple": USER_CATE_SHOP_KEY}
KEY_COUNT_COLUMNS = ("n_user_cate", "hits_user_cate", "n_triple", "hits_triple")
F_SCORE_COLUMNS = ("f11", "f12", "f_score")

LOG_LOSS_EPSILON = 1e-15


def compute_key_outcomes(
    predictions: DataFrame, truth: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Return one row per triple and per user-category key, with the counts it adds if its `score` meets the threshold.

    A user-category key is predicted if any of its triples is, so it takes their maximum score. Purchased keys with no
    prediction have a null score. Predictions and purchases are unioned rather than joined, so a single aggregation
    sums the predictions, counts the purchases and matches the two.
    """
    extra_keys = [group for group in groups if group not in USER_CATE_KEY]
    combined = stack(
        [
            filter_valid_predictions(predictions).select(
                *extra_keys, *USER_CATE_SHOP_KEY, "pred_prob"
            ),
            truth.selectExpr(*extra_keys, *USER_CATE_SHOP_KEY, "true AS bought"),
        ]
    )
    triples = combined.groupBy(*extra_keys, *USER_CATE_SHOP_KEY).agg(
        F.expr("sum(pred_prob) AS score"), F.expr("count(bought) AS n_truth")
    )
    user_cates = triples.groupBy(*extra_keys, *USER_CATE_KEY).agg(
        F.expr("max(score) AS score"), *sum_exprs(["n_truth"])
    )

    def select_indicators(
        df: DataFrame, grain: str, *passthrough_columns: str
    ) -> DataFrame:
        not_null = " AND ".join(
            f"{column} IS NOT NULL" for column in ("score", *GRAINS[grain])
        )
        predicted_expr = f"int(score IS NOT NULL) AS n_{grain}"
        hit_expr = f"int({not_null} AND n_truth > 0) AS hits_{grain}"
        return df.selectExpr(
            *groups,
            "score",
            predicted_expr,
            hit_expr,
            f"int(n_truth > 0) AS bought_{grain}",
            *passthrough_columns,
        )

    outcomes = stack(
        [
            select_indicators(user_cates, "user_cate"),
            select_indicators(triples, "triple", "n_truth"),
        ]
    )
    return outcomes.fillna(0, [*KEY_COUNT_COLUMNS, "n_truth"])


def count_selected_outcomes(
    outcomes: DataFrame,
    condition: Column,
    groups: Sequence[str] = (),
    distinct_truth: bool = False,
) -> DataFrame:
    """Sum key counts over the outcomes matching `condition`, and purchase counts over all outcomes."""
    purchase_columns = [
        "n_truth",
        *(f"bought_{grain}" for grain in GRAINS if distinct_truth),
    ]
    return (
        outcomes.withColumn("selected", condition)
        .groupBy(*groups)
        .agg(
            *[
                F.expr(f"coalesce(sum({column}), 0) AS {column}")
                for column in purchase_columns
            ],
            *[
                F.expr(
                    f"coalesce(sum({column}) FILTER (WHERE selected), 0) AS {column}"
                )
                for column in KEY_COUNT_COLUMNS
            ],
        )
    )


def with_f_scores(counts: DataFrame, distinct_truth: bool = False) -> DataFrame:
    """Add precision and recall at both grains, `f11`, `f12` and `f_score` to rows of key counts and `n_truth`."""
    metrics = {}
    truth_columns = {
        grain: f"bought_{grain}" if distinct_truth else "n_truth" for grain in GRAINS
    }
    for grain in GRAINS:
        metrics[f"precision_{grain}"] = divide_or_zero(f"hits_{grain}", f"n_{grain}")
        metrics[f"recall_{grain}"] = divide_or_zero(
            f"hits_{grain}", truth_columns[grain]
        )
    metrics["f11"] = f_measure(
        "hits_user_cate", "n_user_cate", truth_columns["user_cate"], *USER_CATE_WEIGHTS
    )
    metrics["f12"] = f_measure(
        "hits_triple", "n_triple", truth_columns["triple"], *TRIPLE_WEIGHTS
    )
    return counts.withColumns(metrics).withColumn("f_score", _combined_f_score())


def _combined_f_score() -> Column:
    return F.expr(f"{F11_WEIGHT}D * f11 + {F12_WEIGHT}D * f12")


def compute_weighted_f_score(
    predictions: DataFrame,
    truth: DataFrame,
    threshold: Decimal | float | None,
    groups: Sequence[str] = (),
    distinct_truth: bool = False,
) -> DataFrame:
    """Compute counts, precision, recall and F-scores for triples whose summed `pred_prob` meets `threshold`.

    Returns one row per group, or exactly one row if `groups` is empty.
    """
    counts = count_selected_outcomes(
        compute_key_outcomes(predictions, truth, groups),
        meets_threshold(threshold),
        groups,
        distinct_truth,
    )
    return with_f_scores(counts, distinct_truth)


def with_hit_flags(selected: DataFrame, truth: DataFrame) -> DataFrame:
    """Add `hit_user_cate` and `hit_triple` flags indicating whether each triple matches a purchase at that grain."""
    flagged = selected
    for grain, keys in GRAINS.items():
        flagged = skew_aware_left_join(
            flagged,
            truth.select(*keys).distinct().withColumn(f"hit_{grain}", F.lit(True)),
            keys,
        )
    return flagged.selectExpr(
        *selected.columns,
        *[f"coalesce(hit_{grain}, false) AS hit_{grain}" for grain in GRAINS],
    )


def compute_miss_reasons(
    scores: DataFrame, truth: DataFrame, threshold: Decimal | float
) -> DataFrame:
    """Count purchases by `outcome`, which indicates whether they were predicted or why they were missed.

    * `predicted`: the triple's score met the threshold;
    * `below_threshold`: the triple scored below the threshold;
    * `other_shop`: the user was scored in that category, but only for other shops;
    * `not_scored`: the user was not scored in that category;
    * `incomplete_key`: the user, category or shop is null, so the purchase cannot be predicted.
    """
    purchase_counts = truth.groupBy(*USER_CATE_SHOP_KEY).agg(
        F.expr("count(*) AS n_purchases")
    )
    scored_categories = (
        scores.select(*USER_CATE_KEY)
        .distinct()
        .withColumn("in_scored_category", F.lit(True))
    )
    joined = skew_aware_left_join(
        purchase_counts.join(
            scores.select(*USER_CATE_SHOP_KEY, "score"),
            list(USER_CATE_SHOP_KEY),
            "left",
        ),
        scored_categories,
        USER_CATE_KEY,
    )
    outcome = (
        F.when(
            F.expr(" OR ".join(f"{key} IS NULL" for key in USER_CATE_SHOP_KEY)),
            "incomplete_key",
        )
        .when(meets_threshold(threshold), "predicted")
        .when(F.col("score").isNotNull(), "below_threshold")
        .when(F.col("in_scored_category"), "other_shop")
        .otherwise("not_scored")
    )
    return joined.groupBy(outcome.alias("outcome")).agg(
        F.expr("count(*) AS n_triples"), *sum_exprs(["n_purchases"])
    )


def build_user_item_report(predictions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return a single row of metrics comparing predicted and purchased user-SKU pairs.

    User metrics count distinct users. Item metrics count rows, including duplicates in both inputs.
    """
    combined = stack(
        [
            predictions.selectExpr(*USER_SKU_KEY, "true AS predicted"),
            purchases.selectExpr(*USER_SKU_KEY, "true AS bought"),
        ]
    )
    pair_counts = combined.groupBy(*USER_SKU_KEY).agg(
        F.expr("count(predicted) AS predicted"), F.expr("count(bought) AS bought")
    )
    user_counts = pair_counts.groupBy("user_id").agg(
        F.expr("sum(IF(bought > 0, predicted, 0)) AS hits"),
        *sum_exprs(["predicted", "bought"]),
    )
    totals = user_counts.agg(
        F.expr("count_if(predicted > 0 AND bought > 0) AS user_hits"),
        F.expr("count_if(predicted > 0) AS user_predicted"),
        F.expr("count_if(bought > 0) AS user_bought"),
        *sum_exprs(["hits", "predicted", "bought"], prefix="item_"),
    )
    return totals.select(
        divide_or_zero("user_hits", "user_predicted").alias("user_precision"),
        divide_or_zero("user_hits", "user_bought").alias("user_recall"),
        divide_or_zero("item_hits", "item_predicted").alias("item_precision"),
        divide_or_zero("item_hits", "item_bought").alias("item_recall"),
        f_measure("user_hits", "user_predicted", "user_bought", *USER_WEIGHTS).alias(
            "f11"
        ),
        f_measure("item_hits", "item_predicted", "item_bought", *TRIPLE_WEIGHTS).alias(
            "f12"
        ),
    ).withColumn("f_score", _combined_f_score())


def compute_calibration(
    labelled: DataFrame, n_bins: int = 10, groups: Sequence[str] = ()
) -> DataFrame:
    """Compare predicted and observed purchase rates in `n_bins` equal-width bins of `pred_prob`, numbered from 1.

    Bins include their lower bound. Values below 0 go in the first bin, and values of 1 or more go in the last.
    """
    bin_expr = F.expr(
        f"int(least(greatest(floor(pred_prob * {n_bins}) + 1, 1), {n_bins})) AS band"
    )
    return (
        filter_valid_predictions(labelled)
        .groupBy(*groups, bin_expr)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(label = 1) AS n_positive"),
            F.expr("double(sum(pred_prob)) / count(*) AS claimed_rate"),
            F.expr("avg(label) AS observed_rate"),
        )
    )


def compute_auc_and_log_loss(
    labelled: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact, unweighted AUC and log-loss of `pred_prob` against a 0/1 `label` for each group.

    AUC is the fraction of concordant positive-negative pairs, with ties counted as half, and is null if either class
    is missing. Distinct probabilities are range-partitioned into evenly sized partitions, so each positive outranks
    the lower-scored negatives in its own partition and all negatives in preceding partitions.
    """
    label_counts = (
        filter_valid_predictions(labelled)
        .groupBy(*groups, "pred_prob")
        .agg(
            F.expr("count_if(label = 1) AS positives"),
            F.expr("count_if(label = 0) AS negatives"),
        )
        .repartitionByRange(*groups, "pred_prob")
        .selectExpr("*", "spark_partition_id() AS slice")
    )
    loss_expr = (
        f"-positives * ln(greatest(double(pred_prob), {LOG_LOSS_EPSILON}D))"
        f" - negatives * ln(greatest(double(1 - pred_prob), {LOG_LOSS_EPSILON}D))"
    )
    partials = label_counts.selectExpr(
        "*", "positives * (negatives / 2) AS wins", f"{loss_expr} AS loss"
    )
    totals = _merge_auc_partials(
        _merge_auc_partials(partials, [*groups, "slice"], "pred_prob"), groups, "slice"
    )
    return totals.select(
        *groups,
        F.expr("coalesce(positives + negatives, 0) AS n_rows"),
        F.expr("coalesce(positives, 0) AS n_positive"),
        divide_or_null("wins", "double(positives) * negatives").alias("auc"),
        divide_or_null("loss", "positives + negatives").alias("log_loss"),
    )


def _merge_auc_partials(
    partials: DataFrame, groups: Sequence[str], order_column: str
) -> DataFrame:
    """Sum partial aggregates per group, adding concordant pairs of each row's positives with preceding negatives."""
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partials.withColumn("beaten", F.sum("negatives").over(preceding_window))
        .groupBy(*groups)
        .agg(
            F.expr("sum(wins + positives * nvl(beaten, 0D)) AS wins"),
            *sum_exprs(["positives", "negatives", "loss"]),
        )
    )
