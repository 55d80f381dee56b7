"""Candidate generation, purchase labels, and the ground truth used to evaluate a forecast."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.domain import USER_SKU_KEY, PURCHASE, USER_CATE_SHOP_KEY
from cartcast.functions.arithmetic import divide_or_zero
from cartcast.functions.events import action_date
from cartcast.operators.counts import filter_by_period, sum_exprs
from cartcast.operators.joins import stack, drop_null_keys, with_product_attributes
from cartcast.periods import Cutoff, Period, date_sql


def filter_purchases(actions: DataFrame) -> DataFrame:
    return actions.filter(f"type = {PURCHASE}")


def filter_label_eligible(df: DataFrame, products: DataFrame) -> DataFrame:
    """Keep rows eligible for a label: those with a non-null user and a SKU in the catalogue."""
    return drop_null_keys(df, USER_SKU_KEY).join(
        products.select("sku_id"), "sku_id", "left_semi"
    )


def candidates(actions: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Return the distinct user-SKU pairs with an action of any type in the cutoff's candidate window."""
    return (
        drop_null_keys(filter_by_period(actions, cutoff.candidates), USER_SKU_KEY)
        .select(*USER_SKU_KEY)
        .distinct()
    )


def labelled_candidates(
    actions: DataFrame, products: DataFrame, cutoff: Cutoff
) -> DataFrame:
    """Return the candidates, labelled 1 if purchased in the label window. Purchased non-candidates are excluded."""
    return select_labelled_candidates(
        compute_label_evidence(actions, products, [cutoff])
    ).drop("cutoff")


def compute_label_evidence(
    actions: DataFrame, products: DataFrame, cutoffs: Sequence[Cutoff]
) -> DataFrame:
    """Compute `is_candidate` and `label` for each cutoff and user-SKU pair in `actions`.

    Purchases by non-candidate pairs are kept, since a late-arriving action may still make them candidates. Results
    from different batches of the log can be combined in any order with `merge_label_evidence`.
    """
    interactions = explode_by_cutoff(
        drop_null_keys(actions, USER_SKU_KEY),
        {cutoff.day: cutoff.candidates for cutoff in cutoffs},
    )
    purchases = explode_by_cutoff(
        filter_label_eligible(filter_purchases(actions), products),
        {cutoff.day: cutoff.labels for cutoff in cutoffs},
    )
    return merge_label_evidence(
        interactions.selectExpr(
            "cutoff", *USER_SKU_KEY, "true AS is_candidate", "0 AS label"
        ).unionByName(
            purchases.selectExpr(
                "cutoff", *USER_SKU_KEY, "false AS is_candidate", "1 AS label"
            )
        )
    )


def merge_label_evidence(evidence: DataFrame) -> DataFrame:
    return evidence.groupBy("cutoff", *USER_SKU_KEY).agg(
        F.expr("max(is_candidate) AS is_candidate"), F.expr("max(label) AS label")
    )


def select_labelled_candidates(evidence: DataFrame) -> DataFrame:
    """Select the labelled candidates from merged label evidence."""
    return evidence.filter("is_candidate").drop("is_candidate")


def explode_by_cutoff(actions: DataFrame, windows: Mapping[date, Period]) -> DataFrame:
    """Explode each action into one row per `cutoff` whose window contains it."""
    if not windows:
        return actions.filter("false").withColumn("cutoff", F.expr("date(NULL)"))
    scan_period = Period(
        min(window.start for window in windows.values()),
        max(window.end for window in windows.values()),
    )
    cutoff_exprs = [
        F.when(window.holds_time(), F.expr(date_sql(day)))
        for day, window in windows.items()
    ]
    return drop_null_keys(
        filter_by_period(actions, scan_period).withColumn(
            "cutoff", F.explode(F.array(*cutoff_exprs))
        ),
        ["cutoff"],
    )


def ground_truth(actions: DataFrame, products: DataFrame, period: Period) -> DataFrame:
    """Return the user, category and shop of each catalogue SKU purchase in `period`, keeping duplicates and nulls."""
    return get_purchased_triples(filter_by_period(actions, period), products)


def get_purchased_triples(
    actions: DataFrame, products: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return `extra_columns` followed by the user, category and shop of each catalogue SKU purchase."""
    return with_product_attributes(
        filter_purchases(actions), products, ["cate", "shop_id"], keep_unknown=False
    ).select(*extra_columns, *USER_CATE_SHOP_KEY)


def compute_lookback_recall(
    actions: DataFrame, products: DataFrame, cutoff: Cutoff, lookbacks: Sequence[int]
) -> DataFrame:
    """Compute the candidate count, positive rate and recall of purchased pairs for each lookback window.

    A pair is a candidate for every lookback that includes its latest action, so a single pass covers all lookbacks.
    """
    interactions = drop_null_keys(
        filter_by_period(actions, Period.before(cutoff.day, max(lookbacks))),
        USER_SKU_KEY,
    )
    purchases = filter_label_eligible(
        filter_purchases(filter_by_period(actions, cutoff.labels)), products
    )
    days_back = F.datediff(F.expr(date_sql(cutoff.day)), action_date())
    pairs = (
        stack(
            [
                interactions.select(*USER_SKU_KEY, days_back.alias("days_back")),
                purchases.selectExpr(*USER_SKU_KEY, "1 AS bought"),
            ]
        )
        .groupBy(*USER_SKU_KEY)
        .agg(
            F.expr("min(days_back) AS days_back"),
            F.expr("coalesce(max(bought), 0) AS bought"),
        )
    )
    histogram = pairs.groupBy("days_back", "bought").agg(F.expr("count(*) AS n"))
    zero_row = actions.sparkSession.range(1).selectExpr("0 AS bought", "0L AS n")
    return (
        stack([histogram, zero_row])
        .withColumn("lookback_days", F.explode(F.lit(sorted(set(lookbacks)))))
        .selectExpr(
            "lookback_days",
            "IF(days_back <= lookback_days, n, 0) AS n_candidates",
            "IF(days_back <= lookback_days, n * bought, 0) AS n_positive",
            "n * bought AS n_bought",
        )
        .groupBy("lookback_days")
        .agg(*sum_exprs(["n_candidates", "n_positive", "n_bought"]))
        .withColumns(
            {
                "positive_rate": divide_or_zero("n_positive", "n_candidates"),
                "recall": divide_or_zero("n_positive", "n_bought"),
            }
        )
    )
