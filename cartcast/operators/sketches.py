"""Approximate distinct counts and quantiles from mergeable sketches, for when exact results cost too much shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.arithmetic import INFINITY
from cartcast.operators.counts import filter_by_period
from cartcast.operators.joins import drop_null_keys, with_product_attributes
from cartcast.operators.quality import KNOWN_TYPE_PREDICATE
from cartcast.operators.thresholds import FINE_GRID
from cartcast.periods import Period

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_category_reach(
    actions: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Compute exact action counts and approximate distinct users and user-shop pairs per category and action type."""

    def approx_distinct_sql(value_sql: str) -> str:
        # Union the sketch with itself: a raw sketch's estimate depends on insertion order, but a union's does not.
        sketch = f"hll_sketch_agg({value_sql}, {HLL_PRECISION})"
        return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"

    user_shop_hash = (
        "IF(user_id IS NULL OR shop_id IS NULL, NULL, xxhash64(user_id, shop_id))"
    )
    period_actions = filter_by_period(actions, period).filter(KNOWN_TYPE_PREDICATE)
    return (
        with_product_attributes(
            period_actions,
            drop_null_keys(products, ["cate"]),
            ["cate", "shop_id"],
            keep_unknown=False,
        )
        .groupBy("cate", "type")
        .agg(
            F.expr("count(*) AS n_actions"),
            F.expr(f"{approx_distinct_sql('user_id')} AS approx_users"),
            F.expr(f"{approx_distinct_sql(user_shop_hash)} AS approx_user_shops"),
        )
    )


def approximate_threshold_grid(
    scores: DataFrame, steps: int = FINE_GRID, groups: Sequence[str] = ()
) -> DataFrame:
    """Build the threshold grid without a sort, using observed scores at evenly spaced approximate quantiles."""
    quantiles = scores.groupBy(*groups).agg(
        F.expr("count(*) AS n_triples"),
        F.expr(f"{_approx_quantiles_sql('-double(score)', steps)} AS negated"),
    )
    points = quantiles.selectExpr(
        *groups, "n_triples", "posexplode(negated) AS (position, negated)"
    )
    return points.selectExpr(
        *groups, "position + 1 AS grid_point", "n_triples", "0 - negated AS threshold"
    )


def compute_ratio_percentiles(df: DataFrame, ratio_columns: Sequence[str]) -> DataFrame:
    """Estimate percentiles 1 to 99 of each ratio column's finite values, with exact finite and infinite counts."""
    finite_value_sql = f"IF(abs(value) < {INFINITY}, value, NULL)"
    feature_stats = (
        df.unpivot([], list(ratio_columns), "feature", "value")
        .groupBy("feature")
        .agg(
            F.expr(f"count({finite_value_sql}) AS n_finite"),
            F.expr(f"count_if(abs(value) = {INFINITY}) AS n_infinite"),
            F.expr(f"{_approx_quantiles_sql(finite_value_sql, 100)} AS percentiles"),
        )
    )
    points = feature_stats.selectExpr(
        "*", "posexplode(percentiles) AS (position, ratio_value)"
    )
    return points.selectExpr(
        "feature", "position + 1 AS pct", "n_finite", "n_infinite", "ratio_value"
    )


def _approx_quantiles_sql(value_sql: str, steps: int) -> str:
    fractions = ", ".join(f"{step / steps}D" for step in range(1, steps))
    return f"percentile_approx({value_sql}, array({fractions}), {QUANTILE_ACCURACY})"
