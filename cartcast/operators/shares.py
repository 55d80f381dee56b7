"""Share features: action counts as a fraction of a parent group's total, per action type.

Parent totals are aggregated and joined back rather than computed with a window function. A hot key (a promoted SKU, a
crawler or a large category) would put much of the table into one window partition, whereas a skewed join can be split.

All shares are derived from one aggregate of the log, `pair_activity`. Materialize it first, as it is read repeatedly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from cartcast.domain import (
    ACTION_TYPES,
    USER_SKU_KEY,
    TYPE_COUNT_COLUMNS,
    USER_CATE_KEY,
)
from cartcast.functions.arithmetic import divide_or_null
from cartcast.operators.counts import filter_by_period, type_sum_exprs, sum_exprs
from cartcast.operators.joins import (
    skew_aware_left_join,
    drop_null_keys,
    with_product_attributes,
)
from cartcast.periods import Period

# Action count prefixes in column names: u = user-SKU pair, z = user total, p = SKU total, c = category total.
USER_SHARE_COLUMNS = tuple(f"u{t}_z{t}_ratio" for t in ACTION_TYPES)
USER_CATEGORY_SHARE_COLUMNS = tuple(f"u{t}_c{t}_ratio" for t in ACTION_TYPES)
PRODUCT_SHARE_COLUMNS = tuple(f"u{t}_p{t}_ratio" for t in ACTION_TYPES)
CATEGORY_SHARE_COLUMNS = tuple(f"p{t}_c{t}_ratio" for t in ACTION_TYPES)
SHARE_COLUMNS = (
    USER_SHARE_COLUMNS
    + USER_CATEGORY_SHARE_COLUMNS
    + PRODUCT_SHARE_COLUMNS
    + CATEGORY_SHARE_COLUMNS
)


def pair_activity(actions: DataFrame, period: Period) -> DataFrame:
    """Count actions by type per user and SKU. Null keys are kept, as they still count towards SKU or user totals."""
    return (
        filter_by_period(actions, period)
        .selectExpr(*USER_SKU_KEY, "type", "1L AS n")
        .groupBy(*USER_SKU_KEY)
        .agg(*type_sum_exprs())
    )


def share_of_user(activity: DataFrame) -> DataFrame:
    """Compute each pair's share of its user's actions. User totals include actions with a null SKU."""
    totals = _sum_type_counts(activity, ["user_id"])
    return _with_shares(
        drop_null_keys(activity, USER_SKU_KEY), totals, ["user_id"], USER_SHARE_COLUMNS
    ).select(*USER_SKU_KEY, *USER_SHARE_COLUMNS)


def share_of_product(activity: DataFrame) -> DataFrame:
    """Compute each pair's share of the actions on its SKU. SKU totals include guest actions."""
    totals = _sum_type_counts(activity, ["sku_id"])
    return _with_shares(
        drop_null_keys(activity, USER_SKU_KEY),
        totals,
        ["sku_id"],
        PRODUCT_SHARE_COLUMNS,
    ).select(*USER_SKU_KEY, *PRODUCT_SHARE_COLUMNS)


def compute_user_category_shares(activity: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each pair's share of its user's actions in the SKU's category; null if the category is unknown."""
    pairs = with_product_attributes(
        drop_null_keys(activity, USER_SKU_KEY), products, ["cate"]
    )
    totals = _sum_type_counts(pairs, USER_CATE_KEY)
    return _with_shares(
        pairs, totals, USER_CATE_KEY, USER_CATEGORY_SHARE_COLUMNS
    ).select(*USER_SKU_KEY, "cate", *USER_CATEGORY_SHARE_COLUMNS)


def compute_product_category_shares(
    activity: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each catalogue SKU's share of its category's actions; null if it has no category or no actions."""
    sku_totals = products.select("sku_id", "cate").join(
        _sum_type_counts(activity, ["sku_id"]), "sku_id", "left"
    )
    return _with_category_shares(sku_totals).select(
        "sku_id", "cate", *CATEGORY_SHARE_COLUMNS
    )


def with_share_features(
    pairs: DataFrame, activity: DataFrame, products: DataFrame
) -> DataFrame:
    """Add all four sets of share features to a table with one row per pair, filling undefined shares with 0."""
    sku_totals = _with_category_shares(
        with_product_attributes(
            _sum_type_counts(activity, ["sku_id"]), products, ["cate"]
        )
    )
    user_cate_totals = _sum_type_counts(
        with_product_attributes(
            drop_null_keys(activity, USER_SKU_KEY),
            products,
            ["cate"],
            keep_unknown=False,
        ),
        USER_CATE_KEY,
    )
    features = pairs.join(activity, list(USER_SKU_KEY), "left")
    features = _with_shares(
        features,
        _sum_type_counts(activity, ["user_id"]),
        ["user_id"],
        USER_SHARE_COLUMNS,
    )
    features = _with_shares(features, sku_totals, ["sku_id"], PRODUCT_SHARE_COLUMNS)
    features = _with_shares(
        features, user_cate_totals, USER_CATE_KEY, USER_CATEGORY_SHARE_COLUMNS
    )
    return features.select(*pairs.columns, *SHARE_COLUMNS).fillna(
        0.0, list(SHARE_COLUMNS)
    )


def _sum_type_counts(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return (
        drop_null_keys(counts, group_keys)
        .groupBy(*group_keys)
        .agg(*sum_exprs(TYPE_COUNT_COLUMNS))
    )


def _with_category_shares(sku_totals: DataFrame) -> DataFrame:
    return _with_shares(
        sku_totals,
        _sum_type_counts(sku_totals, ["cate"]),
        ["cate"],
        CATEGORY_SHARE_COLUMNS,
    )


def _with_shares(
    counts: DataFrame,
    totals: DataFrame,
    join_keys: Sequence[str],
    share_columns: Sequence[str],
) -> DataFrame:
    """Join `counts` to `totals` on `join_keys` and add each type count's share of its total."""
    total_columns = {column: f"parent_{column}" for column in TYPE_COUNT_COLUMNS}
    shares: dict[str, Column] = {
        name: divide_or_null(column, total_columns[column])
        for name, column in zip(share_columns, TYPE_COUNT_COLUMNS)
    }
    return (
        skew_aware_left_join(
            counts, totals.withColumnsRenamed(total_columns), join_keys
        )
        .withColumns(shares)
        .drop(*total_columns.values())
    )
