"""Conversion ratios (purchases per non-purchase action) and good and bad review rates, computed from summed counts.

Dividing a nonzero sum by 0 returns infinity, or null if `infinite=False`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.domain import (
    ACTION_TYPES,
    PURCHASE,
    REVIEW_COUNT_COLUMNS,
    TYPE_COUNT_COLUMNS,
)
from cartcast.functions.arithmetic import divide_or_infinity
from cartcast.operators.counts import filter_by_period, count_by_type
from cartcast.operators.joins import drop_null_keys
from cartcast.periods import Period

NON_PURCHASE_TYPES = tuple(t for t in ACTION_TYPES if t != PURCHASE)
REVIEW_RATE_COLUMNS = ("good_comments_rate", "bad_comments_rate")


def conversion_columns(prefix: str) -> list[str]:
    """Return the names of the four conversion ratio columns."""
    return [f"{prefix}_action_{t}_ratio" for t in NON_PURCHASE_TYPES]


def conversion_ratios(prefix: str, infinite: bool = True) -> list[Column]:
    """Build expressions for purchases per browse, follow, review and cart add from columns `type_1` to `type_5`."""
    names = conversion_columns(prefix)
    return [
        divide_or_infinity(f"type_{PURCHASE}", f"type_{t}", infinite).alias(name)
        for t, name in zip(NON_PURCHASE_TYPES, names)
    ]


def user_conversion(
    actions: DataFrame, period: Period, infinite: bool = True
) -> DataFrame:
    """Compute conversion ratios for each user active in `period`."""
    return count_by_type(filter_by_period(actions, period), ["user_id"]).select(
        "user_id", *conversion_ratios("user", infinite)
    )


def product_conversion(
    actions: DataFrame, period: Period, infinite: bool = True
) -> DataFrame:
    """Compute conversion ratios for each SKU with activity in `period`, including guest actions."""
    return count_by_type(filter_by_period(actions, period), ["sku_id"]).select(
        "sku_id", *conversion_ratios("product", infinite)
    )


def review_rates(
    reviews: DataFrame, period: Period, infinite: bool = True
) -> DataFrame:
    """Sum each SKU's review counts over `period` and add its good and bad review rates."""
    return _sum_reviews_by_sku(reviews, period).select("*", *_review_ratios(infinite))


def compute_shop_conversion(
    actions: DataFrame,
    products: DataFrame,
    reviews: DataFrame,
    action_period: Period,
    review_period: Period,
    infinite: bool = True,
) -> DataFrame:
    """Compute conversion ratios and review rates per category and shop, including those with no activity.

    Both fact tables are aggregated to one row per SKU before joining the catalogue, so neither join has a hot key.
    """
    keys = ["cate", "shop_id"]
    sku_counts = (
        drop_null_keys(products, keys)
        .join(
            count_by_type(filter_by_period(actions, action_period), ["sku_id"]),
            "sku_id",
            "left",
        )
        .join(_sum_reviews_by_sku(reviews, review_period), "sku_id", "left")
    )
    totals = sku_counts.groupBy(*keys).agg(
        F.expr("count(*) AS n_skus"),
        *_sums_or_zero(*TYPE_COUNT_COLUMNS, *REVIEW_COUNT_COLUMNS),
    )
    return totals.select(
        *keys, "n_skus", *conversion_ratios("shop", infinite), *_review_ratios(infinite)
    )


def _sum_reviews_by_sku(reviews: DataFrame, period: Period) -> DataFrame:
    return (
        reviews.filter(period.holds_date("dt"))
        .groupBy("sku_id")
        .agg(*_sums_or_zero(*REVIEW_COUNT_COLUMNS))
    )


def _review_ratios(infinite: bool) -> list[Column]:
    return [
        divide_or_infinity(name.removesuffix("_rate"), "comments", infinite).alias(name)
        for name in REVIEW_RATE_COLUMNS
    ]


def _sums_or_zero(*columns: str) -> list[Column]:
    return [F.expr(f"coalesce(sum({column}), 0) AS {column}") for column in columns]
