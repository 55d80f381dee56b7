"""Exponentially decayed action counts. An action's weight decays by a factor of e per full day of age."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.domain import ACTION_TYPES, USER_SKU_KEY, USER_CATE_SHOP_KEY
from cartcast.functions.events import (
    action_date,
    age_days,
    decay_weight,
    type_indicators,
)
from cartcast.operators.counts import filter_by_period, pre_aggregate_actions
from cartcast.operators.joins import drop_null_keys, with_product_attributes
from cartcast.operators.spreading import repartition_by_size
from cartcast.periods import Period

DECAYED_COLUMNS = tuple(f"weights_action_{t}" for t in ACTION_TYPES)


def build_weighted_actions(
    actions: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Return actions in `period` with product attributes, type indicators, and age and weight as of `period.end`."""
    events = filter_by_period(actions, period).select(
        *USER_SKU_KEY, "action_time", "type"
    )
    return (
        with_product_attributes(events, products)
        .withColumns({**type_indicators(), "age_days": age_days(period.end)})
        .withColumn("weight", decay_weight("age_days"))
    )


def decayed_counts(
    actions: DataFrame,
    products: DataFrame,
    period: Period,
    keys: Sequence[str] = USER_CATE_SHOP_KEY,
) -> DataFrame:
    """Sum the decay weights of actions in `period` by key and action type, as of `period.end`."""
    pre_aggregated = pre_aggregate_actions(
        filter_by_period(actions, period), keys, products, age=age_days(period.end)
    )
    return (
        pre_aggregated.withColumn("weight", decay_weight("age"))
        .groupBy(*keys)
        .agg(*_weighted_sums_by_type())
    )


def compute_running_decayed_counts(
    actions: DataFrame, products: DataFrame, keys: Sequence[str] = USER_CATE_SHOP_KEY
) -> DataFrame:
    """Compute decayed counts over all `actions`, as of the midnight following each key's latest action.

    Partial results from different subsets of the log can be combined in any order with `merge_decayed_counts`.

    There are about half as many key-day groups as actions, so map-side aggregation would exhaust task memory for little
    benefit. Rows are repartitioned by key instead, and both the daily aggregation and the merge reuse that shuffle.
    """
    dated_actions = drop_null_keys(actions, ["action_time"]).withColumn(
        "as_of", F.date_add(action_date(), 1)
    )
    pre_aggregated = pre_aggregate_actions(
        dated_actions, keys, products, as_of=F.col("as_of"), age=age_days("as_of")
    )
    weighted = repartition_by_size(pre_aggregated, keys, source=actions).withColumn(
        "weight", decay_weight("age")
    )
    daily_counts = weighted.groupBy(*keys, "as_of").agg(*_weighted_sums_by_type())
    return merge_decayed_counts(daily_counts, keys)


def merge_decayed_counts(
    partial_counts: DataFrame, keys: Sequence[str] = USER_CATE_SHOP_KEY
) -> DataFrame:
    """Decay each key's partial counts to its latest `as_of` date and sum them.

    Each key has one row per day or stored partial result regardless of action volume, so window partitions stay small.
    """
    weighted = partial_counts.withColumn(
        "latest", F.max("as_of").over(Window.partitionBy(*keys))
    ).withColumn("weight", decay_weight("datediff(latest, as_of)"))
    return weighted.groupBy(*keys).agg(
        F.expr("max(as_of) AS as_of"),
        *[F.expr(f"sum({name} * weight) AS {name}") for name in DECAYED_COLUMNS],
    )


def _weighted_sums_by_type() -> list[Column]:
    return [
        F.expr(f"sum(IF(type = {t}, n * weight, 0D)) AS {name}")
        for t, name in zip(ACTION_TYPES, DECAYED_COLUMNS)
    ]
