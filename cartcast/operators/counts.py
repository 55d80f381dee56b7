"""Count actions by type at any grain, over one or more time windows in a single pass.

Duplicate rows are counted and rows with a null key are dropped. An action with a null or unknown type produces a row
for its key but does not increment any count. Keys may include catalogue attributes if `products` is provided.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.domain import (
    ACTION_TYPES,
    USER_SKU_KEY,
    PRODUCT_ATTRIBUTES,
    TYPE_COUNT_COLUMNS,
)
from cartcast.operators.joins import (
    is_broadcastable,
    drop_null_keys,
    with_product_attributes,
)
from cartcast.operators.spreading import repartition_by_size
from cartcast.periods import Period, midnight_sql

# Lookback windows in days, for user-product pairs and for categories.
PAIR_LOOKBACKS = (1, 2, 3, 5, 7, 10, 15, 21, 30)
CATEGORY_LOOKBACKS = (1, 2, 3, 7, 10, 20)

MAX_TINYINT = 127


def filter_by_period(actions: DataFrame, period: Period) -> DataFrame:
    """Filter actions to `period`, with partition pruning if the log is partitioned by `action_date`."""
    if "action_date" in actions.columns:
        actions = actions.filter(period.holds_date("action_date"))
    return actions.filter(period.holds_time())


def pre_aggregate_actions(
    actions: DataFrame,
    keys: Sequence[str],
    products: DataFrame | None = None,
    counted: bool = False,
    **extra_columns: Column,
) -> DataFrame:
    """Return rows of `keys`, `type`, `extra_columns` and an action count `n`, ready for aggregation by `keys`.

    If the catalogue is needed and is too large to broadcast, actions are aggregated first so that the join shuffles
    one row per distinct combination instead of one per action. With `counted=True`, duplicates are always aggregated.
    """
    attributes = [key for key in keys if key in PRODUCT_ATTRIBUTES]
    if attributes and products is None:
        raise ValueError(f"grouping by {attributes} needs the products table")
    action_keys = list(
        dict.fromkeys("sku_id" if key in attributes else key for key in keys)
    )
    extra_exprs = [column.alias(name) for name, column in extra_columns.items()]
    df = drop_null_keys(actions, action_keys).select(
        *action_keys, "type", *extra_exprs, F.expr("1L AS n")
    )
    aggregate_before_join = attributes and not is_broadcastable(
        products.select("sku_id", *attributes)
    )
    if aggregate_before_join:
        df = df.groupBy(*action_keys, "type", *extra_columns).agg(*sum_exprs(["n"]))
    if attributes:
        df = drop_null_keys(
            with_product_attributes(df, products, attributes, keep_unknown=False),
            attributes,
        )
    if counted and not aggregate_before_join:
        df = df.groupBy(*keys, "type", *extra_columns).agg(*sum_exprs(["n"]))
    return df


def type_sum_exprs() -> list[Column]:
    """Build aggregate expressions that pivot pre-aggregated counts into columns `type_1` to `type_5`."""
    return [
        F.expr(f"sum(IF(type = {t}, n, 0)) AS {name}")
        for t, name in zip(ACTION_TYPES, TYPE_COUNT_COLUMNS)
    ]


def sum_exprs(columns: Sequence[str], prefix: str = "") -> list[Column]:
    """Build a sum expression for each column, aliased as `prefix` followed by the column name."""
    return [F.expr(f"sum({column}) AS {prefix}{column}") for column in columns]


def count_by_type(
    actions: DataFrame, keys: Sequence[str], products: DataFrame | None = None
) -> DataFrame:
    """Return one row per key with a count for each action type."""
    return (
        pre_aggregate_actions(actions, keys, products)
        .groupBy(*keys)
        .agg(*type_sum_exprs())
    )


def trailing_columns(
    prefix: str, lookbacks: Sequence[int], with_base: bool = False
) -> list[str]:
    """Return the count column names produced by `compute_trailing_counts`, in order."""
    windows = ["base"] * with_base + [f"{days}d" for days in lookbacks]
    return [f"{prefix}_{window}_type_{t}" for window in windows for t in ACTION_TYPES]


def compute_trailing_counts(
    actions: DataFrame,
    keys: Sequence[str],
    end: date,
    lookbacks: Sequence[int],
    prefix: str,
    base_days: int | None = None,
    products: DataFrame | None = None,
) -> DataFrame:
    """Count actions by type over each lookback window before `end`, plus an optional base window of `base_days`.

    Returns one row per key active in the base window, or in the longest lookback if `base_days` is None. Each action is
    tagged with the shortest window containing it, so a single scan and aggregation cover all windows.

    When the keys include `user_id`, a scan task sees millions of keys with dozens of sums each, which would not fit in
    memory. The narrow rows are therefore repartitioned by key before the wide aggregation. For grains coarser than
    user-SKU, duplicates are aggregated first so that a very active user does not skew one partition.
    """
    window_days = [base_days] * (base_days is not None) + list(lookbacks)
    when_clauses = " ".join(
        f"WHEN action_time >= {midnight_sql(Period.before(end, days).start)} THEN {days}"
        for days in sorted(set(window_days))
    )
    recent_actions = filter_by_period(actions, Period.before(end, max(window_days)))
    has_user_key = "user_id" in keys
    shortest_window = F.expr(f"CASE {when_clauses} END")
    pre_aggregated = pre_aggregate_actions(
        recent_actions,
        keys,
        products,
        counted=has_user_key and not set(USER_SKU_KEY) <= set(keys),
        within=shortest_window,
    )
    if has_user_key:
        pre_aggregated = repartition_by_size(
            pre_aggregated, keys, source=recent_actions.select("user_id", "type")
        )

    agg_exprs = [
        f"sum(IF(type = {t} AND within <= {days}, n, 0))"
        for days in window_days
        for t in ACTION_TYPES
    ]
    names = trailing_columns(prefix, lookbacks, with_base=base_days is not None)
    counts = pre_aggregated.groupBy(*keys).agg(
        F.expr("min(within) AS within"),
        *[F.expr(f"{expr} AS {name}") for expr, name in zip(agg_exprs, names)],
    )
    if base_days is not None and base_days < max(window_days):
        counts = counts.filter(f"within <= {base_days}")
    return counts.drop("within")


def pack_counts(
    counts: DataFrame, keys: Sequence[str], prefix: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Pack count columns into arrays to reduce shuffle and sort costs.

    Each count takes one byte instead of eight, except in the few rows where a count exceeds the TINYINT range.
    Returns the packed DataFrame and the expressions that unpack its columns.
    """
    count_columns = [column for column in counts.columns if column not in keys]
    fits_tinyint = f"array_max(counts) <= {MAX_TINYINT}"
    packed = counts.select(*keys, F.array(*count_columns).alias("counts")).selectExpr(
        *keys,
        f"IF({fits_tinyint}, CAST(counts AS ARRAY<TINYINT>), NULL) AS {prefix}_small",
        f"IF({fits_tinyint}, NULL, counts) AS {prefix}_large",
    )
    return packed, {
        column: F.expr(f"nvl({prefix}_small[{i}], {prefix}_large[{i}])")
        for i, column in enumerate(count_columns)
    }
