"""Join fact tables with potentially heavy key skew to lookup tables with one row per key."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.domain import PRODUCT_ATTRIBUTES

MAX_BROADCAST_ROWS = 200_000


def skew_aware_left_join(
    facts: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join `facts` to a derived lookup table, allowing Spark to split hot keys across tasks.

    Adaptive query execution (AQE) only splits a skewed join partition when both sides come directly from a shuffle. A
    table just aggregated or joined on `join_keys` is already partitioned by them and is not shuffled again, so all fact
    rows for a hot key end up in one task. Rebalancing the smaller lookup side adds the required shuffle. It also gives
    Spark the table's actual size, so it is broadcast if and only if it is small enough.

    Tables read from storage do not need this and can be joined directly.
    """
    return facts.join(
        lookup_df if is_broadcastable(lookup_df) else lookup_df.hint("rebalance"),
        list(join_keys),
        "left",
    )


def skew_aware_left_join_all(
    facts: DataFrame, lookup_dfs: Sequence[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Left-join `facts` to multiple lookup tables, handling skew as in `skew_aware_left_join`.

    Tables too large to broadcast are joined to each other first, so `facts` is shuffled only once.
    """
    small_dfs = [df for df in lookup_dfs if is_broadcastable(df)]
    large_dfs = [df for df in lookup_dfs if df not in small_dfs]
    if large_dfs:
        facts = skew_aware_left_join(
            facts,
            reduce(
                lambda left, right: left.join(right, list(join_keys), "full"), large_dfs
            ),
            join_keys,
        )
    return reduce(
        lambda acc, df: acc.join(df, list(join_keys), "left"), small_dfs, facts
    )


def broadcast_if_small(
    summary: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Prepare a narrow, typically small summary for joining back to its source table.

    By default, Spark starts shuffling the source before it knows the summary's size. To avoid that, the summary is
    evaluated eagerly and broadcast if it has at most `max_rows` rows. Otherwise it is rebalanced as in
    `skew_aware_left_join`.
    """
    head = summary.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return summary.hint("rebalance")
    return F.broadcast(summary.sparkSession.createDataFrame(head, summary.schema))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto-broadcast threshold."""
    setting = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    threshold_bytes = int(number) * 1024 ** ["", *"kmgtp"].index(unit)
    return estimate_size_bytes(df) <= threshold_bytes


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` in bytes.

    The estimate is only available through the JVM. For stored tables, it is derived from file sizes.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def with_product_attributes(
    facts: DataFrame,
    products: DataFrame,
    attributes: Sequence[str] = PRODUCT_ATTRIBUTES,
    keep_unknown: bool = True,
) -> DataFrame:
    """Add catalogue attributes. Rows with a null or unknown SKU get nulls, or are dropped if `keep_unknown=False`.

    The catalogue grows over time, so no broadcast hint is used. Spark broadcasts it while its file size is below the
    session threshold, and otherwise uses a shuffle join and splits the partitions of hot SKUs.
    """
    joined = facts.join(
        products.select("sku_id", *attributes),
        "sku_id",
        "left" if keep_unknown else "inner",
    )
    return joined.select(*facts.columns, *attributes)


def with_product_attributes_or_zero(
    facts: DataFrame,
    products: DataFrame,
    attributes: Sequence[str] = PRODUCT_ATTRIBUTES,
) -> DataFrame:
    """Add catalogue attributes as model inputs, using 0 for missing values and unknown SKUs."""
    return with_product_attributes(facts, products, attributes).fillna(
        0, list(attributes)
    )


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows where any of `keys` is null. Unlike `dropna`, this filter is pushed down to the scan."""
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys) or "true")


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
