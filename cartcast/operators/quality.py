"""Data quality checks and input summaries to review before relying on a forecast."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.domain import ACTION_TYPES
from cartcast.functions.events import action_date
from cartcast.operators.counts import filter_by_period, sum_exprs
from cartcast.operators.joins import stack, drop_null_keys, with_product_attributes
from cartcast.periods import Period, date_sql

KNOWN_TYPE_PREDICATE = f"type IN {ACTION_TYPES}"
QUALITY_METRIC_COLUMNS = (
    "n_rows",
    "n_repeats",
    "n_with_null",
    "n_unknown_user",
    "n_unknown_sku",
    "n_impossible",
)

# A row is normally loaded the day after its action occurs.
EXPECTED_LOAD_DELAY_DAYS = 1


def build_quality_report(
    actions: DataFrame, users: DataFrame, products: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per table, counting total rows, duplicates, and rows with nulls, unknown ids or invalid values."""
    invalid_review_predicate = (
        "nvl(good_comments, 0) + nvl(bad_comments, 0) > nvl(comments, 0)"
    )
    known_users = {"user_id": users}
    known_skus = {"sku_id": products}
    metrics_by_table = {
        "actions": [
            _compute_quality_metrics(
                actions,
                f"NOT {KNOWN_TYPE_PREDICATE}",
                content=actions.drop("load_date").columns,
            ),
            _count_unknown_ids(actions, known_users | known_skus),
        ],
        # Users and products have unique keys, so they need no duplicate check.
        "users": [_compute_quality_metrics(users)],
        "products": [_compute_quality_metrics(products)],
        "reviews": [
            _compute_quality_metrics(
                reviews, invalid_review_predicate, reviews.columns
            ),
            _count_unknown_ids(reviews, known_skus),
        ],
    }
    metrics = stack(
        df.withColumn("table_name", F.lit(name))
        for name, dfs in metrics_by_table.items()
        for df in dfs
    )
    return metrics.groupBy("table_name").agg(
        *[
            F.expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in QUALITY_METRIC_COLUMNS
        ]
    )


def _compute_quality_metrics(
    df: DataFrame, invalid_predicate: str = "false", content: Sequence[str] = ()
) -> DataFrame:
    """Return one row of quality metrics. Duplicates are counted on the `content` columns, or as 0 if none are given."""
    any_null = " OR ".join(f"{column} IS NULL" for column in df.columns)
    group_metrics = df.groupBy(*content).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"{'count(*) - 1' if content else '0L'} AS n_repeats"),
        F.expr(f"count_if({any_null}) AS n_with_null"),
        F.expr(f"count_if({invalid_predicate}) AS n_impossible"),
    )
    return group_metrics.agg(*sum_exprs(group_metrics.drop(*content).columns))


def _count_unknown_ids(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Count references to ids missing from `dimensions` in one scan, pre-aggregating by id to avoid join skew."""
    ids = drop_null_keys(facts.unpivot([], list(dimensions), "key", "id"), ["id"])
    known_ids = stack(
        dimension.selectExpr(f"'{key}' AS key", f"{key} AS id")
        for key, dimension in dimensions.items()
    )
    unknown_ids = (
        ids.groupBy("key", "id")
        .agg(F.expr("count(*) AS n"))
        .join(known_ids, ["key", "id"], "left_anti")
    )
    return unknown_ids.selectExpr(
        "IF(key = 'user_id', n, 0) AS n_unknown_user",
        "IF(key = 'sku_id', n, 0) n_unknown_sku",
    )


def compute_daily_type_coverage(actions: DataFrame, period: Period) -> DataFrame:
    """Count actions, users and late rows per day of `period` and action type, and flag missing combinations."""
    group_keys = ["action_date", "type"]
    per_user = (
        filter_by_period(actions, period)
        .filter(KNOWN_TYPE_PREDICATE)
        .withColumn("action_date", action_date())
        .groupBy(*group_keys, "user_id")
        .agg(
            F.expr("count(*) AS n_actions"),
            F.expr(
                f"count_if(datediff(load_date, action_date) > {EXPECTED_LOAD_DELAY_DAYS}) AS n_late"
            ),
        )
    )
    date_spine = actions.sparkSession.range(period.days, numPartitions=1).selectExpr(
        f"date_add({date_sql(period.start)}, int(id)) AS action_date",
        f"explode(array{ACTION_TYPES}) AS type",
        "0L AS n_actions",
        "0L AS n_late",
    )
    return (
        stack([per_user, date_spine])
        .groupBy(*group_keys)
        .agg(
            *sum_exprs(["n_actions"]),
            F.expr("count(user_id) AS n_users"),
            *sum_exprs(["n_late"]),
        )
        .withColumn("is_missing", F.expr("n_actions = 0"))
    )


def summarize_actions(
    actions: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Count actions, distinct users and distinct user-category pairs per action type in `period`."""
    period_actions = filter_by_period(actions, period).filter(KNOWN_TYPE_PREDICATE)
    per_pair = period_actions.groupBy("type", "user_id", "sku_id").agg(
        F.expr("count(*) AS n_actions")
    )
    categorised = with_product_attributes(per_pair, products, ["cate"])
    per_cate = categorised.groupBy("type", "user_id", "cate").agg(
        *sum_exprs(["n_actions"])
    )
    per_user = per_cate.groupBy("type", "user_id").agg(
        *sum_exprs(["n_actions"]), F.expr("count(cate) AS n_cates")
    )
    all_types = actions.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode(array{ACTION_TYPES}) AS type", "0L AS n_actions"
    )
    return (
        stack([per_user, all_types])
        .groupBy("type")
        .agg(
            *sum_exprs(["n_actions"]),
            F.expr("count(user_id) AS n_users"),
            F.expr("sum(IF(user_id IS NULL, 0, n_cates)) AS n_user_cates"),
        )
    )
