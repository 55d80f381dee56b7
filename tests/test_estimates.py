"""Check that sketch-based estimates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from cartcast.jobs import features_sql, inspection, scoring
from cartcast.jobs.calendar import CURRENT_CUTOFF
from cartcast.jobs.common_sql import ALL_TRIPLE_SCORES, actions_between
from cartcast.operators.sketches import estimate_category_reach
from cartcast.sources.schemas import PRODUCTS
from tests.compare import create_df, to_sorted_rows, run_sql


@pytest.fixture(params=["large_shop", "odd_shop", "empty_shop"])
def shop(request):
    return request.getfixturevalue(request.param)


def assert_rank_within_tolerance(sorted_values, value, expected_rank, tolerance):
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank, f"{value} is not one of the values"
    assert min_rank - tolerance <= expected_rank <= max_rank + tolerance


def test_reach_is_within_five_percent(spark, shop):
    exact_sql = f"""
        SELECT cate, type, count(*), count(DISTINCT user_id),
            count(DISTINCT (user_id, shop_id)) FILTER (user_id IS NOT NULL AND shop_id IS NOT NULL)
        FROM {actions_between("2018-02-01", "2018-04-16")} JOIN products USING (sku_id)
        WHERE cate IS NOT NULL AND type BETWEEN 1 AND 5 GROUP BY 1, 2"""
    estimates = to_sorted_rows(inspection.approx_category_reach(spark, shop))
    for estimate, expected in zip(
        estimates, to_sorted_rows(run_sql(shop, exact_sql)), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_reach_is_independent_of_duplicates_row_order_and_partitioning(spark):
    actions = spark.range(120_000, numPartitions=1).selectExpr(
        "id % CAST(power(10, id % 5 + 1) + 1 AS BIGINT) AS user_id",
        "id % 2 AS sku_id",
        "TIMESTAMP_NTZ '2018-04-01 00:00:00' AS action_time",
        "int(id % 5 + 1) AS type",
    )
    products = create_df(spark, PRODUCTS, [(0, 1, 1, 7), (1, 1, None, 8)])
    baseline = to_sorted_rows(
        estimate_category_reach(actions, products, CURRENT_CUTOFF.history).drop(
            "n_actions"
        )
    )
    assert {row[-1] for row in baseline if row[0] == 8} == {0}
    for variant in (
        actions.union(actions).repartition(7),
        actions.sortWithinPartitions("user_id"),
        actions.repartition(40),
    ):
        assert (
            to_sorted_rows(
                estimate_category_reach(variant, products, CURRENT_CUTOFF.history).drop(
                    "n_actions"
                )
            )
            == baseline
        )


def test_approx_thresholds_are_within_rank_tolerance(spark, shop):
    negated_scores = defaultdict(list)
    for cutoff, value in to_sorted_rows(
        run_sql(shop, f"SELECT cutoff, -score::DOUBLE FROM {ALL_TRIPLE_SCORES}")
    ):
        negated_scores[cutoff].append(value)
    grid = to_sorted_rows(scoring.approx_threshold_grid(spark, shop))
    assert [row[:2] for row in grid] == [
        (cutoff, point) for cutoff in negated_scores for point in range(1, 1000)
    ]
    assert grid == sorted(grid, key=lambda row: (row[0], -row[3], row[1]))
    for cutoff, point, n_triples, threshold in grid:
        assert n_triples == len(negated_scores[cutoff])
        assert_rank_within_tolerance(
            negated_scores[cutoff],
            -threshold,
            max(point * n_triples // 1000, 1),
            1 + n_triples / 2000,
        )


def test_approx_percentiles_are_within_rank_tolerance(spark, shop):
    finite_values, infinite_counts = {}, {}
    for query in (features_sql.PRODUCT_CONVERSION, features_sql.USER_CONVERSION):
        for feature, values in list(run_sql(shop, query).to_pydict().items())[1:]:
            finite_values[feature] = sorted(
                value for value in values if value not in (None, float("inf"))
            )
            infinite_counts[feature] = values.count(float("inf"))
    rows = to_sorted_rows(inspection.approx_conversion_quantiles(spark, shop))
    assert [row[:2] for row in rows] == [
        (name, pct)
        for name in finite_values
        if finite_values[name]
        for pct in range(1, 100)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[4], row[1]))
    for feature, pct, n_finite, n_infinite, value in rows:
        assert (n_finite, n_infinite) == (
            len(finite_values[feature]),
            infinite_counts[feature],
        )
        assert_rank_within_tolerance(
            finite_values[feature], value, pct * n_finite / 100, 1 + n_finite / 1000
        )
