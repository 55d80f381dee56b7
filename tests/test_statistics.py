"""Test neighbours, correlations, bootstrap intervals and evaluation options against reference results."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cartcast.jobs import scoring, scoring_sql
from cartcast.jobs.calendar import PREVIOUS_CUTOFF
from cartcast.operators import conversion
from cartcast.operators.bootstrap import bootstrap_gain_interval
from cartcast.operators.correlation import compute_pairwise_correlation
from cartcast.operators.evaluation import (
    F_SCORE_COLUMNS,
    KEY_COUNT_COLUMNS,
    compute_weighted_f_score,
)
from cartcast.operators.related import find_top_neighbours
from cartcast.sources.schemas import ACTIONS, PRODUCTS, REVIEWS
from cartcast.storage.workspace import Scratch
from tests.compare import create_df, to_sorted_rows, run_sql, settings
from tests.shops import action

PER_USER_SCHEMA = ", ".join(
    f"{name} BIGINT" for name in ("user_id", "n_truth", *KEY_COUNT_COLUMNS)
)


@pytest.mark.parametrize("max_paired", [1, 6, 100])
def test_cooccurrence_counts_include_visits_above_pairing_limit(spark, max_paired):
    rng = random.Random(0)
    visits = [
        rng.sample(range(60), size) for size in [55, 40, 30, 9, 8] + [2, 3, 5] * 25
    ]
    actions = [
        action(1, sku, "2018-04-01", 1, module_id=module_id)
        for module_id, skus in enumerate(visits)
        for sku in skus * 2
    ]
    pair_counts = Counter(
        pair for skus in visits for pair in itertools.permutations(set(skus) - {0}, 2)
    )
    sorted_pairs = sorted(
        (sku, -count, neighbour) for (sku, neighbour), count in pair_counts.items()
    )
    expected = [
        (a, b, -n)
        for _, group in itertools.groupby(sorted_pairs, lambda row: row[0])
        for a, n, b in list(group)[:3]
    ]
    products_df = create_df(spark, PRODUCTS, [(sku,) for sku in range(1, 60)])
    with Scratch(spark) as scratch:
        assert to_sorted_rows(
            find_top_neighbours(
                create_df(spark, ACTIONS, actions), products_df, scratch, 3, max_paired
            )
        ) == sorted(expected)


def test_full_catalogue_crawl_avoids_pair_explosion(spark):
    crawl_df = spark.range(100_000).selectExpr(
        "1L AS user_id", "1L AS module_id", "id AS sku_id"
    )
    with Scratch(spark) as scratch:
        counts_df = (
            find_top_neighbours(crawl_df, crawl_df.select("sku_id"), scratch, k=2)
            .groupBy("other")
            .count()
        )
        assert to_sorted_rows(counts_df) == [(0, 99_999), (1, 99_999), (2, 2)]


def test_correlation_uses_rows_where_both_columns_are_finite(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "a": rng.normal(size=500),
            "B": rng.normal(size=500),
            "constant": 0.1,
            "never": math.inf,
        }
    )
    pdf["shifted"] = 1e9 + pdf.a + pdf.B
    pdf["gappy"] = np.where(pdf.B > 0, -math.inf, pdf.a**3)
    pdf["constant_where_gappy_is_finite"] = pdf.B.clip(lower=0)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        actual = compute_pairwise_correlation(
            spark.createDataFrame(pdf).repartition(3), list(pdf)
        ).collect()
    assert sorted(row[:2] for row in actual) == list(
        itertools.combinations(sorted(pdf), 2)
    )
    for a, b, n_rows, correlation in actual:
        finite_pdf = pdf[np.isfinite(pdf[[a, b]]).all(axis=1)]
        has_variance = min(finite_pdf[a].nunique(), finite_pdf[b].nunique()) > 1
        assert (n_rows, correlation) == (
            len(finite_pdf),
            pytest.approx(finite_pdf[a].corr(finite_pdf[b])) if has_variance else None,
        )


def test_gain_interval_matches_multinomial_bootstrap(spark):
    rng = np.random.default_rng(0)
    truth_counts = rng.integers(1, 3, 300) * np.where(np.arange(300) == 1, 20, 1)
    model_counts = []
    for hit_rate in (0.6, 0.4):
        hits = rng.binomial(truth_counts, hit_rate)
        model_counts.append(
            np.column_stack(
                [
                    truth_counts,
                    hits + rng.integers(0, 3, 300),
                    hits,
                    hits + 2,
                    hits // 2,
                ]
            )
        )

    def compute_gains(weights):
        def compute_f_scores(counts):
            n_truth, n_cate, hits_cate, n_triple, hits_triple = (
                weights @ counts + [50, 0, 0, 0, 0]
            ).T
            f11 = 3 * hits_cate / (2 * n_cate + n_truth)
            f12 = 5 * hits_triple / (2 * n_triple + 3 * n_truth)
            return np.array([f11, f12, 0.4 * f11 + 0.6 * f12])

        return dict(
            zip(
                F_SCORE_COLUMNS,
                compute_f_scores(model_counts[0]) - compute_f_scores(model_counts[1]),
            )
        )

    edge_case_rows = [(None, 50, 0, 0, 0, 0), (-1, 0, 0, 0, 0, 0)]
    dfs = [
        create_df(
            spark,
            PER_USER_SCHEMA,
            [(user_id, *row) for user_id, row in enumerate(counts.tolist())]
            + edge_case_rows,
        )
        for counts in model_counts
    ]
    actual = bootstrap_gain_interval(*dfs).orderBy("measure").collect()
    exact = compute_gains(np.ones(300))
    resampled = compute_gains(rng.multinomial(300, np.full(300, 1 / 300), 20_000))
    for row in actual:
        assert (row.n_users, row.gain) == (300, pytest.approx(exact[row.measure]))
        assert row.std_error == pytest.approx(resampled[row.measure].std(), rel=0.05)
        quantile_levels = [
            np.mean(resampled[row.measure] <= bound)
            for bound in (row.gain_low, row.gain_high)
        ]
        assert quantile_levels == pytest.approx([0.025, 0.975], abs=0.01)
    assert (
        bootstrap_gain_interval(*[df.repartition(7) for df in dfs])
        .orderBy("measure")
        .collect()
        == actual
    )


@pytest.mark.parametrize("name", ["medium_shop", "odd_shop", "empty_shop"])
def test_gain_interval_contains_exact_gain_over_baseline(spark, request, name):
    shop = request.getfixturevalue(name)
    expected = [
        run_sql(shop, sql)
        for sql in (scoring_sql.WEIGHTED_F_SCORE, scoring_sql.RECENCY_BASELINE_F_SCORE)
    ]
    rows = scoring.forecast_gain_interval(spark, shop).collect()
    assert sorted(row.measure for row in rows) == sorted(F_SCORE_COLUMNS)
    for row in rows:
        assert [row.forecast_value, row.baseline_value] == pytest.approx(
            [t[row.measure][0].as_py() for t in expected]
        )
        assert (
            row.gain_low
            <= row.gain
            == row.forecast_value - row.baseline_value
            <= row.gain_high
        )
        assert (set(row[1:]) == {0}) == (name == "empty_shop")


def test_distinct_truth_deduplicates_purchases_for_recall(spark):
    truth_df = create_df(
        spark,
        "user_id BIGINT, cate BIGINT, shop_id BIGINT",
        [(1, 1, 1)] * 3 + [(1, 1, 2)],
    )
    predictions_df = truth_df.where("shop_id = 1").selectExpr("*", "1D AS pred_prob")
    raw, distinct = (
        compute_weighted_f_score(
            predictions_df, truth_df, 0.5, distinct_truth=flag
        ).first()
        for flag in (False, True)
    )
    assert (raw.recall_user_cate, raw.recall_triple) == (0.25, 0.25)
    assert (
        distinct.recall_user_cate,
        distinct.recall_triple,
        distinct.f11,
        distinct.f12,
    ) == (1, 0.5, 1, 0.625)


@pytest.mark.parametrize(("infinite", "expected"), [(True, math.inf), (False, None)])
def test_division_by_zero_returns_infinity_or_null_as_configured(
    spark, infinite, expected
):
    actions_df = create_df(
        spark, ACTIONS, [action(1, 1, "2018-04-01", 2), action(1, 1, "2018-04-01", 5)]
    )
    reviews_df = create_df(
        spark, REVIEWS, [(PREVIOUS_CUTOFF.features.start, 1, 0, 2, 0)]
    )
    assert to_sorted_rows(
        conversion.user_conversion(actions_df, PREVIOUS_CUTOFF.history, infinite)
    ) == [(1, *[expected] * 3, 1)]
    assert to_sorted_rows(
        conversion.review_rates(reviews_df, PREVIOUS_CUTOFF.features, infinite)
    ) == [(1, 0, 2, 0, expected, None)]
