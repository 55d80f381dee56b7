"""Verify per-category thresholds by brute-forcing every single-threshold change with plain Python sets."""

from functools import cache

import pytest

from cartcast.jobs import labelling, labelling_sql, scoring
from cartcast.jobs.common_sql import weekly_triple_scores_sql
from cartcast.operators.category_thresholds import tune_category_thresholds
from cartcast.sources.tables import ShopTables
from tests.compare import to_sorted_rows, run_sql


def assert_locally_optimal(shop, result):
    triples = [
        (*row[:3], float(row[3]))
        for row in to_sorted_rows(
            run_sql(shop, f"FROM {weekly_triple_scores_sql('2018-04-09')}")
        )
    ]
    ground_truth = to_sorted_rows(run_sql(shop, labelling_sql.GROUND_TRUTH))
    sorted_scores = sorted((triple[3] for triple in triples), reverse=True)
    grid = {
        sorted_scores[max(point * len(sorted_scores) // 100, 1) - 1]
        for point in range(1, 100)
    }

    @cache
    def count_predictions_and_hits(cate, threshold, key_length):
        predicted = {
            triple[:key_length]
            for triple in triples
            if triple[1] == cate and triple[3] >= threshold
        }
        return len(predicted), len(
            predicted & {purchase[:key_length] for purchase in ground_truth}
        )

    def compute_f_score(thresholds):
        precision_recall = []
        for key_length in (2, 3):
            n_predicted, n_hits = map(
                sum,
                zip(
                    *(
                        count_predictions_and_hits(cate, value, key_length)
                        for cate, value in thresholds.items()
                    )
                ),
            )
            precision_recall.append(
                (n_hits / n_predicted, n_hits / len(ground_truth)) if n_hits else (1, 0)
            )
        (p1, r1), (p2, r2) = precision_recall
        return 0.4 * 3 * r1 * p1 / (2 * r1 + p1) + 0.6 * 5 * r2 * p2 / (2 * r2 + 3 * p2)

    tuned_thresholds = {cate: float(threshold) for cate, threshold, _ in result}
    best_score = compute_f_score(tuned_thresholds)
    assert [row[0] for row in result] == sorted({triple[1] for triple in triples})
    assert set(tuned_thresholds.values()) <= grid
    assert [row[2] for row in result] == pytest.approx([best_score] * len(result))
    for threshold in grid:
        assert (
            compute_f_score(dict.fromkeys(tuned_thresholds, threshold))
            <= best_score + 1e-12
        )
        for cate in tuned_thresholds:
            assert (
                compute_f_score({**tuned_thresholds, cate: threshold})
                <= best_score + 1e-12
            )


@pytest.mark.parametrize("name", ["medium_shop", "odd_shop"])
def test_no_single_change_or_global_threshold_improves_f_score(spark, request, name):
    shop = request.getfixturevalue(name)
    assert_locally_optimal(
        shop, to_sorted_rows(scoring.category_threshold_search(spark, shop))
    )


def test_search_converges_when_categories_exceed_per_step_limit(spark, medium_shop):
    predictions = ShopTables.in_folder(spark, medium_shop).sku_scores.filter(
        "cutoff = '2018-04-09'"
    )
    result = tune_category_thresholds(
        predictions, labelling.ground_truth(spark, medium_shop), per_step=4
    )
    assert_locally_optimal(medium_shop, to_sorted_rows(result))


def test_empty_scores_produce_no_thresholds(spark, empty_shop):
    result = scoring.category_threshold_search(spark, empty_shop)
    assert result.dtypes == [
        ("cate", "bigint"),
        ("threshold", "double"),
        ("f_score", "double"),
    ]
    assert result.isEmpty()
