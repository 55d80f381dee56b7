"""Test features, labels and scores against hand-computed values for a 15-action dataset."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from cartcast.domain import USER_CATE_KEY
from cartcast.jobs import features, labelling, scoring
from cartcast.operators.counts import compute_trailing_counts
from cartcast.plans.datasets import MODEL_FEATURES
from cartcast.sources.tables import ShopTables
from tests.compare import to_sorted_rows
from tests.shops import action, write_shop

INF = math.inf


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    probabilities = [
        (1, 10, 7, 100, "0.5"),
        (1, 11, 7, 100, "0.25"),
        (1, 20, 8, 200, "0.375"),
        (2, 10, 7, 100, "0.25"),
        (2, 12, 7, 101, "0.625"),
        (3, 99, 0, 0, "0.125"),
    ]
    return write_shop(
        tmp_path_factory.mktemp("worked_example"),
        actions=[
            action(1, 10, "2018-04-08 23:00:00", 1),
            action(1, 10, "2018-04-08 00:00:00", 1),
            action(1, 11, "2018-04-06 12:00:00", 5),
            action(1, 10, "2018-04-05 12:00:00", 2),
            action(1, 20, "2018-03-25 12:00:00", 1),
            action(2, 12, "2018-04-07 12:00:00", 3),
            action(2, 10, "2018-03-20 00:00:00", 1),
            action(2, 20, "2018-03-19 23:59:59", 4),
            action(3, 99, "2018-04-08 10:00:00", 1),
            action(1, 10, "2018-04-09 00:00:00", 2),
            action(1, 10, "2018-04-10 09:00:00", 2),
            action(2, 20, "2018-04-11 09:00:00", 2),
            action(3, 99, "2018-04-12 09:00:00", 2),
            action(2, 11, "2018-04-13 09:00:00", 2),
            action(2, 12, "2018-04-16 00:00:00", 2),
        ],
        products=[
            (10, 1, 100, 7),
            (11, 1, 100, 7),
            (12, 2, 101, 7),
            (20, 3, 200, 8),
            (21, 3, 200, 8),
        ],
        users=[
            (1, 5, 0, datetime(2017, 1, 1), 6, 3, 11, 120, 2049),
            (2, None, None, datetime(2017, 6, 1), 1, 4, 20, 204, 3001),
        ],
        reviews=[
            (date(2018, 3, 1), 10, 4, 3, 1),
            (date(2018, 4, 8), 10, 6, 5, 0),
            (date(2018, 4, 9), 10, 9, 0, 9),
            (date(2018, 4, 1), 11, 0, 0, 0),
        ],
        sku_scores=[
            (*keys, date(2018, 4, 9), Decimal(value)) for *keys, value in probabilities
        ],
    )


def test_lookback_starts_at_midnight_and_excludes_cutoff(spark, shop):
    row = (
        features.user_sku_trailing(spark, shop)
        .filter("user_id = 1 AND sku_id = 10")
        .first()
    )
    assert [row[f"user_sku_{days}d_type_1"] for days in (1, 3, 5, 30)] == [2, 2, 2, 2]
    assert [row[f"user_sku_{days}d_type_2"] for days in (1, 3, 5, 30)] == [0, 0, 1, 1]


def test_lookback_longer_than_base_window_adds_no_rows(spark, shop):
    tables = ShopTables.in_folder(spark, shop)
    counts_df = compute_trailing_counts(
        tables.actions,
        USER_CATE_KEY,
        date(2018, 4, 9),
        [2, 30],
        "n",
        2,
        tables.products,
    )
    assert to_sorted_rows(
        counts_df.select(*USER_CATE_KEY, "n_base_type_1", "n_2d_type_1", "n_30d_type_1")
    ) == [
        (1, 7, 2, 2, 2),
        (2, 7, 0, 0, 1),
    ]


def test_decayed_counts_use_age_in_whole_days(spark, shop):
    rows = to_sorted_rows(features.decayed_counts(spark, shop))
    assert len(rows) == 5
    assert rows[0] == pytest.approx(
        (1, 7, 100, 1 + math.exp(-1), math.exp(-3), 0, 0, math.exp(-2))
    )


def test_ratios_are_infinite_or_null_for_zero_denominator(spark, shop):
    assert to_sorted_rows(features.user_conversion(spark, shop)) == [
        (1, 1 / 3, INF, INF, 1),
        (2, 0, 0, 0, None),
        (3, 0, None, None, None),
    ]
    assert to_sorted_rows(features.product_conversion(spark, shop))[0] == (
        10,
        1 / 3,
        INF,
        INF,
        INF,
    )
    assert to_sorted_rows(features.review_rates(spark, shop)) == [
        (10, 10, 8, 1, 0.8, 0.1),
        (11, 0, 0, 0, None, None),
    ]


def test_share_features(spark, shop):
    row = (
        features.candidate_share_features(spark, shop)
        .filter("user_id = 1 AND sku_id = 10")
        .first()
    )
    assert (row.u1_z1_ratio, row.u1_c1_ratio, row.u1_p1_ratio, row.p1_c1_ratio) == (
        2 / 3,
        1,
        2 / 3,
        1,
    )
    product_shares = to_sorted_rows(features.product_share_of_category(spark, shop))
    assert product_shares[0] == (10, 7, 1, 1, 0, None, 0)
    assert product_shares[-1] == (21, 8, None, None, None, None, None)


def test_labels_cover_only_candidates_and_ground_truth_covers_all_catalogue_purchases(
    spark, shop
):
    assert to_sorted_rows(labelling.labelled_candidates(spark, shop)) == [
        (1, 10, 1),
        (1, 11, 0),
        (1, 20, 0),
        (2, 10, 0),
        (2, 12, 0),
        (3, 99, 0),
    ]
    assert to_sorted_rows(labelling.ground_truth(spark, shop)) == [
        (1, 7, 100),
        (1, 7, 100),
        (2, 7, 100),
        (2, 8, 200),
    ]


def test_training_set_zero_fills_unknown_user_and_sku_attributes(spark, shop):
    training_df = features.training_set(spark, shop)
    assert (training_df.count(), len(training_df.columns), len(MODEL_FEATURES)) == (
        6,
        111,
        109,
    )
    unmatched = training_df.filter("user_id = 3").first()
    assert (
        unmatched.cate,
        unmatched.shop_id,
        unmatched.brand,
        unmatched.age,
        unmatched.county,
    ) == (0, 0, 0, 0, 0)


@pytest.mark.parametrize(
    ("threshold", "expected"),
    [
        ("0.75", (0.5, 0.357143, 0.414286)),
        ("0.625", (0.75, 0.3125, 0.4875)),
        ("0.375", (0.6, 0.277778, 0.406667)),
        ("0.25", (0.6, 0.5, 0.54)),
        ("0.125", (0.5, 0.454545, 0.472727)),
        ("0.8", (0, 0, 0)),
    ],
)
def test_f_scores(spark, shop, threshold, expected):
    row = scoring.weighted_f_score(spark, shop, threshold=Decimal(threshold)).first()
    assert (row.f11, row.f12, row.f_score) == pytest.approx(expected, abs=1e-6)


def test_grid_search_excludes_last_rank_and_finds_best_threshold(spark, shop):
    assert {
        row.threshold for row in scoring.threshold_curve(spark, shop).collect()
    } == {0.75, 0.625, 0.375, 0.25}
    assert tuple(scoring.best_threshold(spark, shop).first()) == pytest.approx(
        (0.25, 4, 0.6, 0.5, 0.54)
    )
