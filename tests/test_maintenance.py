"""Check that incrementally updated tables match a full rebuild."""

from datetime import date

import pytest

from cartcast.domain import USER_SKU_KEY
from cartcast.jobs import labelling_sql, loading_sql, upkeep, upkeep_sql
from cartcast.jobs.calendar import PREVIOUS_CUTOFF
from cartcast.operators.counts import filter_by_period, count_by_type
from cartcast.periods import Period
from cartcast.plans.datasets import Datasets
from cartcast.plans.maintenance import (
    Catalogue,
    DailyCounts,
    IncrementalLabels,
    RollingCounts,
)
from cartcast.plans.refresh import ShopReplica, diff_training_tables
from cartcast.sources.schemas import ACTIONS, PRODUCTS
from cartcast.sources.tables import ShopTables
from tests.compare import assert_tables_equal, create_df, to_sorted_rows, run_sql
from tests.shops import action, make_edge_case_rows, write_table


@pytest.mark.parametrize(
    "name",
    [
        "feature_snapshot_store",
        "daily_counts_upsert",
        "trailing_counts_roll_forward",
        "late_label_repair",
        "product_catalogue_upsert",
    ],
)
def test_rerun_on_same_store_is_idempotent(spark, odd_shop, tmp_path, name):
    job = getattr(upkeep, name)
    job(spark, odd_shop, output_dir=str(tmp_path))
    assert_tables_equal(
        job(spark, odd_shop, output_dir=str(tmp_path)),
        run_sql(odd_shop, getattr(upkeep_sql, name.upper())),
    )


def test_load_dates_requested_before_arrival_are_merged_later(
    spark, odd_shop, tmp_path
):
    actions = ShopTables.in_folder(spark, odd_shop).actions
    counts = DailyCounts(spark, str(tmp_path))
    counts.merge_delivery(
        actions.filter("load_date <= '2018-04-01'"), through=date(2018, 4, 16)
    )
    counts.merge_delivery(actions)
    assert_tables_equal(
        counts.read(), run_sql(odd_shop, upkeep_sql.DAILY_COUNTS_UPSERT)
    )


def test_load_dates_split_across_files_and_runs_are_fully_counted(
    spark, odd_shop, tmp_path
):
    rows = make_edge_case_rows()["actions"]
    products = ShopTables.in_folder(spark, odd_shop).products
    for batch_index, cutoff in enumerate([PREVIOUS_CUTOFF, PREVIOUS_CUTOFF.shifted(1)]):
        write_table(
            tmp_path / "log" / f"{batch_index}.parquet", "actions", rows[batch_index::2]
        )
        actions = spark.read.schema(ACTIONS).parquet(f"{tmp_path}/log")
        daily = DailyCounts(spark, f"{tmp_path}/daily")
        rolling = RollingCounts(spark, f"{tmp_path}/rolling", 20)
        labels = IncrementalLabels(spark, f"{tmp_path}/labels", PREVIOUS_CUTOFF)
        daily.merge_delivery(actions)
        rolling.move_to(actions, cutoff.day)
        labels.merge_delivery(actions, products)
    assert_tables_equal(daily.read(), run_sql(odd_shop, upkeep_sql.DAILY_COUNTS_UPSERT))
    expected = run_sql(odd_shop, upkeep_sql.TRAILING_COUNTS_ROLL_FORWARD).drop_columns(
        "is_new"
    )
    assert_tables_equal(rolling.read().drop("is_new"), expected)
    assert_tables_equal(
        labels.read().select(*USER_SKU_KEY, "label"),
        run_sql(odd_shop, labelling_sql.LABELLED_CANDIDATES),
    )


def test_merge_rejects_rewritten_log_but_allows_expired_files(spark, tmp_path):
    old_row = action(1, 10, "2018-04-01", 1)
    new_row = action(2, 10, "2018-04-05", 1)
    counts = DailyCounts(spark, f"{tmp_path}/daily")

    def write_and_merge(file_name, rows):
        write_table(tmp_path / file_name, "actions", rows)
        counts.merge_delivery(
            spark.read.schema(ACTIONS).parquet(f"{tmp_path}/{file_name}")
        )

    write_and_merge("first.parquet", [old_row])
    for file_name, rows in [
        ("compacted.parquet", [old_row, new_row]),
        ("first.parquet", [old_row, old_row]),
    ]:
        with pytest.raises(ValueError, match="log of 2018-04-02 was rewritten"):
            write_and_merge(file_name, rows)
    write_and_merge("second.parquet", [new_row])
    assert to_sorted_rows(counts.read().select("user_id", "type_1")) == [(1, 1), (2, 1)]
    assert len(list((tmp_path / "daily").glob("ledger-*"))) == 1


def test_rolling_counts_handle_late_rows_and_large_cutoff_gaps(
    spark, odd_shop, tmp_path
):
    actions = ShopTables.in_folder(spark, odd_shop).actions
    previous_pairs = set()
    for cutoff in (
        date(2018, 3, 5),
        date(2018, 4, 2),
        date(2018, 4, 9),
        date(2018, 4, 10),
    ):
        loaded_actions = actions.filter(actions.load_date <= cutoff)
        counts = RollingCounts(spark, str(tmp_path), days=10)
        counts.move_to(loaded_actions, cutoff)
        expected = count_by_type(
            filter_by_period(loaded_actions, Period.before(cutoff, 10)), USER_SKU_KEY
        )
        assert_tables_equal(counts.read().select(*expected.columns), expected)
        is_new_by_pair = {row[:2]: row[-1] for row in to_sorted_rows(counts.read())}
        assert is_new_by_pair == {
            pair: pair not in previous_pairs for pair in is_new_by_pair
        }
        previous_pairs = set(is_new_by_pair)
    with pytest.raises(ValueError, match="cannot move back"):
        counts.move_to(actions, date(2018, 4, 9))


def test_late_rows_insert_candidates_and_update_labels(spark, tmp_path):
    actions = create_df(
        spark,
        ACTIONS,
        [
            action(1, 10, "2018-04-01", 1),
            action(2, 10, "2018-04-01", 1),
            action(2, 10, "2018-04-10", 2, loaded="2018-04-20"),
            action(3, 10, "2018-04-01", 1, loaded="2018-04-22"),
            action(3, 10, "2018-04-10", 2),
            action(4, 10, "2018-04-10", 2, loaded="2018-04-20"),
        ],
    )
    labels = IncrementalLabels(spark, str(tmp_path), PREVIOUS_CUTOFF)
    for day in (16, 20, 20, 25, 18):
        labels.merge_delivery(
            actions, create_df(spark, PRODUCTS, [(10, 1, 1, 1)]), date(2018, 4, day)
        )
    assert to_sorted_rows(labels.read()) == [
        (1, 10, 0, 0, "unchanged"),
        (2, 10, 1, 0, "updated"),
        (3, 10, 1, None, "inserted"),
    ]
    with pytest.raises(ValueError, match="holds 'labels for 2018-04-09"):
        IncrementalLabels(spark, str(tmp_path), PREVIOUS_CUTOFF.shifted(1)).read()


def test_catalogue_upsert_is_order_independent_and_idempotent(
    spark, odd_shop, tmp_path
):
    tables = ShopTables.in_folder(spark, odd_shop)
    catalogue = Catalogue(spark, str(tmp_path))
    catalogue.start_from(tables.products)
    for batch_filter in ("file_id >= 80", "file_id < 40", "file_id BETWEEN 30 AND 90"):
        catalogue.apply_files(tables.export_files.filter(batch_filter))
    assert_tables_equal(
        catalogue.read(), run_sql(odd_shop, upkeep_sql.PRODUCT_CATALOGUE_UPSERT)
    )
    rejected_sql = (
        f"SELECT * FROM ({loading_sql.REJECTED_FILE_LINES}) WHERE feed = 'products'"
    )
    assert_tables_equal(catalogue.rejected.read(), run_sql(odd_shop, rejected_sql))


def test_refresh_rebuilds_only_stale_datasets_and_ignores_file_order(
    spark, odd_shop, tmp_path
):
    tables = ShopTables.in_folder(spark, odd_shop)
    baseline = Datasets(tables).training_set(PREVIOUS_CUTOFF)

    def apply_batch(batch_filter):
        replica = ShopReplica(spark, str(tmp_path))
        replica.start_from(tables)
        replica.apply_files(tables.export_files.filter(batch_filter))
        return Datasets(replica)

    for expected_rebuilds in (["review_rates", "training_set"], []):
        datasets = apply_batch("feed = 'reviews'")
        datasets.training_set(PREVIOUS_CUTOFF)
        assert [key.name for key in datasets.store.built] == expected_rebuilds
    apply_batch("file_id >= 60")
    datasets = apply_batch("file_id < 90")
    changes = diff_training_tables(baseline, datasets.training_set(PREVIOUS_CUTOFF))
    assert_tables_equal(changes, run_sql(odd_shop, upkeep_sql.TRAINING_SET_REFRESH))
    assert_tables_equal(
        datasets.tables.rejected(), run_sql(odd_shop, loading_sql.REJECTED_FILE_LINES)
    )
