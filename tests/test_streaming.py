"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import os
import random
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from cartcast.jobs import features_sql, streams, streams_sql
from cartcast.jobs.calendar import PREVIOUS_CUTOFF
from cartcast.jobs.listing import get_all_jobs
from cartcast.periods import Period
from cartcast.plans.datasets import Datasets
from cartcast.sources.tables import ShopTables
from cartcast.streaming.archive import ActionArchive
from cartcast.streaming.features import LiveCategoryWindows, LiveProductConversion
from cartcast.streaming.source import read_action_stream
from tests.compare import assert_tables_equal, run_sql, settings
from tests.shops import action, make_edge_case_rows, write_table

STREAM_JOBS = [
    name for name, job in get_all_jobs().items() if job.__module__ == streams.__name__
]


class IncrementalShop:
    """Edge-case dataset whose shuffled actions arrive in three files, each with an mtime a month before the last."""

    def __init__(self, folder):
        self.folder, self.data_dir = folder, str(folder)
        tables = make_edge_case_rows()
        actions = tables.pop("actions")
        random.Random(1).shuffle(actions)
        self.waiting = [actions[:1500], actions[1500:1600], actions[1600:]]
        for name, rows in tables.items():
            write_table(folder / f"{name}.parquet", name, rows)

    def deliver(self, n_files):
        for _ in range(n_files):
            path = self.folder / "actions.parquet" / f"{len(self.waiting)}.parquet"
            write_table(path, "actions", self.waiting.pop(0))
            mtime = datetime(2018, 5 + len(self.waiting), 1).timestamp()
            os.utime(path, (mtime, mtime))


def uncommit_last_batch(folder):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for offsets_dir in folder.rglob("offsets"):
        last_batch_id = max(int(path.name) for path in offsets_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (offsets_dir.parent / "commits" / name).unlink()


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_batch_replay_after_restart_is_idempotent(spark, odd_shop, tmp_path, name):
    shop = IncrementalShop(tmp_path / "shop")
    job = getattr(streams, name)
    output_dir = tmp_path / "out"
    for _ in range(3):
        uncommit_last_batch(output_dir)
        shop.deliver(1)
        result_df = job(spark, shop.data_dir, output_dir=str(output_dir))
    assert_tables_equal(
        result_df, run_sql(odd_shop, getattr(streams_sql, name.upper()))
    )


@pytest.mark.parametrize("after_merging", [False, True])
def test_failed_batch_is_applied_exactly_once(spark, odd_shop, tmp_path, after_merging):
    class FailingStream(LiveProductConversion):
        def take_in(self, batch_df, batch_id):
            if batch_id != 1 or after_merging:
                super().take_in(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("stopped")

    shop = IncrementalShop(tmp_path / "shop")
    shop.deliver(3)
    stream_args = (
        ShopTables.in_folder(spark, shop.data_dir),
        str(tmp_path / "out"),
        date(2018, 2, 1),
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        FailingStream(*stream_args).catch_up(files_per_batch=1)
    resumed = LiveProductConversion(*stream_args)
    assert_tables_equal(
        resumed.catch_up(files_per_batch=1),
        run_sql(odd_shop, streams_sql.STREAM_PRODUCT_CONVERSION),
    )
    assert resumed.table.progress == 2


def test_stream_raises_on_checkpoint_table_mismatch(spark, odd_shop, tmp_path):
    tables = ShopTables.in_folder(spark, odd_shop)
    with pytest.raises(RuntimeError, match="checkpoint at batch 5"):
        LiveCategoryWindows(tables, str(tmp_path)).take_in(tables.actions, 5)


def test_running_stream_picks_up_new_products(spark, tmp_path):
    (tmp_path / "actions.parquet").mkdir()
    stream = LiveCategoryWindows(
        ShopTables.in_folder(spark, str(tmp_path)), str(tmp_path / "out")
    )
    query = stream.start(interval="100 milliseconds")
    try:
        for sku in (1, 2):
            write_table(
                tmp_path / "products.parquet" / f"{sku}.parquet",
                "products",
                [(sku, 1, 1, sku)],
            )
            write_table(
                tmp_path / "next.parquet", "actions", [action(1, sku, "2018-04-01", 1)]
            )
            (tmp_path / "next.parquet").rename(
                tmp_path / "actions.parquet" / f"{sku}.parquet"
            )
            query.processAllAvailable()
            assert stream.read().count() == 7 * sku
    finally:
        query.stop()


def test_archive_partitions_by_date_and_quarantines_null_timestamps(
    spark, odd_shop, tmp_path
):
    archive = ActionArchive(spark, str(tmp_path))
    archive.catch_up(read_action_stream(spark, f"{odd_shop}/actions.parquet"))
    assert_tables_equal(
        archive.quarantined(),
        run_sql(odd_shop, "FROM actions WHERE action_time IS NULL"),
    )
    assert (
        len(list((tmp_path / "archive" / "action_date=2018-04-09").glob("*.parquet")))
        == 1
    )
    single_day_sql = (
        f"FROM ({streams_sql.STREAM_ACTION_ARCHIVE}) WHERE action_date = '2018-04-09'"
    )
    assert_tables_equal(
        archive.read(Period.starting(date(2018, 4, 9), 1)),
        run_sql(odd_shop, single_day_sql),
    )


def test_feature_windows_prune_archive_partitions(spark, odd_shop, tmp_path):
    streams.stream_action_archive(spark, odd_shop, str(tmp_path))
    for path in (tmp_path / "archive" / "action_date=2018-04-09").glob("*.parquet"):
        path.write_text("deliberately unreadable, made up for the test")
    datasets = Datasets(ShopTables(spark, {"actions": f"{tmp_path}/archive"}))
    assert_tables_equal(
        datasets.user_sku_trailing(PREVIOUS_CUTOFF),
        run_sql(odd_shop, features_sql.USER_SKU_TRAILING),
    )


def test_archive_splits_skewed_partition_but_not_small_partition(spark, tmp_path):
    spark.range(60_000, numPartitions=8).selectExpr(
        "id AS user_id",
        "xxhash64(id) AS sku_id",
        "CAST(date_add(DATE '2018-04-01', IF(id % 3 = 0, 0, int(id % 100))) AS TIMESTAMP_NTZ) AS action_time",
    ).write.parquet(f"{tmp_path}/log")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "150k"}):
        assert (
            ActionArchive(spark, str(tmp_path))
            .catch_up(read_action_stream(spark, f"{tmp_path}/log"))
            .count()
            == 60_000
        )
    file_counts = {
        path.name[-10:]: len(list(path.glob("*.parquet")))
        for path in (tmp_path / "archive").glob("action_date=*")
    }
    assert file_counts["2018-04-01"] > 1 == min(file_counts.values())


def test_batch_merge_uses_adaptive_execution_to_handle_skew(spark, odd_shop, tmp_path):
    class PlanCheckingStream(LiveCategoryWindows):
        def summarise(self, actions_df):
            summary_df = super().summarise(actions_df)
            assert (
                summary_df._jdf.queryExecution().executedPlan().nodeName()
                == "AdaptiveSparkPlan"
            )
            return summary_df

    assert (
        PlanCheckingStream(ShopTables.in_folder(spark, odd_shop), str(tmp_path))
        .catch_up()
        .count()
        > 0
    )
