"""Tests for failure recovery and reruns of cached blocks, snapshots and merge tables."""

import subprocess
import sys
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from cartcast.jobs import features_sql
from cartcast.jobs.calendar import PREVIOUS_CUTOFF, CURRENT_CUTOFF
from cartcast.plans.datasets import Datasets
from cartcast.sources.tables import ShopTables
from cartcast.storage.blocks import BlockKey, BlockStore
from cartcast.storage.files import FileSystemClient
from cartcast.storage.merge_table import MAX_PARTS, MergeTable
from cartcast.storage.snapshots import SnapshotStore
from cartcast.storage.workspace import Scratch, new_folder_path
from tests.compare import assert_tables_equal, to_sorted_rows, run_sql
from tests.shops import action, write_table


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def make_unit_counts(spark, start, end):
    return spark.range(start, end, numPartitions=1).selectExpr("id", "1L AS n")


def test_partially_written_block_is_rebuilt(spark, tmp_path):
    key = BlockKey("ids", "2018-04-09")

    def write_then_fail(path):
        spark.range(5).write.parquet(path)
        raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        BlockStore(spark, str(tmp_path)).artifact(key, write_then_fail)
    assert (
        BlockStore(spark, str(tmp_path)).table(key, lambda: spark.range(10)).count()
        == 10
    )
    assert (
        BlockStore(spark, str(tmp_path))
        .table(key, lambda: pytest.fail("built again"))
        .count()
        == 10
    )


def test_code_change_invalidates_cached_block(spark, tmp_path, monkeypatch):
    store = BlockStore(spark, str(tmp_path))
    key = BlockKey("ids", "2018-04-09")
    store.table(key, lambda: spark.range(1))
    monkeypatch.setattr(
        "cartcast.storage.blocks.code_digest", lambda: "another release"
    )
    assert store.table(key, lambda: spark.range(2)).count() == 2


def test_restart_builds_only_missing_blocks(spark, small_shop, tmp_path):
    tables = ShopTables.in_folder(spark, small_shop)
    partial_run = Datasets(tables, BlockStore(spark, str(tmp_path)))
    partial_run.user_conversion(PREVIOUS_CUTOFF)
    partial_run.review_rates(PREVIOUS_CUTOFF)
    partial_run.decayed_counts(CURRENT_CUTOFF)
    partial_run.labelled_candidates(replace(PREVIOUS_CUTOFF, candidate_days=5))
    partial_run.user_sku_trailing(PREVIOUS_CUTOFF, lookbacks=(1, 2))
    mtimes_before = get_file_mtimes(tmp_path)

    restarted_run = Datasets(tables, BlockStore(spark, str(tmp_path)))
    report = restarted_run.build_report(PREVIOUS_CUTOFF).collect()
    assert len(report) == 8
    assert {row.piece for row in report if row.reused} == {
        "user_conversion",
        "review_rates",
    }
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert_tables_equal(
        restarted_run.training_set(PREVIOUS_CUTOFF),
        run_sql(small_shop, features_sql.TRAINING_SET),
    )


def test_new_input_file_rebuilds_only_dependent_blocks(spark, tmp_path):
    def build_blocks():
        datasets = Datasets(
            ShopTables.in_folder(spark, str(tmp_path)),
            BlockStore(spark, str(tmp_path / "store")),
        )
        datasets.review_rates(PREVIOUS_CUTOFF)
        return datasets.user_conversion(PREVIOUS_CUTOFF).count(), [
            key.name for key in datasets.store.built
        ]

    write_table(tmp_path / "reviews.parquet", "reviews", [])
    write_table(
        tmp_path / "actions.parquet" / "a.parquet",
        "actions",
        [action(1, 1, "2018-04-01", 1)],
    )
    assert build_blocks() == (1, ["review_rates", "user_conversion"])
    assert build_blocks() == (1, [])
    write_table(
        tmp_path / "actions.parquet" / "b.parquet",
        "actions",
        [action(2, 1, "2018-04-01", 1)],
    )
    assert build_blocks() == (2, ["user_conversion"])


def test_new_date_partition_does_not_invalidate_blocks_for_earlier_cutoffs(
    spark, tmp_path
):
    def append_and_build(user_id, day):
        write_table(
            tmp_path / "log" / f"action_date={day}" / f"{user_id}.parquet",
            "actions",
            [action(user_id, 1, day, 1)],
        )
        datasets = Datasets(ShopTables(spark, {"actions": f"{tmp_path}/log"}))
        return datasets.user_conversion(PREVIOUS_CUTOFF).count(), len(
            datasets.store.built
        )

    action_dates = ["2018-04-08", "2018-04-09", "2018-04-08"]
    assert [
        append_and_build(user_id, day) for user_id, day in enumerate(action_dates)
    ] == [(1, 1), (1, 0), (2, 1)]


def test_snapshot_save_overwrites_only_target_partition(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    first_date = date(2018, 4, 9)
    second_date = date(2018, 4, 16)
    store.save(first_date, spark.range(3))
    store.save(second_date, spark.range(1))
    mtimes_before = get_file_mtimes(tmp_path / "as_of=2018-04-16")
    store.save(first_date, spark.range(5, 6))
    assert to_sorted_rows(store.read()) == [(first_date, 5), (second_date, 0)]
    assert to_sorted_rows(store.read(second_date)) == [(second_date, 0)]
    store.save(first_date, spark.range(0))
    assert to_sorted_rows(store.read()) == [(second_date, 0)]
    assert get_file_mtimes(tmp_path / "as_of=2018-04-16") == mtimes_before


@pytest.mark.parametrize("other_days", [[], [date(2018, 4, 16)]])
def test_snapshot_is_recovered_after_crash_between_renames(
    spark, tmp_path, monkeypatch, other_days
):
    store = SnapshotStore(spark, str(tmp_path))
    day = date(2018, 4, 9)
    original_move = FileSystemClient._move
    for as_of in (day, *other_days):
        store.save(as_of, spark.range(1))

    def move_then_crash_on_next_call(fs, source, target):
        original_move(fs, source, target)
        patch.setattr(FileSystemClient, "_move", lambda *_: sys.exit("stopped"))

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(FileSystemClient, "_move", move_then_crash_on_next_call)
        store.save(day, spark.range(5, 6))
    assert not (tmp_path / "as_of=2018-04-09").exists()
    assert to_sorted_rows(store.read()) == [(as_of, 0) for as_of in (day, *other_days)]
    store.save(day, spark.range(7, 8))
    assert to_sorted_rows(store.read(day)) == [(day, 7)]


@pytest.mark.parametrize(("grace_seconds", "parts_left"), [(0, 1), (3600, 3)])
def test_compacted_parts_are_deleted_after_grace_period(
    spark, tmp_path, grace_seconds, parts_left
):
    table = MergeTable(spark, str(tmp_path), add_up, grace_seconds=grace_seconds)
    table.merge(make_unit_counts(spark, 0, 2))
    table.merge(make_unit_counts(spark, 0, 50))
    assert len(list(tmp_path.glob("part-*"))) == parts_left
    MergeTable(spark, str(tmp_path), add_up).merge(
        make_unit_counts(spark, 0, 1), rewrite=True
    )
    assert len(list(tmp_path.glob("part-*"))) == parts_left + 1
    assert to_sorted_rows(table.read())[:3] == [(0, 3), (1, 2), (2, 1)]


def test_small_merges_preserve_base_files_and_limit_file_count(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), add_up)
    table.merge(make_unit_counts(spark, 0, 50_000))
    base_files = set(table.read().inputFiles())
    initial_df = table.read()
    for step in range(12):
        table.merge(make_unit_counts(spark, 49_999, 50_001), progress=step)

    reopened = MergeTable(spark, str(tmp_path), add_up)
    assert reopened.progress == 11
    assert to_sorted_rows(reopened.read().filter("id >= 49998")) == [
        (49_998, 1),
        (49_999, 13),
        (50_000, 12),
    ]
    assert base_files < set(reopened.read().inputFiles())
    assert len(reopened.read().inputFiles()) <= MAX_PARTS
    before_compaction = reopened.read().toArrow()
    reopened.compact()
    assert_tables_equal(table.read(), before_compaction)
    assert initial_df.count() == 50_000


def test_merge_table_reaggregates_only_changed_days(spark, tmp_path):
    aggregated_days = set()

    def sum_daily_counts(rows):
        aggregated_days.update(
            row.day for row in rows.select("day").distinct().collect()
        )
        return rows.groupBy("day", "id").agg(F.sum("n").alias("n"))

    def make_daily_counts(start, end):
        return make_unit_counts(spark, start, end).selectExpr(
            "DATE '2018-04-01' + nullif(int(id % 30), 0) AS day", "id", "n"
        )

    table = MergeTable(spark, str(tmp_path), sum_daily_counts, day_col="day")
    history_df = make_daily_counts(0, 30_002)
    late_df = make_daily_counts(30_000, 30_003)
    for changes_df in (history_df, late_df, late_df.limit(0)):
        table.merge(changes_df)
    before_compaction = table.read().toArrow()
    table.compact()
    assert aggregated_days == {None, date(2018, 4, 2), date(2018, 4, 3)}
    assert_tables_equal(before_compaction, sum_daily_counts(history_df.union(late_df)))
    assert_tables_equal(table.read(), before_compaction)


def test_failed_merge_preserves_rows_and_progress(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), add_up)
    table.merge(make_unit_counts(spark, 0, 2), progress="first")
    with pytest.raises(Exception, match="broken"):
        table.merge(
            spark.range(8).selectExpr(
                "id", "IF(id < 7, 1L, raise_error('broken')) AS n"
            ),
            progress="second",
        )
    assert (table.progress, to_sorted_rows(table.read())) == ("first", [(0, 1), (1, 1)])


def test_workspace_uses_checkpoint_dir_and_cleans_up_scratch_files(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in new_folder_path(spark, "anything")
    with Scratch(spark) as scratch:
        dfs = [scratch.write(spark.range(1)) for _ in range(2)]
        first_path, second_path = (
            Path(urlparse(df.inputFiles()[0]).path) for df in dfs
        )
        scratch.release(dfs[0])
        assert (
            first_path.is_relative_to(checkpoint_dir)
            and not first_path.exists()
            and second_path.exists()
        )
    assert not second_path.exists()


def test_new_folder_path_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )


RESTART_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from cartcast.storage.blocks import BlockKey, BlockStore

options = {"spark.master": "local[1]", "spark.ui.enabled": "false", "spark.sql.warehouse.dir": sys.argv[1]}
store = BlockStore(SparkSession.builder.config(map=options).getOrCreate())
store.artifact(BlockKey("ids", "all"), lambda path: None)
print(len(store.built), sys.argv[1] in store.root)
"""


def test_blocks_are_reused_across_processes_by_default(tmp_path, monkeypatch):
    monkeypatch.setenv("SPARK_CONF_DIR", str(tmp_path))
    command = [sys.executable, "-c", RESTART_SCRIPT, str(tmp_path)]
    repo_root = Path(__file__).parents[1]
    assert [
        subprocess.check_output(command, cwd=repo_root, text=True) for _ in range(2)
    ] == ["1 True\n", "0 True\n"]
