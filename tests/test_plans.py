"""Check the physical plan properties that let jobs scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql import functions as F

from cartcast.domain import USER_SKU_KEY, USER_CATE_KEY
from cartcast.jobs import features, inspection, labelling, scoring
from cartcast.jobs.calendar import PREVIOUS_CUTOFF
from cartcast.operators import conversion, counts, decay, shares, spreading
from cartcast.operators.joins import estimate_size_bytes, skew_aware_left_join_all
from cartcast.operators.scores import with_purchase_label
from cartcast.plans.datasets import Datasets, join_feature_blocks
from cartcast.sources.deliveries import find_invalid_lines
from cartcast.sources.tables import ShopTables
from cartcast.streaming.features import LiveCandidateLabels
from tests.compare import LARGE_DATA_CONF, get_final_plan, to_sorted_rows, settings


@pytest.fixture
def tables(spark, small_shop):
    return ShopTables.in_folder(spark, small_shop)


@pytest.fixture
def skewed_log(spark):
    """Return an action log where one hot SKU and one hot user each account for a third of the user-SKU pairs."""
    return spark.range(150_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS user_id",
        "IF(id % 3 = 1, 0, id) AS sku_id",
        "TIMESTAMP_NTZ '2018-04-01 12:00:00' AS action_time",
        "1 AS type",
    )


def test_nine_lookbacks_use_one_pruned_scan_and_one_shuffle(spark, tables):
    trailing_counts = counts.compute_trailing_counts(
        tables.actions,
        ["user_id", "sku_id"],
        PREVIOUS_CUTOFF.day,
        counts.PAIR_LOOKBACKS,
        "n",
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(trailing_counts)
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert (
        "GreaterThanOrEqual(action_time,2018-03-10T00:00), LessThan(action_time,2018-04-09T00:00)"
        in plan
    )
    assert "module_id" not in plan and "load_date" not in plan


def test_actions_are_aggregated_before_shuffle_join_with_large_catalogue(spark, tables):
    def get_plan():
        return get_final_plan(
            decay.decayed_counts(
                tables.actions, tables.products, PREVIOUS_CUTOFF.features
            )
        )

    assert get_plan().count("Exchange hashpartitioning") == 1
    with settings(spark, LARGE_DATA_CONF):
        assert "HashAggregate" in get_plan().split("SortMergeJoin")[1]


@pytest.mark.parametrize("operator", [shares.share_of_user, shares.share_of_product])
def test_hot_key_pairs_are_split_across_tasks(spark, skewed_log, operator):
    with settings(spark, LARGE_DATA_CONF):
        result = operator(
            shares.pair_activity(skewed_log, PREVIOUS_CUTOFF.features)
        ).withColumn("task", F.spark_partition_id())
        assert "skew=true" in get_final_plan(result)
        rows_per_task = result.toPandas().task.value_counts()
    assert rows_per_task.max() < rows_per_task.sum() / 10


def test_fact_table_joins_multiple_large_tables_in_one_skew_join(spark, skewed_log):
    feature_blocks = [
        counts.count_by_type(skewed_log, ["sku_id"]),
        conversion.product_conversion(skewed_log, PREVIOUS_CUTOFF.history),
    ]
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(
            skew_aware_left_join_all(skewed_log, feature_blocks, ["sku_id"])
        )
    assert plan.count("LeftOuter") == plan.count("skew=true") == 1


def test_hot_sku_purchases_use_skew_join_with_catalogue(spark, skewed_log, tables):
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(
            with_purchase_label(
                tables.sku_scores,
                skewed_log.withColumn("type", F.lit(2)),
                tables.products,
            )
        )
    assert re.search(r"skew=true.*LeftSemi", plan)


def test_training_set_joins_handle_user_and_sku_skew(spark, skewed_log, tmp_path):
    ids = spark.range(150_000)
    skewed_log.write.parquet(f"{tmp_path}/actions.parquet")
    ids.selectExpr("id AS user_id").write.parquet(f"{tmp_path}/users.parquet")
    ids.selectExpr("id AS sku_id", "1L AS shop_id", "1L AS cate").write.parquet(
        f"{tmp_path}/products.parquet"
    )
    ids.selectExpr("id AS sku_id", "DATE '2018-04-01' AS dt").write.parquet(
        f"{tmp_path}/reviews.parquet"
    )
    datasets = Datasets.in_folder(spark, str(tmp_path))
    feature_blocks = {
        build_block.__name__: build_block(PREVIOUS_CUTOFF)
        for build_block in datasets.feature_blocks()
    }
    dimensions = {name: datasets.source(name) for name in ("users", "products")}
    with settings(spark, LARGE_DATA_CONF):
        joined_df = join_feature_blocks(
            datasets.candidates(PREVIOUS_CUTOFF), **dimensions, **feature_blocks
        )
        joins = [
            line
            for line in get_final_plan(joined_df.selectExpr("hash(*)")).splitlines()
            if "LeftOuter" in line
        ]
    # The last join is keyed on the user-SKU pair, which is unique and therefore not skewed.
    assert ["skew=true" in join for join in joins] == [False, True, True, True, True]


def test_jobs_on_same_candidates_share_input_scans(
    spark, odd_shop, tmp_path, monkeypatch
):
    (tmp_path / "shop").symlink_to(odd_shop)
    shop = f"{tmp_path}/shop"
    tables_read = []
    original_read = ShopTables.read
    labelling.labelled_candidates(spark, shop)
    monkeypatch.setattr(
        ShopTables,
        "read",
        lambda tables, name: tables_read.append(name) or original_read(tables, name),
    )
    for job in (
        labelling.stratified_split,
        labelling.class_weights,
        labelling.encode_categoricals,
    ):
        assert not any(shop in path for path in job(spark, shop).inputFiles())
    assert tables_read == ["products"]
    features.candidate_share_features(spark, shop)
    features.share_of_user(spark, shop)
    assert tables_read.count("actions") == 1


def test_label_stream_pushes_down_time_filters(spark, tables, tmp_path):
    label_stream = LiveCandidateLabels(
        tables, str(tmp_path), [PREVIOUS_CUTOFF.shifted(-1), PREVIOUS_CUTOFF]
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(label_stream.relevant(tables.actions))
    assert (
        "GreaterThanOrEqual(action_time,2018-03-13T00:00), LessThan(action_time,2018-04-16T00:00)"
        in plan
    )


def test_all_feeds_are_validated_in_one_scan_that_splits_each_line_once(tables):
    plan = get_final_plan(find_invalid_lines(tables.export_files))
    assert plan.count("FileScan") == plan.count("split(line_text") == 1


@pytest.mark.parametrize(
    "job",
    [
        features.shop_conversion,
        features.share_of_user_category,
        features.product_share_of_category,
        inspection.action_summary,
        inspection.input_quality_report,
        inspection.approx_category_reach,
        labelling.candidate_lookback_recall,
        scoring.score_rollup,
        scoring.match_predictions,
        scoring.weighted_f_score,
        scoring.validation_metrics,
    ],
    ids=lambda job: job.__name__,
)
def test_large_inputs_avoid_broadcasts_cartesian_joins_and_python_udfs(
    spark, small_shop, job
):
    with settings(spark, LARGE_DATA_CONF):
        assert not re.search(
            "Broadcast|Cartesian|Python|Pandas", get_final_plan(job(spark, small_shop))
        )


def test_pack_counts_uses_one_byte_per_small_count_and_is_lossless(spark):
    rows = [(1, 0, 127), (2, 128, 0), (3, 1, 2**40), (4, None, 3), (5, None, None)]
    counts_df = spark.createDataFrame(rows, "user_id BIGINT, a BIGINT, b BIGINT")
    packed_df, unpack_exprs = counts.pack_counts(counts_df, ["user_id"], "n")
    assert dict(packed_df.dtypes)["n_small"] == "array<tinyint>"
    assert to_sorted_rows(packed_df.where("n_large IS NULL").select("user_id")) == [
        (1,),
        (4,),
    ]
    unpacked_df = packed_df.withColumns(unpack_exprs).select(*counts_df.columns)
    assert (
        unpacked_df.dtypes == counts_df.dtypes and to_sorted_rows(unpacked_df) == rows
    )


def test_running_decayed_counts_shuffle_once_and_scale_partitions_with_input(
    tables, monkeypatch
):
    monkeypatch.setattr(
        spreading, "STORED_BYTES_PER_TASK", estimate_size_bytes(tables.actions) / 64
    )
    monkeypatch.setattr(type(tables.spark.sparkContext), "defaultParallelism", 2)
    for actions, expected_partitions in [
        (tables.actions, "64"),
        (tables.actions.union(tables.actions), "128"),
    ]:
        plan = get_final_plan(
            decay.compute_running_decayed_counts(actions, tables.products)
        )
        assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == [
            expected_partitions
        ]
        assert "HashAggregate" not in plan.split("Exchange hashpartitioning")[1]


@pytest.mark.parametrize("keys", [USER_SKU_KEY, USER_CATE_KEY])
def test_trailing_counts_shuffle_narrow_rows_and_scale_partitions_with_input(
    spark, keys, monkeypatch
):
    monkeypatch.setattr(spreading, "STORED_BYTES_PER_TASK", 1000)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    products = spark.range(10).selectExpr("id AS sku_id", "id AS cate")

    def check_and_count_partitions(n_actions):
        actions = spark.range(n_actions).selectExpr(
            "id % 30 AS user_id",
            "id % 10 AS sku_id",
            "TIMESTAMP_NTZ '2018-04-01 12:00:00' AS action_time",
            "IF(id < 30, 2, 1) AS type",
        )
        trailing_counts = counts.compute_trailing_counts(
            actions, keys, PREVIOUS_CUTOFF.day, [1, 30], "n", products=products
        )
        plan = get_final_plan(trailing_counts)
        assert "partial_sum(if" not in plan.split("Exchange hashpartitioning", 1)[1]
        assert (
            to_sorted_rows(trailing_counts.select("n_1d_type_1", "n_30d_type_1"))
            == [(0, n_actions // 30 - 1)] * 30
        )
        return int(re.search(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)[1])

    assert check_and_count_partitions(1200) == 2 * check_and_count_partitions(600)
