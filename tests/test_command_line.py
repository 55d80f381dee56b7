"""End-to-end tests for the CLI."""

import json

import duckdb
import pytest

from cartcast import cli
from cartcast.jobs.common_sql import labelled_pairs
from cartcast.jobs.listing import get_all_jobs
from cartcast.plans.datasets import FORECAST_INPUTS
from cartcast.sources.tables import ShopTables
from tests.compare import assert_tables_equal, to_sorted_rows, run_sql


def forecast(input_dir, file_format, output_dir, *extra_args):
    input_args = [
        f"--{table}={input_dir}/{table}.{file_format}" for table in FORECAST_INPUTS
    ]
    date_args = ["--cutoff=2018-04-16", "--history-start=2018-02-01"]
    output_args = [f"--output={output_dir}", f"--store={output_dir}/store"]
    cli.main(
        [
            "forecast",
            *input_args,
            f"--format={file_format}",
            *date_args,
            *output_args,
            "--settings=quick",
            *extra_args,
        ]
    )
    return duckdb.sql(
        f"SELECT * EXCLUDE (score_rank) FROM '{output_dir}/scores/*.csv'"
    ).to_arrow_table()


def test_forecast_from_pre_cutoff_csv_matches_parquet_and_rerun_reuses_store(
    spark, odd_shop, tmp_path, capsys
):
    cutoff_filters = {
        "actions": "action_time < '2018-04-16'",
        "reviews": "dt < '2018-04-16'",
    }
    for table in FORECAST_INPUTS:
        relation = duckdb.sql(
            f"FROM '{odd_shop}/{table}.parquet' WHERE {cutoff_filters.get(table, 'true')}"
        )
        relation.select(*reversed(relation.columns)).write_csv(
            f"{tmp_path}/{table}.csv"
        )

    csv_scores = forecast(tmp_path, "csv", tmp_path / "a")
    report = json.loads(capsys.readouterr().out)
    assert report["n_selected"] > 0 and report["in_sample"]["f_score"] > 0
    assert_tables_equal(csv_scores, forecast(odd_shop, "parquet", tmp_path / "b"))

    stored_paths = set((tmp_path / "a" / "store").rglob("*"))
    assert_tables_equal(forecast(tmp_path, "csv", tmp_path / "a"), csv_scores)
    assert set((tmp_path / "a" / "store").rglob("*")) == stored_paths


def test_forecast_accepts_windows_selection_size_and_settings_from_report(
    spark, odd_shop, tmp_path, capsys
):
    (tmp_path / "search.json").write_text(
        json.dumps({"settings": {"max_depth": 2, "max_rounds": 50}})
    )
    model_args = [
        f"--settings={tmp_path}/search.json",
        "--max-rounds=1",
        "--per-category",
        "--selection-size=7",
    ]
    window_args = ["--feature-days=10", "--candidate-days=3", "--label-days=5"]
    scores = forecast(odd_shop, "parquet", tmp_path, *model_args, *window_args)
    report = json.loads(capsys.readouterr().out)
    assert (
        report["settings"]["max_depth"],
        report["settings"]["max_rounds"],
        report["n_selected"],
    ) == (2, 1, 7)
    candidates_sql = """SELECT DISTINCT user_id, coalesce(cate, 0) AS cate, coalesce(shop_id, 0) AS shop_id
        FROM actions LEFT JOIN products USING (sku_id)
        WHERE action_time >= '2018-04-13' AND action_time < '2018-04-16' AND user_id + sku_id IS NOT NULL"""
    assert_tables_equal(scores.drop_columns("score"), run_sql(odd_shop, candidates_sql))
    assert list((tmp_path / "store" / "decayed_counts").glob("2018-04-01_2018-04-11_*"))


def test_load_accepts_any_column_order(spark, tmp_path, capsys):
    # Synthetic data; the last line is intentionally truncated.
    (tmp_path / "a.csv").write_text("sku_id,brand,shop_id,cate\n1,2,3,4\n5,6")
    (tmp_path / "b.csv").write_text("cate,shop_id,brand,sku_id\n4,3,2,9\n")
    cli.main(["load", "products", f"--files={tmp_path}/*.csv", f"--output={tmp_path}"])
    assert json.loads(capsys.readouterr().out) == {"accepted": 2, "rejected": 1}
    products = ShopTables(spark, {"products": f"{tmp_path}/products"}).products
    assert to_sorted_rows(products) == [(1, 2, 3, 4, None), (9, 2, 3, 4, None)]


def test_run_accepts_custom_cutoff(spark, small_shop, tmp_path):
    cli.main(
        [
            "run",
            "labelled_candidates",
            f"--data={small_shop}",
            "--cutoff=2018-03-26",
            f"--output={tmp_path}",
        ]
    )
    expected = run_sql(small_shop, f"FROM {labelled_pairs('2018-03-26')}")
    assert_tables_equal(spark.read.parquet(f"{tmp_path}/labelled_candidates"), expected)


def test_run_rejects_unsupported_job_option(small_shop):
    with pytest.raises(SystemExit, match="takes no cutoff"):
        cli.main(["run", "rank_scores", f"--data={small_shop}", "--cutoff=2018-03-26"])


def test_list_prints_all_jobs(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )
