"""Tests for CSV reading, feed ingestion and exports. All malformed input is synthetic."""

import csv
import gzip
import json
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cartcast.jobs import loading, scoring
from cartcast.sources.csv_files import read_csv
from cartcast.sources.deliveries import validate_lines, load_feed, load_files
from cartcast.sources.exports import overwrite_csv
from cartcast.sources.schemas import CSV_COLUMNS, EXPORT_FILES
from cartcast.sources.tables import ShopTables
from cartcast.sources.text_files import read_numbered_lines
from cartcast.storage.files import FileSystemClient
from cartcast.storage.workspace import Scratch
from tests.compare import assert_tables_equal, create_df, to_sorted_rows, settings


def read_csv_lines(folder):
    """Return the distinct headers and all records of a directory's CSV files, read in filename order."""
    files = [
        list(csv.reader(path.read_text("utf-8").splitlines()))
        for path in sorted(folder.glob("*.csv"))
    ]
    return {tuple(lines[0]) for lines in files}, [
        line for lines in files for line in lines[1:]
    ]


def test_read_csv_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "products.csv").write_text(
        'cate,note,shop_id,brand,sku_id\n5.0,"a, b",,3,1\n'
    )
    assert to_sorted_rows(read_csv(spark, str(tmp_path), CSV_COLUMNS["products"])) == [
        (1, 3, None, 5)
    ]


def test_read_csv_raises_on_missing_column(spark, tmp_path):
    (tmp_path / "products.csv").write_text("sku_id,brand,cate\n1,2,3\n")
    with pytest.raises(Exception, match="shop_id"):
        read_csv(spark, str(tmp_path), CSV_COLUMNS["products"]).collect()


def test_read_csv_uses_per_file_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("sku_id,brand,shop_id,cate\n" + "1,2,3,4\n" * 50)
    (tmp_path / "b c+d.csv").write_text(
        "\N{BYTE ORDER MARK}cate,brand,note,shop_id,sku_id\r\n" + "4,2,x,3,1\r\n" * 50
    )
    (tmp_path / "empty.csv").write_text("")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        assert (
            to_sorted_rows(read_csv(spark, str(tmp_path), CSV_COLUMNS["products"]))
            == [(1, 2, 3, 4)] * 100
        )


def test_first_line_does_not_read_entire_file(spark, tmp_path):
    compressed = gzip.compress("\n".join(["a,b", *map(str, range(500_000))]).encode())
    (tmp_path / "cut off.csv.gz").write_bytes(compressed[: len(compressed) // 2])
    assert FileSystemClient(spark).first_line(f"{tmp_path}/cut off.csv.gz") == "a,b"


def test_read_csv_raises_on_unparseable_value(spark, tmp_path):
    (tmp_path / "products.csv").write_text("sku_id,brand,shop_id,cate\n1,2,3,4.5\n")
    with pytest.raises(PySparkException, match="cate is not a valid bigint: 4.5"):
        read_csv(spark, str(tmp_path), CSV_COLUMNS["products"]).collect()


def test_invalid_lines_get_first_matching_rejection_reason(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    lines = [
        "\N{BYTE ORDER MARK}sku_id,dt,note,comments,good_comments,bad_comments",
        "7.0,2018-03-01,anything,3,,-1",
        "",
        "x,2018-03-01,,3,2",
        ",2018-02-30,,3,2,1",
        ",2018-03-01,,3,2,1",
    ]
    (input_dir / "monday.csv").write_bytes("\r\n".join(lines).encode())
    (input_dir / "tuesday.csv").write_text("dt,sku_id,comments\n2018-03-02,7\n")
    loaded = load_files(spark, str(input_dir), "reviews", str(tmp_path / "out"))
    assert to_sorted_rows(loaded.accepted.drop("file_id", "delivered_at")) == [
        (2, date(2018, 3, 1), 7, 3, None, -1)
    ]
    assert to_sorted_rows(loaded.rejected.select("line_no", "reason", "line_text")) == [
        (2, "header", "2018-03-02,7"),
        (4, "field_count", lines[3]),
        (5, "bad_value", lines[4]),
        (6, "missing_key", lines[5]),
    ]


def test_validate_lines_partitions_large_file_and_preserves_line_numbers(spark):
    body = "\n".join(
        [
            "sku_id,brand,shop_id,cate",
            *(f"{line_no},1,1,1" for line_no in range(2, 5001)),
        ]
    )
    files_df = create_df(
        spark, EXPORT_FILES, [(1, "products", datetime(2018, 4, 1), body)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lines_pdf = (
            validate_lines(files_df, "products", lines_per_chunk=7)
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert sorted(lines_pdf.line_no) == list(range(2, 5001))
    assert (lines_pdf.line_no == lines_pdf.sku_id).all()
    assert lines_pdf.task.value_counts().max() < 1000


def test_loading_small_splits_matches_loading_whole_files(spark, odd_shop, tmp_path):
    product_files_df = ShopTables.in_folder(spark, odd_shop).export_files.where(
        "feed = 'products' AND body IS NOT NULL"
    )
    header = "sku_id,brand,shop_id,cate"
    edge_cases = [
        f"{bom}{header}\r\n1,2,3,4{eol}"
        for bom in ("", "\N{BYTE ORDER MARK}")
        for eol in ("\r", "\r\n")
    ]
    bodies = [row.body * 20 for row in product_files_df.collect()] + edge_cases
    for index, body in enumerate(bodies):
        (tmp_path / f"{index}.csv").write_bytes(body.encode())

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        split_result = load_files(
            spark, f"{tmp_path}/*.csv", "products", f"{tmp_path}/splits"
        )
    files_df = create_df(
        spark,
        EXPORT_FILES,
        [
            (file_id, "products", datetime(2018, 4, 1), text)
            for file_id, text in enumerate(bodies)
        ],
    )
    whole_file_result = load_feed(files_df, "products", f"{tmp_path}/whole")
    assert_tables_equal(
        *(
            loaded.accepted.drop("file_id", "delivered_at")
            for loaded in (split_result, whole_file_result)
        )
    )
    assert_tables_equal(
        *(
            loaded.rejected.drop("file_id")
            for loaded in (split_result, whole_file_result)
        )
    )


def test_read_numbered_lines_numbers_large_file_across_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text("\n".join(map(str, range(1, 20_001))))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}), Scratch(
        spark
    ) as scratch:
        lines_pdf = (
            read_numbered_lines(spark, str(tmp_path), scratch)[0]
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert (
        len(lines_pdf) == 20_000
        and (lines_pdf.line_no == lines_pdf.line_text.astype(int)).all()
    )
    assert lines_pdf.task.value_counts().max() < 3000


def test_reload_overwrites_accepted_and_rejected_tables(spark, odd_shop, tmp_path):
    first_load = loading.load_user_files(spark, odd_shop, str(tmp_path)).toArrow()
    assert_tables_equal(
        loading.load_user_files(spark, odd_shop, str(tmp_path)), first_load
    )
    validated_df = validate_lines(
        ShopTables.in_folder(spark, odd_shop).export_files, "users"
    )
    assert (
        spark.read.parquet(str(tmp_path / "users_rejected")).count()
        == validated_df.count() - first_load.num_rows
    )


def test_score_export_is_sorted_by_rank_and_overwritten_on_rerun(
    spark, medium_shop, small_shop, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scoring.score_export(spark, medium_shop, output_dir=str(tmp_path))
        n_triples = scoring.score_export(
            spark, small_shop, output_dir=str(tmp_path)
        ).count()
    headers, records = read_csv_lines(tmp_path / "scores")
    assert len(list((tmp_path / "scores").glob("*.csv"))) > 1
    assert headers == {("user_id", "cate", "shop_id", "score_rank", "log_score")}
    assert [int(record[3]) for record in records] == list(range(1, n_triples + 1))
    assert [float(record[4]) for record in records] == sorted(
        (float(record[4]) for record in records), reverse=True
    )


def test_top_k_selection_returns_exactly_k_rows_on_ties(spark, odd_shop, tmp_path):
    ranking = scoring.score_export(spark, odd_shop).orderBy("score_rank").collect()
    k = next(
        rank
        for rank in range(1, len(ranking))
        if ranking[rank - 1].log_score == ranking[rank].log_score
    )
    selection_df = scoring.top_k_selection_export(
        spark, odd_shop, k=k, output_dir=str(tmp_path)
    )
    assert to_sorted_rows(selection_df) == sorted(row[:3] for row in ranking[:k])
    assert read_csv_lines(tmp_path / "selection")[0] == {("user_id", "cate", "shop_id")}


def test_threshold_selection_export_writes_report(spark, small_shop, tmp_path):
    scoring.threshold_selection_export(spark, small_shop, output_dir=str(tmp_path))
    report = json.loads((tmp_path / "report.json").read_text())
    best = scoring.best_threshold(spark, small_shop).first()
    assert (float(report["tuned"]["threshold"]), report["tuned"]["f_score"]) == (
        best.threshold,
        best.f_score,
    )
    assert report["n_selected"] == len(read_csv_lines(tmp_path / "selection")[1])


def test_failed_export_preserves_previous_export_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    overwrite_csv(spark.range(3), str(tmp_path), "ids")
    with pytest.raises(Exception, match="broken"):
        overwrite_csv(
            spark.range(3).selectExpr("IF(id < 2, id, raise_error('broken')) AS id"),
            str(tmp_path),
            "ids",
        )
    assert read_csv_lines(tmp_path / "ids")[1] == [["0"], ["1"], ["2"]]
    assert (tmp_path / "notes.txt").read_text() == "keep"
