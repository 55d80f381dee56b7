"""Write results to a caller-specified directory. A rerun fully overwrites the previous output."""

from __future__ import annotations

import json
import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cartcast.domain import USER_CATE_SHOP_KEY
from cartcast.storage.files import FileSystemClient, join_path

log = logging.getLogger(__name__)


def overwrite_parquet(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite `<output_dir>/<name>` with `df` as Parquet and read it back."""
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        FileSystemClient(spark).replace_folder(output_dir, name, df.write.parquet)
    )


def overwrite_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite `<output_dir>/<name>` with `df` as UTF-8 CSV with a header and read it back."""
    spark = df.sparkSession
    options = {"header": True, "encoding": "UTF-8"}
    path = FileSystemClient(spark).replace_folder(
        output_dir, name, df.write.options(**options).csv
    )
    return spark.read.schema(df.schema).csv(
        path, positiveInf="Infinity", negativeInf="-Infinity", **options
    )


def export_scores(ranked: DataFrame, output_dir: str, score_column: str) -> DataFrame:
    """Write ranked (user, category, shop) triples to `<output_dir>/scores`, best first when read in file name order."""
    return overwrite_csv(
        ranked.select(*USER_CATE_SHOP_KEY, "score_rank", score_column),
        output_dir,
        "scores",
    )


def export_selection(selected: DataFrame, output_dir: str) -> DataFrame:
    """Write the selected (user, category, shop) keys as integers to `<output_dir>/selection`."""
    return overwrite_csv(
        selected.selectExpr(*[f"bigint({key}) AS {key}" for key in USER_CATE_SHOP_KEY]),
        output_dir,
        "selection",
    )


def write_report(spark: SparkSession, output_dir: str, report: dict[str, Any]) -> None:
    """Log a run's metrics and write them to `<output_dir>/report.json`."""
    FileSystemClient(spark).write_json(join_path(output_dir, "report.json"), report)
    log.info("report for %s: %s", output_dir, json.dumps(report, default=str))
