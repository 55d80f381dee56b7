"""Jobs that ingest CSV files into typed tables and downcast columns for compact storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartcast.concurrency import map_concurrently
from cartcast.operators.narrowing import narrowed, profile_ranges
from cartcast.plans.datasets import FORECAST_INPUTS
from cartcast.sources.deliveries import find_invalid_lines, load_feed
from cartcast.sources.exports import overwrite_parquet
from cartcast.sources.summaries import summary_table
from cartcast.sources.tables import ShopTables
from cartcast.storage.workspace import new_folder_path


def load_action_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load action log files into a typed table and quarantine invalid lines."""
    return _load_accepted_rows(spark, data_dir, "actions", output_dir)


def load_user_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load user profile files, fill missing attributes with 0 and quarantine invalid lines."""
    return _load_accepted_rows(spark, data_dir, "users", output_dir)


def load_product_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load brand, shop and category from product files and quarantine invalid lines."""
    return _load_accepted_rows(spark, data_dir, "products", output_dir)


def load_review_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load daily review count files into a typed table and quarantine invalid lines."""
    return _load_accepted_rows(spark, data_dir, "reviews", output_dir)


def rejected_file_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every invalid input line with its rejection reason so the producer can correct it."""
    files = ShopTables.in_folder(spark, data_dir).export_files
    return overwrite_parquet(
        find_invalid_lines(files),
        output_dir or new_folder_path(spark, "loaded"),
        "quarantine",
    )


def narrow_numeric(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four inputs downcast to the smallest safe integer types, and return each column's range and type."""
    tables = ShopTables.in_folder(spark, data_dir)
    output_dir = output_dir or new_folder_path(spark, "narrowed")

    def downcast_and_write(table_name: str) -> list[dict]:
        df = tables.read(table_name)
        ranges = profile_ranges(df)
        overwrite_parquet(narrowed(df, ranges), output_dir, table_name)
        return [
            {"table_name": table_name, **column_range._asdict()}
            for column_range in ranges
        ]

    column_stats = [
        row
        for table_stats in map_concurrently(spark, downcast_and_write, FORECAST_INPUTS)
        for row in table_stats
    ]
    schema = "table_name STRING, column_name STRING, min_value BIGINT, max_value BIGINT, narrow_type STRING"
    return summary_table(spark, column_stats, schema)


def _load_accepted_rows(
    spark: SparkSession, data_dir: str, feed: str, output_dir: str | None
) -> DataFrame:
    files = ShopTables.in_folder(spark, data_dir).export_files
    return load_feed(
        files, feed, output_dir or new_folder_path(spark, "loaded")
    ).accepted.drop("delivered_at")
