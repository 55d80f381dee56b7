"""Helpers for building small DataFrames and comparing results."""

import math
from contextlib import contextmanager

import duckdb
import numpy as np
from pyspark.sql.types import StructType

from cartcast.sources.schemas import TABLES
from tests.shops import create_arrow_table

# Lower the size thresholds so that Spark treats the test data as too large to broadcast and its hot keys as skewed.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


def get_final_plan(df):
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def create_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def run_sql(data_dir, sql, **tables):
    """Run `sql` in DuckDB against the shop tables in `data_dir` and any additional Arrow `tables`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(table):
    """Return the rows of an Arrow table or a DataFrame as a sorted list of tuples."""
    table = table.toArrow() if hasattr(table, "toArrow") else table

    def sort_key(row):
        return [
            (
                value is not None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_tables_equal(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if hasattr(table, "toArrow") else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(to_sorted_rows(actual), to_sorted_rows(expected)):
        assert row == expected_row or all(
            map(_close, row, expected_row)
        ), f"{row} != {expected_row}"


def _close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-300)
    return got == wanted


def auc(labels, scores):
    """Compute the ROC AUC by brute force, comparing every positive with every negative."""
    labels, scores = np.asarray(labels), np.asarray(scores, dtype=float)
    negatives = scores[labels == 0]
    win_rates = [
        (score > negatives).mean() + (score == negatives).mean() / 2
        for score in scores[labels == 1]
    ]
    return float(np.mean(win_rates))


@contextmanager
def settings(spark, values):
    """Set Spark session config values for the duration of a block and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
