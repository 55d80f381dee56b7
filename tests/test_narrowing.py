"""Type narrowing downcasts to the smallest type whose bounds strictly contain the data, and preserves all values."""

from cartcast.jobs.loading import narrow_numeric
from cartcast.operators.narrowing import narrowed, profile_ranges
from cartcast.plans.datasets import FORECAST_INPUTS
from tests.compare import create_df, to_sorted_rows, run_sql


def test_boundary_value_requires_next_wider_type(spark):
    schema = "a BIGINT, b BIGINT, c INT, d INT, e INT, unused INT"
    df = create_df(
        spark,
        schema,
        [(-127, 0, -128, 0, 0, None), (126, 127, 0, 32767, 2**31 - 1, None)],
    )
    types = [column.narrow_type for column in profile_ranges(df)]
    assert types == ["tinyint", "smallint", "smallint", "int", "bigint", "int"]


def test_doubles_are_narrowed_only_when_enabled_and_in_range(spark):
    df = create_df(spark, "rate DOUBLE, huge DOUBLE", [(0.5, 1e300)])
    assert narrowed(df, profile_ranges(df)).dtypes == df.dtypes
    assert narrowed(df, profile_ranges(df, floats=True)).dtypes == [
        ("rate", "float"),
        ("huge", "double"),
    ]


def test_stored_tables_use_reported_types_and_preserve_rows(spark, odd_shop, tmp_path):
    type_report = narrow_numeric(spark, odd_shop, str(tmp_path)).collect()
    for name in FORECAST_INPUTS:
        stored_df = spark.read.parquet(str(tmp_path / name))
        assert {
            (row.column_name, row.narrow_type)
            for row in type_report
            if row.table_name == name
        } <= set(stored_df.dtypes)
        assert to_sorted_rows(stored_df) == to_sorted_rows(
            run_sql(odd_shop, f"FROM {name}")
        )
