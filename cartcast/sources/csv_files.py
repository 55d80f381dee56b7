"""Read well-formed CSV files with a header. For files that may contain malformed records, see `deliveries`."""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cartcast.concurrency import map_concurrently
from cartcast.operators.joins import stack
from cartcast.storage.files import FileSystemClient

# Number of file headers to read concurrently. The work is I/O-bound.
HEADER_READER_THREADS = 32


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` by name, regardless of their order in each file, and ignore extra columns.

    Empty fields are read as null. A missing column or an unparseable value fails the job so that bad data cannot reach
    a forecast.
    """
    return stack(
        _read_file_group(spark, paths, schema)
        for paths in _group_files_by_header(spark, path)
    )


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group file paths by header, because Spark applies a single header to all files in a read."""
    paths = [unquote(url) for url in spark.read.text(path).inputFiles()]
    paths_by_header = defaultdict(list)
    for file, header in zip(
        paths,
        map_concurrently(
            spark, FileSystemClient(spark).first_line, paths, HEADER_READER_THREADS
        ),
    ):
        if header is not None:
            paths_by_header[header].append(file)
    return list(paths_by_header.values()) if len(paths_by_header) > 1 else [[path]]


def _read_file_group(
    spark: SparkSession, paths: list[str], schema: StructType
) -> DataFrame:
    raw_df = spark.read.csv(
        paths, header=True, enforceSchema=False, mode="FAILFAST", encoding="UTF-8"
    )
    missing_columns = [name for name in schema.names if name not in raw_df.columns]
    if missing_columns:
        raise ValueError(
            f"{paths[0]} lacks the columns {missing_columns}; its header is {raw_df.columns}"
        )
    return raw_df.select(*[_parse_column_strict(field) for field in schema])


def _parse_column_strict(field: StructField) -> Column:
    name = field.name
    sql_type = field.dataType.simpleString()
    # Strip the ".0" suffix added by exporters that store integers as floats.
    cast_sql = f"try_cast(IF(endswith({name}, '.0'), left({name}, length({name}) - 2), {name}) AS {sql_type})"
    error_sql = f"IF({name} <> '', raise_error('{name} is not a valid {sql_type}: ' || {name}), NULL)"
    return F.expr(f"coalesce({cast_sql}, {error_sql}) AS {name}")
