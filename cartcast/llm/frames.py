"""Shared Spark helpers for running Arrow UDFs on texts and joining results back to their input rows."""

from __future__ import annotations

import io
import string
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.arrays import iter_text_slices
from cartcast.operators.joins import skew_aware_left_join
from cartcast.storage.files import FileSystemClient
from cartcast.storage.workspace import new_folder_path

_distribution_lock = threading.Lock()
_distributed_app_ids: set[str] = set()


def distribute_library(spark: SparkSession) -> None:
    """Ship the library to the executors, once per application, so that it does not have to be installed there."""

    def iter_modules(directory: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
        for entry in directory.iterdir():
            if entry.is_dir():
                yield from iter_modules(entry, f"{path}/{entry.name}")
            elif entry.name.endswith(".py"):
                yield f"{path}/{entry.name}", entry.read_bytes()

    sc = spark.sparkContext
    with _distribution_lock:
        if sc.applicationId in _distributed_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in iter_modules(resources.files("cartcast"), "cartcast"):
                archive.writestr(name, source)
        path = f"{new_folder_path(spark, 'library')}.zip"
        FileSystemClient(spark).write_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
        _distributed_app_ids.add(sc.applicationId)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` as an Arrow UDF with the SQL type `return_type`, shipping the library to the executors first."""
    distribute_library(spark)
    return F.arrow_udf(func, return_type)


def map_texts(
    docs: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
) -> Column:
    """Return a column that applies `func` to the texts in bounded slices, with nulls replaced by empty strings."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    return make_arrow_udf(docs.sparkSession, apply_to_slices, return_type)(
        sanitize_utf8(text_col)
    )


def sanitize_utf8(text_col: str) -> Column:
    """Cast the column to string and replace invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(text_col).cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only. Pure ASCII text uses `lower`, which is equivalent and much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark otherwise recomputes it at each reference in a lambda."""
    return F.transform(F.array(value), func)[0]


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that avoids skew on duplicate texts and distinguishes null or duplicate ids by text."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))


def make_temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def join_results(
    df: DataFrame,
    join_key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `results` to `df` and add the columns returned by `build_columns`.

    The first column of `results` must be unique and is matched against `join_key`. `build_columns` receives the
    remaining columns as a struct, which is null for unmatched rows.
    """
    key_col = make_temp_column_name()
    result_col = make_temp_column_name()
    packed = results.select(
        results[0].alias(key_col), F.struct(*results.columns[1:]).alias(result_col)
    )
    joined = skew_aware_left_join(df.withColumn(key_col, join_key), packed, [key_col])
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        key_col, result_col
    )
