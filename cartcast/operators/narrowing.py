"""Downcasting of numeric columns to the smallest types that fit their values."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegralType

# Signed integer types smaller than bigint, with their widths in bits.
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32}
FLOAT32_MAX = 3.4028234663852886e38


class ColumnRange(NamedTuple):
    column_name: str
    min_value: float | None
    max_value: float | None
    narrow_type: str


def profile_ranges(df: DataFrame, floats: bool = False) -> list[ColumnRange]:
    """Find the range and smallest type of each integer column in one scan. Empty or all-null columns keep their type.

    The range must lie strictly within the type's bounds, so a maximum of 127 needs a smallint. If `floats` is set,
    doubles are also downcast to single precision, which, unlike the integer casts, is lossy.
    """
    numeric_types = (IntegralType, DoubleType) if floats else IntegralType
    fields = [field for field in df.schema if isinstance(field.dataType, numeric_types)]
    if not fields:
        return []
    bounds = df.selectExpr(
        *[f"array(min(`{field.name}`), max(`{field.name}`))" for field in fields]
    ).first()
    return [
        ColumnRange(
            field.name,
            low,
            high,
            _smallest_type(field.dataType.simpleString(), low, high),
        )
        for field, (low, high) in zip(fields, bounds)
    ]


def narrowed(df: DataFrame, ranges: Sequence[ColumnRange]) -> DataFrame:
    """Downcast each profiled column of `df` to its smallest type."""
    return df.withColumns(
        {
            r.column_name: F.expr(f"CAST(`{r.column_name}` AS {r.narrow_type})")
            for r in ranges
        }
    )


def _smallest_type(current_type: str, low: float | None, high: float | None) -> str:
    if low is None:
        return current_type
    if current_type == "double":
        return "float" if -FLOAT32_MAX < low and high < FLOAT32_MAX else "double"
    valid_types = (
        name
        for name, bits in INTEGER_BITS.items()
        if -(2 ** (bits - 1)) < low and high < 2 ** (bits - 1) - 1
    )
    return next(valid_types, "bigint")
