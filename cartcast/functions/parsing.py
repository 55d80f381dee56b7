"""Strict parsing of CSV fields into typed values.

A plain cast is too permissive for ingestion: it trims whitespace and accepts plus signs and truncated dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, TimestampNTZType

# Accepted formats. Exporters that store integers or seconds as floats append ".0".
INTEGER_PATTERN = r"-?[0-9]+(\.0)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.0)?"


def parse_field(column: str, data_type: DataType) -> Column:
    """Parse a string column as `data_type`, returning null for empty, malformed or out-of-range values."""
    if isinstance(data_type, IntegralType):
        pattern = INTEGER_PATTERN
    elif isinstance(data_type, DateType):
        pattern = DATE_PATTERN
    elif isinstance(data_type, TimestampNTZType):
        pattern = TIME_PATTERN
    else:
        raise TypeError(f"no text format is defined for {data_type.simpleString()}")
    return F.expr(
        rf"CASE WHEN {column} RLIKE r'\A{pattern}\z' "
        f"THEN try_cast(substring_index({column}, '.', 1) AS {data_type.simpleString()}) END"
    )
