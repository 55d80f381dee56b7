"""Explicit schemas for the input tables, which avoid the extra scan needed for schema inference."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def without(schema: StructType, *column_names: str) -> StructType:
    """Return a copy of `schema` with the given columns dropped."""
    return StructType([field for field in schema if field.name not in column_names])


ACTIONS = build_schema(
    user_id=LongType(),
    sku_id=LongType(),
    action_time=TimestampNTZType(),
    module_id=LongType(),
    type=IntegerType(),
    load_date=DateType(),
)
USERS = build_schema(
    user_id=LongType(),
    age=IntegerType(),
    sex=IntegerType(),
    user_reg_tm=TimestampNTZType(),
    user_lv_cd=IntegerType(),
    city_level=IntegerType(),
    province=IntegerType(),
    city=IntegerType(),
    county=IntegerType(),
)
PRODUCTS = build_schema(
    sku_id=LongType(),
    brand=LongType(),
    shop_id=LongType(),
    cate=LongType(),
    listed_at=TimestampNTZType(),
)
REVIEWS = build_schema(
    dt=DateType(),
    sku_id=LongType(),
    comments=LongType(),
    good_comments=LongType(),
    bad_comments=LongType(),
)
SKU_SCORES = build_schema(
    user_id=LongType(),
    sku_id=LongType(),
    cate=LongType(),
    shop_id=LongType(),
    cutoff=DateType(),
    pred_prob=DecimalType(7, 6),
)
EXPORT_FILES = build_schema(
    file_id=LongType(),
    feed=StringType(),
    delivered_at=TimestampNTZType(),
    body=StringType(),
)

TABLES = {
    "actions": ACTIONS,
    "users": USERS,
    "products": PRODUCTS,
    "reviews": REVIEWS,
    "sku_scores": SKU_SCORES,
    "export_files": EXPORT_FILES,
}

# Required CSV columns for each table: only those used by the forecast.
CSV_COLUMNS = {
    "actions": without(ACTIONS, "load_date"),
    "users": without(USERS, "user_reg_tm"),
    "products": without(PRODUCTS, "listed_at"),
    "reviews": REVIEWS,
}
