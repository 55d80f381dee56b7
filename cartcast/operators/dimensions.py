"""User and product dimension tables used as model inputs."""

from pyspark.sql import DataFrame

from cartcast.domain import PRODUCT_ATTRIBUTES, USER_ATTRIBUTES


def build_user_dimension(users: DataFrame) -> DataFrame:
    """Drop the registration timestamp and fill null user attributes with 0."""
    return users.drop("user_reg_tm").fillna(0, list(USER_ATTRIBUTES))


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Select each SKU's brand, shop and category. Nulls are preserved so that missing values never match in a join."""
    return products.select("sku_id", *PRODUCT_ATTRIBUTES)
