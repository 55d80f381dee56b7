"""Domain constants: action types and grouping keys."""

BROWSE = 1
PURCHASE = 2
FOLLOW = 3
REVIEW = 4
ADD_TO_CART = 5
ACTION_TYPES = (BROWSE, PURCHASE, FOLLOW, REVIEW, ADD_TO_CART)

# Action count columns, one per action type.
TYPE_COUNT_COLUMNS = tuple(f"type_{t}" for t in ACTION_TYPES)

# Models score user-SKU pairs. Forecasts consist of user-category-shop triples and are evaluated at both the triple
# and user-category grain.
USER_SKU_KEY = ("user_id", "sku_id")
USER_CATE_KEY = ("user_id", "cate")
USER_CATE_SHOP_KEY = ("user_id", "cate", "shop_id")

PRODUCT_ATTRIBUTES = ("brand", "shop_id", "cate")
USER_ATTRIBUTES = (
    "age",
    "sex",
    "user_lv_cd",
    "city_level",
    "province",
    "city",
    "county",
)
REVIEW_COUNT_COLUMNS = ("comments", "good_comments", "bad_comments")
