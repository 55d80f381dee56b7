"""DuckDB reference queries for the feature jobs."""

from cartcast.jobs.common_sql import (
    FEATURE_WINDOW_ACTIONS,
    HISTORY_ACTIONS,
    TYPE_COUNT_EXPRS,
    actions_between,
    candidate_pairs,
    expand_template,
    labelled_pairs,
    divide_or_infinity_sql,
    conversion_ratios_sql,
)


def _trailing_counts_sql(prefix: str, cutoff: str, lookbacks: tuple[int, ...]) -> str:
    return ", ".join(
        expand_template(
            f"count(*) FILTER (type = {{t}} AND action_time >= DATE '{cutoff}' - {days}) AS {prefix}_{days}d_type_{{t}}"
        )
        for days in lookbacks
    )


def _user_sku_trailing_sql(cutoff: str) -> str:
    return f"""
    SELECT user_id, sku_id, {_trailing_counts_sql("user_sku", cutoff, (1, 2, 3, 5, 7, 10, 15, 21, 30))}
    FROM actions
    WHERE action_time >= DATE '{cutoff}' - 30 AND action_time < '{cutoff}'
        AND user_id IS NOT NULL AND sku_id IS NOT NULL
    GROUP BY user_id, sku_id"""


def _category_trailing_sql(keys: str, prefix: str, start: str, cutoff: str) -> str:
    return f"""
    SELECT {keys}, {expand_template(f"count(*) FILTER (type = {{t}}) AS {prefix}_base_type_{{t}}")},
        {_trailing_counts_sql(prefix, cutoff, (1, 2, 3, 7, 10, 20))}
    FROM {actions_between(start, cutoff)} JOIN products USING (sku_id)
    WHERE {keys.replace(",", " IS NOT NULL AND")} IS NOT NULL
    GROUP BY {keys}"""


def _age_days_sql(cutoff: str) -> str:
    return f"((epoch_us(TIMESTAMP '{cutoff}') - epoch_us(action_time)) // 86400000000)::INT"


def _decayed_counts_sql(start: str, cutoff: str) -> str:
    return f"""
    SELECT user_id, cate, shop_id,
        {expand_template(f"coalesce(sum(exp(-{_age_days_sql(cutoff)})) FILTER (type = {{t}}), 0) AS weights_action_{{t}}")}
    FROM {actions_between(start, cutoff)} JOIN products USING (sku_id)
    WHERE user_id IS NOT NULL AND cate IS NOT NULL AND shop_id IS NOT NULL
    GROUP BY user_id, cate, shop_id"""


def _conversion_sql(key: str, prefix: str, cutoff: str) -> str:
    return f"""
    SELECT {key}, {conversion_ratios_sql(prefix)}
    FROM (SELECT {key}, {TYPE_COUNT_EXPRS} FROM {actions_between("2018-02-01", cutoff)} GROUP BY {key})
    WHERE {key} IS NOT NULL"""


_REVIEW_SUMS = expand_template(
    "coalesce(sum({t}), 0)::BIGINT AS {t}",
    ("comments", "good_comments", "bad_comments"),
)
_REVIEW_RATIOS = expand_template(
    divide_or_infinity_sql("{t}", "comments") + " AS {t}_rate",
    ("good_comments", "bad_comments"),
)


def _review_rates_sql(start: str, cutoff: str) -> str:
    return f"""
    SELECT *, {_REVIEW_RATIOS}
    FROM (SELECT sku_id, {_REVIEW_SUMS} FROM reviews WHERE dt >= '{start}' AND dt < '{cutoff}' GROUP BY sku_id)"""


def _data_set(candidates_sql: str, start: str, cutoff: str) -> str:
    return f"""
    SELECT coalesce(COLUMNS(*), 0) FROM (
        SELECT * FROM {candidates_sql}
        LEFT JOIN ({_user_sku_trailing_sql(cutoff)}) USING (user_id, sku_id)
        LEFT JOIN ({PRODUCT_DIM}) USING (sku_id)
        LEFT JOIN ({USER_PROFILE}) USING (user_id)
        LEFT JOIN ({_conversion_sql("user_id", "user", cutoff)}) USING (user_id)
        LEFT JOIN ({_conversion_sql("sku_id", "product", cutoff)}) USING (sku_id)
        LEFT JOIN ({_review_rates_sql(start, cutoff)}) USING (sku_id)
        LEFT JOIN ({_category_trailing_sql("user_id, cate", "user_cate", start, cutoff)}) USING (user_id, cate)
        LEFT JOIN ({_decayed_counts_sql(start, cutoff)}) USING (user_id, cate, shop_id))"""


def _pair_shares_sql(
    columns: str, partition_by: str, alias_template: str, condition: str = "true"
) -> str:
    share_expr = f"CASE WHEN {condition} THEN type_{{t}} / nullif(sum(type_{{t}}) OVER (PARTITION BY {partition_by}), 0) END"
    return f"""
    SELECT {columns}, {expand_template(f"{share_expr} AS {alias_template}")}
    FROM (SELECT user_id, sku_id, {TYPE_COUNT_EXPRS} FROM {FEATURE_WINDOW_ACTIONS} GROUP BY 1, 2) LEFT JOIN products USING (sku_id)
    QUALIFY user_id IS NOT NULL AND sku_id IS NOT NULL"""


USER_PROFILE = "SELECT coalesce(COLUMNS(* EXCLUDE (user_reg_tm)), 0) FROM users"

PRODUCT_DIM = "SELECT sku_id, brand, shop_id, cate FROM products"

ACTION_WINDOW = f"SELECT user_id, sku_id, action_time, module_id, type FROM {FEATURE_WINDOW_ACTIONS}"

WEIGHTED_ACTIONS = f"""
SELECT user_id, sku_id, action_time, type, brand, shop_id, cate,
    {expand_template("CASE WHEN type = {t} THEN 1 ELSE 0 END AS action_{t}")},
    {_age_days_sql("2018-04-09")} AS age_days, exp(-age_days) AS weight
FROM {FEATURE_WINDOW_ACTIONS} LEFT JOIN products USING (sku_id)"""

USER_SKU_COUNTS = f"""
SELECT user_id, sku_id, {TYPE_COUNT_EXPRS} FROM {FEATURE_WINDOW_ACTIONS}
WHERE user_id IS NOT NULL AND sku_id IS NOT NULL GROUP BY user_id, sku_id"""

USER_SKU_TRAILING = _user_sku_trailing_sql("2018-04-09")

CATEGORY_COUNTS = f"""
SELECT cate, {TYPE_COUNT_EXPRS} FROM {FEATURE_WINDOW_ACTIONS} JOIN products USING (sku_id) WHERE cate IS NOT NULL GROUP BY cate"""

CATEGORY_TRAILING = _category_trailing_sql("cate", "cate", "2018-03-01", "2018-04-09")

USER_CATEGORY_COUNTS = f"""
SELECT user_id, cate, {TYPE_COUNT_EXPRS} FROM {FEATURE_WINDOW_ACTIONS} JOIN products USING (sku_id)
WHERE user_id IS NOT NULL AND cate IS NOT NULL GROUP BY user_id, cate"""

USER_CATEGORY_TRAILING = _category_trailing_sql(
    "user_id, cate", "user_cate", "2018-03-01", "2018-04-09"
)

DECAYED_COUNTS = _decayed_counts_sql("2018-03-01", "2018-04-09")

REVIEW_RATES = _review_rates_sql("2018-03-01", "2018-04-09")

USER_CONVERSION = _conversion_sql("user_id", "user", "2018-04-09")

PRODUCT_CONVERSION = _conversion_sql("sku_id", "product", "2018-04-09")

SHOP_CONVERSION = f"""
SELECT cate, shop_id, n_skus, {conversion_ratios_sql("shop")}, {_REVIEW_RATIOS}
FROM (SELECT cate, shop_id, count(*) AS n_skus FROM products GROUP BY 1, 2)
LEFT JOIN (SELECT cate, shop_id, {TYPE_COUNT_EXPRS} FROM {HISTORY_ACTIONS} JOIN products USING (sku_id) GROUP BY 1, 2)
    USING (cate, shop_id)
LEFT JOIN (
    SELECT cate, shop_id, {_REVIEW_SUMS} FROM reviews JOIN products USING (sku_id)
    WHERE dt >= '2018-03-01' AND dt < '2018-04-09' GROUP BY 1, 2) USING (cate, shop_id)
WHERE cate IS NOT NULL AND shop_id IS NOT NULL"""

SHARE_OF_USER = _pair_shares_sql("user_id, sku_id", "user_id", "u{t}_z{t}_ratio")

SHARE_OF_USER_CATEGORY = _pair_shares_sql(
    "user_id, sku_id, cate", "user_id, cate", "u{t}_c{t}_ratio", "cate IS NOT NULL"
)

SHARE_OF_PRODUCT = _pair_shares_sql("user_id, sku_id", "sku_id", "u{t}_p{t}_ratio")

PRODUCT_SHARE_OF_CATEGORY = f"""
SELECT sku_id, cate,
    {expand_template("CASE WHEN cate IS NOT NULL THEN type_{t} / nullif(sum(type_{t}) OVER category, 0) END AS p{t}_c{t}_ratio")}
FROM products LEFT JOIN (SELECT sku_id, {TYPE_COUNT_EXPRS} FROM {FEATURE_WINDOW_ACTIONS} GROUP BY sku_id) USING (sku_id)
WINDOW category AS (PARTITION BY cate)"""

CANDIDATE_SHARE_FEATURES = f"""
SELECT coalesce(COLUMNS(*), 0) FROM (
    SELECT * FROM {labelled_pairs("2018-04-09")}
    LEFT JOIN ({SHARE_OF_USER}) USING (user_id, sku_id)
    LEFT JOIN (SELECT * EXCLUDE (cate) FROM ({SHARE_OF_USER_CATEGORY})) USING (user_id, sku_id)
    LEFT JOIN ({SHARE_OF_PRODUCT}) USING (user_id, sku_id)
    LEFT JOIN (SELECT * EXCLUDE (cate) FROM ({PRODUCT_SHARE_OF_CATEGORY})) USING (sku_id))"""

TRAINING_SET = _data_set(labelled_pairs("2018-04-09"), "2018-03-01", "2018-04-09")

SCORING_SET = _data_set(candidate_pairs("2018-04-16"), "2018-03-08", "2018-04-16")
