"""DuckDB reference queries for the incremental maintenance jobs. Each query recomputes its table from scratch."""

from cartcast.jobs.common_sql import (
    TYPE_COUNT_EXPRS,
    actions_between,
    candidate_pairs,
    labelled_pairs,
)
from cartcast.jobs.features_sql import TRAINING_SET
from cartcast.jobs.loading_sql import validated_lines_sql

FEATURE_SNAPSHOT_STORE = f"""
SELECT as_of, user_id, cate, {TYPE_COUNT_EXPRS}
FROM (SELECT unnest([DATE '2018-04-09', DATE '2018-04-16']) AS as_of)
JOIN actions ON action_time >= as_of - 39 AND action_time < as_of
JOIN products USING (sku_id)
WHERE user_id IS NOT NULL AND cate IS NOT NULL
GROUP BY as_of, user_id, cate"""

DAILY_COUNTS_UPSERT = f"""
SELECT action_time::DATE AS action_date, user_id, sku_id, {TYPE_COUNT_EXPRS}, max(load_date) AS last_load_date
FROM actions WHERE action_time IS NOT NULL AND user_id IS NOT NULL AND sku_id IS NOT NULL
GROUP BY action_date, user_id, sku_id"""

TRAILING_COUNTS_ROLL_FORWARD = f"""
SELECT user_id, sku_id, count(*) AS n_actions, {TYPE_COUNT_EXPRS}, count(earlier) = 0 AS is_new
FROM {actions_between("2018-03-27", "2018-04-16")}
LEFT JOIN (SELECT *, true AS earlier FROM {candidate_pairs("2018-04-09")}) USING (user_id, sku_id)
WHERE user_id IS NOT NULL AND sku_id IS NOT NULL
GROUP BY user_id, sku_id"""

LATE_LABEL_REPAIR = f"""
WITH on_time AS (SELECT * FROM actions WHERE load_date <= '2018-04-16'),
first_saved AS (
    WITH actions AS (SELECT * FROM on_time)
    SELECT user_id, sku_id, label AS old_label FROM {labelled_pairs("2018-04-09")})
SELECT *,
    CASE WHEN old_label IS NULL THEN 'inserted' WHEN old_label = label THEN 'unchanged' ELSE 'updated' END AS repair
FROM {labelled_pairs("2018-04-09")} LEFT JOIN first_saved USING (user_id, sku_id)"""

PRODUCT_CATALOGUE_UPSERT = f"""
WITH winners AS (
    SELECT sku_id, brand, shop_id, cate, file_id FROM {validated_lines_sql("products")} WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY delivered_at DESC, file_id DESC, line_no DESC) = 1)
SELECT *, sku_id NOT IN (SELECT sku_id FROM products) AS is_new FROM winners
UNION ALL
SELECT sku_id, brand, shop_id, cate, NULL, false FROM products ANTI JOIN winners USING (sku_id)"""


def _merge_feed_sql(feed: str, key: str | None = None) -> str:
    """Build a subquery that appends valid lines to the `feed` table, keeping only the latest row per `key` if given."""
    valid_lines = f"SELECT * EXCLUDE (feed, header, line_text, fields, reason) FROM {validated_lines_sql(feed)} WHERE reason ISNULL"
    order_by = "delivered_at DESC NULLS LAST, file_id DESC, line_no DESC"
    dedup_clause = (
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"
        if key
        else ""
    )
    return f"(SELECT * EXCLUDE (delivered_at, file_id, line_no) FROM (FROM {feed} UNION ALL BY NAME {valid_lines}) {dedup_clause})"


def _unpivot_features_sql(table: str) -> str:
    return f"""(SELECT user_id, sku_id, COLUMNS(* EXCLUDE (user_id, sku_id))::DOUBLE FROM {table})
        UNPIVOT ({table}_value FOR feature IN (COLUMNS(* EXCLUDE (user_id, sku_id))))"""


TRAINING_SET_REFRESH = f"""
WITH earlier AS ({TRAINING_SET}),
all_actions AS {_merge_feed_sql("actions")}, all_reviews AS {_merge_feed_sql("reviews")},
all_users AS {_merge_feed_sql("users", "user_id")}, all_products AS {_merge_feed_sql("products", "sku_id")},
later AS (
    WITH actions AS (FROM all_actions), reviews AS (FROM all_reviews), users AS (FROM all_users),
        products AS (FROM all_products)
    {TRAINING_SET}),
compared AS (
    SELECT user_id, sku_id,
        sum(later_value) FILTER (isfinite(later_value) AND feature NOT IN ('label', 'brand', 'shop_id', 'cate'))
            AS feature_sum,
        count(earlier_value) = 0 AS is_new,
        sum((later_value <> earlier_value AND abs(later_value - earlier_value) > 1e-9)::INT)::INT AS n_changed
    FROM (FROM {_unpivot_features_sql("later")}) LEFT JOIN (FROM {_unpivot_features_sql("earlier")}) USING (user_id, sku_id, feature) GROUP BY 1, 2)
SELECT user_id, sku_id, label, brand, shop_id, cate, feature_sum, is_new, n_changed
FROM later JOIN compared USING (user_id, sku_id)"""
