"""DuckDB reference queries for the inspection jobs. Jobs with approximate results have no reference query."""

from cartcast.jobs.common_sql import actions_between
from cartcast.jobs.features_sql import SCORING_SET, TRAINING_SET

_UNKNOWN_USER_CONDITION = (
    "user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)"
)
_UNKNOWN_SKU_CONDITION = (
    "sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM products)"
)


def _quality_checks_sql(
    table: str,
    dedup_columns: str = "*",
    user: str = "false",
    sku: str = "false",
    impossible: str = "false",
) -> str:
    return f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT {dedup_columns} FROM {table})) AS n_repeats,
        count(*) - (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NOT NULL) AS n_with_null,
        count(*) FILTER ({user}) AS n_unknown_user, count(*) FILTER ({sku}) AS n_unknown_sku,
        count(*) FILTER ({impossible}) AS n_impossible
    FROM {table}"""


def _feature_statistics_sql(dataset_sql: str, prefix: str) -> str:
    """Build a per-feature statistics query. An all-null row is added so an empty dataset still lists its features."""
    return f"""(
    SELECT feature, avg(value) FILTER (isfinite(value)) AS {prefix}_mean, avg((value = 0)::INT) AS {prefix}_zero_share,
        avg(isinf(value)::INT) AS {prefix}_infinite_share
    FROM (SELECT COLUMNS(*)::DOUBLE FROM ({dataset_sql}) UNION ALL BY NAME SELECT NULL AS user_id)
        UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(*)))
    WHERE feature NOT IN ('user_id', 'sku_id', 'cate', 'shop_id', 'brand', 'label')
    GROUP BY feature)"""


INPUT_QUALITY_REPORT = " UNION ALL ".join(
    [
        _quality_checks_sql(
            "actions",
            "* EXCLUDE (load_date)",
            _UNKNOWN_USER_CONDITION,
            _UNKNOWN_SKU_CONDITION,
            "type NOT BETWEEN 1 AND 5",
        ),
        _quality_checks_sql("users"),
        _quality_checks_sql("products"),
        _quality_checks_sql(
            "reviews",
            sku=_UNKNOWN_SKU_CONDITION,
            impossible="coalesce(good_comments, 0) + coalesce(bad_comments, 0) > coalesce(comments, 0)",
        ),
    ]
)

DAILY_TYPE_COVERAGE = """
SELECT action_date, type, count(load_date) AS n_actions, count(DISTINCT user_id) AS n_users,
    count(*) FILTER (load_date > action_date + 1) AS n_late, n_actions = 0 AS is_missing
FROM (
    SELECT day::DATE AS action_date, unnest([1, 2, 3, 4, 5]) AS type
    FROM range(DATE '2018-02-01', DATE '2018-04-16', INTERVAL 1 DAY) days(day))
LEFT JOIN (SELECT *, action_time::DATE AS action_date FROM actions) USING (action_date, type)
GROUP BY action_date, type"""

ACTION_SUMMARY = f"""
SELECT type, count(action_time) AS n_actions, count(DISTINCT user_id) AS n_users,
    count(DISTINCT (user_id, cate)) FILTER (user_id IS NOT NULL AND cate IS NOT NULL) AS n_user_cates
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS type)
LEFT JOIN {actions_between("2018-04-09", "2018-04-16")} USING (type)
LEFT JOIN products USING (sku_id)
GROUP BY type"""

FEATURE_DRIFT = f"""
SELECT feature, train_mean, scoring_mean, train_zero_share, scoring_zero_share, train_infinite_share,
    scoring_infinite_share, scoring_mean - train_mean AS mean_shift
FROM {_feature_statistics_sql(TRAINING_SET, "train")} JOIN {_feature_statistics_sql(SCORING_SET, "scoring")} USING (feature)"""

FEATURE_CORRELATION = f"""
WITH cells AS (
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::DOUBLE FROM ({TRAINING_SET})
        UNION ALL BY NAME SELECT NULL AS row_no)
        UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (row_no))))
    WHERE feature NOT IN ('user_id', 'sku_id', 'cate', 'shop_id', 'brand')),
names AS (SELECT DISTINCT feature FROM cells),
pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS r
    FROM cells a JOIN cells b USING (row_no)
    WHERE a.feature < b.feature AND isfinite(a.value) AND isfinite(b.value) GROUP BY 1, 2)
SELECT feature_a, feature_b, coalesce(n, 0) AS n_rows, CASE WHEN abs(r) <= 1e-9 THEN 0 ELSE r END AS correlation
FROM (SELECT a.feature AS feature_a, b.feature AS feature_b FROM names a JOIN names b ON a.feature < b.feature)
LEFT JOIN pairs USING (feature_a, feature_b)"""
