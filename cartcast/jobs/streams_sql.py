"""DuckDB reference queries for the final state of the streaming jobs, computed over the full action log."""

from cartcast.jobs.common_sql import (
    TYPE_COUNT_EXPRS,
    expand_template,
    evaluation_metrics_sql,
    labelled_pairs,
    conversion_ratios_sql,
    weekly_purchases_sql,
    weekly_triple_scores_sql,
)

STREAM_ACTION_ARCHIVE = "SELECT action_time::DATE AS action_date, * FROM actions WHERE action_time IS NOT NULL"

STREAM_PRODUCT_CONVERSION = f"""
SELECT *, {conversion_ratios_sql("product")}
FROM (SELECT sku_id, {TYPE_COUNT_EXPRS} FROM actions WHERE action_time >= '2018-02-01' AND sku_id IS NOT NULL GROUP BY 1)"""

STREAM_CATEGORY_SLIDING_COUNTS = f"""
SELECT window_end, cate, {TYPE_COUNT_EXPRS}
FROM (SELECT *, action_time::DATE + unnest([1, 2, 3, 4, 5, 6, 7]) AS window_end FROM actions)
JOIN products USING (sku_id)
WHERE window_end IS NOT NULL AND cate IS NOT NULL
GROUP BY window_end, cate"""

STREAM_DECAYED_COUNTS = f"""
WITH dated AS (
    SELECT *, max(action_time) OVER (PARTITION BY user_id, cate, shop_id)::DATE + 1 AS as_of
    FROM actions JOIN products USING (sku_id)
    WHERE action_time IS NOT NULL AND user_id IS NOT NULL AND cate IS NOT NULL AND shop_id IS NOT NULL),
aged AS (SELECT *, (epoch_us(as_of::TIMESTAMP) - epoch_us(action_time)) // 86400000000 AS age FROM dated)
SELECT user_id, cate, shop_id, as_of, {expand_template("coalesce(sum(exp(-age)) FILTER (type = {t}), 0) AS weights_action_{t}")}
FROM aged GROUP BY user_id, cate, shop_id, as_of"""

STREAM_CANDIDATE_LABELS = " UNION ALL ".join(
    f"SELECT DATE '{cutoff}' AS cutoff, * FROM {labelled_pairs(cutoff)}"
    for cutoff in ("2018-03-26", "2018-04-02", "2018-04-09", "2018-04-16")
)

_MIDNIGHTS = "(SELECT DATE '2018-04-16' + unnest([1, 2, 3, 4, 5, 6, 7]) AS case_id)"
_DAY_BY_DAY = evaluation_metrics_sql(
    _MIDNIGHTS,
    f"(SELECT * FROM {_MIDNIGHTS} JOIN {weekly_triple_scores_sql('2018-04-16')} ON score >= 0.5)",
    f"(SELECT * FROM {_MIDNIGHTS} JOIN {weekly_purchases_sql('2018-04-16')} ON action_time < case_id)",
)

STREAM_FORECAST_F_SCORE = (
    f"SELECT case_id AS as_of, n_truth, f11, f12, f_score FROM {_DAY_BY_DAY}"
)
