"""DuckDB reference queries for the scoring jobs. Each threshold is evaluated independently, without running totals."""

from cartcast.jobs.common_sql import (
    ALL_TRIPLE_SCORES,
    actions_between,
    evaluation_metrics_sql,
    divide_or_zero_sql,
    weekly_purchases_sql,
    weekly_triple_scores_sql,
)
from cartcast.jobs.features_sql import WEIGHTED_ACTIONS

_TRUTH = weekly_purchases_sql("2018-04-09")
_TRIPLE_SCORES = weekly_triple_scores_sql("2018-04-09")
_RANK_ORDER = "score DESC, user_id, cate, shop_id"

_WEEKLY_TRUTH = """(
    SELECT cutoff, user_id, sku_id, cate, shop_id
    FROM actions JOIN products USING (sku_id)
    JOIN (SELECT DISTINCT cutoff FROM sku_scores) ON action_time >= cutoff AND action_time < cutoff + 7
    WHERE type = 2)"""

_WEEKLY_GRID = f"""(
    SELECT cutoff, grid_point, score_rank, score AS threshold
    FROM (
        SELECT cutoff, i::INT AS grid_point, greatest(i * n // 1000, 1) AS score_rank
        FROM (SELECT cutoff, count(*) AS n, unnest(range(1, 1000)) AS i FROM {ALL_TRIPLE_SCORES} GROUP BY cutoff))
    JOIN (SELECT *, row_number() OVER (PARTITION BY cutoff ORDER BY score DESC) AS score_rank FROM {ALL_TRIPLE_SCORES})
    USING (cutoff, score_rank))"""


def _metrics_at_thresholds_sql(thresholds: str) -> str:
    """Build a subquery that adds evaluation metrics to each (cutoff, threshold) row of `thresholds`."""
    cases = f"(SELECT *, (cutoff, threshold) AS case_id FROM (SELECT DISTINCT cutoff, threshold FROM {thresholds}))"
    predictions = f"(SELECT * FROM {cases} JOIN {ALL_TRIPLE_SCORES} USING (cutoff) WHERE score >= threshold)"
    truth = f"(SELECT * FROM {cases} JOIN {_WEEKLY_TRUTH} USING (cutoff))"
    return f"(SELECT * FROM {thresholds} JOIN {evaluation_metrics_sql(cases, predictions, truth)} USING (cutoff, threshold))"


def _best_threshold_sql(curve: str) -> str:
    return f"""(SELECT * FROM {curve}
        QUALIFY row_number() OVER (PARTITION BY cutoff ORDER BY round(f_score, 13) DESC, threshold DESC) = 1)"""


def _forecast_metrics_sql(predictions: str) -> str:
    return evaluation_metrics_sql(
        "(SELECT 0 AS case_id)",
        f"(SELECT *, 0 AS case_id FROM {predictions})",
        f"(SELECT *, 0 AS case_id FROM {_TRUTH})",
    )


_GRID = f"(SELECT * FROM {_WEEKLY_GRID} WHERE cutoff = '2018-04-09')"
_CURVE = _metrics_at_thresholds_sql(_GRID)
_SELECTED_TRIPLES = f"(SELECT * FROM {_TRIPLE_SCORES} WHERE score >= 0.5)"

SCORE_ROLLUP = f"""
SELECT user_id, cate, shop_id, count(*) AS n_rows, sum(pred_prob)::DOUBLE AS score, count(bought) AS label
FROM sku_scores LEFT JOIN (SELECT DISTINCT user_id, sku_id, true AS bought FROM {_TRUTH}) USING (user_id, sku_id)
WHERE cutoff = '2018-04-09' AND pred_prob IS NOT NULL
GROUP BY user_id, cate, shop_id"""

RANK_SCORES = f"""
SELECT * REPLACE (score::DOUBLE AS score), row_number() OVER (PARTITION BY cutoff ORDER BY {_RANK_ORDER}) AS score_rank
FROM {ALL_TRIPLE_SCORES}"""

THRESHOLD_GRID = f"""
SELECT grid_point, score_rank, g.threshold::DOUBLE AS threshold,
    (SELECT count(*) FROM {_TRIPLE_SCORES} WHERE score >= g.threshold) AS n_selected
FROM {_GRID} g"""

THRESHOLD_SELECT = f"SELECT * REPLACE (score::DOUBLE AS score) FROM {weekly_triple_scores_sql('2018-04-16')} WHERE score >= 0.5"

MISSED_PURCHASE_REASONS = f"""
SELECT CASE WHEN user_id IS NULL OR cate IS NULL OR shop_id IS NULL THEN 'incomplete_key'
        WHEN score >= 0.5 THEN 'predicted' WHEN score < 0.5 THEN 'below_threshold'
        WHEN EXISTS (FROM {_TRIPLE_SCORES} s WHERE s.user_id = t.user_id AND s.cate = t.cate) THEN 'other_shop'
        ELSE 'not_scored' END AS outcome,
    count(DISTINCT (user_id, cate, shop_id)) AS n_triples, count(*) AS n_purchases
FROM {_TRUTH} t LEFT JOIN {_TRIPLE_SCORES} USING (user_id, cate, shop_id)
GROUP BY 1"""

MATCH_PREDICTIONS = f"""
SELECT user_id, cate, shop_id, score::DOUBLE AS score,
    EXISTS (FROM {_TRUTH} t WHERE t.user_id = p.user_id AND t.cate = p.cate) AS hit_user_cate,
    EXISTS (FROM {_TRUTH} t WHERE t.user_id = p.user_id AND t.cate = p.cate AND t.shop_id = p.shop_id) AS hit_triple
FROM {_SELECTED_TRIPLES} p"""

WEIGHTED_F_SCORE = f"""
SELECT n_truth, n_user_cate, hits_user_cate, p1 AS precision_user_cate, r1 AS recall_user_cate,
    n_triple, hits_triple, p2 AS precision_triple, r2 AS recall_triple, f11, f12, f_score
FROM {_forecast_metrics_sql(_SELECTED_TRIPLES)}"""

_CATEGORY_METRICS = evaluation_metrics_sql(
    f"(SELECT cate AS case_id FROM {_SELECTED_TRIPLES} UNION SELECT cate FROM {_TRUTH} WHERE cate IS NOT NULL)",
    f"(SELECT *, cate AS case_id FROM {_SELECTED_TRIPLES})",
    f"(SELECT *, cate AS case_id FROM {_TRUTH})",
)

CATEGORY_F_SCORES = f"SELECT case_id AS cate, n_triple AS n_selected, n_truth, f11, f12, f_score FROM {_CATEGORY_METRICS}"

_RECENCY_BASELINE = f"""(
    SELECT user_id, cate, shop_id FROM ({WEIGHTED_ACTIONS})
    WHERE type BETWEEN 1 AND 5 AND user_id IS NOT NULL AND cate IS NOT NULL AND shop_id IS NOT NULL
    GROUP BY user_id, cate, shop_id HAVING sum(weight) >= 0.5)"""

RECENCY_BASELINE_F_SCORE = f"""
SELECT n_triple AS n_selected, n_truth, f11, f12, f_score FROM {_forecast_metrics_sql(_RECENCY_BASELINE)}"""

USER_ITEM_REPORT = f"""
WITH predicted AS (SELECT user_id, sku_id FROM sku_scores WHERE cutoff = '2018-04-09' AND pred_prob >= 0.5),
bought AS (
    SELECT user_id, sku_id FROM {actions_between("2018-04-09", "2018-04-16")}
    WHERE type = 2 AND user_id IS NOT NULL AND sku_id IS NOT NULL),
hits AS (
    SELECT (SELECT count(DISTINCT user_id) FROM predicted SEMI JOIN bought USING (user_id)) AS user_hits,
        (SELECT count(*) FROM predicted SEMI JOIN bought USING (user_id, sku_id)) AS item_hits),
rates AS (
    SELECT {divide_or_zero_sql("user_hits", "(SELECT count(DISTINCT user_id) FROM predicted)")} AS user_precision,
        {divide_or_zero_sql("user_hits", "(SELECT count(DISTINCT user_id) FROM bought)")} AS user_recall,
        {divide_or_zero_sql("item_hits", "(SELECT count(*) FROM predicted)")} AS item_precision,
        {divide_or_zero_sql("item_hits", "(SELECT count(*) FROM bought)")} AS item_recall
    FROM hits)
SELECT *, {divide_or_zero_sql("6 * user_recall * user_precision", "5 * user_recall + user_precision")} AS f11,
    {divide_or_zero_sql("5 * item_recall * item_precision", "2 * item_recall + 3 * item_precision")} AS f12,
    0.4 * f11 + 0.6 * f12 AS f_score
FROM rates"""

_LABELLED_SCORES = f"""(
    SELECT cutoff, pred_prob,
        EXISTS (
            FROM {_WEEKLY_TRUTH} t WHERE t.cutoff = s.cutoff AND t.user_id = s.user_id AND t.sku_id = s.sku_id
        ) AS bought
    FROM sku_scores s WHERE pred_prob IS NOT NULL)"""

SCORE_CALIBRATION = f"""
SELECT cutoff, 1 + len([tenth FOR tenth IN range(1, 10) IF pred_prob * 10 >= tenth])::INT AS band,
    count(*) AS n_rows, count(*) FILTER (bought) AS n_positive,
    avg(pred_prob) AS claimed_rate, n_positive / n_rows AS observed_rate
FROM {_LABELLED_SCORES} GROUP BY 1, 2"""

VALIDATION_METRICS = f"""
WITH labelled AS (
    SELECT *,
        rank() OVER (PARTITION BY cutoff ORDER BY pred_prob)
            + (count(*) OVER (PARTITION BY cutoff, pred_prob) - 1) / 2 AS mid_rank
    FROM {_LABELLED_SCORES})
SELECT cutoff, count(*) AS n_rows, count(*) FILTER (bought) AS n_positive,
    (sum(mid_rank) FILTER (bought) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * (n_rows - n_positive), 0) AS auc,
    avg(-ln(greatest((CASE WHEN bought THEN pred_prob ELSE 1 - pred_prob END)::DOUBLE, 1e-15))) AS log_loss
FROM labelled GROUP BY cutoff"""

THRESHOLD_CURVE = f"""
SELECT grid_point, threshold::DOUBLE AS threshold, n_triple AS n_selected, f11, f12, f_score FROM {_CURVE}"""

BEST_THRESHOLD = f"""
SELECT threshold::DOUBLE AS threshold, n_triple AS n_selected, f11, f12, f_score FROM {_best_threshold_sql(_CURVE)}"""

_PREVIOUS_WEEK_THRESHOLDS = f"""(
    SELECT cutoff + 7 AS cutoff, threshold, f_score AS tuned_f_score FROM {_best_threshold_sql(_metrics_at_thresholds_sql(_WEEKLY_GRID))})"""

THRESHOLD_BACKTEST = f"""
WITH tuned AS MATERIALIZED (SELECT * FROM {_PREVIOUS_WEEK_THRESHOLDS} WHERE cutoff IN (SELECT cutoff FROM {ALL_TRIPLE_SCORES}))
SELECT cutoff, threshold::DOUBLE AS threshold, tuned_f_score, f11, f12, f_score FROM {_metrics_at_thresholds_sql("tuned")}"""

SCORE_EXPORT = f"""
SELECT user_id, cate, shop_id, row_number() OVER (ORDER BY {_RANK_ORDER}) AS score_rank,
    CASE WHEN score > 0 THEN ln(score::DOUBLE) WHEN score = 0 THEN '-inf'::DOUBLE END AS log_score
FROM {weekly_triple_scores_sql("2018-04-16")}"""

THRESHOLD_SELECTION_EXPORT = f"""
SELECT user_id, cate, shop_id FROM {weekly_triple_scores_sql("2018-04-16")}
WHERE score >= (SELECT threshold FROM {_best_threshold_sql(_CURVE)})"""

TOP_K_SELECTION_EXPORT = f"""
SELECT user_id, cate, shop_id FROM {weekly_triple_scores_sql("2018-04-16")} ORDER BY {_RANK_ORDER} LIMIT 20001"""
