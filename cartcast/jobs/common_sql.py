"""Subqueries shared by the jobs' reference queries."""

from collections.abc import Iterable

ACTION_TYPES = (1, 2, 3, 4, 5)
NON_PURCHASE_TYPES = (1, 3, 4, 5)


def expand_template(template: str, values: Iterable = ACTION_TYPES) -> str:
    """Format `template` with each value as `t` and join the results with commas."""
    return ", ".join(template.format(t=value) for value in values)


def actions_between(start: str, end: str) -> str:
    return f"(SELECT * FROM actions WHERE action_time >= '{start}' AND action_time < '{end}')"


def divide_or_infinity_sql(numerator: str, denominator: str) -> str:
    """Build a SQL division that returns signed infinity for nonzero/0 and null for 0/0."""
    return f"""CASE WHEN {denominator} <> 0 THEN {numerator} / {denominator}
        WHEN {numerator} > 0 THEN 'inf'::DOUBLE WHEN {numerator} < 0 THEN '-inf'::DOUBLE END"""


def divide_or_zero_sql(numerator: str, denominator: str) -> str:
    """Build a SQL division that returns 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def conversion_ratios_sql(prefix: str) -> str:
    return expand_template(
        divide_or_infinity_sql("type_2", "type_{t}")
        + f" AS {prefix}_action_{{t}}_ratio",
        NON_PURCHASE_TYPES,
    )


def candidate_pairs(cutoff: str) -> str:
    return f"""(SELECT DISTINCT user_id, sku_id FROM actions
        WHERE action_time >= DATE '{cutoff}' - 20 AND action_time < DATE '{cutoff}'
          AND user_id IS NOT NULL AND sku_id IS NOT NULL)"""


def weekly_purchases_sql(cutoff: str) -> str:
    return f"""(SELECT user_id, sku_id, cate, shop_id, action_time FROM actions JOIN products USING (sku_id)
        WHERE type = 2 AND action_time >= DATE '{cutoff}' AND action_time < DATE '{cutoff}' + 7)"""


def labelled_pairs(cutoff: str) -> str:
    return f"""(SELECT user_id, sku_id,
            EXISTS (FROM {weekly_purchases_sql(cutoff)} b WHERE b.user_id = c.user_id AND b.sku_id = c.sku_id)::INT AS label
        FROM {candidate_pairs(cutoff)} c)"""


def weekly_triple_scores_sql(cutoff: str) -> str:
    return f"(SELECT * EXCLUDE (cutoff) FROM {ALL_TRIPLE_SCORES} WHERE cutoff = '{cutoff}')"


def evaluation_metrics_sql(
    cases_sql: str, predictions_sql: str, ground_truth_sql: str
) -> str:
    """Build a query that computes precision, recall and F-scores independently for each `case_id` in `cases_sql`.

    `predictions_sql` and `ground_truth_sql` select each case's predicted triples and actual purchases.
    """
    return f"""(
    WITH predicted AS {predictions_sql}, truth AS {ground_truth_sql},
    counted AS (
        SELECT c.*,
            (SELECT count(*) FROM truth t WHERE t.case_id = c.case_id) AS n_truth,
            (SELECT count(DISTINCT (user_id, cate)) FROM predicted p WHERE p.case_id = c.case_id) AS n_user_cate,
            (SELECT count(DISTINCT (user_id, cate)) FROM predicted p SEMI JOIN truth USING (case_id, user_id, cate)
             WHERE p.case_id = c.case_id) AS hits_user_cate,
            (SELECT count(*) FROM predicted p WHERE p.case_id = c.case_id) AS n_triple,
            (SELECT count(*) FROM predicted p SEMI JOIN truth USING (case_id, user_id, cate, shop_id)
             WHERE p.case_id = c.case_id) AS hits_triple
        FROM {cases_sql} c),
    rates AS (
        SELECT *,
            {divide_or_zero_sql("hits_user_cate", "n_user_cate")} AS p1, {divide_or_zero_sql("hits_user_cate", "n_truth")} AS r1,
            {divide_or_zero_sql("hits_triple", "n_triple")} AS p2, {divide_or_zero_sql("hits_triple", "n_truth")} AS r2
        FROM counted)
    SELECT *, {divide_or_zero_sql("3 * r1 * p1", "2 * r1 + p1")} AS f11, {divide_or_zero_sql("5 * r2 * p2", "2 * r2 + 3 * p2")} AS f12,
        0.4 * f11 + 0.6 * f12 AS f_score
    FROM rates)"""


FEATURE_WINDOW_ACTIONS = actions_between("2018-03-01", "2018-04-09")
HISTORY_ACTIONS = actions_between("2018-02-01", "2018-04-09")
TYPE_COUNT_EXPRS = expand_template("count(*) FILTER (type = {t}) AS type_{t}")
ALL_TRIPLE_SCORES = """(SELECT cutoff, user_id, cate, shop_id, sum(pred_prob) AS score FROM sku_scores
    WHERE pred_prob IS NOT NULL GROUP BY ALL)"""
