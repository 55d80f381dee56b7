"""DuckDB reference queries for the labelling jobs. Random sampling jobs have no reference query."""

from cartcast.jobs.common_sql import (
    FEATURE_WINDOW_ACTIONS,
    candidate_pairs,
    labelled_pairs,
    divide_or_zero_sql,
    weekly_purchases_sql,
)


def _with_product_attributes_sql(pairs: str) -> str:
    return f"""(SELECT c.*, coalesce(cate, 0) AS cate, coalesce(shop_id, 0) AS shop_id, coalesce(brand, 0) AS brand
        FROM {pairs} c LEFT JOIN products USING (sku_id))"""


_TRAINING_CANDIDATES = _with_product_attributes_sql(labelled_pairs("2018-04-09"))
_SCORING_CANDIDATES = _with_product_attributes_sql(candidate_pairs("2018-04-16"))

CANDIDATES = f"SELECT * FROM {candidate_pairs('2018-04-16')}"

LABELLED_CANDIDATES = f"SELECT * FROM {labelled_pairs('2018-04-09')}"

GROUND_TRUTH = (
    f"SELECT user_id, cate, shop_id FROM {weekly_purchases_sql('2018-04-09')}"
)

CANDIDATE_LOOKBACK_RECALL = f"""
WITH lookbacks AS (SELECT unnest([1, 2, 3, 5, 7, 10, 15, 20, 21, 30]) AS lookback_days),
touched AS (
    SELECT DISTINCT lookback_days AS days, user_id, sku_id
    FROM lookbacks JOIN actions ON action_time >= DATE '2018-04-09' - lookback_days AND action_time < '2018-04-09'
    WHERE user_id IS NOT NULL AND sku_id IS NOT NULL),
bought AS (SELECT DISTINCT user_id, sku_id FROM {weekly_purchases_sql("2018-04-09")} WHERE user_id IS NOT NULL),
counted AS (
    SELECT lookback_days,
        (SELECT count(*) FROM touched WHERE days = lookback_days) AS n_candidates,
        (SELECT count(*) FROM touched JOIN bought USING (user_id, sku_id) WHERE days = lookback_days) AS n_positive,
        (SELECT count(*) FROM bought) AS n_bought
    FROM lookbacks)
SELECT *, {divide_or_zero_sql("n_positive", "n_candidates")} AS positive_rate, {divide_or_zero_sql("n_positive", "n_bought")} AS recall
FROM counted"""

RELATED_SKU_CANDIDATES = f"""
WITH seen AS (SELECT DISTINCT user_id, module_id, sku_id FROM {FEATURE_WINDOW_ACTIONS} SEMI JOIN products USING (sku_id)),
neighbours AS (
    SELECT a.sku_id AS source, b.sku_id, count(*) AS strength
    FROM seen a JOIN seen b USING (user_id, module_id) WHERE a.sku_id <> b.sku_id GROUP BY a.sku_id, b.sku_id
    QUALIFY row_number() OVER (PARTITION BY a.sku_id ORDER BY count(*) DESC, b.sku_id) <= 10),
reached AS (
    SELECT user_id, n.sku_id, count(*) AS n_sources, sum(strength)::BIGINT AS affinity
    FROM {candidate_pairs("2018-04-09")} own JOIN neighbours n ON own.sku_id = source GROUP BY ALL)
SELECT *, EXISTS (FROM {weekly_purchases_sql("2018-04-09")} WHERE user_id = r.user_id AND sku_id = r.sku_id)::INT AS label
FROM reached r ANTI JOIN {candidate_pairs("2018-04-09")} USING (user_id, sku_id)"""

CLASS_WEIGHTS = f"""
SELECT user_id, sku_id, cate, label,
    max(n) OVER () / n AS weight, max(n_in_cate) OVER (PARTITION BY cate) / n_in_cate AS cate_weight
FROM (
    SELECT *, count(*) OVER (PARTITION BY label) AS n, count(*) OVER (PARTITION BY cate, label) AS n_in_cate
    FROM {_TRAINING_CANDIDATES})"""

TRAINABLE_CATEGORIES = f"""
SELECT cate, n_train, n_positive, n_scoring, n_labels = 2 AS trainable
FROM (
    SELECT cate, count(*) AS n_train, sum(label)::BIGINT AS n_positive, count(DISTINCT label) AS n_labels
    FROM {_TRAINING_CANDIDATES} GROUP BY cate)
JOIN (SELECT cate, count(*) AS n_scoring FROM {_SCORING_CANDIDATES} GROUP BY cate) USING (cate)"""

CATEGORICAL_LEVEL_STATS = " UNION ALL ".join(
    f"""
    SELECT '{feature}' AS feature, level_id, coalesce(rows, 0) AS n_train, coalesce(buyers, 0) AS n_positive,
        coalesce(scored, 0) AS n_scoring, buyers / rows AS positive_rate
    FROM (SELECT {feature} AS level_id, count(*) AS rows, sum(label)::BIGINT AS buyers FROM {_TRAINING_CANDIDATES} GROUP BY 1)
    FULL JOIN (SELECT {feature} AS level_id, count(*) AS scored FROM {_SCORING_CANDIDATES} GROUP BY 1) USING (level_id)"""
    for feature in ("user_id", "cate", "shop_id", "brand")
)
