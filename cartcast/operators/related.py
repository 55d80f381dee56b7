"""Product co-occurrence within visits, and candidate expansion based on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.domain import USER_SKU_KEY
from cartcast.operators.joins import skew_aware_left_join, drop_null_keys
from cartcast.storage.workspace import Scratch

NUM_NEIGHBOURS = 10
# Visits with more SKUs than this, such as crawler traffic, are not expanded into SKU pairs.
MAX_PAIRED_SKUS = 100


def find_top_neighbours(
    actions: DataFrame,
    products: DataFrame,
    scratch: Scratch,
    k: int = NUM_NEIGHBOURS,
    max_paired_skus: int = MAX_PAIRED_SKUS,
) -> DataFrame:
    """Return the top `k` co-occurring SKUs (`other`) per catalogue `sku_id`, by shared visit count (`strength`).

    A visit is a (user_id, module_id) pair. Ties are broken by lowest id. Large visits are counted in full without
    pairwise expansion: SKUs that appear in exactly the same large visits have identical counts there, so they are
    compared as one cohort. A SKU's neighbours can then only be SKUs that co-occur with it in small visits, or the
    lowest ids in the cohorts that share the most visits with its own.
    """
    visit_skus = drop_null_keys(actions, [*USER_SKU_KEY, "module_id"]).selectExpr(
        "struct(user_id, module_id) AS visit", "sku_id"
    )
    baskets = scratch.write(
        visit_skus.distinct().join(products.select("sku_id"), "sku_id", "semi")
    )
    large_visits = scratch.write(
        baskets.groupBy("visit").count().filter(F.col("count") > max_paired_skus)
    )
    small_baskets, large_baskets = (
        baskets.join(large_visits, "visit", how).select("visit", "sku_id")
        for how in ("anti", "semi")
    )

    cohort_key_sql = "struct(count(*) AS n, bit_xor(xxhash64(visit)) AS a, bit_xor(xxhash64(1, visit)) AS b) AS cohort"
    cohorts = scratch.write(large_baskets.groupBy("sku_id").agg(F.expr(cohort_key_sql)))
    other_cohorts = cohorts.toDF("other", "other_cohort")
    cohort_visits = (
        large_baskets.join(cohorts, "sku_id").select("visit", "cohort").distinct()
    )
    cohort_pairs = scratch.write(
        _count_cooccurrences(cohort_visits).toDF("cohort", "other_cohort", "strength")
    )

    # Keep k + 1 rows, since one of them may be a self-match that is dropped below.
    lowest_ids = _top_n_per_group(other_cohorts, "other_cohort", k + 1, "other")
    cohort_neighbours = _top_n_per_group(
        skew_aware_left_join(cohort_pairs, lowest_ids, ["other_cohort"]),
        "cohort",
        k + 1,
        "-strength",
        "other",
    )
    large_visit_pairs = skew_aware_left_join(
        cohorts, cohort_neighbours, ["cohort"]
    ).selectExpr("sku_id", "other", "0L AS strength")
    pairs = (
        _count_cooccurrences(small_baskets)
        .union(large_visit_pairs)
        .filter("sku_id != other")
    )
    small_visit_counts = pairs.groupBy("sku_id", "other").agg(
        F.expr("sum(strength) AS in_small")
    )
    totals = (
        small_visit_counts.join(cohorts, "sku_id", "left")
        .join(other_cohorts, "other", "left")
        .join(cohort_pairs, ["cohort", "other_cohort"], "left")
        .selectExpr("sku_id", "other", "in_small + coalesce(strength, 0) AS strength")
    )
    return _top_n_per_group(totals, "sku_id", k, "-strength", "other")


def related_candidates(seed_pairs: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Expand `seed_pairs` through `neighbours` into new user-SKU pairs, with their source count and total strength."""
    expanded_pairs = seed_pairs.join(neighbours, "sku_id").selectExpr(
        "user_id", "other AS sku_id", "strength"
    )
    per_pair = expanded_pairs.groupBy(*USER_SKU_KEY).agg(
        F.expr("count(*) AS n_sources"), F.expr("sum(strength) AS affinity")
    )
    return per_pair.join(seed_pairs, list(USER_SKU_KEY), "anti")


def _count_cooccurrences(visit_items: DataFrame) -> DataFrame:
    """Count shared visits per (item, `other`) pair, including self-pairs. Expects distinct (visit, item) rows."""
    pairs = visit_items.join(visit_items.toDF("visit", "other"), "visit")
    return pairs.groupBy(visit_items.columns[1], "other").agg(
        F.expr("count(*) AS strength")
    )


def _top_n_per_group(
    df: DataFrame, group_key: str, n: int, *order_by: str
) -> DataFrame:
    """Keep the top `n` rows per group. Spark also applies the limit per task before the shuffle, which avoids skew."""
    row_number = F.row_number().over(
        Window.partitionBy(group_key).orderBy(*map(F.expr, order_by))
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )
