"""Jointly tune per-category thresholds to maximize the overall weighted F-score.

Each key belongs to one category, so overall counts are sums across categories. Spark aggregates the triples into
counts per category and threshold. Coordinate ascent then starts from the best global threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartcast.operators.counts import sum_exprs
from cartcast.operators.evaluation import (
    F11_WEIGHT,
    F12_WEIGHT,
    KEY_COUNT_COLUMNS,
    TRIPLE_WEIGHTS,
    USER_CATE_WEIGHTS,
    compute_key_outcomes,
    with_f_scores,
)
from cartcast.operators.thresholds import COARSE_GRID, grid_of_levels
from cartcast.storage.workspace import checkpoint_reliably

# Number of categories optimized between full scans. Limits memory use without restricting the search.
CATEGORIES_PER_STEP = 500
# Gains below this tolerance are treated as floating-point error.
MIN_GAIN = 1e-14


def tune_category_thresholds(
    predictions: DataFrame,
    truth: DataFrame,
    steps: int = COARSE_GRID,
    per_step: int = CATEGORIES_PER_STEP,
) -> DataFrame:
    """Return the tuned `threshold` for each scored category, along with the overall `f_score`.

    The result is a local optimum on the grid: neither changing a single category's threshold nor using one global
    threshold improves the score.
    """
    outcomes = compute_key_outcomes(predictions, truth, ["cate"])
    score_counts = checkpoint_reliably(
        outcomes.groupBy("cate", "score").agg(
            *sum_exprs([*KEY_COUNT_COLUMNS, "n_truth"])
        )
    )
    n_truth = score_counts.agg(F.sum("n_truth")).first()[0]
    scored = score_counts.filter("score IS NOT NULL")
    grid = grid_of_levels(scored.groupBy("score").agg(*sum_exprs(["n_triple"])), steps)
    thresholds = sorted({row.threshold for row in grid.collect()}, reverse=True)
    if not thresholds:
        return scored.selectExpr("cate", "score AS threshold", "0D AS f_score")

    threshold_counts = checkpoint_reliably(
        _count_keys_per_threshold(scored, thresholds)
    )
    global_counts = _to_count_matrix(
        threshold_counts.groupBy("option").agg(*sum_exprs(KEY_COUNT_COLUMNS)).collect()
    )
    initial_index = int(np.argmax(_compute_f_score(global_counts, n_truth)))
    totals = global_counts[initial_index]
    overrides = {}
    while True:
        candidates = _find_top_gain_categories(
            threshold_counts,
            _current_threshold_index(initial_index, overrides),
            totals,
            n_truth,
            per_step,
        )
        counts_by_category = {
            candidate.cate: _to_count_matrix(candidate.options)
            for candidate in candidates
        }
        previous_indices = {
            cate: overrides.get(cate, initial_index) for cate in counts_by_category
        }
        updated_indices, totals = _run_coordinate_ascent(
            counts_by_category, previous_indices, totals, n_truth
        )
        overrides.update(updated_indices)
        if updated_indices == previous_indices or len(candidates) < per_step:
            break

    selected = threshold_counts.filter(
        F.col("option") == _current_threshold_index(initial_index, overrides)
    )
    return selected.select(
        "cate",
        "threshold",
        F.lit(float(_compute_f_score(totals, n_truth))).alias("f_score"),
    )


def _count_keys_per_threshold(scored: DataFrame, thresholds: Sequence) -> DataFrame:
    """Count keys per category and threshold. `option` is the zero-based index into the descending `thresholds`."""
    threshold_array = F.lit(list(thresholds))
    first_met_index = F.size(
        F.filter(threshold_array, lambda threshold: threshold > F.col("score"))
    )
    binned = scored.groupBy("cate", first_met_index.alias("first_reached")).agg(
        *sum_exprs(KEY_COUNT_COLUMNS)
    )
    return (
        binned.select("*", F.posexplode(threshold_array).alias("option", "threshold"))
        .groupBy("cate", "option", "threshold")
        .agg(
            *[
                F.expr(f"sum(IF(first_reached <= option, {column}, 0)) AS {column}")
                for column in KEY_COUNT_COLUMNS
            ]
        )
    )


def _current_threshold_index(initial_index: int, overrides: dict[int, int]) -> Column:
    """Build an expression for each category's current threshold index, defaulting to `initial_index`."""
    map_entries = ", ".join(f"{cate}L, {index}" for cate, index in overrides.items())
    return (
        F.expr(f"coalesce(try_element_at(map({map_entries}), cate), {initial_index})")
        if overrides
        else F.lit(initial_index)
    )


def _find_top_gain_categories(
    threshold_counts: DataFrame,
    current_index: Column,
    totals: np.ndarray,
    n_truth: int,
    limit: int,
) -> list[Row]:
    """Return up to `limit` categories, ranked by the F-score gain from changing only that category's threshold.

    Each row includes the category's counts at every threshold.
    """
    current_counts = threshold_counts.filter(
        F.col("option") == current_index
    ).selectExpr("cate", *[f"{c} AS now_{c}" for c in KEY_COUNT_COLUMNS])
    candidate_totals = threshold_counts.join(current_counts, "cate").selectExpr(
        "cate",
        f"struct(option, {', '.join(KEY_COUNT_COLUMNS)}) AS counts",
        f"{n_truth}L AS n_truth",
        *[
            f"{total}L - now_{column} + {column} AS {column}"
            for total, column in zip(totals, KEY_COUNT_COLUMNS)
        ],
    )
    return (
        with_f_scores(candidate_totals)
        .groupBy("cate")
        .agg(
            F.expr("max(f_score) AS reachable"),
            F.expr("collect_list(counts) AS options"),
        )
        .orderBy(F.desc("reachable"), "cate")
        .take(limit)
    )


def _run_coordinate_ascent(
    counts_by_category: dict[int, np.ndarray],
    indices: dict[int, int],
    totals: np.ndarray,
    n_truth: int,
) -> tuple[dict[int, int], np.ndarray]:
    """Optimize one category at a time until convergence, and return the threshold indices and updated totals."""
    indices, improved = dict(indices), True
    while improved:
        improved = False
        for cate, counts in counts_by_category.items():
            candidate_totals = totals - counts[indices[cate]] + counts
            scores = _compute_f_score(candidate_totals, n_truth)
            best_index = int(np.argmax(scores))
            if scores[best_index] > scores[indices[cate]] + MIN_GAIN:
                indices[cate], totals, improved = (
                    best_index,
                    candidate_totals[best_index],
                    True,
                )
    return indices, totals


def _to_count_matrix(rows: Sequence[Row]) -> np.ndarray:
    """Convert key counts to a matrix with one row per threshold, ordered by threshold index."""
    return np.array(
        [
            [row[column] for column in KEY_COUNT_COLUMNS]
            for row in sorted(rows, key=lambda row: row.option)
        ]
    )


def _compute_f_score(counts: np.ndarray, n_truth: int) -> np.ndarray:
    """Compute the weighted F-score for each row of key counts."""

    def compute_f_measure(
        hits: np.ndarray,
        n_predicted: np.ndarray,
        precision_weight: int,
        recall_weight: int,
    ) -> np.ndarray:
        denominator = precision_weight * n_predicted + recall_weight * n_truth
        return (precision_weight + recall_weight) * hits / np.maximum(denominator, 1)

    n_user_cate, hits_user_cate, n_triple, hits_triple = counts.T
    f11 = compute_f_measure(hits_user_cate, n_user_cate, *USER_CATE_WEIGHTS)
    return F11_WEIGHT * f11 + F12_WEIGHT * compute_f_measure(
        hits_triple, n_triple, *TRIPLE_WEIGHTS
    )
