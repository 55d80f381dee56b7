"""Paired bootstrap over users to test whether one forecast significantly outperforms another."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.operators.counts import sum_exprs
from cartcast.operators.evaluation import (
    F_SCORE_COLUMNS,
    KEY_COUNT_COLUMNS,
    with_f_scores,
)
from cartcast.operators.joins import stack
from cartcast.storage.workspace import checkpoint_reliably

VARIANTS = ("forecast", "baseline")
COUNTS = (
    "n_truth",
    *(f"{variant}_{col}" for variant in VARIANTS for col in KEY_COUNT_COLUMNS),
)
NUM_RESAMPLES = 4000
# Distinct count profiles are hash-partitioned into this many groups, each resampled by one task.
NUM_GROUPS = 32
MAX_DRAWS_PER_BATCH = 1 << 22


def bootstrap_gain_interval(
    forecast: DataFrame,
    baseline: DataFrame,
    n_resamples: int = NUM_RESAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return each F-score's observed value for both variants, and the gain with its standard error and 95% interval.

    Each variant has one row per `user_id` with its key counts and the shared `n_truth`. Each resample draws the original
    number of users with replacement; guest purchases count once in every resample. Users with the same count profile
    are interchangeable, so only profile frequencies are sampled, using a two-stage multinomial: first across groups of
    profiles, then within each group. This is exact, and its cost is nearly independent of the number of users.
    """
    variant_dfs = [
        df.selectExpr(
            "user_id",
            "n_truth",
            *[f"{col} AS {variant}_{col}" for col in KEY_COUNT_COLUMNS],
        )
        for variant, df in zip(VARIANTS, (forecast, baseline))
    ]
    users_df = (
        stack(variant_dfs)
        .groupBy("user_id")
        .agg(*[F.expr(f"nvl(max({col}), 0) AS {col}") for col in COUNTS])
    )
    active_df = users_df.filter(f"{' + '.join(COUNTS)} > 0").withColumn(
        "is_user", F.expr("user_id IS NOT NULL")
    )
    profiles_df = checkpoint_reliably(
        active_df.groupBy("is_user", *COUNTS)
        .agg(F.expr("count(*) AS n_users"))
        .withColumn(
            "part",
            F.expr(
                f"IF(is_user, pmod(hash({', '.join(COUNTS)}), {NUM_GROUPS}), {NUM_GROUPS})"
            ),
        )
    )
    size_by_group = dict(profiles_df.groupBy("part").agg(F.sum("n_users")).collect())
    group_sizes = np.array(
        [size_by_group.get(group_id, 0) for group_id in range(NUM_GROUPS)]
    )
    n_users = int(group_sizes.sum())
    user_draws = np.random.default_rng(seed).multinomial(
        n_users, group_sizes / max(n_users, 1), n_resamples
    )
    draws_per_group = np.column_stack([user_draws, np.ones(n_resamples, int)])

    def resample(group: pa.Table) -> pa.Table:
        """Sum the group's counts for the observed data (resample 0) and for each bootstrap resample."""
        group, group_id = (
            group.sort_by([(col, "ascending") for col in COUNTS]),
            group["part"][0].as_py(),
        )
        counts = np.column_stack([group[col].to_numpy() for col in COUNTS])
        weights = group["n_users"].to_numpy()
        rng = np.random.default_rng([seed, 1 + group_id])
        sums = [weights[None] @ counts]
        for draws in np.array_split(
            draws_per_group[:, group_id],
            n_resamples * len(weights) // MAX_DRAWS_PER_BATCH + 1,
        ):
            sums.append(rng.multinomial(draws, weights / weights.sum()) @ counts)
        return pa.table(
            [np.arange(n_resamples + 1), *np.concatenate(sums).T], ["resample", *COUNTS]
        )

    resampled_df = profiles_df.groupBy("part").applyInArrow(
        resample, ", ".join(f"{c} BIGINT" for c in ("resample", *COUNTS))
    )
    zeros_df = forecast.sparkSession.range(2, numPartitions=1).selectExpr(
        "id", *["0L"] * len(COUNTS)
    )
    totals_df = resampled_df.union(zeros_df).groupBy("resample").agg(*sum_exprs(COUNTS))
    for variant in VARIANTS:
        scored_df = with_f_scores(
            totals_df.withColumns(
                {col: F.col(f"{variant}_{col}") for col in KEY_COUNT_COLUMNS}
            )
        )
        totals_df = scored_df.select(
            *totals_df.columns,
            *[F.col(name).alias(f"{variant}_{name}") for name in F_SCORE_COLUMNS],
        )

    measures = ", ".join(
        f"'{name}', forecast_{name}, baseline_{name}" for name in F_SCORE_COLUMNS
    )
    gain = "IF(resample > 0, forecast - baseline, NULL)"
    agg_exprs = [
        f"{n_users}L AS n_users",
        *[f"min_by({variant}, resample) AS {variant}_value" for variant in VARIANTS],
        "min_by(forecast - baseline, resample) AS gain",
        f"stddev_pop({gain}) AS std_error",
        f"percentile_disc(0.025) WITHIN GROUP (ORDER BY {gain}) AS gain_low",
        f"percentile_disc(0.975) WITHIN GROUP (ORDER BY {gain}) AS gain_high",
    ]
    # There is only one row per resample. Sorting them in one partition makes floating-point aggregation deterministic.
    sorted_df = totals_df.repartition(1).sortWithinPartitions("resample")
    metrics_df = checkpoint_reliably(
        sorted_df.selectExpr(
            "resample", f"stack(3, {measures}) AS (measure, forecast, baseline)"
        )
    )
    return metrics_df.groupBy("measure").agg(*map(F.expr, agg_exprs))
