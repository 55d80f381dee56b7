"""Compare feature distributions between the training and scoring datasets."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.functions.arithmetic import INFINITY, divide_or_null
from cartcast.operators.joins import stack

PROFILE_METRICS = ("mean", "zero_share", "infinite_share")
COLUMNS_PER_SCAN = 40


def compute_level_stats(
    training: DataFrame, scoring: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count training rows, positive labels and scoring rows for each level of each categorical feature.

    Levels with `n_train` equal to 0 were not seen during training.
    """
    combined = stack([training.select(*features, "label"), scoring.select(*features)])
    return (
        combined.unpivot("label", list(features), "feature", "level_id")
        .groupBy("feature", "level_id")
        .agg(
            F.expr("count(label) AS n_train"),
            F.expr("count_if(label = 1) AS n_positive"),
            F.expr("count_if(label IS NULL) AS n_scoring"),
        )
        .withColumn("positive_rate", divide_or_null("n_positive", "n_train"))
    )


def find_shared_categories(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Return categories present in both datasets, flagged `trainable` if they have positive and negative labels."""
    return (
        compute_level_stats(training, scoring, ["cate"])
        .filter("n_train > 0 AND n_scoring > 0")
        .selectExpr(
            "level_id AS cate",
            "n_train",
            "n_positive",
            "n_scoring",
            "n_positive > 0 AND n_positive < n_train AS trainable",
        )
    )


def compute_feature_drift(
    training: DataFrame, scoring: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Join the `profile_features` results of two stored tables and compute each feature's mean shift."""
    datasets = {"train": training, "scoring": scoring}
    train_profile, scoring_profile = (
        profile_features(df, features).withColumnsRenamed(
            {metric: f"{prefix}_{metric}" for metric in PROFILE_METRICS}
        )
        for prefix, df in datasets.items()
    )
    return train_profile.join(scoring_profile, "feature").selectExpr(
        "feature",
        *[f"{prefix}_{metric}" for metric in PROFILE_METRICS for prefix in datasets],
        "scoring_mean - train_mean AS mean_shift",
    )


def profile_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each numeric feature's mean over finite values and its fractions of zero and infinite values.

    Nulls are treated as 0. The data is sparse, so only nonzero values are aggregated and zero counts are derived from
    the row count. Columns are scanned in batches small enough for whole-stage code generation.
    """
    n_rows = f"{df.count()}L"
    nonzero_dfs = [
        df.select(
            F.posexplode(F.expr(f"CAST(array({', '.join(batch)}) AS ARRAY<DOUBLE>)"))
        )
        .filter("col <> 0")
        .selectExpr(
            f"{batch_index * COLUMNS_PER_SCAN} + pos AS position", "col AS value"
        )
        for batch_index, batch in enumerate(
            itertools.batched(features, COLUMNS_PER_SCAN)
        )
    ]
    feature_positions = df.sparkSession.range(
        len(features), numPartitions=1
    ).selectExpr("int(id) AS position")
    totals = (
        stack([*nonzero_dfs, feature_positions])
        .groupBy("position")
        .agg(
            F.expr("count(value) AS n_nonzero"),
            F.expr(f"count_if(abs(value) = {INFINITY}) AS n_infinite"),
            F.expr(f"sum(IF(abs(value) < {INFINITY}, value, 0)) AS total"),
        )
    )
    return totals.select(
        F.get(F.lit(list(features)), "position").alias("feature"),
        divide_or_null("total", f"{n_rows} - n_infinite").alias("mean"),
        divide_or_null(f"{n_rows} - n_nonzero", n_rows).alias("zero_share"),
        divide_or_null("n_infinite", n_rows).alias("infinite_share"),
    )
