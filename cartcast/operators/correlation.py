"""Pairwise Pearson correlation, computed over the rows where both columns are finite."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.operators.joins import stack

# Coefficients within this tolerance of 0 are treated as floating-point error and reported as 0.
CORRELATION_EPSILON = 1e-9
MOMENT_COLUMNS = (
    "n",
    "products",
    *(
        f"{moment}_{side}"
        for moment in ("mean", "squares", "low", "high")
        for side in "ab"
    ),
)


def compute_pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` and `correlation` for each column pair, with the names in each pair in byte order.

    The correlation is null if either column is constant.

    The input is scanned once and is not shuffled. Each task computes moments for all pairs using matrix products and
    emits one row per pair. Central moments avoid precision loss when the mean is large relative to the variance.
    """
    names = sorted(columns, key=str.encode)
    row_indices, col_indices = np.triu_indices(len(names), 1)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Entry [a, b] holds the statistic for column a over the rows where both a and b are finite.
        n, cross_products, mean, sum_squares = np.zeros((4, len(names), len(names)))
        mins = np.full(n.shape, np.inf)
        maxs = np.full(n.shape, -np.inf)
        for batch in batches:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            bitmasks = np.ascontiguousarray(np.packbits(np.isfinite(values), axis=1))
            _, block_ids, block_sizes = np.unique(
                bitmasks.view(f"V{bitmasks.shape[1]}")[:, 0], False, True, True
            )
            # Group rows by finite-value mask, then merge each block's moments with the Chan-Golub-LeVeque update.
            for block in np.split(
                values[np.argsort(block_ids, kind="stable")],
                np.cumsum(block_sizes)[:-1],
            ):
                finite_mask = np.isfinite(block[0])
                block = block[:, finite_mask]
                idx = np.ix_(finite_mask, finite_mask)
                centred = block - block.mean(axis=0)
                block_scatter = centred.T @ centred
                delta = block.mean(axis=0)[:, None] - mean[idx]
                block_weight = len(block) / (n[idx] + len(block))
                cross_products[idx] += (
                    block_scatter + delta * delta.T * n[idx] * block_weight
                )
                sum_squares[idx] += (
                    np.diag(block_scatter)[:, None] + delta**2 * n[idx] * block_weight
                )
                mean[idx] += delta * block_weight
                n[idx] += len(block)
                mins[idx] = np.minimum(mins[idx], block.min(axis=0)[:, None])
                maxs[idx] = np.maximum(maxs[idx], block.max(axis=0)[:, None])
        matrices = [
            n,
            cross_products,
            *(
                side
                for matrix in (mean, sum_squares, mins, maxs)
                for side in (matrix, matrix.T)
            ),
        ]
        pair_ids = row_indices * len(names) + col_indices
        yield pa.record_batch(
            [pair_ids, *(matrix[row_indices, col_indices] for matrix in matrices)],
            ["pair", *MOMENT_COLUMNS],
        )

    schema = ", ".join(
        ["pair BIGINT", *(f"{moment} DOUBLE" for moment in MOMENT_COLUMNS)]
    )
    partial_moments = df.selectExpr(
        *[f"double({name}) AS {name}" for name in names]
    ).mapInArrow(compute_partition_moments, schema)
    all_pairs = df.sparkSession.range(len(names) ** 2, numPartitions=1).selectExpr(
        "id AS pair", "0D AS n"
    )
    pair_window = Window.partitionBy("pair")
    index_a = f"int(pair DIV {len(names)})"
    index_b = f"int(pair % {len(names)})"
    mean_offsets = {
        f"offset_{side}": F.col(f"mean_{side}")
        - F.try_divide(
            F.expr(f"sum(n * mean_{side})").over(pair_window),
            F.sum("n").over(pair_window),
        )
        for side in "ab"
    }
    denominator = " * ".join(
        f"sqrt(sum(squares_{side} + n * offset_{side} * offset_{side}))"
        for side in "ab"
    )
    coefficient = f"try_divide(sum(products + n * offset_a * offset_b), {denominator})"
    both_nonconstant = "min(low_a) < max(high_a) AND min(low_b) < max(high_b)"
    correlations = (
        stack([partial_moments, all_pairs.filter(f"{index_a} < {index_b}")])
        .withColumns(mean_offsets)
        .groupBy("pair")
        .agg(
            F.expr("bigint(sum(n)) AS n_rows"),
            F.expr(f"IF({both_nonconstant}, {coefficient}, NULL) AS r"),
        )
    )
    return correlations.select(
        F.lit(names)[F.expr(index_a)].alias("feature_a"),
        F.lit(names)[F.expr(index_b)].alias("feature_b"),
        "n_rows",
        F.expr(
            f"IF(abs(r) <= {CORRELATION_EPSILON}D, 0D, IF(abs(r) > 1, signum(r), r)) AS correlation"
        ),
    )
