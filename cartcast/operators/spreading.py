"""Repartitioning for high-cardinality groupings, where map-side aggregation barely reduces the row count."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from cartcast.operators.joins import estimate_size_bytes

# Narrow rows take about 20x more space in a sort or a hash table than in a Parquet file.
STORED_BYTES_PER_TASK = 4 * 2**20
# Spark reports an estimate above this when the size of a source is unknown.
UNKNOWN_BYTES = 2**50
MAX_TASKS = 100_000


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], source: DataFrame | None = None
) -> DataFrame:
    """Repartition `df` by `keys`, scaling the partition count with its size, or that of its stored `source` if given.

    Downstream aggregations and windows that include `keys` need no further shuffle. By default, Spark would size their
    partitions by compressed bytes and never exceed the session's shuffle partition count.
    """
    size_bytes = estimate_size_bytes(df if source is None else source)
    num_partitions = min(math.ceil(size_bytes / STORED_BYTES_PER_TASK), MAX_TASKS)
    if (
        size_bytes >= UNKNOWN_BYTES
        or num_partitions <= df.sparkSession.sparkContext.defaultParallelism
    ):
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)
