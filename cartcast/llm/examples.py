"""Size-limited stratified sampling of classifier training data."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.frames import map_texts
from cartcast.llm.sparse import SPARSE_SCHEMA, SparseRows

MAX_CLASSES = 1000


@dataclass(frozen=True)
class SampleLimits:
    """Limits a sample to `max_rows` documents and `max_values` total feature values (8 bytes each)."""

    max_rows: int = 6000
    max_values: int = 5_000_000
    seed: int = 0


@dataclass(frozen=True)
class TrainingSample:
    """Randomly ordered feature vectors, their labels, and the row count per label in the full input."""

    rows: SparseRows
    labels: np.ndarray
    class_sizes: dict[Any, int]

    def balancing_weights(self) -> np.ndarray:
        """Return sample weights with mean 1 that restore the label distribution of the full input."""
        classes, class_indices, sample_counts = np.unique(
            self.labels, return_inverse=True, return_counts=True
        )
        input_counts = np.array([self.class_sizes[label] for label in classes], float)
        return (input_counts / input_counts.sum() * len(class_indices) / sample_counts)[
            class_indices
        ]


def sample_training_data(
    texts: DataFrame,
    labels: DataFrame,
    featurise: Callable[[pa.Array], SparseRows],
    limits: SampleLimits,
) -> TrainingSample:
    """Sample `labels` (id, label) by a hash of the id, and featurise the matching full texts from `texts` (id, text).

    The row limit is split equally across labels so that rare ones are represented. Rows with a null id or label are
    excluded. Texts are deduplicated within each label, and if several texts share an id, the smallest is used.
    """
    labels = labels.toDF("id", "label").dropna()
    class_sizes = dict(labels.groupBy("label").count().limit(MAX_CLASSES + 1).collect())
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"there are more than {MAX_CLASSES} different labels")

    rate = F.lit(0.0)
    if class_sizes:
        rates = [
            limits.max_rows / len(class_sizes) / size for size in class_sizes.values()
        ]
        rate = F.map_from_arrays(F.lit(list(class_sizes)), F.lit(rates))[F.col("label")]
    uniform = F.pmod(F.xxhash64(F.lit(limits.seed), "id", "label"), 1 << 52) / (1 << 52)
    sampled_labels = (
        labels.withColumn("turn", uniform / rate)
        .filter("turn < 1")
        .distinct()
        .orderBy("turn")
        .limit(limits.max_rows)
    )

    sample = (
        texts.toDF("id", "text")
        .join(F.broadcast(sampled_labels), "id")
        .groupBy("label", "turn")
        .agg(F.min("text").alias("text"))
        .groupBy("label", "text")
        .agg(F.min("turn").alias("turn"))
    )
    vector = map_texts(
        sample, "text", lambda batch: featurise(batch).to_arrow(), SPARSE_SCHEMA
    )
    cumulative = (
        Window.partitionBy(F.lit(0))
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    table = (
        sample.select("label", "turn", vector.alias("vector"))
        .withColumn("values_so_far", F.sum(F.size("vector.values")).over(cumulative))
        .filter(F.col("values_so_far") <= limits.max_values)
        .toArrow()
    )
    return TrainingSample(
        SparseRows.of_arrow(table["vector"].combine_chunks()),
        table["label"].to_numpy(),
        class_sizes,
    )
