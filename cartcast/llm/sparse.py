"""Sparse feature vectors for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cartcast.llm.arrays import RaggedArray, concat_ranges

SPARSE_SCHEMA = "features array<int>, values array<float>"


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR layout, holding each row's distinct feature indices and their values."""

    features: RaggedArray
    values: np.ndarray

    @classmethod
    def of_counts(cls, hash_arrays: Sequence[RaggedArray], bits: int) -> SparseRows:
        """Count each row's hashes in `2 ** bits` feature buckets, using the high bits of a hash as its feature index."""
        n_rows = len(hash_arrays[0])
        key_type = np.uint32 if n_rows << bits < 1 << 32 else np.uint64
        row_keys = np.arange(n_rows + 1, dtype=key_type) << bits
        keys = np.concatenate(
            [
                np.repeat(row_keys[:-1], hashes.sizes)
                | (hashes.values >> 8 * hashes.values.itemsize - bits).astype(key_type)
                for hashes in hash_arrays
            ]
        )
        keys.sort()
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        run_offsets = np.flatnonzero(is_boundary)
        keys = keys[run_offsets[:-1]]
        features = RaggedArray(
            (keys & (1 << bits) - 1).astype(np.int32), np.searchsorted(keys, row_keys)
        )
        return cls(features, np.diff(run_offsets).astype(np.float32))

    @classmethod
    def of_arrow(cls, rows: pa.StructArray) -> SparseRows:
        return cls(
            RaggedArray.of_lists(rows.field("features")),
            RaggedArray.of_lists(rows.field("values")).values,
        )

    def to_arrow(self) -> pa.StructArray:
        columns = [
            self.features.to_lists(),
            self._by_row(self.values.astype(np.float32)).to_lists(),
        ]
        return pa.StructArray.from_arrays(columns, ["features", "values"])

    def __len__(self) -> int:
        return len(self.features)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(self.features, self._by_row(self.values))

    def take(self, row_indices: np.ndarray) -> SparseRows:
        sizes = self.features.sizes[row_indices]
        positions = concat_ranges(self.features.offsets[:-1][row_indices], sizes)
        return SparseRows(
            RaggedArray.of_sizes(self.features.values[positions], sizes),
            self.values[positions],
        )

    def with_values(self, values: np.ndarray) -> SparseRows:
        return SparseRows(self.features, values)

    def renumbered(self, index_map: np.ndarray) -> SparseRows:
        """Remap feature i to `index_map[i]`, dropping features whose new index is negative."""
        features = index_map.take(self.features.values)
        valid = np.flatnonzero(features >= 0)
        return SparseRows(
            RaggedArray(features[valid], np.searchsorted(valid, self.features.offsets)),
            self.values[valid],
        )

    def normalised(self) -> SparseRows:
        """Scale each row to unit L2 norm."""
        norms = np.sqrt(self._by_row(self.values**2).sums()).astype(np.float32)
        return self.with_values(
            self.values / np.repeat(np.maximum(norms, 1e-12), self.features.sizes)
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix that has one row per feature."""
        features = self.features.values.astype(np.intp)
        products = np.zeros((len(self), weights.shape[1]))
        for index, column in enumerate(weights.T):
            products[:, index] = self._by_row(column[features] * self.values).sums()
        return products

    def feature_sums(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        return np.bincount(
            self.features.values,
            self.values * np.repeat(row_weights, self.features.sizes),
            n_features,
        )

    def _by_row(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.features.offsets)
