"""MinHash signatures of word shingles (Broder, 1997), truncated to 16 bits per value (Li and König, 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from cartcast.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix64, to_utf8_bytes

SIGNATURE_DTYPE = np.dtype("<u2")
# Number of hashes computed per chunk, sized to fit in the CPU cache.
CHUNK_VALUES = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """MinHash with `bands` LSH bands of `band_size` values. The rate of matching values estimates Jaccard similarity.

    With the defaults, two texts with a Jaccard similarity of 0.8 have no matching band with probability 3e-6.
    """

    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    seed: int = 0

    @property
    def size(self) -> int:
        return self.bands * self.band_size

    @cached_property
    def permutations(self) -> np.ndarray:
        """The multipliers a and offsets b of the strongly universal hashes `(a * x + b mod 2**64) div 2**32`."""
        counters = np.arange(
            1, 2 * self.size + 1, dtype=np.uint64
        ) * GOLDEN_RATIO_64 + np.uint64(self.seed)
        return mix64(counters).reshape(2, self.size, 1)

    def signatures(self, shingles: RaggedArray) -> pa.Array:
        """Compute each row's signature as a binary value. Every row must have at least one shingle."""
        keys = shingles.values >> 32
        multipliers, offsets = self.permutations
        min_hashes = np.empty((self.size, len(shingles)), np.uint64)
        chunk_size = max(CHUNK_VALUES // len(keys), 1)
        buffer = np.empty((min(chunk_size, self.size), len(keys)), np.uint64)
        for start in range(0, self.size, chunk_size):
            chunk = slice(start, start + chunk_size)
            hashes = np.multiply(
                multipliers[chunk], keys, out=buffer[: self.size - start]
            )
            hashes += offsets[chunk]
            np.minimum.reduceat(
                hashes, shingles.offsets[:-1], axis=1, out=min_hashes[chunk]
            )
        values = np.ascontiguousarray((min_hashes >> 32).T, SIGNATURE_DTYPE)
        return RaggedArray(
            values.ravel(), np.arange(len(shingles) + 1) * self.size
        ).to_binary()

    def values(self, signatures: pa.Array) -> np.ndarray:
        """Decode binary signatures into a matrix with one row per signature."""
        return (
            to_utf8_bytes(signatures)
            .values.view(SIGNATURE_DTYPE)
            .reshape(len(signatures), self.size)
        )

    def share_a_band(
        self, values: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return whether rows `left[i]` and `right[i]` of `values` match in at least one full band."""
        return (
            (values[left] == values[right])
            .reshape(-1, self.bands, self.band_size)
            .all(axis=2)
            .any(axis=1)
        )
