"""Per-task operations of the LSH band join. Each processes one tile: a bounded batch of signatures or texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from xxhash import xxh3_128_digest

from cartcast.llm.arrays import RaggedArray, shingles, iter_text_slices
from cartcast.llm.components import find_local_roots
from cartcast.llm.minhash import MinHash

# Takes a signature matrix and two arrays of row indices, and returns a boolean mask of the candidate pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

# Chunk sizes: signature pairs compared at a time, and shingle matrix cells held in memory at a time.
CHUNK_PAIRS = 1 << 12
CHUNK_CELLS = 1 << 22


@dataclass(frozen=True)
class PairMatcher:
    """Matches two texts if they share an LSH band, pass `is_candidate` and have Jaccard similarity >= `threshold`."""

    minhash: MinHash
    threshold: float
    is_candidate: PairPredicate

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, got {self.threshold}"
            )

    def sketch(self, texts: pa.Array) -> pa.Array:
        hashes = self._shingles(texts)
        columns = [
            pa.array(map(xxh3_128_digest, hashes)),
            pa.array(hashes.sizes),
            self.minhash.signatures(hashes),
        ]
        return pa.StructArray.from_arrays(
            columns, ["digest", "n_shingles", "signature"]
        )

    def centre(self, sample: pa.Table) -> pa.Table:
        """Compute the centroid of a `family`: the shingles present in more than half of its sampled texts."""
        shingle_sets = [
            np.unique(row) for row in self._shingles(sample["text"].combine_chunks())
        ]
        hashes, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
        return pa.table(
            {
                "family": sample["family"][:1],
                "centre": [hashes[2 * counts > len(shingle_sets)].tobytes()],
            }
        )

    def is_central(self, texts: pa.Array, centroids: pa.Array) -> pa.Array:
        """Check whether each text's Jaccard distance to its centroid is less than half the maximum match distance."""
        rows = (
            row for batch in iter_text_slices(texts) for row in self._shingles(batch)
        )
        is_near_centroid = []
        for row, centroid_bytes in zip(rows, centroids):
            shingle_set = np.unique(row)
            centroid = np.frombuffer(centroid_bytes.as_buffer(), np.uint64)
            overlap = len(np.intersect1d(shingle_set, centroid, assume_unique=True))
            is_near_centroid.append(
                overlap / (len(shingle_set) + len(centroid) - overlap)
                > (1 + self.threshold) / 2
            )
        return pa.array(is_near_centroid, pa.bool_())

    def screen(self, tile: pa.Table) -> pa.Table:
        """Label each node with its connected component (`circle`) in the candidate graph, dropping singletons.

        Uses breadth-first search from each component's smallest node, so visited nodes are not compared again.
        """
        nodes = tile["node"].to_numpy()
        signatures = self.minhash.values(tile["signature"].combine_chunks())
        components = np.arange(len(nodes))
        unvisited = np.argsort(nodes)
        while len(unvisited) > 1:
            root = unvisited[0]
            frontier = unvisited[:1]
            unvisited = unvisited[1:]
            while len(frontier) and len(unvisited):
                chunk, frontier = np.split(
                    frontier, [CHUNK_PAIRS // len(unvisited) + 1]
                )
                mask = self.is_candidate(
                    signatures,
                    np.repeat(chunk, len(unvisited)),
                    np.tile(unvisited, len(chunk)),
                )
                reached = mask.reshape(len(chunk), -1).any(axis=0)
                components[unvisited[reached]] = root
                frontier = np.concatenate([frontier, unvisited[reached]])
                unvisited = unvisited[~reached]
        has_neighbours = np.bincount(components)[components] > 1
        return pa.table(
            {"node": nodes[has_neighbours], "circle": nodes[components[has_neighbours]]}
        )

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return each matched node's match count and the smallest node in its local connected component.

        Pairs are compared across the tile's two blocks, or within the block if there is only one.
        """
        tile = tile.sort_by("node")
        nodes, blocks, copies = (
            tile[name].to_numpy() for name in ("node", "block", "copies")
        )
        left, right = np.triu_indices(len(nodes), 1)
        if tile["low"][0] != tile["high"][0]:
            is_cross_block = blocks[left] != blocks[right]
            left = left[is_cross_block]
            right = right[is_cross_block]

        signatures = self.minhash.values(tile["signature"].combine_chunks())
        for predicate in (self.is_candidate, self.minhash.share_a_band):
            mask = predicate(signatures, left, right)
            left, right = left[mask], right[mask]
        if len(left):
            is_similar = (
                jaccard(self._shingles(tile["text"].combine_chunks()), left, right)
                >= self.threshold
            )
            left, right = left[is_similar], right[is_similar]

        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        n_links = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
        roots = nodes[find_local_roots(len(nodes), left, right)]
        has_links = n_links > 0
        return pa.table(
            {
                "node": nodes[has_links],
                "root": roots[has_links],
                "n_links": n_links[has_links],
            }
        )

    def _shingles(self, texts: pa.Array) -> RaggedArray:
        return shingles(texts.fill_null(""), self.minhash.shingle_words)


def jaccard(sets: RaggedArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity of rows `left[i]` and `right[i]` using binary matrix multiplication."""
    n_rows = len(sets)
    cells = np.sort(pd.factorize(sets.values)[0] * n_rows + sets.rows)
    cols, rows = np.divmod(cells[np.diff(cells, prepend=-1) > 0], n_rows)
    sizes = np.bincount(rows, minlength=n_rows)

    is_shared = np.bincount(cols) > 1
    rows = rows[is_shared[cols]]
    cols = (np.cumsum(is_shared) - 1)[cols[is_shared[cols]]]
    overlaps = np.zeros(len(left))
    n_shared = int(is_shared.sum())
    step = max(CHUNK_CELLS // n_rows, 1)
    for start in range(0, n_shared, step):
        chunk = slice(*np.searchsorted(cols, [start, start + step]))
        matrix = np.zeros((n_rows, min(step, n_shared - start)), np.float32)
        matrix[rows[chunk], cols[chunk] - start] = 1
        overlaps += (matrix @ matrix.T)[left, right]
    return overlaps / (sizes[left] + sizes[right] - overlaps)
