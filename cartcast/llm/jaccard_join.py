"""Joins documents on the Jaccard similarity of their word n-grams, with Bayesian pruning of candidate pairs.

The MinHash values of a candidate pair are compared incrementally. After each step, the cumulative match count gives a
posterior distribution of the pair's similarity, and the pair is pruned once its probability of reaching the threshold
falls below a tolerance. The remaining pairs are verified exactly. This is BayesLSH-Lite (Satuluri and Parthasarathy,
"Bayesian locality sensitive hashing for fast similarity search", 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cartcast.llm.band_join import BandJoin, BlockSizes
from cartcast.llm.minhash import MinHash
from cartcast.llm.tiles import PairMatcher


def probability_above_threshold(
    threshold: float, n_matches: int, n_compared: int
) -> float:
    """Return P(similarity >= `threshold`) given `n_matches` out of `n_compared` values, under a uniform prior.

    The posterior is a beta distribution with integer parameters, so its tail is a sum of binomial terms.
    """
    trials = n_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(n_matches + 1)
    )


class BayesianPruner:
    """Prunes candidate pairs by comparing `size` signature values, `step` at a time. Equal signatures always pass."""

    def __init__(
        self, threshold: float, tolerance: float, size: int, step: int
    ) -> None:
        def find_min_matches(n_compared: int) -> int:
            passing = (
                m
                for m in range(n_compared)
                if probability_above_threshold(threshold, m, n_compared) >= tolerance
            )
            return next(passing, n_compared)

        chunks = [
            slice(start, min(start + step, size)) for start in range(0, size, step)
        ]
        self.steps = [(chunk, find_min_matches(chunk.stop)) for chunk in chunks]

    def __call__(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        is_candidate = np.zeros(len(left), bool)
        pairs, matches = np.arange(len(left)), 0
        for chunk, min_matches in self.steps:
            matches = matches + (
                signatures[left, chunk] == signatures[right, chunk]
            ).sum(axis=1, dtype=np.int16)
            if not (keep_mask := matches >= min_matches).all():
                pairs = pairs[keep_mask]
                left = left[keep_mask]
                right = right[keep_mask]
                matches = matches[keep_mask]
        is_candidate[pairs] = True
        return is_candidate


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Every link is verified exactly. False negatives come only from banding or pruning: with the defaults, fewer than 1
    in 100,000 at the threshold and far fewer above it. Clusters are the connected components of the links.

    Words are lower-cased and punctuation is ignored. A text with too few words is a single shingle, and one without
    words links only to identical texts; null is treated as empty. Duplicate rows link to each other. Rows with a null
    id are matched normally, but `class_id` is null only if every id in the cluster is null.
    """

    threshold: float = 0.8
    tolerance: float = 1e-6
    values_per_step: int = 32
    minhash: MinHash = MinHash()
    blocks: BlockSizes = BlockSizes()

    def classes(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return each row's id, `class_id` (smallest id in its cluster) and `n_links` (count of other linked rows)."""
        return self._band_join().classes(docs, id_col, text_col)

    def drop_near_copies(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Drop near-duplicates, keeping the row with the smallest id in each cluster.

        If several rows have that id and text, an arbitrary one is kept.
        """
        return self._band_join().one_per_class(docs, id_col, text_col)

    def _band_join(self) -> BandJoin:
        pruner = BayesianPruner(
            self.threshold, self.tolerance, self.minhash.size, self.values_per_step
        )
        return BandJoin(PairMatcher(self.minhash, self.threshold, pruner), self.blocks)
