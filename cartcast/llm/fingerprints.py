"""MinHash document fingerprints: compact signatures for estimating the Jaccard similarity of texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.arrays import shingles
from cartcast.llm.band_join import BandJoin, BlockSizes
from cartcast.llm.frames import evaluate_once, map_texts
from cartcast.llm.minhash import SIGNATURE_DTYPE, MinHash
from cartcast.llm.tiles import PairMatcher


def with_fingerprint(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    text_col: str = "text",
    fingerprint_col: str = "fingerprint",
) -> DataFrame:
    """Add the MinHash signature of each full text as a fixed-length binary column. Requires no shuffle.

    Texts with the same lower-cased words have the same fingerprint. A text with too few words for a shingle, or none,
    is treated as a single shingle. Null has the same fingerprint as the empty string.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return minhash.signatures(shingles(texts, minhash.shingle_words))

    return docs.withColumn(
        fingerprint_col, map_texts(docs, text_col, compute_fingerprints, "binary")
    )


def fingerprint_similarity(
    left_col: str, right_col: str, minhash: MinHash = MinHash()
) -> Column:
    """Return the fraction of matching values between two fingerprint columns, or null if either is null."""
    width = SIGNATURE_DTYPE.itemsize
    starts = F.sequence(F.lit(1), F.lit(minhash.size * width), F.lit(width))

    def compute_similarity(pair: Column) -> Column:
        def count_matches(acc: Column, pos: Column) -> Column:
            return acc + (
                F.substring(pair[0], pos, width) == F.substring(pair[1], pos, width)
            ).cast("int")

        return F.aggregate(starts, F.lit(0), count_matches) / minhash.size

    return evaluate_once(F.array(left_col, right_col), compute_similarity)


def duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    blocks: BlockSizes = BlockSizes(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates by joining fingerprints on LSH bands and verifying each candidate's Jaccard similarity.

    Returns each row's id, the smallest id in its connected component as `class_id`, and its number of direct links as
    `n_links`. Duplicate rows link to each other, and null ids sort last within a cluster.
    """
    return BandJoin(
        PairMatcher(minhash, threshold, minhash.share_a_band), blocks
    ).classes(docs, id_col, text_col)
