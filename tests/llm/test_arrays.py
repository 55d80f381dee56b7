"""Tests for the array helpers against plain Python reference implementations on arbitrary text batches."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm.arrays import (
    RaggedArray,
    to_code_points,
    hash_ngrams,
    shingles,
    iter_slices,
    hash_words,
)
from cartcast.llm.sparse import SparseRows
from tests.llm.corpora import WORD_PATTERN, shingle_set

property_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
pieces = st.sampled_from(
    ["a", "B", "é", "É", "7", "😀", "overeight", "overeighty", " ", "\n", ",", "\x00"]
)
batches = st.lists(st.lists(pieces, max_size=25).map("".join), min_size=1, max_size=6)


def assert_hashes_match_equality(hashed, expected):
    """Assert that row sizes match and that two items have the same hash if and only if they are equal."""
    assert list(hashed.sizes) == [len(row) for row in expected]
    pairs = set(zip(hashed.values.tolist(), (item for row in expected for item in row)))
    assert (
        len(pairs)
        == len({hash_value for hash_value, _ in pairs})
        == len({item for _, item in pairs})
    )


@property_settings
@given(batches)
def test_hash_words_lowercases_and_respects_text_boundaries(texts):
    hashed = hash_words(pa.array(["offset", *texts])[1:])
    assert_hashes_match_equality(
        hashed, [WORD_PATTERN.findall(text.lower()) for text in texts]
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    padding = "ab" * 250_000
    first = "c" * 8
    second = "d" * 8
    infixes = [first + second, second + first, first + first, first + second, "", "x"]
    words = [padding + infix + padding for infix in infixes]
    assert_hashes_match_equality(hash_words(pa.array([" ".join(words)])), [words])


@property_settings
@given(batches, st.integers(1, 4))
def test_character_ngrams_respect_text_boundaries(texts, n):
    expected = [[text[i : i + n] for i in range(len(text) - n + 1)] for text in texts]
    assert_hashes_match_equality(
        hash_ngrams(to_code_points(pa.array(texts)), n), expected
    )


@property_settings
@given(batches, st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, n):
    hashed = [set(row.tolist()) for row in shingles(pa.array(texts), n)]
    unhashed = [shingle_set(text, n) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_slices_cover_all_rows_and_isolate_oversized_rows():
    slices = list(iter_slices(pa.array([3, 3, None, 50, 4, 4, 4]), budget=8))
    assert [(row_slice.start, row_slice.stop) for row_slice in slices] == [
        (0, 3),
        (3, 4),
        (4, 6),
        (6, 7),
    ]


@property_settings
@given(st.lists(st.lists(st.integers(0, 7), max_size=12), min_size=1, max_size=5))
def test_sparse_products_match_dense_products(rows):
    hashes = np.array([feature << 61 for row in rows for feature in row], np.uint64)
    sparse = SparseRows.of_counts(
        [RaggedArray.of_sizes(hashes, np.array([len(row) for row in rows]))], bits=3
    )
    dense = np.array(
        [[Counter(row)[feature] for feature in range(8)] for row in rows], float
    )
    weights = np.arange(16.0).reshape(8, 2)
    assert SparseRows.of_arrow(sparse.to_arrow()).dot(weights) == pytest.approx(
        dense @ weights
    )
    assert sparse.feature_sums(np.arange(len(rows)), 8) == pytest.approx(
        np.arange(len(rows)) @ dense
    )
    norms = np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    assert sparse.normalised().take(np.array([0])).dot(weights) == pytest.approx(
        (dense / norms)[:1] @ weights
    )
