"""Vectorised operations on batches of texts, run on executors. No Python loops over words or characters."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Batches are processed in slices so that temporary arrays fit in the CPU cache.
MAX_SLICE_BYTES = 1 << 18
MAX_SLICE_ROWS = 1 << 10

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

GAP, WORD, PUNCTUATION = range(3)
# Token class of each UTF-8 byte. A word is a run of ASCII letters, digits and non-ASCII characters.
BYTE_CLASSES = np.array(
    [
        (
            WORD
            if byte > 127 or chr(byte).isalnum()
            else PUNCTUATION if chr(byte) in string.punctuation else GAP
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array. Row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        return cls.of_sizes(
            lists.flatten().to_numpy(),
            pc.list_value_length(lists).fill_null(0).to_numpy(),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in zip(self.offsets, self.offsets[1:])
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self), dtype=np.uint32), self.sizes)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        totals = np.zeros((len(self), *self.values.shape[1:]))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        return totals

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return each row's raw bytes as an Arrow binary array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        return pa.Array.from_buffers(
            pa.binary(),
            len(self),
            [None, offsets.buffers()[1], pa.py_buffer(self.values)],
        )


def iter_slices(sizes: pa.Array, budget: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices whose `sizes` sum to at most `budget`. An oversized row gets its own slice."""
    offsets = np.concatenate(
        [[0], np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(sizes):
        budget_stop = (
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1
        )
        stop = min(max(budget_stop, start + 1), start + MAX_SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield `texts` in slices of bounded size, replacing nulls with empty strings."""
    return (
        texts[row_slice].fill_null("")
        for row_slice in iter_slices(pc.binary_length(texts))
    )


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the bytes of each string or binary value. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> RaggedArray:
    code_points = np.frombuffer(
        to_utf8_bytes(texts).values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return RaggedArray.of_sizes(code_points, pc.utf8_length(texts).to_numpy())


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in `data` by summing position-dependent hashes of its 8-byte chunks."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )

    def hash_chunks(pos: np.ndarray, n_left: np.ndarray) -> np.ndarray:
        return mix64(
            n_left.astype(np.uint64) * GOLDEN_RATIO_64
            ^ uint64_view[pos] & LOW_BYTE_MASKS[np.minimum(n_left, 8)]
        )

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_spans] - 1) // 8
    spans = np.repeat(long_spans, extra_chunks)
    offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    np.add.at(
        hashes, spans, hash_chunks(starts[spans] + offsets, sizes[spans] - offsets)
    )
    return hashes


def find_token_spans(
    text_bytes: RaggedArray, punctuation: bool = False
) -> tuple[RaggedArray, np.ndarray]:
    """Return the byte offsets and sizes of each text's words. Set `punctuation` to include punctuation runs too."""
    byte_classes = BYTE_CLASSES.take(text_bytes.values)
    is_boundary = np.ones(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    run_classes = byte_classes[boundaries[:-1]]
    token_runs = np.flatnonzero(
        run_classes != GAP if punctuation else run_classes == WORD
    )
    starts = boundaries[token_runs]
    return (
        RaggedArray(starts, np.searchsorted(starts, text_bytes.offsets)),
        boundaries[token_runs + 1] - starts,
    )


def hash_words(texts: pa.Array) -> RaggedArray:
    """Hash each text's lower-cased words, preserving their order."""
    text_bytes = to_utf8_bytes(pc.utf8_lower(texts))
    starts, sizes = find_token_spans(text_bytes)
    return RaggedArray(
        hash_spans(text_bytes.values, starts.values, sizes), starts.offsets
    )


def rolling_hashes(tokens: np.ndarray, n: int) -> np.ndarray:
    """Hash every window of `n` unsigned integers, keeping the input dtype. The high bits are the best mixed."""
    multiplier = tokens.dtype.type(GOLDEN_RATIO_64 >> 64 - 8 * tokens.itemsize)
    count = max(len(tokens) - n + 1, 0)
    hashes = np.full(count, n * int(multiplier) >> 8, tokens.dtype)
    for shift in range(n):
        hashes += tokens[shift : shift + count]
        hashes *= multiplier
    return hashes


def hash_ngrams(tokens: RaggedArray, n: int) -> RaggedArray:
    """Hash each row's n-grams. Rows with fewer than `n` tokens produce no hashes."""
    counts = np.maximum(tokens.sizes - n + 1, 0)
    hashes = rolling_hashes(tokens.values, n)
    within_row = np.ones(len(tokens.values), bool)
    within_row[concat_ranges(tokens.offsets[:-1] + counts, tokens.sizes - counts)] = (
        False
    )
    return RaggedArray.of_sizes(hashes[within_row[: len(hashes)]], counts)


def shingles(texts: pa.Array, n: int) -> RaggedArray:
    """Hash each text's `n`-word shingles. A text with fewer than `n` words, or none, produces a single shingle."""
    words = hash_words(texts)
    starts = words.offsets[:-1] + n * np.arange(len(words))
    padded = np.zeros(len(words.values) + n * len(words), np.uint64)
    padded[concat_ranges(starts, words.sizes)] = words.values
    if len(empty_rows := np.flatnonzero(words.sizes == 0)):
        encoded = to_utf8_bytes(texts)
        padded[starts[empty_rows]] = hash_spans(
            encoded.values, encoded.offsets[empty_rows], encoded.sizes[empty_rows]
        )
    counts = np.maximum(words.sizes - n + 1, 1)
    return RaggedArray.of_sizes(
        mix64(rolling_hashes(padded, n)[concat_ranges(starts, counts)]), counts
    )
