"""Lossless SentencePiece encoding and decoding with subword sampling.

The possible segmentations of a text form a lattice. A forward pass sums the weights of all paths up to each position,
and a backward pass samples pieces from last to first, which yields each segmentation with its exact probability
(Kudo, "Subword regularization", 2018).

If two bytes are never adjacent within a piece, no piece can span them, so the lattice splits there into short chunks,
mostly words. The forward pass runs once per distinct chunk in a batch, and sampling is vectorised across all chunks.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartcast.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    concat_ranges,
    mix64,
    iter_slices,
    to_utf8_bytes,
)
from cartcast.llm.frames import make_arrow_udf, sanitize_utf8
from cartcast.storage.files import FileSystemClient, join_path

DEFAULT_MODEL = "piece_bpe_32k.model"
# Larger batches benefit more from chunk deduplication.
ENCODE_BATCH_BYTES = 1 << 20
NO_PIECE = -1
# Start node shared by all chunks.
START = -1
# Edge probabilities are quantised to integer weights with this precision, so their sums are exact.
RANDOM_DRAW_BITS = 31


class PieceVocabulary:
    """A SentencePiece vocabulary, stored as lookup tables for building the lattice.

    `surfaces` holds the bytes of each piece id and `log_probs` its unigram log-probability. `byte_ids` are the
    256 byte-fallback pieces, which encode anything that no other piece covers.
    """

    def __init__(
        self,
        surfaces: Sequence[bytes],
        log_probs: Sequence[float],
        byte_ids: Sequence[int],
    ) -> None:
        if len(byte_ids) != 256:
            raise ValueError("lossless encoding needs a model with byte fallback")
        self.surfaces = pa.array(surfaces, pa.binary())
        self.log_probs = np.asarray(log_probs, float)
        self.byte_ids = np.asarray(byte_ids, np.int32)
        self.sizes = np.array([len(surface) for surface in surfaces], np.int32)

        fallback_ids = set(byte_ids)
        ids = {
            surface: piece
            for piece, surface in enumerate(surfaces)
            if surface and piece not in fallback_ids
        }
        self.adjacent = np.zeros(1 << 16, bool)
        suffixes = {b"": 0}
        suffix_pieces = [[] for _ in surfaces]
        for surface, piece in ids.items():
            for start in reversed(range(len(surface))):
                suffixes.setdefault(surface[start:], len(suffixes))
                if start:
                    self.adjacent[surface[start - 1] << 8 | surface[start]] = True
            suffix_pieces[piece] = [
                ids[surface[start:]]
                for start in range(len(surface))
                if surface[start:] in ids
            ]
        # Wherever a piece matches, all pieces that are suffixes of it match too. The last row is for NO_PIECE.
        self.final_pieces = RaggedArray.of_lists(
            pa.array([*suffix_pieces, []], pa.list_(pa.int32()))
        )
        self.shortest_final_sizes = np.array(
            [self.sizes[row[-1]] if row else 0 for row in [*suffix_pieces, []]]
        )
        # Never split a multi-byte UTF-8 character across chunks.
        self.adjacent.reshape(256, 256)[:, 0x80:0xC0] = True
        # Trie of reversed pieces, traversed right to left. Edge i is keyed by (parent, byte) and leads to node i.
        self.edges = pd.Index(
            [
                suffixes[suffix[1:]] << 8 | suffix[0] if suffix else -1
                for suffix in suffixes
            ]
        )
        self.node_pieces = np.array(
            [ids.get(suffix, NO_PIECE) for suffix in suffixes], np.int32
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> PieceVocabulary:
        """Load a SentencePiece model file, defaulting to DEFAULT_MODEL in the local TOKENIZER_DIR directory.

        Unigram scores are log-probabilities. BPE scores are integers that only encode the merge order, most frequent
        first, so BPE piece probabilities are derived from their rank using Zipf's law.
        """
        path = path or join_path(
            f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}", DEFAULT_MODEL
        )
        model = SentencePieceProcessor(
            model_proto=FileSystemClient(spark).read_bytes(path)
        )
        ids = list(range(len(model)))
        names = model.id_to_piece(ids)
        scores = np.array(model.get_score(ids))
        byte_values = {
            piece: int(names[piece][1:-1], 16) for piece in ids if model.is_byte(piece)
        }

        def get_surface(piece: int) -> bytes:
            if (
                model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_unused(piece)
            ):
                return b""
            return (
                bytes([byte_values[piece]])
                if piece in byte_values
                else names[piece].replace("▁", " ").encode()
            )

        surfaces = [get_surface(piece) for piece in ids]
        if np.array_equal(scores, np.round(scores)):
            ranks = np.maximum(
                np.cumsum(
                    [
                        bool(surfaces[piece]) and piece not in byte_values
                        for piece in ids
                    ]
                ),
                1,
            )
            scores = -np.log(ranks * np.sum(1 / np.unique(ranks)))
        return cls(surfaces, scores, sorted(byte_values, key=byte_values.get))

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> RaggedArray:
        """Sample one segmentation per text, weighted by its probability raised to the power `alpha`."""
        texts = texts.cast(pa.string())
        text = to_utf8_bytes(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        )
        is_boundary = np.ones(len(text.values) + 1, bool)
        is_boundary[1:-1] = ~self.adjacent.take(
            text.values[:-1].astype(np.uint16) << 8 | text.values[1:]
        )
        is_boundary[text.offsets] = True
        chunks = RaggedArray(text.values, np.flatnonzero(is_boundary))
        encoded_chunks = chunks.to_binary().dictionary_encode()
        lattice = _Lattice(self, to_utf8_bytes(encoded_chunks.dictionary), alpha)

        # Each draw depends only on the row's seed and the position in its text, not on other rows in the batch.
        rng_offsets = mix64(seeds.view(np.uint64)) - text.offsets[:-1].astype(np.uint64)
        rng_offsets = np.repeat(
            rng_offsets, np.diff(np.searchsorted(chunks.offsets, text.offsets))
        )
        ends = chunks.offsets[1:]
        nodes = lattice.last_nodes.take(encoded_chunks.indices.to_numpy())
        piece_ending_at = np.full(len(is_boundary), NO_PIECE, np.int32)
        while len(ends):
            edges = lattice.draw(
                nodes, mix64((rng_offsets + ends.view(np.uint64)) * GOLDEN_RATIO_64)
            )
            piece_ending_at[ends] = sampled_pieces = lattice.pieces[edges]
            ends = ends - self.sizes.take(sampled_pieces)
            nodes = lattice.sources[edges]
            active = (nodes != START).nonzero()
            ends = ends[active]
            nodes = nodes[active]
            rng_offsets = rng_offsets[active]
        ends = np.flatnonzero(piece_ending_at != NO_PIECE)
        return RaggedArray(
            piece_ending_at[ends], np.searchsorted(ends, text.offsets, "right")
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of ids to bytes, stripping the leading space added by encoding. Unknown ids are skipped."""
        masked_ids = pa.array(
            ids.values, mask=(ids.values < 0) | (ids.values >= len(self.surfaces))
        )
        pieces = to_utf8_bytes(self.surfaces.take(masked_ids).fill_null(b""))
        joined = RaggedArray(pieces.values, pieces.offsets[ids.offsets]).to_binary()
        return pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )


class _Lattice:
    """Segmentation lattice for a batch of chunks, with a node after every byte and an edge for every matching piece.

    Nodes are ordered by depth within their chunk, so each step of the forward pass covers a contiguous range of nodes.
    """

    def __init__(
        self, vocabulary: PieceVocabulary, chunks: RaggedArray, alpha: float
    ) -> None:
        depths = np.arange(len(chunks.values)) - np.repeat(
            chunks.offsets[:-1], chunks.sizes
        )
        node_to_byte = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        byte_to_node = np.empty_like(node_to_byte)
        byte_to_node[node_to_byte] = np.arange(len(depths))
        self.last_nodes = byte_to_node[chunks.offsets[1:] - 1]

        longest, fallback = (
            pieces[node_to_byte]
            for pieces in _find_pieces_ending_at(vocabulary, chunks.values, depths)
        )
        suffix_pieces = vocabulary.final_pieces
        counts = suffix_pieces.sizes[longest]
        has_fallback = fallback != NO_PIECE
        matched = suffix_pieces.values[
            concat_ranges(suffix_pieces.offsets[longest], counts)
        ]
        self.pieces = np.insert(
            matched, np.cumsum(counts)[has_fallback], fallback[has_fallback]
        )
        incoming = RaggedArray.of_sizes(self.pieces, counts + has_fallback)
        self.first_edges = incoming.offsets
        counts = incoming.sizes
        node_before_byte = np.where(depths > 0, np.roll(byte_to_node, 1), START)
        self.sources = node_before_byte[
            np.repeat(node_to_byte + 1, counts) - vocabulary.sizes.take(self.pieces)
        ]

        # Forward pass in log space: each edge scores all paths ending with it, and each node sums its incoming edges.
        scores = alpha * vocabulary.log_probs.take(self.pieces)
        log_sums = np.zeros(len(depths) + 1)
        for start, stop in pairwise([0, *np.cumsum(np.bincount(depths)).tolist()]):
            edges = slice(self.first_edges[start], self.first_edges[stop])
            scores[edges] += log_sums[self.sources[edges]]
            log_sums[start:stop] = np.logaddexp.reduceat(
                scores[edges], self.first_edges[start:stop] - edges.start
            )
        weights = (
            np.exp(scores - np.repeat(log_sums[:-1], counts)) * 2**RANDOM_DRAW_BITS
        )
        self.tickets_before = np.concatenate([[0], np.cumsum(weights.astype(np.int64))])
        self.first_tickets = self.tickets_before[self.first_edges]

    def draw(self, nodes: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
        """Pick an incoming edge for each of `nodes` by inverse CDF sampling, given 64 random bits per node."""
        base = self.first_tickets[nodes]
        uniform = (random_bits >> 64 - RANDOM_DRAW_BITS).view(np.int64)
        targets = base + (
            uniform * (self.first_tickets[1:][nodes] - base) >> RANDOM_DRAW_BITS
        )
        edges = self.first_edges[nodes]
        cum_weights = self.tickets_before[1:]
        (pending,) = (cum_weights[edges] <= targets).nonzero()
        while len(pending):
            edges[pending] += 1
            pending = pending[cum_weights[edges[pending]] <= targets[pending]]
        return edges


def _find_pieces_ending_at(
    vocabulary: PieceVocabulary, data: np.ndarray, depths: np.ndarray
) -> list[np.ndarray]:
    """Return the longest piece ending at each byte, and the byte-fallback piece where one is allowed."""
    longest = np.full(len(data), NO_PIECE, np.int32)
    ends = np.arange(len(data))
    nodes = np.zeros(len(data), np.int64)
    size = 1
    while len(ends):
        nodes = vocabulary.edges.get_indexer(nodes << 8 | data[ends - size + 1])
        pieces = vocabulary.node_pieces[np.maximum(nodes, 0)]
        matched = np.flatnonzero(pieces != NO_PIECE)
        active = np.flatnonzero((nodes > 0) & (depths[ends] >= size))
        longest[ends[matched]] = pieces[matched]
        ends = ends[active]
        nodes = nodes[active]
        size = size + 1

    # Disable byte fallback for characters that have their own piece by dropping the fallback edge of their last byte.
    characters = RaggedArray(
        data, np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    )
    fallback = vocabulary.byte_ids.take(data)
    last_bytes = characters.offsets[1:] - 1
    fallback[
        last_bytes[
            vocabulary.shortest_final_sizes[longest[last_bytes]] == characters.sizes
        ]
    ] = NO_PIECE
    return [longest, fallback]


def with_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    alpha: float = 0.5,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a sampled segmentation as `piece_ids`, its length as `n_pieces`, and a round-trip check as `lossless`.

    Sampling is deterministic given `seed`, the row's id and its text; a null id is treated like any other id. Use a
    different seed for each epoch. An `alpha` of 0 samples segmentations uniformly, and a large one always picks the most
    likely. Texts are not normalised. Null and empty texts have no pieces. Requires no shuffle.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        def encode_batch(batch: slice) -> pa.Array:
            batch_texts = texts[batch].fill_null("")
            ids = vocab_bc.value.sample(batch_texts, seeds[batch].to_numpy(), alpha)
            lossless = pc.equal(
                vocab_bc.value.decode(ids), batch_texts.cast(pa.binary())
            )
            return pa.StructArray.from_arrays(
                [ids.to_lists(), lossless], ["ids", "lossless"]
            )

        return pa.concat_arrays(
            [
                encode_batch(batch)
                for batch in iter_slices(pc.binary_length(texts), ENCODE_BATCH_BYTES)
            ]
        )

    encode_udf = make_arrow_udf(
        docs.sparkSession, encode, "ids array<int>, lossless boolean"
    )
    encoded = encode_udf(
        sanitize_utf8(text_col),
        F.xxhash64(F.lit(str(seed)), F.col(id_col).cast("string")),
    )
    return docs.withColumns(
        {
            "piece_ids": encoded["ids"],
            "n_pieces": F.size(encoded["ids"]).cast("long"),
            "lossless": encoded["lossless"],
        }
    )


def with_decoded_text(
    df: DataFrame,
    vocabulary: PieceVocabulary,
    ids_col: str = "piece_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode each list of piece ids into `text_col`.

    A null list decodes to an empty string. Null, special and unknown ids are skipped, and invalid UTF-8 sequences are
    replaced with U+FFFD.
    """
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(ids: pa.Array) -> pa.Array:
        batches = (
            vocab_bc.value.decode(RaggedArray.of_lists(ids[batch]))
            for batch in iter_slices(pc.list_value_length(ids))
        )
        return pa.array(
            [
                raw.decode(errors="replace")
                for batch in batches
                for raw in batch.to_pylist()
            ],
            pa.string(),
        )

    decode_udf = make_arrow_udf(df.sparkSession, decode, "string")
    return df.withColumn(
        text_col, decode_udf(F.array_compact(F.col(ids_col).cast("array<int>")))
    )
