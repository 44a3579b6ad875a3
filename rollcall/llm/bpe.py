"""Byte-level BPE encoding and decoding with a pretrained table of merge ranks.

Each text is pre-tokenized into pieces by a regex. Within a piece, the lowest-ranked adjacent pair
is merged repeatedly, with ties going to the leftmost. A segment tree over the piece's byte
positions keeps that pair at its root, and each merge updates three leaves: the pair's left token,
its right token and the preceding token. Each distinct piece in a batch has its own tree, and merges
are vectorized across pieces of similar length, with a scalar fallback for rare lengths. The
vocabulary is broadcast, so no shuffle is needed.
"""

import base64
from array import array
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from itertools import count
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import add_batch_columns, whole_text
from rollcall.llm.ragged import Ragged, sizes_to_offsets

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Larger batches have a higher share of duplicate pieces, which are encoded only once.
_ENCODE_BATCH_BYTES = 4 << 20
_MAX_LEAVES_PER_BATCH = 1 << 16
# Minimum rows worth vectorizing: one NumPy step costs as much as this many pure-Python merges.
_FEWEST_IN_STEP = 16


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: ``tokens`` indexed by id, and the ``ranks`` of mergeable id ``pairs``."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray

    @classmethod
    def read(cls, path: str | PathLike) -> "Vocabulary":
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        entries = (
            line.rpartition(b" ")
            for line in Path(path).read_bytes().splitlines()
            if line
        )
        return cls.of(
            {base64.b64decode(token): int(rank) for token, _, rank in entries}
        )

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        vocab_size = max(id_to_token) + 1
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        pairs, pair_ranks = np.array(
            [*sorted(merges), (2**63 - 1, vocab_size)]
        ).T.copy()
        tokens = pa.array(
            [id_to_token.get(rank) for rank in range(vocab_size)], pa.binary()
        )
        return cls(
            tokens,
            np.array([ranks[bytes([byte])] for byte in range(256)]),
            pairs,
            pair_ranks,
        )

    @property
    def nothing(self) -> int:
        """Sentinel id for an empty position, also used as the rank of an unmergeable pair."""
        return len(self.tokens)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], self.nothing
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each row's full ``text``, without special tokens.

    Null or empty text yields no tokens. Duplicate rows are each encoded. Other columns pass through
    unless their name collides with an output column. Empty input returns an empty result.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_batch(texts: pa.Array) -> list:
        ids = encode_texts(texts, Vocabulary(**broadcast_vocab.value), pattern)
        return [ids.to_lists(), ids.sizes()]

    schema = "token_ids array<int>, n_tokens long"
    return add_batch_columns(
        docs, [whole_text()], encode_batch, schema, _ENCODE_BATCH_BYTES
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null for a null list or unknown id."""
    broadcast_tokens = rows.sparkSession.sparkContext.broadcast(vocabulary.tokens)
    return add_batch_columns(
        rows,
        [F.col("token_ids")],
        lambda ids: [decode_token_ids(ids, broadcast_tokens.value)],
        "decoded binary",
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and decode in a single pass, adding ``n_tokens``, ``token_bytes`` and ``decoded``.

    ``token_bytes`` packs the ids as little-endian uint32, the format that training jobs load.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def round_trip_batch(texts: pa.Array) -> list:
        local_vocab = Vocabulary(**broadcast_vocab.value)
        ids = encode_texts(texts, local_vocab, pattern)
        token_bytes = Ragged(ids.values.astype("<u4"), ids.offsets).to_bytes()
        return [
            ids.sizes(),
            token_bytes,
            decode_token_ids(ids.to_lists(), local_vocab.tokens),
        ]

    schema = "n_tokens long, token_bytes binary, decoded binary"
    return add_batch_columns(
        docs, [whole_text()], round_trip_batch, schema, _ENCODE_BATCH_BYTES
    )


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> Ragged:
    pretokenize = regex.compile(pattern).findall
    piece_to_index = defaultdict(count().__next__)
    piece_indices = array("q")
    offsets = [0]
    for text in texts.to_pylist():
        piece_indices.extend(map(piece_to_index.__getitem__, pretokenize(text)))
        offsets.append(len(piece_indices))
    pieces = pa.array(list(piece_to_index), pa.string()).cast(pa.binary())
    ids = _encode_pieces(pieces, vocabulary).take(np.asarray(piece_indices))
    return Ragged(ids.values, ids.offsets[offsets])


def decode_token_ids(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = Ragged.from_lists(id_lists)
    in_range = (ids.values >= 0) & (ids.values < len(tokens))
    matched = tokens.take(
        pa.array(np.where(in_range, ids.values, 0).astype(np.int32), mask=~in_range)
    )
    matched_bytes = Ragged.from_bytes(matched.fill_null(b""))
    decoded = Ragged(
        matched_bytes.values, matched_bytes.offsets[ids.offsets]
    ).to_bytes()
    all_matched = (
        ids.where(matched.is_null().to_numpy(zero_copy_only=False)).sizes() == 0
    )
    return pc.if_else(pc.and_(id_lists.is_valid(), all_matched), decoded, None)


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> Ragged:
    """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
    piece_bytes = Ragged.from_bytes(pieces)
    vocab_ids = pc.index_in(pieces, vocabulary.tokens).fill_null(-1).to_numpy()
    piece_indices = [np.flatnonzero(vocab_ids >= 0)]
    ids = [vocab_ids[piece_indices[0]]]
    sizes = [np.ones(len(piece_indices[0]), np.int64)]
    tree_heights = np.frexp(piece_bytes.sizes())[1]
    for height in np.unique(tree_heights[vocab_ids < 0]).tolist():
        bucket = np.flatnonzero((tree_heights == height) & (vocab_ids < 0))
        batch_size = max(1, _MAX_LEAVES_PER_BATCH >> height)
        for batch_indices in np.split(
            bucket, range(batch_size, len(bucket), batch_size)
        ):
            batch = piece_bytes.take(batch_indices)
            byte_ids = Ragged(vocabulary.byte_ids[batch.values], batch.offsets)
            rows = byte_ids.to_matrix(1 << height, vocabulary.nothing)
            if len(rows) >= _FEWEST_IN_STEP:
                merged = _merge_vectorized(rows, vocabulary)
            else:
                merged = np.array([_merge_single_row(row, vocabulary) for row in rows])
            is_token = merged != vocabulary.nothing
            piece_indices.append(batch_indices)
            ids.append(merged[is_token].astype(np.int32))
            sizes.append(is_token.sum(axis=1))
    encoded = Ragged(np.concatenate(ids), sizes_to_offsets(np.concatenate(sizes)))
    return encoded.take(np.argsort(np.concatenate(piece_indices)))


class MinSegmentTrees:
    """One min segment tree per row of ranks. The row length must be a power of two.

    Nodes store ``rank * width + position``, so ties on rank resolve to the leftmost position.
    """

    def __init__(self, ranks: np.ndarray):
        self.width = ranks.shape[1]
        nodes = np.empty((len(ranks), 2 * self.width), np.int64)
        nodes[:, self.width :] = ranks * self.width + np.arange(self.width)
        level_start = self.width
        while level_start := level_start // 2:
            children = nodes[:, 2 * level_start : 4 * level_start]
            nodes[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self.nodes = nodes.ravel()

    def least(self, tree_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each tree's minimum rank and its leftmost position."""
        return np.divmod(self.nodes[tree_indices * (2 * self.width) + 1], self.width)

    def update(
        self, tree_indices: np.ndarray, positions: np.ndarray, ranks: np.ndarray
    ) -> None:
        """Set leaves and recompute their ancestors. Each input row sets one leaf per given tree."""
        base = tree_indices * (2 * self.width)
        node = positions + self.width
        self.nodes[base + node] = ranks * self.width + positions
        for _ in range(self.width.bit_length() - 1):
            child = base + node
            node >>= 1
            self.nodes[base + node] = np.minimum(
                self.nodes[child], self.nodes[child ^ 1]
            )


def _merge_vectorized(ids: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply BPE merges to each row until none remain, setting vacated positions to the sentinel.

    Each row ends in at least one sentinel and is treated as a circular linked list, so both ends
    of a piece have a sentinel neighbour.
    """
    trees = MinSegmentTrees(vocabulary.rank_of(ids, np.roll(ids, -1, axis=1)))
    positions = np.broadcast_to(np.arange(trees.width), ids.shape)
    next_pos, prev_pos = (
        np.roll(positions, shift, axis=1).ravel() for shift in (-1, 1)
    )
    token_ids, rows = ids.ravel(), np.arange(len(ids))
    while True:
        rank, left = trees.least(rows)
        can_merge = rank != vocabulary.nothing
        if not can_merge.any():
            return token_ids.reshape(ids.shape)
        rows = rows[can_merge]
        rank = rank[can_merge]
        left = left[can_merge]
        base = rows * trees.width
        before = prev_pos[base + left]
        right = next_pos[base + left]
        after = next_pos[base + right]
        token_ids[base + left], token_ids[base + right] = rank, vocabulary.nothing
        next_pos[base + left], prev_pos[base + after] = after, left
        ranks = np.full((3, len(rows)), vocabulary.nothing)
        ranks[0] = vocabulary.rank_of(token_ids[base + before], rank)
        ranks[1] = vocabulary.rank_of(rank, token_ids[base + after])
        trees.update(rows, np.array([before, left, right]), ranks)


def _merge_single_row(ids: np.ndarray, vocabulary: Vocabulary) -> list[int]:
    """Apply BPE merges to a single row; the scalar equivalent of `_merge_vectorized`."""
    width, sentinel = len(ids), vocabulary.nothing
    tree = MinSegmentTrees(
        vocabulary.rank_of(ids, np.roll(ids, -1))[None]
    ).nodes.tolist()
    next_pos, prev_pos = (
        np.roll(np.arange(width), shift).tolist() for shift in (-1, 1)
    )
    token_ids = ids.tolist()
    rank_of = cache(lambda left, right: int(vocabulary.rank_of(left, right)))

    def update(position: int, rank: int) -> None:
        node = width + position
        min_key = rank * width + position
        while node and tree[node] != min_key:
            tree[node] = min_key
            min_key = min(min_key, tree[node ^ 1])
            node >>= 1

    while tree[1] < sentinel * width:
        rank, left = divmod(tree[1], width)
        before, right = prev_pos[left], next_pos[left]
        after = next_pos[right]
        token_ids[left], token_ids[right], next_pos[left], prev_pos[after] = (
            rank,
            sentinel,
            after,
            left,
        )
        update(right, sentinel)
        update(before, rank_of(token_ids[before], rank))
        update(left, rank_of(rank, token_ids[after]))
    return token_ids
