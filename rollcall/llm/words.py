"""Tokenize batches of texts into words, each identified by a 64-bit hash."""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

WHITE_SPACE = " \t\n\v\f\r"
# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be been but by for from had has have he in is it not of on or she that the
    they this to was we were which with you
    als auch auf das dem den der des die ein eine für im in ist mit nicht sich sind und von war zu
    au avec ce dans de des du en est et il la le les par pas pour que qui sont sur un une
    al con de del el en es la las lo los no para por que se son su un una y
""".split()

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)
# UTF-8 leading bytes and encoded length of Latin-1, general and CJK punctuation.
_PUNCTUATION_BLOCKS = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3))


def byte_class(chars: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, for the given ASCII characters."""
    return np.isin(np.arange(256), list(chars.encode()))


_IS_VISIBLE = ~byte_class(WHITE_SPACE)
_IS_LETTER = byte_class(string.ascii_letters + string.digits) | (np.arange(256) >= 128)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def extend(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one more word."""
    return mix64((sequence_hashes + np.uint64(1)) * _GOLDEN_RATIO + word_hashes)


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte span, reading it in eight-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_spans] - 1) // 8
    span = np.repeat(long_spans, extra_chunks)
    offset = 8 * concat_ranges(1, extra_chunks)
    chunks = (
        uint64_view[starts[span] + offset]
        & _LOW_BYTES[np.minimum(sizes[span] - offset, 8)]
    )
    np.add.at(hashes, span, extend(offset.astype(np.uint64), chunks))
    return extend(sizes.astype(np.uint64), hashes)


@dataclass(frozen=True)
class Words:
    """Word ``hashes`` for each text, with each word's byte span in the lowercased ``data``."""

    hashes: Ragged
    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def stems(self, size: int) -> tuple["Words", np.ndarray]:
        """Return ``size``-byte prefixes that end on a character boundary, and the word indices."""
        splits_char = self.data.take(self.starts + size, mode="clip") >> 6 == 2
        has_stem = (self.sizes >= size) & ~splits_char
        indices = np.flatnonzero(has_stem)
        starts = self.starts[indices]
        sizes = np.full(len(indices), size)
        hashes = Ragged(
            hash_spans(self.data, starts, sizes), self.hashes.where(has_stem).offsets
        )
        return Words(hashes, self.data, starts, sizes), indices

    def spell(self, indices: np.ndarray) -> pa.Array:
        sizes = self.sizes[indices]
        word_bytes = Ragged(
            self.data[concat_ranges(self.starts[indices], sizes)],
            sizes_to_offsets(sizes),
        )
        return word_bytes.to_bytes().cast(pa.string())


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    data = _to_terminated_bytes(pc.ascii_lower(texts))
    return _words(data, _IS_VISIBLE.take(data.values))


def tokenize_alphanumeric(texts: pa.Array) -> Words:
    """Split texts into lowercased runs of letters and digits in any script."""
    data = _to_terminated_bytes(pc.utf8_lower(texts))
    is_word_byte = _IS_LETTER.take(data.values)
    for prefix, size in _PUNCTUATION_BLOCKS:
        matches = np.flatnonzero(data.values == prefix[0])
        matches = matches[data.values[matches + len(prefix) - 1] == prefix[-1]]
        is_word_byte[matches[:, None] + np.arange(size)] = False
    return _words(data, is_word_byte)


def _to_terminated_bytes(texts: pa.Array) -> Ragged:
    """Return each text's bytes with a trailing newline, so that no word spans two texts."""
    return Ragged.from_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )


def _words(data: Ragged, is_word_byte: np.ndarray) -> Words:
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[::2].copy()
    sizes = boundaries[1::2] - boundaries[::2]
    hashes = Ragged(
        hash_spans(data.values, starts, sizes), np.searchsorted(starts, data.offsets)
    )
    return Words(hashes, data.values, starts, sizes)


class WordLists:
    """Maps a word's hash to the 1-based index of the first list that contains the word."""

    def __init__(self, *lists: Iterable[str]):
        entries = [
            (word.lower(), n)
            for n, words in enumerate(lists, start=1)
            for word in words
        ]
        word_bytes = Ragged.from_bytes(
            pa.array([word for word, _ in entries], pa.string())
        )
        hashes = hash_spans(
            word_bytes.values, word_bytes.offsets[:-1], word_bytes.sizes()
        )
        self._hashes, first_idx = np.unique(hashes, return_index=True)
        self._numbers = np.array([list_id for _, list_id in entries], np.int16)[
            first_idx
        ]
        self._sieve = np.zeros(2**16, bool)
        self._sieve[hashes.astype(np.uint16)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the list index for each word hash, or 0 if no list contains it."""
        list_ids = np.zeros(len(hashes), np.int16)
        candidates = np.flatnonzero(self._sieve.take(hashes.astype(np.uint16)))
        pos = np.searchsorted(self._hashes[:-1], hashes[candidates])
        list_ids[candidates] = np.where(
            self._hashes[pos] == hashes[candidates], self._numbers[pos], 0
        )
        return list_ids
