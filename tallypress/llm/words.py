"""Tokenize a batch of texts and hash the words without allocating a Python object per word.

Hashes are 64-bit and wrap on overflow. They are signed so Spark can store them as ``long``.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np

from tallypress.llm.batches import positions_within_runs


def _build_translation_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps separators to spaces."""
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(separators, b" " * len(separators)))
    )


# Words are delimited by ASCII whitespace.
WHITESPACE_TABLE = _build_translation_table(string.whitespace.encode())
# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC_TABLE = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)

_CHUNK_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
).view(np.int64)
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def extend_hashes(prefix_hashes: np.ndarray, items: np.ndarray | int) -> np.ndarray:
    """Return the hash of each sequence after appending one item."""
    return mix64(prefix_hashes * _HASH_MULTIPLIER + items)


class Words:
    """Tokenized texts, with words indexed consecutively across the batch.

    Text ``i`` has ``counts[i]`` words, starting at index ``first[i]``.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self._data = b" ".join([b"", *texts, b" " * _CHUNK_BYTES]).translate(
            translation_table
        )
        is_word_byte = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.lengths = self._ends - self._starts
        self.first = np.searchsorted(
            self._starts, np.cumsum([0, *(len(t) + 1 for t in texts)])
        )
        self.counts = np.diff(self.first)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def phrase(self, start: int, end: int) -> bytes:
        """Join the words in ``[start, end)`` with single spaces. Requires ``end > start``."""
        return b" ".join(self._data[self._starts[start] : self._ends[end - 1]].split())

    def hashes(self) -> np.ndarray:
        """Hash each word by summing position-dependent hashes of its eight-byte chunks."""
        word_hashes = extend_hashes(
            mix64(self._chunks(self._starts, self.lengths)), self.lengths
        )
        long_words = np.flatnonzero(self.lengths > _CHUNK_BYTES)
        extra_chunks = (self.lengths[long_words] - 1) // _CHUNK_BYTES
        word_idx = np.repeat(long_words, extra_chunks)
        offsets = _CHUNK_BYTES * (positions_within_runs(extra_chunks) + 1)
        chunks = self._chunks(
            self._starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        np.add.at(word_hashes, word_idx, extend_hashes(mix64(chunks), -offsets))
        return word_hashes

    def stems(self, word_indices: np.ndarray, size: int) -> np.ndarray:
        """Hash the first ``size`` bytes (at most eight) of each given word.

        Each word must be at least ``size`` bytes long.
        """
        return mix64(self._chunks(self._starts[word_indices], size))

    def _chunks(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        windows = np.ndarray(
            len(self._data) - _CHUNK_BYTES + 1, "<i8", self._data, strides=(1,)
        )
        return windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, _CHUNK_BYTES)]


def hash_shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every shingle of ``size`` consecutive words. Shingles may cross text boundaries."""
    result = hashes
    for offset in range(1, size):
        result = extend_hashes(result[:-1], hashes[offset:])
    return result
