"""Vectorized tokenization and n-gram hashing for batches of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from threadmill.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    expand_counts,
    mix64,
    sizes_to_offsets,
)

# A token is a maximal run of bytes of the same class; class 0 marks delimiters. Words consist of ASCII letters,
# digits and any non-ASCII characters.
WORD_BYTE_CLASSES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
WORD_AND_SYMBOL_BYTE_CLASSES = bytes(
    1 if WORD_BYTE_CLASSES[byte] else 0 if byte <= 0x20 else 2 for byte in range(256)
)
NON_SPACE_BYTE_CLASSES = bytes(byte != 0x20 for byte in range(256))

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Tokens(NamedTuple):
    """Tokens of the texts concatenated in ``data``. Text i has the tokens in ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    begins: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def spell(self, start: int, count: int) -> tuple[bytes, ...]:
        byte_ranges = zip(
            self.begins[start : start + count].tolist(),
            self.ends[start : start + count].tolist(),
        )
        return tuple(self.data[begin:end] for begin, end in byte_ranges)


class Ngrams(NamedTuple):
    """Ordered n-grams of a batch of texts, as parallel arrays of hashes, first-token indices and text indices."""

    hashes: np.ndarray
    firsts: np.ndarray
    texts: np.ndarray


def tokenize(texts: Sequence[bytes], byte_classes: bytes) -> Tokens:
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(classes[boundaries[:-1]])
    begins = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    return Tokens(
        data,
        begins,
        ends,
        _hash_ranges(data, begins, ends),
        np.searchsorted(begins, offsets),
    )


def tokenize_lowercase(texts: Sequence[bytes]) -> Tokens:
    """Tokenize ``texts`` into words, lowercasing ASCII letters only."""
    return tokenize([text.lower() for text in texts], WORD_BYTE_CLASSES)


def _hash_ranges(data: bytes, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty range of ``data``, reading eight bytes at a time."""
    n_chunks = (ends - begins + 7) >> 3
    range_indices, chunk_indices = expand_counts(n_chunks)
    chunk_offsets = begins[range_indices] + 8 * chunk_indices
    values = (
        sliding_uint64(data)[chunk_offsets]
        & _BYTE_PREFIX_MASKS[np.minimum(ends[range_indices] - chunk_offsets, 8)]
    )
    return np.add.reduceat(
        mix64(values + (chunk_indices + 1).astype(np.uint64) * GOLDEN_RATIO_64),
        sizes_to_offsets(n_chunks)[:-1],
    )


def ngrams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> Ngrams:
    """Hash every sequence of ``n`` consecutive tokens, without crossing text boundaries."""
    rolling_hashes, span = hashes, 1
    for bit in f"{n:b}"[1:]:
        rolling_hashes = (
            rolling_hashes[:-span] * np.uint64(pow(int(GOLDEN_RATIO_64), span, 1 << 64))
            + rolling_hashes[span:]
        )
        span = 2 * span
        if bit == "1":
            rolling_hashes = rolling_hashes[:-1] * GOLDEN_RATIO_64 + hashes[span:]
            span = span + 1
    text_indices, positions = expand_counts(np.maximum(np.diff(bounds) - n + 1, 0))
    start_indices = bounds[text_indices] + positions
    return Ngrams(rolling_hashes[start_indices], start_indices, text_indices)


def padded_ngrams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> Ngrams:
    """Like ``ngrams``, but zero-pad texts with 1 to ``n - 1`` tokens so that each produces a single n-gram."""
    counts = np.diff(bounds)
    padding = np.where(counts > 0, np.maximum(n - counts, 0), 0)
    padded = (
        np.insert(hashes, np.repeat(bounds[1:], padding), 0)
        if padding.any()
        else hashes
    )
    return ngrams(padded, sizes_to_offsets(counts + padding), n)
