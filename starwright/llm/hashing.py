"""Vectorized 64-bit hashing of words and n-grams, deterministic across processes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starwright.llm.ragged import (
    Ragged,
    sizes_to_offsets,
    concat_ranges,
    mark_run_starts,
)

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Byte classes: 0 = whitespace, 1 = word character (including all non-ASCII bytes), 2 = symbol.
_BYTE_CLASSES = np.array(
    [
        (
            0
            if bytes([byte]).isspace()
            else 1 if bytes([byte]).isalnum() or byte > 127 else 2
        )
        for byte in range(256)
    ],
    np.uint8,
)


class WordSpans(NamedTuple):
    """Byte offsets and lengths of the words in a batch of texts."""

    texts: Ragged
    starts: np.ndarray
    sizes: np.ndarray

    def hashes(self) -> Ragged:
        """Return the hash of each word, grouped by text."""
        return self._per_text(hash_spans(self.texts.values, self.starts, self.sizes))

    def stems(self, size: int) -> Ragged:
        """Hash each word's first `size` bytes (up to 8), per text; words no longer than that get 0."""
        prefixes = (
            sliding_uint64(self.texts.values)[self.starts] & _LOW_BYTE_MASKS[size]
        )
        return self._per_text(prefixes * _GOLDEN_GAMMA * (self.sizes > size))

    def _per_text(self, values: np.ndarray) -> Ragged:
        return Ragged(values, np.searchsorted(self.starts, self.texts.offsets))


def tokenize_on_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data = Ragged.of_bytes(pc.ascii_lower(texts))
    return _split_by_byte_class(data, np.minimum(_BYTE_CLASSES, 1).take(data.values))


def tokenize_words_and_symbols(texts: pa.Array) -> WordSpans:
    """Lowercase the texts and split them into alphanumeric runs and symbol runs."""
    data = Ragged.of_bytes(pc.utf8_lower(texts))
    return _split_by_byte_class(data, _BYTE_CLASSES.take(data.values))


def _split_by_byte_class(texts: Ragged, byte_classes: np.ndarray) -> WordSpans:
    is_boundary = np.append(mark_run_starts(byte_classes), True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = byte_classes[boundaries[:-1]] > 0
    return WordSpans(texts, boundaries[:-1][is_word], np.diff(boundaries)[is_word])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine `left` and `right` into an order-dependent hash."""
    return mix64(left * _GOLDEN_GAMMA + right)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte span. Spans may be of any length."""
    chunk_counts = (sizes + 7) // 8
    offsets = 8 * concat_ranges(0, chunk_counts)
    remaining = np.repeat(sizes, chunk_counts) - offsets
    chunks = (
        sliding_uint64(data)[np.repeat(starts, chunk_counts) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return Ragged(
        chain(remaining.view(np.uint64), chunks), sizes_to_offsets(chunk_counts)
    ).reduce(np.add)


def hash_windows(items: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Hash every complete sliding window of `width` items.

    If each item already encodes the next `stride - 1` positions too, most items can be skipped.
    """
    hashes, covered = mix64(items), 1
    while covered < width:
        step = min(covered + stride - 1, width - covered)
        hashes = chain(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def hash_ngrams(items: Ragged, width: int) -> Ragged:
    """Hash all n-grams of length `width` in each row."""
    counts = np.maximum(items.sizes - width + 1, 0)
    windows = hash_windows(items.values, width)
    return Ragged.of_sizes(windows[concat_ranges(items.offsets[:-1], counts)], counts)
