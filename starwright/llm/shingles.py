"""Word shingle sets and their MinHash signatures."""

import numpy as np
import pyarrow as pa

from starwright.llm.hashing import chain, mix64, hash_ngrams, tokenize_on_whitespace
from starwright.llm.ragged import Ragged, concat_ranges, mark_run_starts


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's `shingle_size`-word shingles.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """
    words = tokenize_on_whitespace(texts).hashes()
    ngrams = hash_ngrams(words, shingle_size)
    is_short = (0 < words.sizes) & (words.sizes < shingle_size)
    short_texts = words.take(np.flatnonzero(is_short))
    positional_hashes = chain(
        concat_ranges(0, short_texts.sizes).view(np.uint64), short_texts.values
    )
    short_text_hashes = Ragged(positional_hashes, short_texts.offsets).reduce(np.add)
    values = np.insert(ngrams.values, ngrams.offsets[:-1][is_short], short_text_hashes)
    shingles = Ragged.of_sizes(values, ngrams.sizes + is_short)

    for row in range(shingles.rows):
        shingles.row(row).sort()
    is_new = np.append(mark_run_starts(values), False)
    is_new[shingles.offsets] = True
    unique_indices = np.flatnonzero(is_new[:-1])
    return Ragged(
        values[unique_indices], np.searchsorted(unique_indices, shingles.offsets)
    )


def compute_minhashes(sets: Ragged, n_permutations: int) -> np.ndarray:
    """Compute one MinHash signature per set, using fixed permutations of 32-bit values."""
    seeds = mix64(np.arange(1, n_permutations + 1, dtype=np.uint64))
    multipliers = seeds.astype(np.uint32) | 1
    masks = (seeds >> 32).astype(np.uint32)
    values = sets.values.astype(np.uint32)
    non_empty = sets.sizes > 0
    starts = sets.offsets[:-1][non_empty]
    permuted = np.empty_like(values)
    signatures = np.zeros((sets.rows, n_permutations), np.uint32)
    for index in range(n_permutations):
        np.bitwise_xor(values, masks[index], out=permuted)
        permuted *= multipliers[index]
        signatures[non_empty, index] = np.minimum.reduceat(permuted, starts)
    return signatures


def compute_intersection_sizes(query: np.ndarray, candidates: Ragged) -> np.ndarray:
    """Return each candidate set's intersection size with `query`, which must be sorted and non-empty."""
    nearest = query.take(np.searchsorted(query, candidates.values), mode="clip")
    return Ragged(
        (nearest == candidates.values).astype(np.int64), candidates.offsets
    ).reduce(np.add)
