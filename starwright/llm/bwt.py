"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting.

The merge uses the interleave refinement of Holt and McMillan (2014). Like the Gap algorithm of
Egidi and Manzini (2017), it derives the longest common prefix (LCP) from the pass in which two
suffixes diverge, and skips a block once all its suffixes come from one shard.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starwright.llm.hashing import sliding_uint64
from starwright.llm.ragged import Ragged, concat_ranges, mark_run_starts

_PREFIX_BYTES = 7
_PREFIX_MASKS = np.array(
    [2**64 - 256 ** (8 - count) for count in range(_PREFIX_BYTES + 1)], np.uint64
)


class BurrowsWheelerTransform(NamedTuple):
    """A BWT with one row per sorted suffix, including empty ones; ties are broken by string order.

    `symbols` holds the byte preceding each suffix plus 1, or 0 at the start of a string. `common`
    holds the LCP length with the previous row, and `positions` the start position of each suffix.
    """

    symbols: np.ndarray
    common: np.ndarray
    positions: np.ndarray

    def repeated(self, min_length: int) -> np.ndarray:
        """Return the positions of suffixes that share their first `min_length` bytes with another."""
        matches_previous = self.common >= min_length
        return self.positions[matches_previous | np.append(matches_previous[1:], False)]


def transform(strings: Ragged, base_offset: int = 0) -> BurrowsWheelerTransform:
    """Build one shard's BWT by prefix doubling. Byte positions start at `base_offset`."""
    suffix_counts = strings.sizes + 1
    local_offsets = concat_ranges(0, suffix_counts)
    suffix_lengths = np.repeat(strings.sizes, suffix_counts) - local_offsets
    text = np.zeros(len(suffix_lengths), np.uint8)
    text[suffix_lengths > 0] = strings.values

    prefix_lengths = np.minimum(suffix_lengths, _PREFIX_BYTES)
    prefixes = sliding_uint64(text).byteswap() & _PREFIX_MASKS[
        prefix_lengths
    ] | prefix_lengths.astype(np.uint64)
    suffix_array = np.arange(len(text))
    rank = np.zeros(len(text), np.int32)
    tied = np.arange(len(text))
    keys = prefixes
    depth = _PREFIX_BYTES
    rank_levels = []
    while len(tied):
        sort_order = np.argsort(keys, kind="stable")
        suffix_array[tied] = suffixes = suffix_array[tied][sort_order]
        is_run_start = mark_run_starts(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        rank_levels.append((depth, rank.copy()))
        is_unique = is_run_start & np.append(is_run_start[1:], True)
        tied = tied[~is_unique & (suffix_lengths[suffixes] >= depth)]
        keys = (
            rank[suffix_array[tied]].astype(np.int64) * len(text)
            + rank[suffix_array[tied] + depth]
        )
        depth *= 2

    previous = suffix_array[:-1].copy()
    current = suffix_array[1:].copy()
    for depth, rank in reversed(rank_levels):
        matching = np.flatnonzero(rank[previous] == rank[current])
        step = np.minimum(suffix_lengths[previous[matching]], depth)
        previous[matching] += step
        current[matching] += step
    equal_bytes = _PREFIX_BYTES - np.searchsorted(
        ~_PREFIX_MASKS[::-1], prefixes[previous] ^ prefixes[current]
    )
    lcp = (
        previous - suffix_array[:-1] + np.minimum(equal_bytes, suffix_lengths[previous])
    )

    symbols = np.where(
        local_offsets[suffix_array] > 0, text[suffix_array - 1].astype(np.uint16) + 1, 0
    )
    positions = (
        base_offset + np.repeat(strings.offsets[:-1], suffix_counts) + local_offsets
    )
    return BurrowsWheelerTransform(
        symbols, np.append(0, lcp)[: len(text)], positions[suffix_array]
    )


def merge_transforms(
    shards: Sequence[BurrowsWheelerTransform], max_lcp: int
) -> BurrowsWheelerTransform:
    """Merge the shards' BWTs using their symbols, without needing the original strings.

    The interleave maps each merged row to a shard row. If it orders the suffixes by their first h
    bytes, a stable sort by the preceding symbols orders them by h + 1 bytes. Refinement stops after
    `max_lcp` passes: longer LCPs are capped at that value, and their suffixes stay in shard order.
    """
    symbols, shard_lcp, positions = map(np.concatenate, zip(*shards))
    shard_ids = np.repeat(
        np.arange(len(shards), dtype=np.uint16), [len(s.symbols) for s in shards]
    )
    lf_mapping = _compute_lf_mapping(shards)

    interleave = np.empty(len(symbols), np.intp)
    split_depth = np.full(len(symbols), -1)
    is_active = np.ones(len(symbols), bool)
    # Merged row indices of blocks that still span multiple shards, and their block start flags.
    slots = np.arange(len(symbols))
    is_block_start = np.zeros(len(symbols), bool)
    # Shard rows placed by the previous pass, and their block ids.
    rows = slots
    block_ids = np.zeros(len(symbols), np.int32)
    for depth in range(max_lcp):
        active_indices = np.flatnonzero(is_active[lf_rows := lf_mapping[rows]])
        preceding_symbols = symbols[rows[active_indices]]
        sort_order = active_indices[np.argsort(preceding_symbols, kind="stable")]
        rows = lf_rows[sort_order]
        if depth == 0:
            preceding_symbols.sort(kind="stable")
            is_boundary = mark_run_starts(preceding_symbols) | (preceding_symbols == 0)
        else:
            is_boundary = mark_run_starts(block_ids[sort_order])
        split_depth[slots[is_boundary & ~is_block_start]] = depth
        is_block_start |= is_boundary

        block_ids = np.cumsum(is_block_start, dtype=np.int32)
        is_mixed_block = np.zeros(len(rows) + 1, bool)
        is_mixed_block[
            block_ids[
                np.flatnonzero(mark_run_starts(shard_ids[rows]) & ~is_block_start)
            ]
        ] = True
        in_mixed_block = is_mixed_block.take(block_ids)
        resolved = np.flatnonzero(~in_mixed_block)
        interleave[slots[resolved]] = rows[resolved]
        is_active[rows[resolved]] = False
        slots = slots[in_mixed_block]
        is_block_start = is_block_start[in_mixed_block]
        if not len(slots):
            break
    else:
        interleave[slots] = rows[in_mixed_block]
        split_depth[slots[~is_block_start]] = max_lcp

    lcp = np.where(
        split_depth < 0, np.minimum(shard_lcp[interleave], max_lcp), split_depth
    )
    return BurrowsWheelerTransform(symbols[interleave], lcp, positions[interleave])


def _compute_lf_mapping(shards: Sequence[BurrowsWheelerTransform]) -> np.ndarray:
    """Map each row of the concatenated shards to the row of the suffix starting one byte earlier."""
    mapping = np.empty(sum(len(shard.symbols) for shard in shards), np.intp)
    start = 0
    for shard in shards:
        end = start + len(shard.symbols)
        mapping[start + np.argsort(shard.symbols, kind="stable")] = np.arange(
            start, end
        )
        start = end
    return mapping
