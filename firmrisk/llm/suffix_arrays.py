"""Per-shard routines for building suffix arrays and LCP arrays and for merging sorted runs."""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from firmrisk.operators.blocks import pickle_module_by_value

# Two ranks and a position are packed into one 64-bit key, as a direct sort is much faster than argsort.
POSITION_BITS = 21
MAX_TEXT_BYTES = 2**POSITION_BITS - 1

_INITIAL_PREFIX_BYTES = 5
_BYTES_PER_COMPARISON = 2**20

pickle_module_by_value(__name__)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix start offsets in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes that share a prefix form a group, ranked by its position in the array. Each pass sorts the
    groups by the rank of the suffix one prefix length ahead, which doubles the sorted prefix length.
    Suffixes in singleton groups are excluded from later passes.
    """
    size = len(text)
    if size > MAX_TEXT_BYTES:
        raise ValueError(f"A shard holds at most {MAX_TEXT_BYTES} bytes")
    rank = np.zeros(size + 1, np.int32)
    positions = np.arange(1, size + 1, dtype=np.int32)
    keys = _initial_sort_keys(text)
    prefix_length = _INITIAL_PREFIX_BYTES
    while len(keys):
        keys.sort()
        suffixes = keys & MAX_TEXT_BYTES
        keys >>= POSITION_BITS
        boundaries = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(positions * boundaries[:-1])
        rank[suffixes] = group_ranks
        unsorted = ~(boundaries[:-1] & boundaries[1:])
        positions = positions[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted].astype(np.int64)
        for part in (rank[prefix_length:][suffixes], suffixes):
            keys <<= POSITION_BITS
            keys |= part
        prefix_length *= 2
    suffix_array = np.empty(size, np.int64)
    suffix_array[rank[:-1] - 1] = np.arange(size)
    return suffix_array


def build_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix with its sorted predecessor (Kasai).

    In text order, the LCP decreases by at most one from one suffix to the next, and by exactly one if
    their predecessors are also adjacent. Those lengths are carried forward; only the remaining
    (irreducible) ones are computed by comparing bytes.
    """
    size = len(text)
    predecessor = np.full(size, size)
    predecessor[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessor[1:] == predecessor[:-1] + 1) & (
        text[:-1] == text[predecessor[1:] - 1]
    )
    irreducible = np.flatnonzero(~is_reducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, predecessor[irreducible]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


class SortedRun(NamedTuple):
    """Distinct equal-length strings in ascending order, one row of bytes each, with their positions."""

    strings: np.ndarray
    places: np.ndarray


def merge_runs(run: SortedRun, other: SortedRun) -> tuple[SortedRun, np.ndarray]:
    """Merge ``other`` into ``run`` by binary search; also return the positions of strings in both."""
    string_dtype = f"S{run.strings.shape[1]}"
    insert_idx = np.searchsorted(
        run.strings.view(string_dtype).ravel(), other.strings.view(string_dtype).ravel()
    )
    nearest_idx = np.minimum(insert_idx, len(run.strings) - 1)
    is_duplicate = (run.strings[nearest_idx] == other.strings).all(axis=1)
    duplicate_positions = np.concatenate(
        [run.places[nearest_idx[is_duplicate]], other.places[is_duplicate]]
    )
    if not is_duplicate.all():
        is_new = ~is_duplicate
        run = SortedRun(
            *(
                np.insert(left, insert_idx[is_new], right[is_new], 0)
                for left, right in zip(run, other)
            )
        )
    return run, duplicate_positions


def _initial_sort_keys(text: np.ndarray) -> np.ndarray:
    """Pack each suffix's prefix bytes, unpadded prefix length and position into an initial sort key."""
    positions = np.arange(len(text))
    padded = np.concatenate([text, np.zeros(_INITIAL_PREFIX_BYTES, np.uint8)])
    # The keys use all 64 bits, so offset the first byte to preserve their order as signed integers.
    keys = text.astype(np.int64) - 128
    for offset in range(1, _INITIAL_PREFIX_BYTES):
        keys <<= 8
        keys |= padded[offset : offset + len(text)]
    return (
        keys << 3 | np.minimum(len(text) - positions, _INITIAL_PREFIX_BYTES)
    ) << POSITION_BITS | positions


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, using longer strides as fewer pairs remain."""
    padded = np.concatenate([text, np.zeros(len(text) + 1, np.uint8)])
    max_lengths = len(text) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    pending, stride = np.flatnonzero(max_lengths), 4
    while len(pending):
        stride = min(
            4 * stride, max(16, _BYTES_PER_COMPARISON // len(pending)), len(text)
        )
        windows = sliding_window_view(padded, stride)
        offsets = lengths[pending]
        mismatches = (
            windows[left[pending] + offsets] != windows[right[pending] + offsets]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(pending)), first_mismatch]
        lengths[pending] += np.where(has_mismatch, first_mismatch, stride)
        pending = pending[~has_mismatch & (offsets + stride < max_lengths[pending])]
    return np.minimum(lengths, max_lengths)
