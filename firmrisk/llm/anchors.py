"""Select anchors (minimizers): a sparse sample of substrings that identical windows always share.

A window's anchor is its half-length substring with the smallest hash, with ties going to the leftmost.
It depends only on the window's bytes, and on average 100 consecutive 400-byte windows share one anchor.
Hashes only identify candidate matches, so collisions affect performance but not correctness.
"""

from typing import NamedTuple

import numpy as np

from firmrisk.llm.suffix_arrays import MAX_TEXT_BYTES
from firmrisk.operators.blocks import pickle_module_by_value

# Odd multiplier for polynomial hashing modulo 2**64, derived from the golden ratio's fractional part.
_HASH_BASE = 0x9E3779B97F4A7C15

pickle_module_by_value(__name__)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor. ``places`` counts each run's anchor positions."""

    anchor: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    places: np.ndarray


class AnchorFinder:
    """Finds the anchors of fixed-size sliding windows in texts of up to ``capacity`` bytes."""

    def __init__(self, window: int, capacity: int):
        self.window = window
        self.length = (window + 1) // 2
        self._positions = np.arange(capacity)
        powers, self._inverses = (
            np.full(capacity + 1, factor, np.uint64).cumprod().view(np.int64)
            for factor in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        self._powers = powers[1:]

    def runs(self, text: np.ndarray) -> AnchorRuns:
        """Return the anchor runs of ``text``, which must be at least one window long."""
        hashes, anchor_positions = self._anchors(self._sums(text))
        position_changes = find_run_starts(anchor_positions)
        anchor_hashes = hashes[anchor_positions[position_changes]]
        # In periodic text the same anchor recurs every few bytes; merge these into a single run.
        hash_changes = find_run_starts(anchor_hashes)
        run_starts = position_changes[hash_changes]
        return AnchorRuns(
            anchor_hashes[hash_changes],
            run_starts,
            _run_lengths(run_starts, len(anchor_positions)),
            _run_lengths(hash_changes, len(anchor_hashes)),
        )

    def cells(
        self, text: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> np.ndarray:
        """Return a cell key for each window at ``starts``. Identical windows with equal ``widths`` share a key.

        Windows around an anchor are bucketed into cells of ``widths`` windows. A cell's key is the hash
        of the bytes common to all its windows: just the anchor for the widest cell, and the entire
        window for a single-window cell.
        """
        prefix_sums = self._sums(text)
        anchor_positions = self._anchors(prefix_sums)[1][starts]
        min_offsets = (anchor_positions - starts) // widths * widths
        max_offsets = np.minimum(min_offsets + widths - 1, self.window - self.length)
        overlap_starts = anchor_positions - min_offsets
        overlap_ends = anchor_positions - max_offsets + self.window
        return (
            prefix_sums[overlap_ends] - prefix_sums[overlap_starts]
        ) * self._inverses[overlap_starts]

    def _sums(self, text: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(text) + 1, np.int64)
        np.cumsum(text * self._powers[: len(text)], out=prefix_sums[1:])
        return prefix_sums

    def _anchors(self, prefix_sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rolling hash at each position and the anchor position of each window."""
        num_substrings = len(prefix_sums) - self.length
        hashes = (
            prefix_sums[self.length :] - prefix_sums[:num_substrings]
        ) * self._inverses[:num_substrings]
        packed_minima = hashes & ~MAX_TEXT_BYTES | self._positions[:num_substrings]
        span = 1
        num_candidates = self.window - self.length + 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
            span += step
        return hashes, packed_minima & MAX_TEXT_BYTES


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run over which all the given equal-length arrays are constant."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start.nonzero()[0]


def _run_lengths(starts: np.ndarray, end: int) -> np.ndarray:
    return np.concatenate([starts[1:], [end]]) - starts
