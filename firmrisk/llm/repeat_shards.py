"""Executor tasks for :mod:`firmrisk.llm.repeats`: list anchors, extract passages, search and merge shards."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from firmrisk.llm.anchors import AnchorFinder, AnchorRuns, find_run_starts
from firmrisk.llm.corpus import TEXT, slice_batches
from firmrisk.llm.suffix_arrays import (
    SortedRun,
    build_lcp_array,
    merge_runs,
    build_suffix_array,
)
from firmrisk.operators.blocks import pickle_module_by_value

ROW_KEY_COLUMNS = ["doc", "digest"]
# Long texts are processed in overlapping chunks, sized so that an offset fits in two bytes.
WINDOWS_PER_CHUNK = 2**16
POSITIONS_PER_BATCH = 2**19
CODE_BYTES = 4

_SEPARATOR_BYTES = 4

pickle_module_by_value(__name__)


def word_codes(text: bytes) -> bytes:
    """Return the concatenated hashes of a text's words."""
    return np.fromiter(
        map(xxhash.xxh32_intdigest, text.split()), f"<u{CODE_BYTES}"
    ).tobytes()


def list_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text chunk, with its anchor runs as array columns."""
    finder = AnchorFinder(window, WINDOWS_PER_CHUNK + window)
    for batch in slice_batches(batches, 1000):
        row_indices, chunk_runs = [], []
        for row_index, text in enumerate(batch[TEXT]):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            for start in range(0, len(data) - window + 1, WINDOWS_PER_CHUNK):
                runs = finder.runs(data[start : start + WINDOWS_PER_CHUNK + window - 1])
                row_indices.append(row_index)
                chunk_runs.append(runs._replace(first=runs.first + start))
        if chunk_runs:
            keys = batch.select(ROW_KEY_COLUMNS).take(row_indices).columns
            yield pa.record_batch(
                [*keys, *map(pa.array, zip(*chunk_runs))],
                [*ROW_KEY_COLUMNS, *AnchorRuns._fields],
            )


def cut_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract each text's passages: the bytes covered by adjacent runs within one chunk."""
    for batch in slice_batches(batches, 1000):
        runs, row_indices = batch["runs"].flatten(), np.asarray(
            pc.list_parent_indices(batch["runs"])
        )
        starts, window_counts = (
            np.asarray(runs.field(name)) for name in ("first", "windows")
        )
        skipped_windows = starts + window_counts - np.cumsum(window_counts)
        offsets = np.append(
            find_run_starts(row_indices, skipped_windows, starts // WINDOWS_PER_CHUNK),
            len(runs),
        )
        first_runs, last_runs = offsets[:-1], offsets[1:] - 1
        texts = [text.as_buffer() for text in batch[TEXT]]
        ends = starts[last_runs] + window_counts[last_runs] + window - 1
        passages = [
            texts[i][start:end].to_pybytes()
            for i, start, end in zip(row_indices[first_runs], starts[first_runs], ends)
        ]
        keys = batch.select(ROW_KEY_COLUMNS).take(row_indices[first_runs]).columns
        yield pa.record_batch(
            [*keys, pa.ListArray.from_arrays(offsets, runs), passages],
            batch.schema.names,
        )


def search_shards(
    batches: Iterator[pa.RecordBatch],
    window: int,
    shard_bytes: int,
    windows_per_merge: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within each shard, and its sorted runs for the cross-shard merge."""
    finder = AnchorFinder(
        window, shard_bytes + WINDOWS_PER_CHUNK + window + _SEPARATOR_BYTES
    )
    for batch in batches:
        cumulative_bytes = np.cumsum(
            np.asarray(pc.binary_length(batch[TEXT])) + _SEPARATOR_BYTES
        )
        shard_starts = find_run_starts(cumulative_bytes // shard_bytes)
        for start, end in zip(shard_starts, [*shard_starts[1:], batch.num_rows]):
            shard = _Shard(batch[start:end], window)
            yield shard.inner_repeats()
            yield shard.sorted_runs(finder, windows_per_merge)


def merge_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of windows that occur in at least two sorted runs with the same ``cell`` key."""
    rows = (row for batch in slice_batches(batches, 1000) for row in batch.to_pylist())
    buffer, n_buffered = [], 0
    for _, cell_rows in groupby(rows, itemgetter("cell")):
        for positions in filter(
            len,
            _find_duplicate_positions(
                _decode_sorted_run(row, window) for row in cell_rows
            ),
        ):
            buffer.append(positions)
            n_buffered += len(positions)
            if n_buffered >= POSITIONS_PER_BATCH:
                yield _covered_spans(np.concatenate(buffer), window)
                buffer, n_buffered = [], 0
    if buffer:
        yield _covered_spans(np.concatenate(buffer), window)


class _Shard:
    """Concatenated passages, with the lexicographic rank of each window within the shard."""

    def __init__(self, passages: pa.RecordBatch, window: int):
        self.passages, self.window = passages, window
        # Append each passage's index as a unique separator so that matches cannot span passages.
        texts = enumerate(passages[TEXT].to_pylist())
        self.data = b"".join(
            text + index.to_bytes(_SEPARATOR_BYTES) for index, text in texts
        )
        self.text = np.frombuffer(self.data, np.uint8)

        runs = passages["runs"].flatten()
        self.runs = {
            field.name: np.asarray(runs.field(field.name)) for field in runs.type
        }
        self.passage_of_run = np.asarray(pc.list_parent_indices(passages["runs"]))
        self.windows_before_run = np.cumsum(self.runs["windows"]) - self.runs["windows"]
        self.run_of = np.repeat(np.arange(len(runs)), self.runs["windows"])
        padding = self.passage_of_run * (window - 1 + _SEPARATOR_BYTES)
        self.starts = np.arange(len(self.run_of)) + padding[self.run_of]

        suffix_array = build_suffix_array(self.text)
        ranks = np.empty(len(suffix_array), np.int64)
        ranks[suffix_array] = np.cumsum(
            build_lcp_array(self.text, suffix_array) < window
        )
        self.ranks = ranks[self.starts]

    def inner_repeats(self) -> pa.RecordBatch:
        """Return the spans of windows that occur more than once in this shard."""
        duplicates = np.flatnonzero(np.bincount(self.ranks)[self.ranks] > 1)
        group_starts = find_run_starts(
            self.starts[duplicates] - np.arange(len(duplicates))
        )
        nulls = [None] * len(group_starts)
        return self._spans(duplicates, group_starts, nulls, nulls, nulls)

    def sorted_runs(
        self, finder: AnchorFinder, windows_per_merge: int
    ) -> pa.RecordBatch:
        """Return the bytes and sort order of distinct windows whose anchors also occur in other shards."""
        _, anchor_indices, local_counts = np.unique(
            self.runs["anchor"], return_inverse=True, return_counts=True
        )
        candidates = np.flatnonzero(
            (local_counts[anchor_indices] < self.runs["all_runs"])[self.run_of]
        )
        first_by_rank = np.full(len(self.text) + 1, len(self.ranks))
        np.minimum.at(first_by_rank, self.ranks[candidates], candidates)
        candidates = candidates[first_by_rank[self.ranks[candidates]] == candidates]

        starts = self.starts[candidates]
        ranks = self.ranks[candidates]
        run_indices = self.run_of[candidates]
        cell_widths = np.maximum(windows_per_merge // self.runs["places"], 1)
        cells = finder.cells(self.text, starts, cell_widths[run_indices])
        group_starts = find_run_starts(run_indices, cells)
        texts, sort_orders = [], []
        for start, end in zip(group_starts, [*group_starts[1:], len(candidates)]):
            offsets = starts[start:end]
            texts.append(self.data[offsets[0] : offsets[-1] + self.window])
            sort_orders.append(
                (offsets[ranks[start:end].argsort()] - offsets[0])
                .astype("<u2")
                .tobytes()
            )
        return self._spans(
            candidates, group_starts, cells[group_starts], texts, sort_orders
        )

    def _spans(
        self,
        window_indices: np.ndarray,
        group_starts: np.ndarray,
        cells: Iterable,
        texts: list,
        sort_orders: list,
    ) -> pa.RecordBatch:
        """Build one span row per group of windows, with offsets relative to the source document."""
        first_windows = window_indices[group_starts]
        last_windows = window_indices[np.roll(group_starts, -1) - 1]
        run_indices = self.run_of[first_windows]
        starts = (
            self.runs["first"][run_indices]
            + first_windows
            - self.windows_before_run[run_indices]
        )
        keys = self.passages.select(ROW_KEY_COLUMNS).take(
            self.passage_of_run[run_indices]
        )
        return pa.record_batch(
            {
                **dict(zip(ROW_KEY_COLUMNS, keys.columns)),
                "start": starts,
                "end": starts + last_windows - first_windows + self.window,
                "cell": pa.array(cells, pa.int64()),
                TEXT: pa.array(texts, pa.binary()),
                "order": pa.array(sort_orders, pa.binary()),
            }
        )


def _decode_sorted_run(row: dict, window: int) -> SortedRun:
    sort_order = np.frombuffer(row["order"], "<u2")
    windows = np.ndarray(
        (len(row[TEXT]) - window + 1, window), np.uint8, row[TEXT], strides=(1, 1)
    )
    positions = np.full((len(sort_order), 3), (row["doc"], row["digest"], row["start"]))
    positions[:, 2] += sort_order
    return SortedRun(windows[sort_order], positions)


def _find_duplicate_positions(runs: Iterable[SortedRun]) -> Iterator[np.ndarray]:
    """Merge a stream of sorted runs in pairs of similar length, yielding the positions of duplicates."""
    stack: list[SortedRun] = []
    for run in runs:
        while stack and len(stack[-1].places) <= 2 * len(run.places):
            run, duplicate_positions = merge_runs(stack.pop(), run)
            yield duplicate_positions
        stack.append(run)
    run = stack.pop()
    while stack:
        run, duplicate_positions = merge_runs(stack.pop(), run)
        yield duplicate_positions


def _covered_spans(positions: np.ndarray, window: int) -> pa.RecordBatch:
    """Merge overlapping or adjacent windows at the given positions into spans."""
    docs, digests, starts = positions[np.lexsort(positions.T[::-1])].T
    group_ids = np.cumsum(np.diff(starts, prepend=0) > window)
    group_starts = find_run_starts(docs, digests, group_ids)
    ends = starts[np.roll(group_starts, -1) - 1] + window
    return pa.record_batch(
        [docs[group_starts], digests[group_starts], starts[group_starts], ends],
        [*ROW_KEY_COLUMNS, "start", "end"],
    )
