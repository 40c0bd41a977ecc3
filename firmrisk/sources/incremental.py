"""An incremental Parquet table that commits each numbered batch of changes exactly once."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmrisk.sources.storage import Location

COMPACTION_FACTOR = 8
SMALL_PART_BYTES = 128 * 2**20

_MARKER = re.compile(r"_(batches-(\d+)-(\d+)-\w+)\.done")


def make_sum_merger(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function for running counts that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(c).alias(c) for c in df.columns if c not in keys)
        )

    return merge


class _Part(NamedTuple):
    """A folder containing the changes from batches ``first`` to ``last``, inclusive."""

    last: int
    first: int
    name: str


@dataclass(frozen=True)
class IncrementalTable:
    """A merge-on-read table with one folder per batch, so upsert cost scales with batch size.

    ``merge`` is applied on read and reduces any set of batches to one row per key, for example by
    keeping the latest row or summing. Every 8th batch is compacted with the previous 7, every 64th
    with the previous 63 and so on, which keeps read and write amplification logarithmic. Without
    ``merge`` the table is append-only. Compaction then cannot reduce the row count, so only parts
    under 128 MiB are compacted and larger ones are never rewritten.

    A batch is committed once its marker file exists, so readers never see partial writes.
    """

    folder: Location
    merge: Callable[[DataFrame], DataFrame] | None = None

    def commit(self, df: DataFrame, batch: int | None = None) -> None:
        """Commit a batch, by default under the next ID. Already committed batches are skipped."""
        parts = self._parts()
        next_batch = parts[0].last + 1 if parts else 0
        batch = next_batch if batch is None else batch
        if batch < next_batch:
            return
        first_batch = batch
        if parts_to_compact := self._absorbed(parts, batch):
            combined_df = df.unionByName(self._scan(parts_to_compact))
            df = (
                self.merge(combined_df) if self.merge else combined_df.hint("rebalance")
            )
            first_batch = parts_to_compact[-1].first
        name = f"batches-{first_batch:09d}-{batch:09d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet((self.folder / name).path)
        (self.folder / f"_{name}.done").mark()

    def read(self) -> DataFrame:
        """Read the current snapshot, or raise ``FileNotFoundError`` if no batch is committed."""
        changes = self.changes()
        if changes is None:
            raise FileNotFoundError(f"{self.folder.path} holds no batch yet")
        return self.merge(changes) if self.merge else changes

    def changes(self, before: int | None = None) -> DataFrame | None:
        """Return unmerged rows from all batches, or those with IDs below ``before``; None if none exist."""
        parts = self._parts(before)
        return self._scan(parts) if parts else None

    def _absorbed(self, parts: list[_Part], batch: int) -> list[_Part]:
        """Select the most recent parts to compact with this batch."""
        span = 1
        while (batch + 1) % (span * COMPACTION_FACTOR) == 0:
            span *= COMPACTION_FACTOR
        candidates = [part for part in parts if part.first > batch - span]
        return candidates if self.merge else list(takewhile(self._is_small, candidates))

    def _is_small(self, part: _Part) -> bool:
        return (self.folder / part.name).size() < SMALL_PART_BYTES

    def _parts(self, before: int | None = None) -> list[_Part]:
        """List the non-overlapping parts that cover the committed batches, newest first."""
        markers = filter(None, map(_MARKER.fullmatch, self.folder.names()))
        active_parts = []
        for part in sorted(
            (_Part(int(m[3]), int(m[2]), m[1]) for m in markers), reverse=True
        ):
            if before is None or part.last < before:
                active_parts.append(part)
                before = part.first
        return active_parts

    def _scan(self, parts: list[_Part]) -> DataFrame:
        return self.folder.spark.read.parquet(
            *((self.folder / part.name).path for part in parts)
        )
