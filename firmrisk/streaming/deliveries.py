"""Streaming jobs for incoming firm files: validate training lines and count segments by region."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from firmrisk.operators import validation
from firmrisk.operators.frames import Lookup
from firmrisk.operators.geography import with_region
from firmrisk.operators.segments import Centres, segmented_firms
from firmrisk.sources.incremental import IncrementalTable, make_sum_merger
from firmrisk.streaming.job import StreamJob


class TrainingLineLoader(StreamJob):
    """Parses raw lines into typed ``firms``, quarantines invalid ones and keeps counts per file."""

    @property
    def firms(self) -> IncrementalTable:
        return IncrementalTable(self.folder / "firms")

    @property
    def quarantine(self) -> IncrementalTable:
        return IncrementalTable(self.folder / "quarantine")

    @property
    def counts(self) -> IncrementalTable:
        return IncrementalTable(self.folder / "counts", make_sum_merger("file_name"))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return validation.parse_lines(stream).writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.counts.read()

    def _store(self, parsed_df: DataFrame, batch_id: int) -> None:
        parsed_df.persist()
        try:
            self.firms.commit(validation.valid_rows(parsed_df), batch_id)
            self.quarantine.commit(validation.rejected_rows(parsed_df), batch_id)
            self.counts.commit(validation.counts_per_file(parsed_df), batch_id)
        finally:
            parsed_df.unpersist()


@dataclass(frozen=True)
class RegionSegmentCounts(StreamJob):
    """Counts incoming firms by region and saved segment, excluding firms without a segment."""

    centres: Centres
    places: Lookup

    @property
    def counts(self) -> IncrementalTable:
        return IncrementalTable(
            self.folder / "counts", make_sum_merger("region", "segment")
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        segmented_df = segmented_firms(stream, self.centres).select(
            "province", "segment"
        )
        return segmented_df.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        region_total = F.sum("arrivals").over(Window.partitionBy("region"))
        return self.counts.read().withColumn(
            "region_share", F.col("arrivals") / region_total
        )

    def _store(self, segmented_df: DataFrame, batch_id: int) -> None:
        province_counts = with_region(
            segmented_df.groupBy("province", "segment").count(), self.places
        )
        region_counts = province_counts.groupBy("region", "segment").agg(
            F.sum("count").alias("arrivals")
        )
        self.counts.commit(region_counts, batch_id)
