"""Streaming jobs that produce decisions from incoming firms or model scores."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from firmrisk.models.bundle import Bundle
from firmrisk.models.stored_ranks import StoredRanks
from firmrisk.operators import decisions
from firmrisk.schema import ID_COLUMN, ROW_NO_COLUMN
from firmrisk.session import materialize
from firmrisk.sources.incremental import IncrementalTable
from firmrisk.streaming.job import StreamJob


@dataclass(frozen=True)
class CalibratedDecisions(StreamJob):
    """Classifies a company once all five models have scored it, and again after each rescoring.

    The state store holds each company's latest score per model, calibrated by rank against
    ``held_out``. Held-out ranks are computed once and stored, so cost scales with micro-batch size.
    """

    held_out: DataFrame
    threshold: float = decisions.STORED_THRESHOLDS[decisions.DEFAULT_POLICY]

    @property
    def decided(self) -> IncrementalTable:
        return IncrementalTable(self.folder / "decisions", _get_latest_decisions)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        ranks = StoredRanks.of(self.held_out, self.folder / "held_out_ranks")
        stream_writer = decisions.complete_scores(stream).writeStream.outputMode(
            "update"
        )
        return stream_writer.foreachBatch(partial(self._store, ranks))

    def result(self) -> DataFrame:
        return self.decided.read().drop("batch")

    def _store(self, ranks: StoredRanks, scores: DataFrame, batch_id: int) -> None:
        calibrated_df = ranks.calibrate(materialize(scores))
        decisions_df = decisions.decide(
            calibrated_df, self.threshold, "calibrated"
        ).drop("threshold")
        self.decided.commit(
            decisions_df.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id
        )


@dataclass(frozen=True)
class FirmScorer(StreamJob):
    """Stateless job that appends each incoming firm's probabilities and decision to a table."""

    bundle: Bundle

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        key_columns = [
            name for name in (ROW_NO_COLUMN, ID_COLUMN) if name in stream.columns
        ]
        decisions_df = self.bundle.decide_each(stream, key_columns)
        return decisions_df.writeStream.format("parquet").option(
            "path", (self.folder / "scores").path
        )

    def result(self) -> DataFrame:
        return (self.folder / "scores").read_parquet()


def _get_latest_decisions(rows: DataFrame) -> DataFrame:
    latest = F.max(F.struct("batch", "calibrated", "pred_class")).alias("last")
    return rows.groupBy(ID_COLUMN).agg(latest).select(ID_COLUMN, "last.*")
