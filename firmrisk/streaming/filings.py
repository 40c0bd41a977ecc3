"""Streaming jobs for financial statement filings, which may be late, duplicated or out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from firmrisk.functions.numeric import build_in_filter
from firmrisk.operators import audits, risk
from firmrisk.operators.updates import (
    STATEMENT_COLUMNS,
    VERSION_COLUMNS,
    latest_statements,
)
from firmrisk.schema import FIRM_COLUMNS, ID_COLUMN, LABEL_COLUMN
from firmrisk.session import materialize
from firmrisk.sources.incremental import IncrementalTable, make_sum_merger
from firmrisk.streaming.job import StreamJob

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)
REDELIVERY_SALTS = 64
# Maximum IDs per micro-batch for predicate pushdown; more would match most Parquet pages anyway.
MAX_PUSHDOWN_IDS = 20_000


class LatestAccounts(StreamJob):
    """Upserts each company's most recently filed statement."""

    @property
    def accounts(self) -> IncrementalTable:
        return IncrementalTable(self.folder / "accounts", latest_statements)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*STATEMENT_COLUMNS).writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.accounts.read().select(ID_COLUMN, "update_id", *FIRM_COLUMNS[1:])

    def _store(self, statements: DataFrame, batch_id: int) -> None:
        self.accounts.commit(latest_statements(statements), batch_id)


class ProvinceRisk(StreamJob):
    """Maintains distress rates per province from each company's most recently filed statement.

    Each micro-batch retracts its companies' previous contributions to the counts and adds their
    current ones. Only those companies' stored rows are merged, avoiding a full recomputation.
    Companies are stored sorted by ID, so a small micro-batch reads only the Parquet pages that
    contain its IDs.
    """

    @property
    def companies(self) -> IncrementalTable:
        return IncrementalTable(self.folder / "companies", _latest_in_id_order)

    @property
    def counts(self) -> IncrementalTable:
        return IncrementalTable(self.folder / "counts", make_sum_merger("province"))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(
            ID_COLUMN, "province", LABEL_COLUMN, *VERSION_COLUMNS
        ).writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        rates = risk.with_distress_rate(self.counts.read().filter(F.col("firms") > 0))
        return rates.withColumn("reportable", F.col("firms") >= risk.MIN_PROVINCE_FIRMS)

    def _store(self, statements: DataFrame, batch_id: int) -> None:
        updates_df = materialize(latest_statements(statements))
        stored_df = self.companies.changes(before=batch_id)
        if stored_df is None:
            count_deltas = risk.distress_counts(updates_df, "province")
        else:
            ids = [
                row[ID_COLUMN]
                for row in updates_df.select(ID_COLUMN).take(MAX_PUSHDOWN_IDS + 1)
            ]
            if len(ids) <= MAX_PUSHDOWN_IDS:
                stored_df = stored_df.filter(build_in_filter(ID_COLUMN, ids))
            previous_df = materialize(
                latest_statements(stored_df.join(updates_df, ID_COLUMN, "left_semi"))
            )
            current_df = latest_statements(updates_df.unionByName(previous_df))
            retractions = risk.distress_counts(previous_df, "province").withColumns(
                {name: -F.col(name) for name in ("firms", "distressed")}
            )
            count_deltas = risk.distress_counts(current_df, "province").unionByName(
                retractions
            )
        # Commit the counts first: a replayed batch must still see the previous company state.
        self.counts.commit(count_deltas, batch_id)
        self.companies.commit(updates_df.orderBy(ID_COLUMN), batch_id)


class DailyAlertAudit(StreamJob):
    """Audits the alert index per filing day, using the state store to deduplicate updates."""

    @property
    def days(self) -> IncrementalTable:
        return IncrementalTable(self.folder / "days", make_sum_merger("filed_day"))

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        audited_df = audits.with_alert_check(stream).select(
            "update_id",
            F.to_date("filed_at").alias("filed_day"),
            (
                F.col("received_at") - F.col("filed_at") > F.lit(LATE_ARRIVAL_THRESHOLD)
            ).alias("late"),
            "alert_number",
            "alert_error",
        )
        # Deduplicate on a salted key first so a heavily duplicated update does not skew one task.
        deduplicated_df = (
            audited_df.withColumn("salt", F.spark_partition_id() % REDELIVERY_SALTS)
            .dropDuplicates(["update_id", "salt"])
            .dropDuplicates(["update_id"])
        )
        return deduplicated_df.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.days.read()

    def _store(self, audited_df: DataFrame, batch_id: int) -> None:
        counts = audited_df.groupBy("filed_day").agg(
            F.count("*").alias("updates"),
            F.count_if("late").alias("late"),
            *audits.alert_counts(),
        )
        # Materialize even if this batch is already committed, as the state store must still be updated.
        self.days.commit(materialize(counts), batch_id)


def _latest_in_id_order(statements: DataFrame) -> DataFrame:
    return latest_statements(statements).orderBy(ID_COLUMN)
