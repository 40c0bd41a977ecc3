"""Test that streaming jobs match batch results regardless of batching, ordering, restarts or replays."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from firmrisk.plans import evaluation_sql, ingest_sql, streams_sql
from firmrisk.plans.geography import load_region_lookup
from firmrisk.plans.segments import load_centres
from firmrisk.schema import FIRM_COLUMNS
from firmrisk.sources.incremental import IncrementalTable
from firmrisk.sources.tables import read_table, stream_table
from firmrisk.streaming.decisions import CalibratedDecisions
from firmrisk.streaming.deliveries import RegionSegmentCounts, TrainingLineLoader
from firmrisk.streaming.filings import DailyAlertAudit, LatestAccounts, ProvinceRisk
from tests.support import assert_matches_sql


@pytest.fixture
def run_in_pieces(spark, data_dir, folder, monkeypatch):
    """Stream a table in three random splits, injecting a failure right after a commit in the second."""
    original_commit = IncrementalTable.commit

    def run(job, table_name, stop_after_writes=1):
        source_df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
        write_counter = count(1)

        def commit_then_fail(table, changes, batch):
            original_commit(table, changes, batch)
            if next(write_counter) == stop_after_writes:
                raise InterruptedError("stopped by the test")

        for split_index in range(3):
            split_df = source_df.filter(F.floor(F.rand(0) * 3) == split_index)
            split_df.write.mode("append").parquet(
                (folder / "inbox" / f"{table_name}.parquet").path
            )
            stream_df = stream_table(spark, (folder / "inbox").path, table_name)
            if split_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(IncrementalTable, "commit", commit_then_fail)
                    with pytest.raises(
                        StreamingQueryException, match="stopped by the test"
                    ):
                        job.catch_up(stream_df)
            job.catch_up(stream_df)
        return job.catch_up(stream_df)

    return run


def test_training_lines(data_dir, folder, run_in_pieces):
    job = TrainingLineLoader(folder / "job")
    assert_matches_sql(
        run_in_pieces(job, "firm_lines", 2), streams_sql.LINES_PER_FILE, data_dir
    )
    firms_df = job.firms.read().select("line_id", *FIRM_COLUMNS)
    assert_matches_sql(firms_df, ingest_sql.VALID_LINES, data_dir)
    quarantine_df = job.quarantine.read().select(
        "line_id", "file_name", "fault", "line"
    )
    assert_matches_sql(quarantine_df, ingest_sql.REJECTED_LINES, data_dir)


def test_latest_accounts(data_dir, folder, run_in_pieces):
    result_df = run_in_pieces(LatestAccounts(folder / "job"), "firm_updates")
    assert_matches_sql(result_df, streams_sql.LATEST_ACCOUNTS, data_dir)


@pytest.mark.parametrize("stop_after_writes", [1, 2])
def test_province_risk(data_dir, folder, run_in_pieces, stop_after_writes):
    result_df = run_in_pieces(
        ProvinceRisk(folder / "job"), "firm_updates", stop_after_writes
    )
    assert_matches_sql(result_df, streams_sql.CURRENT_PROVINCE_RISK, data_dir)


def test_daily_alert_audit(data_dir, folder, run_in_pieces):
    result_df = run_in_pieces(DailyAlertAudit(folder / "job"), "firm_updates")
    assert_matches_sql(result_df, streams_sql.DAILY_ALERT_AUDIT, data_dir)


def test_region_segments(spark, data_dir, folder, run_in_pieces):
    job = RegionSegmentCounts(
        folder / "job",
        load_centres(spark, data_dir),
        load_region_lookup(spark, data_dir),
    )
    assert_matches_sql(
        run_in_pieces(job, "new_firms"), streams_sql.REGION_SEGMENT_MIX, data_dir
    )


def test_calibrated_decisions(spark, data_dir, folder, run_in_pieces):
    job = CalibratedDecisions(
        folder / "job", read_table(spark, data_dir, "panel_scores")
    )
    result_df = run_in_pieces(job, "score_events")
    assert_matches_sql(result_df, evaluation_sql.CALIBRATED_DECISIONS, data_dir)
