"""Queries that run a streaming job over a table's available files and return a snapshot of the result."""

from pyspark.sql import DataFrame, SparkSession

from firmrisk.plans.geography import load_region_lookup
from firmrisk.plans.segments import load_centres
from firmrisk.sources.storage import create_scratch_folder
from firmrisk.sources.tables import read_table, stream_table
from firmrisk.streaming.decisions import CalibratedDecisions
from firmrisk.streaming.deliveries import RegionSegmentCounts, TrainingLineLoader
from firmrisk.streaming.filings import DailyAlertAudit, LatestAccounts, ProvinceRisk


def stream_load_training_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream training lines into a typed table, quarantine invalid ones and return per-file counts."""
    job = TrainingLineLoader(create_scratch_folder(spark, "training-lines"))
    return job.catch_up(stream_table(spark, data_dir, "firm_lines"))


def stream_latest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's latest filed accounts, handling late and duplicate filings."""
    job = LatestAccounts(create_scratch_folder(spark, "latest-accounts"))
    return job.catch_up(stream_table(spark, data_dir, "firm_updates"))


def stream_province_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain distress rates per province as updates change a firm's label or province."""
    job = ProvinceRisk(create_scratch_folder(spark, "province-risk"))
    return job.catch_up(stream_table(spark, data_dir, "firm_updates"))


def stream_daily_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings, late arrivals and alert index formula matches per filing day."""
    job = DailyAlertAudit(create_scratch_folder(spark, "daily-alert-audit"))
    return job.catch_up(stream_table(spark, data_dir, "firm_updates"))


def stream_region_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of incoming firms across the saved segments for each region."""
    output = create_scratch_folder(spark, "region-segments")
    job = RegionSegmentCounts(
        output, load_centres(spark, data_dir), load_region_lookup(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "new_firms"))


def stream_calibrated_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current decision for each company that has all five model scores."""
    holdout_scores = read_table(spark, data_dir, "panel_scores")
    job = CalibratedDecisions(
        create_scratch_folder(spark, "calibrated-decisions"), holdout_scores
    )
    return job.catch_up(stream_table(spark, data_dir, "score_events"))
