"""Ingestion queries for raw training lines, restated accounts and separately delivered model scores."""

from pyspark.sql import DataFrame, SparkSession

from firmrisk.jobs import ingest
from firmrisk.operators import audits, decisions, encoding, validation
from firmrisk.schema import FIRM_COLUMNS, ID_COLUMN
from firmrisk.sources.storage import create_scratch_folder
from firmrisk.sources.tables import read_table


def load_training_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw training file into typed firm records, quarantining invalid lines."""
    return load_lines(spark, data_dir).firms.select("line_id", *FIRM_COLUMNS)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid training line with its first validation error, for the sender to correct."""
    return load_lines(spark, data_dir).quarantine.select(
        "line_id", "file_name", "fault", "line"
    )


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw label string with its parsed value and frequency."""
    return validation.label_spellings(read_table(spark, data_dir, "firm_lines"))


def upsert_firm_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each company's latest filing into the firm table, recording the merge action per row."""
    firms, filings = (
        read_table(spark, data_dir, name) for name in ("firms", "firm_updates")
    )
    return ingest.merge_firm_updates(
        firms, filings, create_scratch_folder(spark, "firm-table")
    )


def align_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each model's latest score to one row per company and flag whether all five are present."""
    return decisions.align_scores(read_table(spark, data_dir, "score_events"))


def rebuild_alert_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the scoring batch's alert index from its amount columns and flag mismatches."""
    return audits.rebuild_alert_index(read_table(spark, data_dir, "new_firms"))


def fill_sector_from_ateco(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each firm's sector, imputing missing values from the ATECO activity code where possible."""
    imputed = encoding.fill_sector_from_ateco(read_table(spark, data_dir, "firms"))
    return imputed.select(ID_COLUMN, "ateco", "sector", "source")


def load_lines(spark: SparkSession, data_dir: str) -> ingest.IngestResult:
    """Validate and store the raw training lines from ``data_dir``."""
    lines = read_table(spark, data_dir, "firm_lines")
    return ingest.load_training_lines(
        lines, create_scratch_folder(spark, "training-lines")
    )
