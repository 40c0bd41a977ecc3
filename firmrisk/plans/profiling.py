"""Profiling queries for the firm table: data quality, distributions and distress rates by group."""

from pyspark.sql import DataFrame, SparkSession

from firmrisk.jobs.profile import write_profile
from firmrisk.operators import audits, metrics, profiling, risk
from firmrisk.plans.ingest import load_lines
from firmrisk.sources.storage import create_scratch_folder
from firmrisk.sources.tables import read_table


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw training file, write all profiling reports and return the summary."""
    firms, quarantine = load_lines(spark, data_dir)
    return write_profile(
        firms, create_scratch_folder(spark, "profile"), quarantine.count()
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the firm table in one row: size, positive rate, duplicate IDs and rows, and null count."""
    return profiling.dataset_summary(read_table(spark, data_dir, "firms"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values per column, ranked by descending cardinality."""
    return profiling.column_profile(read_table(spark, data_dir, "firms"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and estimate distinct counts to well within 5%."""
    return profiling.approx_column_profile(read_table(spark, data_dir, "firms"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution and the class weights that correct for imbalance."""
    return profiling.class_balance(read_table(spark, data_dir, "firms"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and eleven exact quantiles per numeric column."""
    return profiling.numeric_summary(read_table(spark, data_dir, "firms"))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate eleven quantiles per accounting column in a single scan, within 0.05% rank error."""
    return profiling.approx_numeric_quantiles(read_table(spark, data_dir, "firms"))


def sector_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors with at least 30 firms by distress rate."""
    return risk.sector_risk(read_table(spark, data_dir, "firms"))


def province_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank provinces with at least 40 firms by distress rate."""
    return risk.province_risk(read_table(spark, data_dir, "firms"))


def flag_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distress rate of firms with and without each of seven warning flags."""
    return risk.flag_risk(read_table(spark, data_dir, "firms"))


def loss_combination_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distress rate by how many of net income, operating income and cash flow are negative."""
    return risk.loss_combination_risk(read_table(spark, data_dir, "firms"))


def alert_formula_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the alert index against cash flow / financial expenses and summarise firms rated excellent."""
    return audits.audit_alert_formula(read_table(spark, data_dir, "firms"))


def tax_formula_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the maximum deductible amount and the tax shield against their formulas."""
    return audits.audit_tax_formulas(read_table(spark, data_dir, "firms"))


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC against the distress label for each of eleven features."""
    return metrics.single_feature_auc(read_table(spark, data_dir, "firms"))


def feature_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute covariance and correlation of the log-scaled accounting columns to find redundant ones."""
    return profiling.feature_covariance(read_table(spark, data_dir, "firms"))
