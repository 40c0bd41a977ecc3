"""Feature engineering and preprocessing queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmrisk.operators import drift, encoding, features, scaling
from firmrisk.schema import (
    CATEGORICAL_COLUMNS,
    ID_COLUMN,
    NUMERIC_COLUMNS,
    ROW_NO_COLUMN,
)
from firmrisk.sources.tables import read_table


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 47 distress model features for each firm."""
    return features.build_model_features(read_table(spark, data_dir, "firms"))


def segment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each firm's 21 financial segmentation features, before clipping and scaling."""
    return features.build_segment_features(read_table(spark, data_dir, "firms"))


def segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply winsorisation, median imputation and robust scaling to the segmentation features."""
    return scaling.segment_matrix(read_table(spark, data_dir, "firms"))


def approx_scaling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the caps and quartiles of the segmentation features, within 0.05% rank error."""
    features_df = segment_features(spark, data_dir)
    return scaling.approx_scaling_statistics(features_df, features.SEGMENT_FEATURES)


def winsorize_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the accounting columns to their 0.5% and 99.5% quantiles."""
    numeric_df = read_table(spark, data_dir, "firms").select(
        ID_COLUMN, *NUMERIC_COLUMNS
    )
    return scaling.apply_scaling(
        numeric_df, scaling.fit_caps(numeric_df, NUMERIC_COLUMNS)
    )


def impute_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the scoring batch with the training medians."""
    firms, batch = _load_training_and_batch(spark, data_dir)
    return scaling.impute(
        batch.select(ROW_NO_COLUMN, ID_COLUMN, *NUMERIC_COLUMNS),
        scaling.fit_medians(firms, NUMERIC_COLUMNS),
    )


def robust_scale_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the scoring batch's numeric columns using the training medians and interquartile ranges."""
    firms, batch = _load_training_and_batch(spark, data_dir)
    scaling_params = scaling.fit_robust_scale(firms, NUMERIC_COLUMNS)
    return scaling.apply_scaling(
        batch.select(ROW_NO_COLUMN, ID_COLUMN, *NUMERIC_COLUMNS), scaling_params
    )


def onehot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map categories to one-hot indices; those with fewer than five firms share one index per feature."""
    return encoding.Vocabulary.fit(read_table(spark, data_dir, "firms")).table


def onehot_encode_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active one-hot indices for each scoring batch row, using the training vocabulary."""
    firms, batch = _load_training_and_batch(spark, data_dir)
    vocabulary = encoding.Vocabulary.fit(firms)
    encoded = vocabulary.encode(batch).select(
        ROW_NO_COLUMN, ID_COLUMN, *(f"{name}_slot" for name in CATEGORICAL_COLUMNS)
    )
    return encoded.withColumn("width", F.lit(sum(vocabulary.widths)))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the scoring batch's categories with integer codes fitted on the training data."""
    firms, batch = _load_training_and_batch(spark, data_dir)
    encoded = encoding.with_category_codes(batch, encoding.fit_category_codes(firms))
    return encoded.select(
        ROW_NO_COLUMN, ID_COLUMN, *(f"{name}_code" for name in CATEGORICAL_COLUMNS)
    )


def oof_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode sector and province with smoothed out-of-fold distress rates."""
    return encoding.target_encode_out_of_fold(read_table(spark, data_dir, "firms"))


def _load_training_and_batch(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "firms"), read_table(
        spark, data_dir, "new_firms"
    )


def batch_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the training data and the scoring batch for each model feature."""
    firms, batch = (
        read_table(spark, data_dir, name) for name in ("firms", "new_firms")
    )
    return drift.drift_report(firms, batch)
