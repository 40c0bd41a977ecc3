"""Batch and streaming readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from firmrisk.functions.numeric import finite
from firmrisk.schema import AMOUNT_COLUMNS

# Caps the size of a micro-batch, and therefore of every group in it, regardless of the backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30


def clean_amounts(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite amounts with null, as all operators expect."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {name: finite(name) for name in AMOUNT_COLUMNS if name in existing_columns}
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and clean any amount columns."""
    return clean_amounts(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream and clean any amount columns."""
    schema = spark.read.parquet(f"{data_dir}/{name}.parquet").schema
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return clean_amounts(reader.parquet(f"{data_dir}/{{{name}.parquet}}"))
