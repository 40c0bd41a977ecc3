"""Parse and validate raw CSV lines, splitting them into typed firm records and rejected rows."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from firmrisk.functions.text import (
    csv_fields,
    decimal_value,
    integer_value,
    label_value,
)
from firmrisk.schema import (
    FIRM_COLUMNS,
    FIRM_SCHEMA,
    ID_COLUMN,
    LABEL_COLUMN,
    NUMERIC_COLUMNS,
)
from firmrisk.session import materialize

REJECTION_REASONS = ("shape", "id", "number", "label")

_PARSERS = {
    LongType(): integer_value,
    DoubleType(): decimal_value,
    BooleanType(): label_value,
    StringType(): F.col,
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into 15 typed firm columns and a rejection reason (``fault``, null if valid).

    The first failed check sets the reason: ``shape`` (not exactly 15 correctly quoted fields), ``id``
    (no integer company ID), ``number`` (unparseable non-empty numeric field) or ``label`` (invalid label).
    """
    fields, empty = F.col("_fields"), F.lit("")
    raw_columns = {
        f"_{name}": F.nullif(F.get(fields, i), empty)
        for i, name in enumerate(FIRM_COLUMNS)
    }
    typed_columns = {
        field.name: _PARSERS[field.dataType](f"_{field.name}") for field in FIRM_SCHEMA
    }
    parse_failures = [
        F.isnotnull(f"_{name}") & F.isnull(name) for name in (*NUMERIC_COLUMNS, "ateco")
    ]
    rejection_reason = (
        F.when(~_has_all_fields(fields), "shape")
        .when(F.isnull(ID_COLUMN), "id")
        .when(reduce(or_, parse_failures), "number")
        .when(F.isnull(LABEL_COLUMN), "label")
    )
    return (
        lines.withColumn("_fields", csv_fields("line"))
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("fault", rejection_reason)
        .drop("_fields", *raw_columns)
    )


def valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid firm records from :func:`parse_lines`, without their raw lines."""
    return parsed_df.filter(F.isnull("fault")).drop("fault", "line")


def rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines rejected by :func:`parse_lines`, each with its rejection reason."""
    return parsed_df.filter(F.isnotnull("fault")).drop(*FIRM_COLUMNS)


def label_spellings(lines: DataFrame) -> DataFrame:
    """Return each distinct raw label in well-formed lines, with its parsed value and frequency."""
    fields = F.col("fields")
    raw_label = F.when(_has_all_fields(fields), F.get(fields, len(FIRM_COLUMNS) - 1))
    counts_df = materialize(
        lines.select(csv_fields("line").alias("fields"))
        .groupBy(raw_label.alias("spelling"))
        .agg(F.count("*").alias("lines"))
    ).dropna()
    return counts_df.select(
        F.nullif("spelling", F.lit("")).alias("spelling"),
        label_value("spelling").cast("int").alias("label"),
        "lines",
        (F.col("lines") / counts_df.select(F.sum("lines")).scalar()).alias("share"),
    )


def counts_per_file(parsed_df: DataFrame) -> DataFrame:
    """Count :func:`parse_lines` rows per file: total, valid, distressed and rejected by reason."""
    is_valid = F.isnull("fault")
    return parsed_df.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.count_if(is_valid).alias("valid"),
        F.count_if(is_valid & F.col(LABEL_COLUMN)).alias("distressed"),
        *(
            F.count_if(F.col("fault") == reason).alias(f"{reason}_faults")
            for reason in REJECTION_REASONS
        ),
    )


def _has_all_fields(fields: Column) -> Column:
    return F.array_size(fields).eqNullSafe(len(FIRM_COLUMNS))
