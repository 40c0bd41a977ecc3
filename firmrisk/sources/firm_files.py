"""Readers for input CSV files of firms.

Files with a header are parsed strictly: columns are matched by name and invalid values fail the job.
Files that may be malformed are read as raw lines and validated by :mod:`firmrisk.operators.validation`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from firmrisk.functions.text import decimal_value, label_value
from firmrisk.operators.frames import with_row_number
from firmrisk.schema import (
    AMOUNT_COLUMNS,
    FIRM_COLUMNS,
    HEADER_TO_COLUMN,
    ID_COLUMN,
    LABEL_COLUMN,
    ROW_NO_COLUMN,
)
from firmrisk.sources.storage import CSV_DIALECT, Location
from firmrisk.sources.tables import MAX_BYTES_PER_BATCH

SCORING_COLUMNS = tuple(name for name in FIRM_COLUMNS if name != LABEL_COLUMN)

_STRICT_CSV = {**CSV_DIALECT, "mode": "FAILFAST", "enforceSchema": False}
_NON_FINITE = r"(?i)\A *+[+-]?(?:nan|inf|infinity) *+\z"


def read_training_file(source: Location, multiline: bool = False) -> DataFrame:
    """Read labelled firms from a CSV file or folder. Fails on a missing file or invalid label.

    ``multiline`` allows line breaks in quoted values, but limits parallelism to one task per file.
    """
    firms = _read_firms(source, FIRM_COLUMNS, multiline)
    label = F.coalesce(
        label_value(LABEL_COLUMN), _raise_parse_error(LABEL_COLUMN, "TRUE or FALSE")
    )
    return firms.withColumn(LABEL_COLUMN, label).select(*FIRM_COLUMNS)


def read_scoring_file(source: Location, multiline: bool = False) -> DataFrame:
    """Read unlabelled firms from a CSV file or folder. Fails on a missing file.

    A company may appear more than once, so rows are identified by ``row_no``. It is read from the
    file if present, and otherwise generated in input order.
    """
    firms = _read_firms(source, SCORING_COLUMNS, multiline)
    if ROW_NO_COLUMN not in firms.columns:
        firms = add_file_order_row_number(firms, ROW_NO_COLUMN)
    return firms.select(ROW_NO_COLUMN, *SCORING_COLUMNS)


def stream_scoring_files(folder: Location, multiline: bool = False) -> DataFrame:
    """Stream unlabelled firms from CSV files as they arrive in a folder.

    The folder must already contain a file, and all later files must have the same header.
    """
    headers = _read_header(folder, SCORING_COLUMNS, multiline)
    reader = folder.spark.readStream.options(**_STRICT_CSV, multiLine=multiline)
    reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    return _parse_columns(reader.schema(_file_schema(headers)).csv(folder.path))


def read_lines(source: Location) -> DataFrame:
    """Read raw lines from a text file or folder as ``line_id``, ``file_name`` and ``line``."""
    lines = source.spark.read.text(source.require().path)
    lines = lines.select("_metadata.file_name", F.col("value").alias("line"))
    return add_file_order_row_number(lines, "line_id").select(
        "line_id", "file_name", "line"
    )


def stream_lines(folder: Location) -> DataFrame:
    """Stream raw lines from the text files in a folder as ``file_name`` and ``line``."""
    lines = folder.spark.readStream.option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    ).text(folder.path)
    return lines.select("_metadata.file_name", F.col("value").alias("line"))


def _read_firms(
    source: Location, required_columns: Sequence[str], multiline: bool
) -> DataFrame:
    headers = _read_header(source, required_columns, multiline)
    reader = source.spark.read.options(**_STRICT_CSV, multiLine=multiline)
    return _parse_columns(reader.schema(_file_schema(headers)).csv(source.path))


def _parse_columns(raw_df: DataFrame) -> DataFrame:
    """Rename columns and parse numbers strictly, since Spark's own parser would accept ``3.5f``.

    IDs must be non-null. NaN and infinite amounts become null. Integers such as ``12.0`` are
    accepted because exports use that format for columns with missing values.
    """
    firms = raw_df.toDF(*map(_column_name, raw_df.columns))
    parsed_columns = {}
    for name in {ROW_NO_COLUMN, ID_COLUMN, "employees", "ateco"}.intersection(
        firms.columns
    ):
        value = F.regexp_replace(name, r"\.0* *$", "").try_cast("bigint")
        validated = F.coalesce(value, _raise_parse_error(name, "a whole number"))
        parsed_columns[name] = (
            validated
            if name in (ROW_NO_COLUMN, ID_COLUMN)
            else F.when(F.isnotnull(name), validated)
        )
    for name in AMOUNT_COLUMNS:
        parse_error = F.when(
            ~F.col(name).rlike(_NON_FINITE), _raise_parse_error(name, "an amount")
        )
        parsed_columns[name] = F.coalesce(decimal_value(name), parse_error)
    return firms.withColumns(parsed_columns)


def _raise_parse_error(name: str, expected: str) -> Column:
    return F.raise_error(
        F.format_string(f"Firm %s has {name} '%s', not {expected}", ID_COLUMN, name)
    )


def _read_header(
    source: Location, required_columns: Sequence[str], multiline: bool
) -> list[str]:
    reader = source.spark.read.options(**_STRICT_CSV, multiLine=multiline)
    headers = reader.csv(source.require().path).columns
    column_names = [_column_name(header) for header in headers]
    if missing := [name for name in required_columns if name not in column_names]:
        raise ValueError(f"{source.path} lacks the columns {', '.join(missing)}")
    return headers


def _column_name(header: str) -> str:
    return HEADER_TO_COLUMN.get(header.strip(), header.strip())


def _file_schema(headers: Sequence[str]) -> StructType:
    return StructType([StructField(header, StringType()) for header in headers])


def add_file_order_row_number(scan_df: DataFrame, name: str) -> DataFrame:
    """Add a 1-based row number to a file scan, ordered by file name and position in the file."""
    sort_columns = {
        "_file": F.input_file_name(),
        "_block": F.input_file_block_start(),
        "_index": F.monotonically_increasing_id(),
    }
    return with_row_number(
        scan_df.withColumns(sort_columns), list(sort_columns), name
    ).drop(*sort_columns)
