"""Strict parsers for numbers, labels and CSV records, and join keys for place names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from firmrisk.functions.numeric import ColumnOrName, as_column, finite

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_INTEGER = r"\A *+[+-]?[0-9]{1,18} *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_TRUE = r"(?i)\A *+(?:true|1) *+\z"
_FALSE = r"(?i)\A *+(?:false|0) *+\z"
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_CSV_RECORD = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"


def integer_value(text: ColumnOrName) -> Column:
    """Parse an optionally signed integer of up to 18 digits, returning null for any other text."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def decimal_value(text: ColumnOrName) -> Column:
    """Parse a finite decimal number, returning null for any other text.

    A plain cast would also accept ``1.5d``, ``inf`` and hexadecimal floats.
    """
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL), finite(text.try_cast("double")))


def label_value(text: ColumnOrName) -> Column:
    """Parse ``TRUE``/``1`` or ``FALSE``/``0`` as a boolean, ignoring case. Other text becomes null."""
    text = as_column(text)
    return F.when(text.rlike(_FALSE), False).when(text.rlike(_TRUE), True)


def format_class_label(condition: ColumnOrName) -> Column:
    """Format a boolean as the ``TRUE`` or ``FALSE`` class label used in decision files."""
    return F.when(as_column(condition), "TRUE").otherwise("FALSE")


def csv_fields(line: ColumnOrName) -> Column:
    """Split a CSV record into unquoted fields, returning null if its quoting is malformed.

    ``from_csv`` silently repairs malformed quotes, which would hide them from validation.
    """
    line = as_column(line)
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_RECORD), F.transform(fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def name_key(name: ColumnOrName) -> Column:
    """Normalize a place name into a join key that ignores case, accents and punctuation.

    Spark has no Unicode normalization, so that step runs in a pandas UDF. Deduplicate the names first.
    """

    @F.pandas_udf("string")
    def normalize_unicode(names: pd.Series) -> pd.Series:
        return names.str.lower().str.normalize("NFKD")

    unaccented = F.regexp_replace(normalize_unicode(name), r"\p{M}+", "")
    return F.trim(F.regexp_replace(unaccented, "[^a-z0-9]+", " "))
