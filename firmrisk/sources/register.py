"""Reader for the official municipality register, which maps provinces to regions and macro-areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmrisk.sources.storage import CSV_DIALECT, KEEP_EMPTY_STRINGS, Location

# Match columns by keyword because the full headers change between releases of the register.
HEADER_KEYWORDS = {
    "province": ("Denominazione", "Unit"),
    "region": ("Denominazione Regione",),
    "macroarea": ("Ripartizione geografica",),
}

# Windows-1252 differs from Latin-1 only in bytes 0x80 to 0x9F, five of which it leaves undefined.
_WINDOWS_1252 = {
    chr(byte): bytes([byte]).decode("cp1252", "ignore") for byte in range(0x80, 0xA0)
}
_CP1252_DEFINED_CHARS = "".join(
    latin1 for latin1, cp1252 in _WINDOWS_1252.items() if cp1252
)
_CP1252_UNDEFINED_CHARS = "".join(
    latin1 for latin1, cp1252 in _WINDOWS_1252.items() if not cp1252
)


def read_register(source: Location) -> DataFrame:
    """Read a semicolon-delimited file as ``line_no``, ``province``, ``region`` and ``macroarea``.

    The file is decoded as Windows-1252, falling back to Latin-1 if it contains an undefined byte.
    Spark's reader supports only the latter, so the differing characters are translated afterwards.
    """
    reader = source.spark.read.options(
        **CSV_DIALECT, **KEEP_EMPTY_STRINGS, lineSep=_detect_line_separator(source)
    )
    raw_df = reader.csv(source.path, sep=";", encoding="ISO-8859-1", multiLine=True)
    column_indices = {
        name: _find_column_index(raw_df.columns, keywords)
        for name, keywords in HEADER_KEYWORDS.items()
    }
    raw_df = raw_df.toDF(*(f"field_{index}" for index in range(len(raw_df.columns))))

    columns = {name: raw_df[index] for name, index in column_indices.items()}
    if raw_df.filter(
        F.concat_ws("", *raw_df.columns).rlike(f"[{_CP1252_UNDEFINED_CHARS}]")
    ).isEmpty():
        replacements = "".join(_WINDOWS_1252.values())
        columns = {
            name: F.translate(column, _CP1252_DEFINED_CHARS, replacements)
            for name, column in columns.items()
        }
    return raw_df.select(
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        *(column.alias(name) for name, column in columns.items()),
    )


def _detect_line_separator(source: Location) -> str:
    """Detect CRLF or LF, since bare LFs in a CRLF file's header break Spark's auto-detection."""
    crlf_lines = source.spark.read.text(source.require().path, lineSep="\r\n")
    return "\r\n" if len(crlf_lines.select(F.lit(1)).take(2)) > 1 else "\n"


def _find_column_index(headers: Sequence[str], keywords: Sequence[str]) -> int:
    for index, header in enumerate(headers):
        if all(keyword in header for keyword in keywords):
            return index
    raise ValueError(
        f"No column of the register has {' and '.join(keywords)} in its title"
    )
