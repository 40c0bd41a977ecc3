"""Shared corpus utilities: word extraction, row keys, materialization and per-text functions."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from firmrisk.functions.numeric import ColumnOrName
from firmrisk.operators.blocks import pickle_module_by_value
from firmrisk.sources.storage import create_scratch_folder

DOC_ID = "doc_id"
TEXT = "text"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

pickle_module_by_value(__name__)


def text_or_empty(text: ColumnOrName = TEXT) -> Column:
    """Return the text, replacing null with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_bytes(text: ColumnOrName = TEXT) -> Column:
    """Return the text as UTF-8 bytes, or empty bytes for null."""
    return text_or_empty(text).cast("binary")


def sanitize_utf8(text: ColumnOrName = TEXT) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return F.make_valid_utf8(text_or_empty(text))


def extract_words(text: ColumnOrName = TEXT, pattern: str = WORD_PATTERN) -> Column:
    """Extract words, delimited by ASCII whitespace by default. Null gives an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(pattern), 0)


def word_ngrams(words: Column, n: int) -> Column:
    """Return all word n-grams as space-separated strings. Bind ``words`` with :func:`let`."""
    start_words = F.slice(words, 1, F.greatest(F.size(words) - (n - 1), F.lit(0)))
    return F.transform(
        start_words,
        lambda word, i: F.concat_ws(
            " ", word, *(words[i + offset] for offset in range(1, n))
        ),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression referenced inside a lambda is otherwise re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def row_key(
    doc_id: ColumnOrName = DOC_ID, text: ColumnOrName = TEXT
) -> dict[str, Column]:
    """Build a non-null composite key that distinguishes texts even if their ids are null or duplicated."""
    return {
        "doc": F.coalesce(doc_id, F.lit(0)).cast("bigint"),
        "digest": F.xxhash64(F.isnull(doc_id), doc_id, text),
    }


def row_key_join_condition(docs_alias: str, results_alias: str) -> list[Column]:
    """Build the condition for joining aliased documents to results keyed by :func:`row_key`."""
    key = row_key(f"{docs_alias}.{DOC_ID}", f"{docs_alias}.{TEXT}")
    return [value == F.col(f"{results_alias}.{name}") for name, value in key.items()]


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column with its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared scratch folder, so it survives executor loss.

    Spark then has accurate size statistics and can split skewed keys when joining two such tables.
    """
    return create_scratch_folder(df.sparkSession, purpose).write_parquet(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is assumed to be tuned to the data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_rows`` rows to bound the size of intermediate data."""
    for batch in batches:
        for start in range(0, batch.num_rows, max_rows):
            yield batch.slice(start, max_rows)


def map_texts(
    df: DataFrame,
    function: Callable[[Any], Any],
    result_ddl: str,
    prepare: Callable[[pa.Array], Iterable[pa.Scalar]] = iter,
) -> DataFrame:
    """Apply ``function`` to each text, replacing ``text`` with the column defined by ``result_ddl``.

    Each batch of texts first passes through ``prepare``, for work that is cheaper when vectorized.
    """
    (field,) = StructType.fromDDL(result_ddl)
    name = field.name
    arrow_type = to_arrow_type(field.dataType)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 500):
            values = pa.array(
                [function(text.as_py()) for text in prepare(batch[TEXT])], arrow_type
            )
            yield batch.append_column(name, values).drop_columns(TEXT)

    return df.mapInArrow(map_batches, StructType([*df.drop(TEXT).schema, field]))
