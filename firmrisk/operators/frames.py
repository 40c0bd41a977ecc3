"""Scalable DataFrame utilities: bounded collects, size-aware lookup joins and row numbering."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructType

from firmrisk.functions.numeric import (
    ColumnOrName,
    as_column,
    numeric_array_literal,
    deterministic_uniform,
)
from firmrisk.session import materialize

BROADCAST_BYTES = 32 * 2**20
JOIN_SALTS = 32

_SERIAL_BITS = 33


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but found more")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def name_at(names: Sequence[str], index: ColumnOrName) -> Column:
    """Map a zero-based index to its name, to label rows that were shuffled on a compact integer key."""
    return F.get(F.array(*map(F.lit, names)), index)


def with_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number over a total order, without moving all rows to a single partition.

    Rows are range-partitioned, sorted and numbered within each partition. Only the partition sizes
    are collected, to compute each partition's offset.
    """
    ordered_df = materialize(
        df.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    return _to_consecutive_ids(ordered_df, output_col)


def find_block_boundaries(
    df: DataFrame, block_rows: int, rows: int, partitions: int
) -> pa.Table:
    """Return the first row after each boundary when splitting the sorted table into blocks of ``block_rows``.

    The table is sorted by all columns and consists of consecutive groups of ``rows`` rows, each
    split independently. Any remainder at the end of a group is merged into its last block.
    """
    ordered_df = df.repartitionByRange(partitions, *df.columns).sortWithinPartitions(
        *df.columns
    )
    ordered_df = ordered_df.withColumn(
        "position", F.monotonically_increasing_id()
    ).persist()
    offset_in_group = (F.col("position") - 1) % rows
    is_boundary = (offset_in_group % block_rows == 0) & offset_in_group.between(
        block_rows, rows - block_rows
    )
    try:
        return (
            _to_consecutive_ids(ordered_df, "position")
            .where(is_boundary)
            .toArrow()
            .sort_by("position")
        )
    finally:
        ordered_df.unpersist()


def _to_consecutive_ids(ordered_df: DataFrame, id_col: str) -> DataFrame:
    """Convert a persisted DataFrame's monotonically increasing ids to consecutive ids starting at 1."""
    partition_id = F.shiftright(id_col, _SERIAL_BITS).cast("int")
    num_partitions = ordered_df.rdd.getNumPartitions()
    sizes = {}
    if num_partitions > 1:
        sizes = dict(
            collect_bounded(
                ordered_df.groupBy(partition_id).count(), num_partitions, "partitions"
            )
        )
    start_ids = accumulate(
        (sizes.get(index, 0) for index in range(num_partitions)), initial=1
    )
    offset = F.col(id_col).bitwiseAND(2**_SERIAL_BITS - 1)
    return ordered_df.withColumn(
        id_col, F.get(numeric_array_literal(start_ids, "bigint"), partition_id) + offset
    )


def with_position(report_df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort a report and add a 1-based ``position`` column."""
    return with_row_number(report_df, order).withColumn(
        "position", F.col("position").cast("int")
    )


def hash_sample(
    df: DataFrame, key: str, size: int, rows: int, seed: int | str
) -> DataFrame:
    """Uniformly sample ``size`` out of ``rows`` total rows, independent of row order and partitioning."""
    random_value = deterministic_uniform(key, seed)
    # Pre-filter with a margin, so top-k processes about twice the sample size, not k rows per partition.
    return (
        df.where(random_value < (2 * size + 100) / max(rows, 1))
        .orderBy(random_value, key)
        .limit(size)
    )


def choose_partition_count(
    spark: SparkSession, rows: int, min_rows: int, most: int
) -> int:
    """Choose a partition count that uses every core, subject to ``min_rows`` to ``most`` rows per partition."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, -(-rows // most), min(cores, rows // min_rows))


class Lookup:
    """A lookup table with unique keys, for left joins to a large DataFrame whose keys may be skewed.

    The join strategy depends on the table's measured size. Small tables are broadcast; large ones
    use a salted shuffle join so that no single task receives all rows for a hot key.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = tuple(keys)
        self.broadcast = _compute_size_bytes(table) <= BROADCAST_BYTES

    def attach(
        self,
        rows: DataFrame,
        join_keys: Sequence[ColumnOrName],
        column_aliases: Mapping[str, str],
    ) -> DataFrame:
        """Left-join the lookup columns in ``column_aliases`` onto ``rows``, renaming each to its alias.

        ``join_keys`` are the expressions on ``rows`` that match the lookup's keys. The join is null-safe.
        """
        key_exprs = {
            f"_key_{index}": as_column(key) for index, key in enumerate(join_keys)
        }
        lookup_df = self.table.select(*self.keys, *column_aliases).toDF(
            *key_exprs, *column_aliases.values()
        )
        if self.broadcast:
            lookup_df = F.broadcast(lookup_df)
        else:
            lookup_df = lookup_df.withColumn(
                "_salt", F.explode(numeric_array_literal(range(JOIN_SALTS), "bigint"))
            )
            key_exprs["_salt"] = F.pmod(F.xxhash64(*rows.columns), JOIN_SALTS)
        join_conditions = [F.equal_null(expr, name) for name, expr in key_exprs.items()]
        return rows.join(lookup_df, join_conditions, "left").drop(*key_exprs)


def _compute_size_bytes(df: DataFrame) -> int:
    """Estimate the size in Spark's row format of a table of strings, numbers and numeric arrays."""
    row_size = F.lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_size += F.zeroifnull(F.octet_length(field.name)) + 8
        elif isinstance(field.dataType, ArrayType):
            row_size += 8 * F.zeroifnull(F.array_size(field.name)) + 16
    return df.agg(F.sum(row_size)).first()[0] or 0
