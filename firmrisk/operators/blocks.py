"""Dense linear algebra on Arrow batches, for sums that would take thousands of SQL expressions."""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmrisk.operators.frames import choose_partition_count
from firmrisk.schema import ID_COLUMN

MIN_ROWS_PER_TASK = 2_000
MAX_ROWS_PER_TASK = 1_000_000


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


pickle_module_by_value(__name__)


def block_to_matrix(
    block: pa.RecordBatch | pa.Table, columns: Sequence[str]
) -> np.ndarray:
    """Convert the given non-null Arrow columns to a matrix with one row per record."""
    return np.column_stack([np.asarray(block[name]) for name in columns])


def list_array_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix."""
    return np.asarray(pc.list_flatten(column)).reshape(len(column), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def records_to_binary_array(records: np.ndarray) -> pa.Array:
    """Pack records into a binary column, which Spark shuffles and stores without per-element overhead."""
    binary_type = pa.binary(records.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(records), [None, pa.py_buffer(records)]
    ).cast(pa.binary())


def from_bytes(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Return a writable copy of the records packed by :func:`records_to_binary_array`."""
    return np.frombuffer(bytearray().join(column.to_numpy(zero_copy_only=False)), dtype)


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances with shape ``(len(points), len(other_points))``."""
    sq_distances = points @ (-2 * other_points.T)
    sq_distances += np.square(other_points).sum(axis=1)
    sq_distances += np.square(points).sum(axis=1)[:, None]
    return np.maximum(sq_distances, 0, out=sq_distances)


def repartition_evenly(points_df: DataFrame, row_count: int) -> DataFrame:
    """Repartition evenly and deterministically by company id, given an approximate row count."""
    num_partitions = choose_partition_count(
        points_df.sparkSession, row_count, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK
    )
    return points_df.repartition(num_partitions, ID_COLUMN).sortWithinPartitions(
        ID_COLUMN
    )


def sum_over_blocks(
    df: DataFrame, summarize: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the flat, fixed-size arrays that ``summarize`` returns for each Arrow batch.

    Each task sums its own batches and Spark adds the partial sums element-wise, so only one array
    is collected regardless of the number of partitions.
    """

    def sum_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(summarize(block) for block in blocks if block.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    partial_sums_df = df.mapInArrow(sum_partition, "cell bigint, value double")
    totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    return np.asarray(totals.sort_by("cell")["value"])


def sample_covariance(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count, means and sample covariance matrix of non-null columns.

    Values are shifted by the first row before their products are summed. This keeps the single pass
    numerically stable and gives a constant column a variance of exactly zero. The covariance is
    zero with fewer than two rows.
    """
    values_df = df.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    first_row = values_df.first()
    if first_row is None:
        return 0, np.zeros(len(columns)), np.zeros((len(columns), len(columns)))
    origin = np.array(first_row)

    def compute_gram_matrix(block: pa.RecordBatch) -> np.ndarray:
        augmented = np.column_stack(
            [np.ones(block.num_rows), block_to_matrix(block, columns) - origin]
        )
        return (augmented.T @ augmented).ravel()

    gram = sum_over_blocks(values_df, compute_gram_matrix).reshape(len(columns) + 1, -1)
    row_count = int(gram[0, 0])
    offset = gram[0, 1:] / gram[0, 0]
    return (
        row_count,
        origin + offset,
        (gram[1:, 1:] - row_count * np.outer(offset, offset)) / max(row_count - 1, 1),
    )
