"""Test helpers for building small firm DataFrames and comparing results."""

import io
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from firmrisk.operators.frames import create_local_df
from firmrisk.schema import FIRM_COLUMNS, FIRM_SCHEMA, MODELS
from firmrisk.session import WIDE_ROW_SETTINGS
from firmrisk.sources.tables import clean_amounts

_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER"}

# A synthetic firm whose derived columns are consistent with their formulas.
DEFAULT_FIRM = {
    "province": "Northshire",
    "sales_revenue": 1000.0,
    "employees": 10,
    "net_income": 50.0,
    "operating_income": 100.0,
    "max_deductible": 30.0,
    "financial_expenses": 20.0,
    "tax_shield": 20.0,
    "operating_cash_flow": 80.0,
    "current_taxes": 25.0,
    "ateco": 100,
    "sector": "Bakeries",
    "alert_index": "4",
    "distress": False,
}


def local_session(scratch_dir: Path) -> SparkSession:
    """Create a local SparkSession with its checkpoints and warehouse under ``scratch_dir``."""
    spark = (
        SparkSession.builder.master("local[8]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(scratch_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .config(map=WIDE_ROW_SETTINGS)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing and automatic broadcast joins to mimic large-table plans."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_shuffle_metrics(df: DataFrame) -> list[tuple[int, int]]:
    """Execute the query and return (records written, uncompressed bytes) for each shuffle."""

    def walk_plan(node) -> Iterator[tuple[int, int]]:
        if node.nodeName() == "Exchange":
            metrics = node.metrics()
            yield metrics.apply("shuffleRecordsWritten").value(), metrics.apply(
                "dataSize"
            ).value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    """Convert a pandas DataFrame to Spark, mapping NaN to null."""
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def make_scores(spark: SparkSession, scores: Sequence, labels: Sequence) -> DataFrame:
    """Build labelled firms with one score per model; a scalar score is repeated for all models."""
    matrix = np.asarray(scores, dtype=float).reshape(len(labels), -1) * np.ones(
        len(MODELS)
    )
    labelled_scores = enumerate(zip(labels, matrix.tolist()), 1)
    rows = [
        (company_id, bool(label), *firm_scores)
        for company_id, (label, firm_scores) in labelled_scores
    ]
    scores_ddl = ", ".join(f"{model} double" for model in MODELS)
    return create_local_df(
        spark, rows, f"company_id bigint, distress boolean, {scores_ddl}"
    )


def make_firms(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one firm per dict of overrides to :data:`DEFAULT_FIRM`, with IDs starting at 1."""
    firms = [
        {"company_id": company_id, **DEFAULT_FIRM, **fields}
        for company_id, fields in enumerate(overrides, 1)
    ]
    rows = [[firm[column] for column in FIRM_COLUMNS] for firm in firms]
    return clean_amounts(create_local_df(spark, rows, FIRM_SCHEMA))


def collect_column(df: DataFrame, column: str, order_by: str = "company_id") -> list:
    """Collect a column's values into a list, sorted by ``order_by``."""
    return [row[column] for row in df.orderBy(order_by).collect()]


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC by comparing all distressed/non-distressed pairs; ties count as half."""
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def assert_same_rows(actual: list, expected: list, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats within ``tolerance``."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        for left, right in zip(actual_row, expected_row, strict=True):
            if isinstance(left, float) and isinstance(right, float):
                assert math.isclose(
                    left, right, rel_tol=tolerance, abs_tol=tolerance
                ), (actual_row, expected_row)
            else:
                assert left == right, (actual_row, expected_row)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match DuckDB's result for ``sql`` on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        expected_schema = [
            row[:2] for row in connection.sql(f"DESCRIBE {sql}").fetchall()
        ]
        expected_rows = connection.sql(sql).fetchall()
    assert [
        (column, _SQL_TYPES.get(dtype, dtype.upper())) for column, dtype in df.dtypes
    ] == expected_schema
    assert_same_rows(df.collect(), expected_rows)


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        round(value, 6) for value in row if isinstance(value, float)
    ]
