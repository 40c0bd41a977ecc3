"""Deduplicate and upsert restated financial statements, keeping the latest for each company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmrisk.schema import FIRM_COLUMNS, ID_COLUMN

# A company's statements are ordered by these columns, regardless of arrival order.
VERSION_COLUMNS = ("filed_at", "update_id")
STATEMENT_COLUMNS = (*FIRM_COLUMNS, *VERSION_COLUMNS)


def latest_statements(statements: DataFrame) -> DataFrame:
    """Return the full row of each company's most recently filed statement.

    The result is unaffected by duplicate rows or by how the input is batched. Map-side partial
    aggregation prevents skew from companies that file very often.
    """
    latest_row = F.max_by(
        F.struct(*statements.drop(ID_COLUMN).columns), F.struct(*VERSION_COLUMNS)
    )
    return (
        statements.groupBy(ID_COLUMN)
        .agg(latest_row.alias("latest"))
        .select(ID_COLUMN, "latest.*")
    )


def filter_newer_statements(statements: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the statements that are newer than every existing statement for the same company."""
    version = F.struct(*VERSION_COLUMNS)
    existing_versions = existing_df.select(
        F.col(ID_COLUMN).alias("known_id"), version.alias("known_version")
    )
    stale_condition = [
        F.col(ID_COLUMN) == F.col("known_id"),
        version <= F.col("known_version"),
    ]
    return statements.join(existing_versions, stale_condition, "left_anti")


def upsert_statements(firms: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Upsert the output of :func:`latest_statements` into firms, adding ``update_id`` and ``action``.

    Both joins are on unique keys and need only the IDs from one side. When few companies have filed,
    Spark avoids shuffling the firm table.
    """
    unchanged_df = firms.join(latest_df, ID_COLUMN, "left_anti").select(
        *FIRM_COLUMNS, F.lit("kept").alias("action")
    )
    existing_ids = firms.select(ID_COLUMN, F.lit("updated").alias("action"))
    upserts_df = latest_df.join(existing_ids, ID_COLUMN, "left").fillna(
        {"action": "inserted"}
    )
    merged_df = upserts_df.unionByName(unchanged_df, allowMissingColumns=True)
    return merged_df.select(*FIRM_COLUMNS, "update_id", "action")
