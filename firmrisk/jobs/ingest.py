"""Ingest firm data: validate raw lines, check scoring files and upsert restatements."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmrisk.operators import updates
from firmrisk.operators.profiling import batch_summary
from firmrisk.operators.validation import parse_lines, rejected_rows, valid_rows
from firmrisk.schema import FIRM_COLUMNS
from firmrisk.session import materialize
from firmrisk.sources.firm_files import read_scoring_file
from firmrisk.sources.incremental import IncrementalTable
from firmrisk.sources.storage import Location, publish


class IngestResult(NamedTuple):
    """The stored valid and quarantined records of a load. Every input line is in exactly one of them."""

    firms: DataFrame
    quarantine: DataFrame


def load_training_lines(lines_df: DataFrame, output: Location) -> IngestResult:
    """Publish valid lines as typed ``firms``, and invalid lines with their errors as ``quarantine``.

    Both are partitions of the ``lines`` table, so the input is parsed and written in a single pass.
    """
    is_rejected = F.isnotnull("fault")
    classified_df = parse_lines(lines_df).withColumns(
        {
            "line": F.when(is_rejected, F.col("line")),
            "kind": F.when(is_rejected, "quarantine").otherwise("firms"),
        }
    )
    with publish(output) as version_dir:
        stored_df = (version_dir / "lines").write_parquet(
            classified_df, partition_by="kind"
        )
    firms_df, quarantine_df = (
        stored_df.filter(F.col("kind") == kind) for kind in IngestResult._fields
    )
    return IngestResult(
        valid_rows(firms_df.drop("kind")), rejected_rows(quarantine_df.drop("kind"))
    )


def load_scoring_file(
    source: Location, training_df: DataFrame, output: Location, multiline: bool = False
) -> DataFrame | None:
    """Publish a scoring file as the typed ``batch`` table and summarize it against the training data.

    The scoring file is optional. If it does not exist, write nothing and return None.
    """
    if not source.exists():
        return None
    with publish(output) as version_dir:
        batch_df = (version_dir / "batch").write_parquet(
            read_scoring_file(source, multiline)
        )
    return batch_summary(batch_df, training_df)


def merge_firm_updates(
    firms_df: DataFrame, filings_df: DataFrame, table_dir: Location
) -> DataFrame:
    """Upsert a batch of filings into the firm table at ``table_dir`` and return the updated table.

    The first run initializes the table from ``firms_df``. Later runs write only filings newer than
    the stored ones, so batches can arrive out of order and replaying a batch writes no new files.
    """
    base_table, filings_table = _get_firm_table_parts(table_dir)
    base_table.commit(firms_df.select(*FIRM_COLUMNS), batch=0)
    new_df = updates.latest_statements(filings_df.select(*updates.STATEMENT_COLUMNS))
    existing_df = filings_table.changes()
    if existing_df is not None:
        new_df = materialize(updates.filter_newer_statements(new_df, existing_df))
    if existing_df is None or not new_df.isEmpty():
        filings_table.commit(new_df)
    return read_firm_table(table_dir)


def read_firm_table(table_dir: Location) -> DataFrame:
    """Read the firm table maintained by :func:`merge_firm_updates`, as of its last committed batch."""
    base_table, filings_table = _get_firm_table_parts(table_dir)
    return updates.upsert_statements(base_table.read(), filings_table.read())


def _get_firm_table_parts(
    table_dir: Location,
) -> tuple[IncrementalTable, IncrementalTable]:
    filings_table = IncrementalTable(table_dir / "filings", updates.latest_statements)
    return IncrementalTable(table_dir / "opening"), filings_table
