"""Assess a scoring batch against a training run before acting on its decisions."""

from pyspark.sql import DataFrame

from firmrisk.jobs.segmentation import place_batch
from firmrisk.models.bundle import Bundle
from firmrisk.models.explanation import explain_scores
from firmrisk.operators.drift import drift_report
from firmrisk.schema import ID_COLUMN, ROW_NO_COLUMN
from firmrisk.session import materialize
from firmrisk.sources.storage import Location, publish, require_current_version


def assess_batch(
    batch_df: DataFrame, run_dir: Location, model_dir: Location, csv: bool = False
) -> DataFrame:
    """Publish the batch's segments, score explanations and drift report to the training run directory.

    Returns the drift report, sorted by descending stability index.
    """
    training_df = (
        require_current_version(run_dir / "training_table") / "firms"
    ).read_parquet()
    place_batch(batch_df, run_dir / "segments", run_dir / "batch_segments", csv)
    contributions_df = explain_scores(
        Bundle.load(model_dir).fitted, batch_df, [ROW_NO_COLUMN, ID_COLUMN]
    )
    drift_df = materialize(drift_report(training_df, batch_df)).orderBy(
        "stability_index", ascending=False
    )
    with publish(run_dir / "assessment") as version_dir:
        (version_dir / "contributions").write_table(contributions_df, csv)
        (version_dir / "drift").write_report(drift_df)
    return drift_df
