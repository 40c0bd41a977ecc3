"""End-to-end training pipeline: build reports, segments, models and decisions from a training file."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmrisk.jobs.modelling import train_bundle
from firmrisk.jobs.places import load_province_lookup
from firmrisk.jobs.profile import write_profile
from firmrisk.jobs.scoring import score_file
from firmrisk.jobs.segmentation import run_segmentation
from firmrisk.models.learners import TrainingOptions
from firmrisk.operators.geography import build_location_lookup
from firmrisk.operators.thresholds import COUNTS
from firmrisk.schema import ENSEMBLE
from firmrisk.session import run_concurrently
from firmrisk.sources.firm_files import read_training_file
from firmrisk.sources.storage import LATEST_FOLDER, Location, promote_latest, publish

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Inputs:
    """Inputs to a training run. The register is required only if the province lookup is not yet cached."""

    training_file: Location
    scoring_file: Location | None = None
    register: Location | None = None
    province_fixes: DataFrame | None = None
    multiline: bool = False


def run_training(
    inputs: Inputs,
    output: Location,
    options: TrainingOptions,
    model_dir: Location | None = None,
    neighbour_map: bool = False,
    csv: bool = False,
) -> DataFrame:
    """Publish each step to its own subdirectory of ``output`` and return the ensemble's held-out metrics.

    The model bundle is saved to ``model_dir``, which defaults to ``output/models``. Scoring is skipped
    if there is no scoring file. If ``csv`` is set, the out-of-fold scores and segment assignments are
    also exported as CSV to ``output/firms/latest``.
    """
    log.info("Reading %s", inputs.training_file.path)
    with publish(output / "training_table") as version_dir:
        input_df = read_training_file(inputs.training_file, inputs.multiline)
        firms_df = (version_dir / "firms").write_parquet(input_df)
    provinces_df = load_province_lookup(inputs.register, output / "province_lookup")

    log.info("Profiling the firms")
    summary_row = write_profile(firms_df, output / "profile").first()
    if duplicate_count := summary_row.duplicate_ids:
        raise ValueError(
            f"Training needs one row per company, but {duplicate_count} rows repeat an id"
        )

    log.info("Segmenting the firms, cross-validating and fitting the final models")
    locations_df = build_location_lookup(provinces_df, inputs.province_fixes)
    bundle_dir = model_dir or output / "models"
    fit_tasks = [
        lambda: run_segmentation(
            firms_df, locations_df, output / "segments", neighbour_map
        ),
        lambda: train_bundle(firms_df, options, output / "validation", bundle_dir),
    ]
    # K-means reads its input from disk, so at any scale it can run concurrently with fits that cache theirs.
    assignments_df, (bundle, validation) = run_concurrently(output.spark, fit_tasks)
    with publish(output / "importance") as version_dir:
        (version_dir / "features").write_report(bundle.fitted.feature_importance())
    if csv:
        with publish(output / "firms") as version_dir:
            (version_dir / LATEST_FOLDER / "out_of_fold_scores").write_csv(
                validation.scores
            )
            (version_dir / LATEST_FOLDER / "assignments").write_csv(assignments_df)
            promote_latest(version_dir, output / "firms")

    if inputs.scoring_file is not None and inputs.scoring_file.exists():
        log.info("Scoring %s", inputs.scoring_file.path)
        # Reload the saved forest: it is much cheaper to send to tasks than the freshly fitted one.
        score_file(
            inputs.scoring_file, bundle_dir, output / "scoring", inputs.multiline
        )
    else:
        log.info("There is no scoring file, so no decisions are written")

    return validation.results.filter(F.col("model") == ENSEMBLE).select(
        "policy",
        "firms",
        "positives",
        "threshold",
        *COUNTS,
        "f1",
        "roc_auc",
        "average_precision",
    )
