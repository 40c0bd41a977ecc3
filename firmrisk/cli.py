"""The command line: ``firmrisk train``, ``score``, ``assess``, ``validate`` and ``map``."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firmrisk.jobs import ingest, places, scoring
from firmrisk.jobs.assessment import assess_batch
from firmrisk.jobs.profile import write_profile
from firmrisk.jobs.training_run import Inputs, run_training
from firmrisk.models.bundle import Bundle
from firmrisk.models.folds import FOLDS
from firmrisk.models.learners import MAX_FIT_FIRMS, TrainingOptions
from firmrisk.session import get_session
from firmrisk.sources import firm_files
from firmrisk.sources.storage import Location, require_current_version
from firmrisk.streaming.decisions import FirmScorer
from firmrisk.streaming.deliveries import TrainingLineLoader
from firmrisk.streaming.job import StreamJob

# Each map with the step of a training run, and the report of that step, that it shows.
_MAP_CONFIGS = {
    "region": (places.REGION_MAP, "segments", "region_high_risk_share"),
    "province": (places.PROVINCE_MAP, "profile", "province_risk"),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("firmrisk").setLevel(logging.INFO)
    options.run(get_session(), options).show()


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    def optional(path: str | None) -> Location | None:
        return None if path is None else Location(spark, path)

    fixes = optional(options.province_fixes)
    inputs = Inputs(
        training_file=Location(spark, options.input),
        scoring_file=optional(options.score),
        register=optional(options.register),
        province_fixes=None if fixes is None else fixes.read_csv(),
        multiline=options.multiline,
    )
    training = TrainingOptions(
        options.folds, options.quick, options.max_trees, options.max_fit_firms
    )
    output = Location(spark, options.output)
    models = optional(options.models)
    results = run_training(
        inputs, output, training, models, options.neighbour_map, options.csv
    )
    return results.orderBy("f1", ascending=False)


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    source = Location(spark, options.input)
    output = Location(spark, options.output)
    models = Location(spark, options.models) if options.models else output / "models"
    if not (options.stream or options.every):
        return scoring.score_file(source, models, output / "scoring", options.multiline)
    job = FirmScorer(output / "stream_scoring", Bundle.load(models))
    return _run_streaming_job(
        job, firm_files.stream_scoring_files(source, options.multiline), options.every
    )


def _assess(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    batch = firm_files.read_scoring_file(
        Location(spark, options.input), options.multiline
    )
    output = Location(spark, options.output)
    models = Location(spark, options.models) if options.models else output / "models"
    return assess_batch(batch, output, models, options.csv)


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    source = Location(spark, options.input)
    output = Location(spark, options.output)
    if options.stream or options.every:
        job = TrainingLineLoader(output / "stream_lines")
        return _run_streaming_job(job, firm_files.stream_lines(source), options.every)
    firms, quarantine = ingest.load_training_lines(
        firm_files.read_lines(source), output / "lines"
    )
    return write_profile(firms, output / "profile", quarantine.count())


def _map(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    layer, step, name = _MAP_CONFIGS[options.layer]
    output = Location(spark, options.output)
    report = require_current_version(output / step) / name
    shapes = Location(spark, options.input)
    return places.write_risk_map(layer, report, shapes, output / f"{options.layer}_map")


def _run_streaming_job(
    job: StreamJob, stream: DataFrame, every: str | None
) -> DataFrame:
    job.start(stream, every).awaitTermination()
    return job.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "firmrisk", description="Profile, segment and score firms."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, purpose: str, source: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=purpose, description=purpose
        )
        added.add_argument("input", help=source)
        added.add_argument("--output", default="outputs", help="folder of all results")
        added.set_defaults(run=run)
        return added

    train = command(
        _train, "write reports and segments, and save the models", "labelled CSV"
    )
    train.add_argument(
        "--score", help="unlabelled CSV to decide on; skipped if it is absent"
    )
    train.add_argument(
        "--register", help="register of towns; needed until its lookup is cached"
    )
    train.add_argument(
        "--province-fixes", help="CSV of province, join_name, region, macroarea"
    )
    train.add_argument(
        "--folds", type=int, default=FOLDS, help="folds of the cross-validation"
    )
    train.add_argument(
        "--quick", action="store_true", help="grow about a third of the trees"
    )
    train.add_argument("--max-trees", type=int, help="most trees that any model grows")
    train.add_argument(
        "--max-fit-firms",
        type=int,
        default=MAX_FIT_FIRMS,
        help="most firms that a fold is fitted on",
    )
    train.add_argument(
        "--neighbour-map", action="store_true", help="add the neighbour embedding"
    )

    score = command(
        _score, "decide on new firms with the saved models", "unlabelled CSV"
    )
    assess = command(
        _assess, "write new firms' segments, explanations and drift", "unlabelled CSV"
    )
    for added in (train, assess):
        added.add_argument(
            "--csv", action="store_true", help="write the per-firm tables as CSV"
        )
    for added in (train, score, assess):
        added.add_argument(
            "--models", help="folder of the model bundle; by default OUTPUT/models"
        )
        added.add_argument(
            "--multiline", action="store_true", help="values may hold line breaks"
        )

    validate = command(
        _validate, "quarantine bad lines and profile the rest", "raw labelled CSV"
    )
    for added in (score, validate):
        added.add_argument(
            "--stream", action="store_true", help="take only files not seen before"
        )
        added.add_argument(
            "--every", help="keep streaming at an interval such as '1 minute'"
        )

    shade = command(
        _map, "shade a map by the reports of a training run", "GeoJSON file"
    )
    shade.add_argument(
        "--layer", choices=_MAP_CONFIGS, required=True, help="what the shapes are"
    )
    return parser
