"""End-to-end tests for the CLI commands, from input files to published outputs."""

import json
import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from firmrisk.cli import main
from firmrisk.jobs.scoring import DECISION_FILES
from firmrisk.operators.features import build_model_features
from firmrisk.schema import (
    ENSEMBLE,
    HEADER_TO_COLUMN,
    ID_COLUMN,
    LABEL_COLUMN,
    MODELS,
    ROW_NO_COLUMN,
)
from firmrisk.sources.firm_files import read_scoring_file
from tests.support import roc_auc

pytestmark = pytest.mark.slow

COLUMN_TO_HEADER = {column: header for header, column in HEADER_TO_COLUMN.items()}
REGISTER_HEADERS = {
    "province": "Denominazione dell'Unità territoriale",
    "region": "Denominazione Regione",
    "macroarea": "Ripartizione geografica",
}


def run(*args):
    main([str(arg) for arg in args])


def get_latest_version(output_dir):
    return max(output_dir.glob("edition-*"))


def read_report(report_dir):
    return pd.concat(
        pd.read_csv(path, dtype={"policy": str})
        for path in sorted(report_dir.glob("*.csv"))
    )


@pytest.fixture(scope="module")
def study(spark, small_data_dir, tmp_path_factory):
    """Return a directory of raw input files, with the training outputs under ``out``."""
    root = tmp_path_factory.mktemp("study")

    def load_table(name):
        return pd.read_parquet(
            Path(small_data_dir, f"{name}.parquet"), dtype_backend="pyarrow"
        )

    load_table("firms").rename(columns=COLUMN_TO_HEADER).to_csv(
        root / "train.csv", index=False
    )
    batch = (
        load_table("new_firms").sort_values(ROW_NO_COLUMN).drop(columns=ROW_NO_COLUMN)
    )
    batch.rename(columns=COLUMN_TO_HEADER).to_csv(root / "new.csv", index=False)
    municipalities = (
        load_table("municipalities")
        .sort_values("line_no")
        .rename(columns=REGISTER_HEADERS)
    )
    municipalities.to_csv(root / "towns.csv", sep=";", encoding="cp1252", index=False)

    # The first run fails on duplicate IDs. The second omits --register, so it must reuse the cached lookup.
    load_table("firms").iloc[[0, 0]].to_csv(root / "repeats.csv", index=False)
    with pytest.raises(ValueError, match="one row per company"):
        run(
            "train",
            root / "repeats.csv",
            "--output",
            root / "out",
            "--register",
            root / "towns.csv",
        )
    run(
        *(
            "train",
            root / "train.csv",
            "--output",
            root / "out",
            "--score",
            root / "new.csv",
        ),
        *("--folds", 3, "--max-trees", 4, "--neighbour-map", "--csv"),
    )
    return root


@pytest.fixture(scope="module")
def batch_scores(study):
    return pd.read_parquet(
        get_latest_version(study / "out/scoring") / "scores"
    ).sort_values(ROW_NO_COLUMN)


def test_metrics_match_out_of_fold_scores(study):
    validation_dir = get_latest_version(study / "out/validation")
    scores = pd.read_parquet(validation_dir / "out_of_fold_scores")
    assert set(scores.fold) == {0, 1, 2}
    metrics = read_report(validation_dir / "metrics")
    assert len(metrics) == 36
    for row in metrics.itertuples():
        flagged = scores[row.model] >= row.threshold
        assert (row.tp, row.fp) == (
            (flagged & scores[LABEL_COLUMN]).sum(),
            (flagged & ~scores[LABEL_COLUMN]).sum(),
        )
        assert row.roc_auc == pytest.approx(
            roc_auc(scores[LABEL_COLUMN], scores[row.model])
        )
    expected_thresholds = (
        metrics[metrics.model == ENSEMBLE].set_index("policy").threshold.to_dict()
    )
    assert json.loads(
        (validation_dir / "thresholds.json").read_text()
    ) == pytest.approx(expected_thresholds)


def test_decision_files_apply_policy_thresholds(study, batch_scores):
    thresholds = json.loads(
        (get_latest_version(study / "out/models") / "metadata.json").read_text()
    )["thresholds"]
    assert list(batch_scores[ID_COLUMN]) == list(
        pd.read_csv(study / "new.csv")["Company ID"]
    )
    for name, policy in DECISION_FILES.items():
        decisions = read_report(study / "out/scoring/latest/decisions" / name)
        assert list(decisions.columns) == [ID_COLUMN, "pred_class"]
        expected = zip(
            batch_scores[ID_COLUMN], batch_scores[ENSEMBLE] >= thresholds[policy]
        )
        assert list(decisions.itertuples(index=False)) == list(expected)


def test_assess_writes_segments_contributions_and_drift(study, batch_scores):
    run("assess", study / "new.csv", "--output", study / "out", "--csv")
    assert len(
        read_report(get_latest_version(study / "out/batch_segments") / "assignments")
    ) == len(batch_scores)
    assert (
        len(read_report(get_latest_version(study / "out/assessment") / "drift")) == 47
    )
    contributions = read_report(
        get_latest_version(study / "out/assessment") / "contributions"
    ).groupby(ROW_NO_COLUMN)
    np.testing.assert_allclose(
        contributions.score.first(), batch_scores.boosted_cat, atol=1e-12
    )
    oof_scores = read_report(study / "out/firms/latest/out_of_fold_scores")
    assert len(oof_scores) == len(pd.read_csv(study / "train.csv"))


def test_saved_models_reproduce_scores_in_new_process(study, batch_scores, tmp_path):
    args = [
        "score",
        study / "new.csv",
        "--models",
        study / "out/models",
        "--output",
        tmp_path,
    ]
    command = [sys.executable, "-m", "firmrisk", *args]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    rerun_scores = pd.read_parquet(
        get_latest_version(tmp_path / "scoring") / "scores"
    ).sort_values(ROW_NO_COLUMN)
    np.testing.assert_allclose(rerun_scores, batch_scores, rtol=0, atol=1e-12)


def test_streaming_scores_are_independent_of_file_boundaries(
    study, batch_scores, tmp_path
):
    batch = pd.read_csv(study / "new.csv", dtype=str, keep_default_na=False)
    batch[ROW_NO_COLUMN] = batch.index + 1
    (tmp_path / "inbox").mkdir()
    for index, chunk in enumerate([batch[100:], batch[:1], batch[1:100]]):
        chunk.to_csv(tmp_path / f"inbox/{index}.csv", index=False)
        model_args = ("--models", study / "out/models")
        run("score", tmp_path / "inbox", "--stream", *model_args, "--output", tmp_path)
    stream_scores = pd.read_parquet(tmp_path / "stream_scoring/scores").sort_values(
        ROW_NO_COLUMN
    )
    probabilities = stream_scores[list(MODELS)].to_numpy()
    np.testing.assert_allclose(
        probabilities, batch_scores[list(MODELS)], rtol=0, atol=1e-12
    )

    oof_scores = pd.read_parquet(
        get_latest_version(study / "out/validation") / "out_of_fold_scores"
    )
    diff_signs = np.sign(probabilities[:, None] - oof_scores[list(MODELS)].to_numpy())
    np.testing.assert_allclose(
        stream_scores.calibrated, (diff_signs.mean(axis=(1, 2)) + 1) / 2, atol=0.002
    )
    assert (
        (stream_scores.calibrated >= stream_scores.threshold)
        == (stream_scores.pred_class == "TRUE")
    ).all()


def test_map_uses_regional_high_risk_shares(study):
    top_region = read_report(
        get_latest_version(study / "out/segments") / "region_high_risk_share"
    ).iloc[0]
    feature = {"properties": {"reg_name": top_region.region.upper()}, "geometry": None}
    (study / "regions.json").write_text(json.dumps({"features": [feature]}))
    run("map", study / "regions.json", "--layer", "region", "--output", study / "out")
    shape = pd.read_parquet(
        get_latest_version(study / "out/region_map") / "shapes"
    ).iloc[0]
    assert (shape.value, shape.scaled) == pytest.approx((top_region.high_risk_share, 1))


def test_batch_and_streaming_validation_counts_match(spark, small_data_dir, tmp_path):
    lines = pd.read_parquet(Path(small_data_dir, "firm_lines.parquet")).line.dropna()
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/raw.csv").write_text("".join(f"{line}\n" for line in lines))
    run("validate", tmp_path / "inbox", "--output", tmp_path)
    summary = json.loads(
        (get_latest_version(tmp_path / "profile") / "dataset_summary.json").read_text()
    )
    assert summary["firms"] + summary["rejected"] == len(lines) and summary["rejected"]

    run("validate", tmp_path / "inbox", "--stream", "--output", tmp_path)
    (counts_path,) = (tmp_path / "stream_lines/counts").glob("batches-*")
    row = pd.read_parquet(counts_path).iloc[0]
    assert (row.file_name, row.lines, row.valid) == (
        "raw.csv",
        len(lines),
        summary["firms"],
    )
