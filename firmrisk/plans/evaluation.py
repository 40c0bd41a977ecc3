"""Queries on stored model scores: the rank ensemble, its metrics, thresholds and decisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmrisk.jobs.scoring import write_decisions
from firmrisk.operators import decisions, metrics, ranking, thresholds
from firmrisk.operators.decisions import DEFAULT_POLICY, STORED_THRESHOLDS
from firmrisk.operators.geography import with_region
from firmrisk.plans.geography import load_region_lookup
from firmrisk.schema import ENSEMBLE, ID_COLUMN, LABEL_COLUMN, MODELS
from firmrisk.session import materialize
from firmrisk.sources.storage import create_scratch_folder
from firmrisk.sources.tables import read_table

ALL_MODELS = (*MODELS, ENSEMBLE)


def rank_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each firm's exact percentile rank under each model, and the mean across models."""
    percentile_ranks = [
        (F.col(f"{model}_rank") / F.col("rows")).alias(f"{model}_rank")
        for model in MODELS
    ]
    return ranking.mid_ranks(_load_panel_scores(spark, data_dir)).select(
        ID_COLUMN, *percentile_ranks, ranking.ensemble_score()
    )


def approx_rank_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each firm's rank ensemble score within 0.002, without sorting or shuffling the firms."""
    panel = _load_panel_scores(spark, data_dir)
    scored_df = ranking.ScoreDistribution.fit(panel).with_mean_percentile(
        panel, ENSEMBLE
    )
    return scored_df.select(ID_COLUMN, ENSEMBLE)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision for each model and the rank ensemble."""
    return metrics.ranking_metrics(
        materialize(_load_ranked_panel(spark, data_dir)), ALL_MODELS
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC within 0.002 and average precision within 0.01 from histograms."""
    return metrics.approx_ranking_metrics(_load_panel_scores(spark, data_dir), MODELS)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and seven metrics at 99 thresholds for each model and the ensemble."""
    return thresholds.threshold_sweep(_load_ranked_panel(spark, data_dir), ALL_MODELS)


def threshold_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ensemble's decision threshold under each of six policies."""
    results = thresholds.policy_results(
        _load_ensemble_scores(spark, data_dir), [ENSEMBLE]
    )
    output_path = create_scratch_folder(spark, "thresholds") / "thresholds.json"
    output_path.write_json(thresholds.ensemble_thresholds(results))
    return results.select("policy", "threshold")


def metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write nine metrics for each model and the ensemble under each of six threshold policies."""
    results = thresholds.evaluate(
        materialize(_load_ranked_panel(spark, data_dir)), ALL_MODELS
    )
    report = results.drop(*thresholds.COUNTS, "firms", "positives")
    create_scratch_folder(spark, "metrics").write_report(report)
    return report


def best_policy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank ensemble's top three threshold policies by F1."""
    results = thresholds.policy_results(
        _load_ensemble_scores(spark, data_dir), [ENSEMBLE]
    )
    return thresholds.best_policies(results)


def confusion_best_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank ensemble's confusion matrix at its best-F1 threshold."""
    return thresholds.confusion_table(_best_f1_predictions(spark, data_dir))


def true_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each firm's true class, ensemble score and best-F1 prediction for plotting."""
    predictions = _best_f1_predictions(spark, data_dir)
    return create_scratch_folder(spark, "true-vs-predicted").write_parquet(predictions)


def score_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median scores by distress label for each model and the ensemble."""
    return metrics.score_by_class(
        materialize(_load_ranked_panel(spark, data_dir)), ALL_MODELS
    )


def ensemble_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's contribution by computing the rank ensemble's metrics without it."""
    return metrics.ensemble_ablation(_load_panel_scores(spark, data_dir))


def ensemble_metrics_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ensemble's ranking and predictions per macro-area, using the national threshold."""
    enriched_df = with_region(
        _load_panel_scores(spark, data_dir), load_region_lookup(spark, data_dir)
    )
    columns = [ID_COLUMN, LABEL_COLUMN, "macroarea"]
    ranked_df = materialize(
        ranking.with_rank_ensemble(enriched_df, keep=columns).select(*columns, ENSEMBLE)
    )
    return metrics.ensemble_metrics_by(
        ranked_df, "macroarea", STORED_THRESHOLDS[DEFAULT_POLICY]
    )


def write_decision_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the fully scored companies within the batch and write a decision file per policy."""
    ranked_df = ranking.with_rank_ensemble(_load_scored_batch(spark, data_dir))
    scores = write_decisions(
        ranked_df, STORED_THRESHOLDS, create_scratch_folder(spark, "decisions")
    )
    decisions_df = decisions.decide_under_policies(scores, STORED_THRESHOLDS)
    return decisions_df.select(ID_COLUMN, "policy", ENSEMBLE, "threshold", "pred_class")


def calibrated_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a decision for each fully scored company from its percentile among the held-out scores."""
    batch = _load_scored_batch(spark, data_dir)
    output_dir = create_scratch_folder(spark, "calibrated-decisions")
    decisions_df = decisions.calibrated_decisions(
        batch, _load_panel_scores(spark, data_dir)
    )
    saved_df = (output_dir / "scores").write_parquet(decisions_df)
    (output_dir / "decisions").write_csv(saved_df.select(ID_COLUMN, "pred_class"))
    return saved_df


def _load_panel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "panel_scores")


def _load_ranked_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.with_rank_ensemble(
        _load_panel_scores(spark, data_dir), keep=[ID_COLUMN, LABEL_COLUMN]
    )


def _load_scored_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        decisions.complete_scores(read_table(spark, data_dir, "score_events"))
    )


def _load_ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _load_ranked_panel(spark, data_dir).select(ID_COLUMN, LABEL_COLUMN, ENSEMBLE)
    )


def _best_f1_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _load_ensemble_scores(spark, data_dir)
    policy_thresholds = thresholds.ensemble_thresholds(
        thresholds.policy_results(scores, [ENSEMBLE])
    )
    return thresholds.true_vs_predicted(scores, policy_thresholds["best_f1"])
