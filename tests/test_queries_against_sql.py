"""Parity tests: each query with a SQL equivalent must return the same schema and rows as DuckDB."""

import pytest

from firmrisk.operators import frames
from firmrisk.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    geography,
    geography_sql,
    ingest,
    ingest_sql,
    profiling,
    profiling_sql,
    segments,
    segments_sql,
    streams,
    streams_sql,
)
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_matches_sql, many_partitions

SQL_BY_QUERY = {
    ingest.load_training_file: ingest_sql.VALID_LINES,
    ingest.rejected_lines: ingest_sql.REJECTED_LINES,
    ingest.label_spellings: ingest_sql.LABEL_SPELLINGS,
    ingest.upsert_firm_updates: ingest_sql.MERGED_FIRMS,
    ingest.align_model_scores: ingest_sql.ALIGNED_MODEL_SCORES,
    ingest.rebuild_alert_index: ingest_sql.REBUILT_ALERT_INDEX,
    ingest.fill_sector_from_ateco: ingest_sql.FILLED_SECTORS,
    profiling.profile_report: profiling_sql.TRAINING_FILE_SUMMARY,
    profiling.dataset_summary: profiling_sql.DATASET_SUMMARY,
    profiling.column_profile: profiling_sql.COLUMN_PROFILE,
    profiling.class_balance: profiling_sql.CLASS_BALANCE,
    profiling.numeric_summary: profiling_sql.NUMERIC_SUMMARY,
    profiling.sector_risk: profiling_sql.SECTOR_RISK,
    profiling.province_risk: profiling_sql.PROVINCE_RISK,
    profiling.flag_risk: profiling_sql.FLAG_RISK,
    profiling.loss_combination_risk: profiling_sql.LOSS_COMBINATION_RISK,
    profiling.alert_formula_audit: profiling_sql.ALERT_FORMULA_AUDIT,
    profiling.tax_formula_audit: profiling_sql.TAX_FORMULA_AUDIT,
    profiling.single_feature_auc: profiling_sql.SINGLE_FEATURE_AUC,
    profiling.feature_covariance: profiling_sql.FEATURE_COVARIANCE,
    features.model_features: features_sql.MODEL_FEATURE_TABLE,
    features.segment_features: features_sql.SEGMENT_FEATURE_TABLE,
    features.segment_matrix: features_sql.SEGMENT_MATRIX,
    features.winsorize_numbers: features_sql.WINSORIZED_NUMBERS,
    features.impute_training_medians: features_sql.IMPUTED_BATCH,
    features.robust_scale_batch: features_sql.SCALED_BATCH,
    features.onehot_vocabulary: features_sql.ONEHOT_VOCABULARY,
    features.onehot_encode_batch: features_sql.ONEHOT_BATCH,
    features.category_codes: features_sql.CATEGORY_CODES,
    features.oof_target_encoding: features_sql.OUT_OF_FOLD_RATES,
    geography.firms_with_regions: geography_sql.FIRMS_WITH_REGIONS,
    geography.unmatched_provinces: geography_sql.UNMATCHED_PROVINCES,
    geography.region_summary: geography_sql.REGION_SUMMARY,
    geography.normalize_province_names: geography_sql.PROVINCE_SPELLINGS,
    segments.assign_saved_segments: segments_sql.SAVED_SEGMENTS,
    segments.segment_profile: segments_sql.SEGMENT_PROFILE,
    segments.segment_sector_lift: segments_sql.SECTOR_LIFT,
    segments.segment_sector_digest: segments_sql.SECTOR_DIGEST,
    segments.region_high_risk_share: segments_sql.REGION_HIGH_RISK_SHARE,
    segments.segment_area_mix: segments_sql.SEGMENT_AREA_MIX,
    segments.segment_quality_indices: segments_sql.QUALITY_INDICES,
    segments.refine_saved_centres: segments_sql.REFINED_CENTRES,
    evaluation.rank_ensemble: evaluation_sql.RANK_ENSEMBLE,
    evaluation.ranking_metrics: evaluation_sql.RANKING_METRICS,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.threshold_policies: evaluation_sql.THRESHOLD_POLICIES,
    evaluation.metric_report: evaluation_sql.METRIC_REPORT,
    evaluation.best_policy_rows: evaluation_sql.BEST_POLICY_ROWS,
    evaluation.confusion_best_f1: evaluation_sql.CONFUSION_AT_BEST_F1,
    evaluation.score_by_class: evaluation_sql.SCORE_BY_CLASS,
    evaluation.ensemble_ablation: evaluation_sql.ENSEMBLE_ABLATION,
    evaluation.ensemble_metrics_by_area: evaluation_sql.ENSEMBLE_METRICS_BY_AREA,
    evaluation.write_decision_files: evaluation_sql.DECISIONS_BY_POLICY,
    evaluation.calibrated_decisions: evaluation_sql.CALIBRATED_DECISIONS,
    streams.stream_load_training_lines: streams_sql.LINES_PER_FILE,
    streams.stream_latest_accounts: streams_sql.LATEST_ACCOUNTS,
    streams.stream_province_risk: streams_sql.CURRENT_PROVINCE_RISK,
    streams.stream_daily_alert_audit: streams_sql.DAILY_ALERT_AUDIT,
    streams.stream_region_segments: streams_sql.REGION_SEGMENT_MIX,
    streams.stream_calibrated_decisions: evaluation_sql.CALIBRATED_DECISIONS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.fixture(scope="module")
def awkward_dir(small_data_dir, tmp_path_factory):
    return write_edge_case_tables(small_data_dir, tmp_path_factory.mktemp("awkward"))


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql_on_edge_cases_with_large_table_plans(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    with many_partitions(spark):
        assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
