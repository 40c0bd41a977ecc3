"""Tests that guard physical plans against scalability regressions."""

import pytest

from firmrisk.plans import evaluation, features, geography, ingest, profiling
from tests.support import physical_plan


@pytest.mark.parametrize(
    "query",
    [
        evaluation.approx_rank_ensemble,
        features.category_codes,
        features.model_features,
        features.onehot_encode_batch,
        features.oof_target_encoding,
        features.segment_matrix,
        geography.firms_with_regions,
        ingest.fill_sector_from_ateco,
    ],
    ids=lambda query: query.__name__,
)
def test_fitted_transforms_avoid_shuffles_and_python_udfs(spark, small_data_dir, query):
    plan = physical_plan(query(spark, small_data_dir))
    assert " Exchange" not in plan and "Python" not in plan


def test_ranking_avoids_single_partition_and_cross_joins(spark, small_data_dir):
    plan = physical_plan(evaluation.rank_ensemble(spark, small_data_dir))
    assert not any(
        pattern in plan for pattern in ("SinglePartition", "Cartesian", "NestedLoop")
    )


def test_scan_prunes_unused_columns(spark, small_data_dir):
    plan = physical_plan(profiling.tax_formula_audit(spark, small_data_dir))
    (read_schema,) = [
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    ]
    assert read_schema.count(":double") == 4 and "string" not in read_schema
