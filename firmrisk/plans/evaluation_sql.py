"""DuckDB reference SQL for the queries in :mod:`firmrisk.plans.evaluation`."""

from firmrisk.plans.common_sql import (
    ALIGNED_SCORES,
    RANKING_METRICS_CTES,
    expand_template,
    region_join_cte,
    ranked_cte,
    union_template,
)
from firmrisk.schema import ENSEMBLE, MODELS

_SERIES_TEMPLATE = "SELECT '$' AS series, $ AS score, distress FROM ranked"
_METRICS = (
    'accuracy, balanced_accuracy, f1, "precision", recall, mcc, predicted_positive_rate'
)

_RANKED = ranked_cte("panel_scores")
_SCORED = (
    f"{_RANKED}, scored AS ({union_template(_SERIES_TEMPLATE, (*MODELS, ENSEMBLE))})"
)

# Step 0 uses the base rate as the threshold.
_SWEEP = f"""{_SCORED},
tried AS (
    SELECT *, CASE WHEN step > 0 THEN step / 100
        ELSE (SELECT count(*) FILTER (distress) / count(*) FROM panel_scores) END AS threshold
    FROM (SELECT *, unnest(range(100))::INTEGER AS step FROM scored)),
counted AS (
    SELECT series AS model, step, threshold,
        count(*) FILTER (score >= threshold AND distress) AS tp,
        count(*) FILTER (score >= threshold AND NOT distress) AS fp,
        count(*) FILTER (score < threshold AND distress) AS fn,
        count(*) FILTER (score < threshold AND NOT distress) AS tn
    FROM tried GROUP BY series, step, threshold),
sweep AS (
    SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
        (tp / greatest(tp + fn, 1) + tn / greatest(tn + fp, 1)) / 2 AS balanced_accuracy,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
        tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
        (tp * tn - fp * fn) / greatest(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 1)
            AS mcc,
        (tp + fp) / (tp + fp + fn + tn) AS predicted_positive_rate
    FROM counted)"""

_BEST_STEP_TEMPLATE = "first(step ORDER BY round($, 13) DESC, step) AS best_$"
_BEST_POLICY_TEMPLATE = "SELECT model, 'best_$', best_$ FROM choices"
_OBJECTIVE_METRICS = ("f1", "balanced_accuracy", "mcc")

_POLICIES = f"""{_SWEEP},
choices AS (
    SELECT model, {expand_template(_BEST_STEP_TEMPLATE, _OBJECTIVE_METRICS)}, max(step) FILTER (recall >= 0.8::DOUBLE) AS enough_recall
    FROM sweep WHERE step > 0 GROUP BY model),
policies AS (
    SELECT * FROM sweep JOIN (
        SELECT model, '0.50' AS policy, 50 AS step FROM choices
        UNION ALL SELECT model, 'base_rate', 0 FROM choices
        UNION ALL {union_template(_BEST_POLICY_TEMPLATE, _OBJECTIVE_METRICS)}
        UNION ALL SELECT model, 'recall_at_least_0.80',
            coalesce(enough_recall, best_balanced_accuracy) FROM choices
    ) USING (model, step))"""

RANK_ENSEMBLE = f"""
WITH {_RANKED}
SELECT company_id, {expand_template("$_rank / n AS $_rank", MODELS)}, rank_ensemble FROM ranked"""

RANKING_METRICS = f"""
WITH {_SCORED}, {RANKING_METRICS_CTES}
SELECT series AS model, firms, positives, roc_auc, average_precision FROM ranking_figures"""

THRESHOLD_SWEEP = f"WITH {_SWEEP} SELECT * FROM sweep WHERE step > 0"

THRESHOLD_POLICIES = f"""
WITH {_POLICIES}
SELECT policy, threshold FROM policies WHERE model = 'rank_ensemble'"""

METRIC_REPORT = f"""
WITH {_POLICIES}, {RANKING_METRICS_CTES}
SELECT model, policy, threshold, {_METRICS}, roc_auc, average_precision
FROM policies JOIN ranking_figures ON series = model"""

BEST_POLICY_ROWS = f"""
WITH {_POLICIES}
SELECT row_number() OVER (ORDER BY f1 DESC, policy)::INTEGER AS position, policy, threshold, {_METRICS}
FROM policies WHERE model = 'rank_ensemble' QUALIFY position <= 3"""

CONFUSION_AT_BEST_F1 = f"""
WITH {_POLICIES}
SELECT upper(distress::VARCHAR) AS true_class,
    upper((rank_ensemble >= threshold)::VARCHAR) AS predicted_class, count(*) AS firms, threshold
FROM (
    SELECT *, (SELECT threshold FROM policies WHERE model = 'rank_ensemble' AND policy = 'best_f1')
        AS threshold
    FROM ranked)
GROUP BY ALL"""

SCORE_BY_CLASS = f"""
WITH {_SCORED}
SELECT series AS model, distress, count(*) AS firms, avg(score) AS mean_score,
    median(score) AS median_score
FROM scored GROUP BY series, distress"""

ENSEMBLE_ABLATION = f"""
WITH {_RANKED},
summed AS (SELECT *, {expand_template("$_rank", MODELS, " + ")} AS all_ranks FROM ranked),
scored AS (
    SELECT 'none' AS series, all_ranks AS score, distress FROM summed
    UNION ALL {union_template("SELECT '$', all_ranks - $_rank, distress FROM summed", MODELS)}),
{RANKING_METRICS_CTES}
SELECT series AS left_out, roc_auc, average_precision,
    roc_auc - (SELECT roc_auc FROM ranking_figures WHERE series = 'none') AS auc_change
FROM ranking_figures"""

ENSEMBLE_METRICS_BY_AREA = f"""
WITH {_RANKED}, {region_join_cte("ranked")},
scored AS (SELECT macroarea AS series, rank_ensemble AS score, distress FROM placed),
{RANKING_METRICS_CTES},
flags AS (
    SELECT series, count(*) FILTER (score >= 0.88::DOUBLE) AS flagged,
        count(*) FILTER (score >= 0.88::DOUBLE AND distress) AS tp
    FROM scored GROUP BY series)
SELECT f.series AS macroarea, firms, positives, flagged, tp, roc_auc
FROM flags f JOIN ranking_figures r ON r.series IS NOT DISTINCT FROM f.series"""

DECISIONS_BY_POLICY = f"""
WITH {ALIGNED_SCORES}, batch AS (SELECT * FROM aligned WHERE complete), {ranked_cte("batch")}
SELECT *, upper((rank_ensemble >= threshold)::VARCHAR) AS pred_class
FROM (
    SELECT company_id,
        unnest(['best_f1', 'best_balanced_accuracy', 'best_mcc', 'recall_at_least_0.80', 'base_rate'])
            AS policy,
        rank_ensemble, unnest([0.88, 0.70, 0.89, 0.71, 0.1078])::DOUBLE AS threshold
    FROM ranked)"""

_PANEL_RANK_TEMPLATE = "(SELECT count(*) FILTER (p.$ < a.$) + count(*) FILTER (p.$ = a.$) / 2 FROM panel_scores p)"

CALIBRATED_DECISIONS = f"""
WITH {ALIGNED_SCORES}
SELECT *, upper((calibrated >= 0.88::DOUBLE)::VARCHAR) AS pred_class
FROM (
    SELECT company_id,
        ({expand_template(_PANEL_RANK_TEMPLATE, MODELS, " + ")}) / (SELECT 5 * count(*) FROM panel_scores) AS calibrated
    FROM aligned a WHERE complete)"""
