"""Score a file of firms with a saved model bundle and write decision files."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmrisk.models.bundle import Bundle
from firmrisk.operators.decisions import DEFAULT_POLICY, STORED_THRESHOLDS, decide
from firmrisk.operators.ranking import with_rank_ensemble
from firmrisk.schema import ID_COLUMN, ROW_NO_COLUMN
from firmrisk.session import materialize, run_concurrently
from firmrisk.sources.firm_files import add_file_order_row_number, read_scoring_file
from firmrisk.sources.storage import (
    LATEST_FOLDER,
    Location,
    promote_latest,
    publish,
    write_reports,
)

# Decision file name -> policy. The fixed 0.50 threshold is reported in training but never used for decisions.
DECISION_FILES = {
    **{policy: policy for policy in STORED_THRESHOLDS},
    "default": DEFAULT_POLICY,
}


def write_decisions(
    ranked_df: DataFrame, thresholds: Mapping[str, float], output: Location
) -> DataFrame:
    """Publish a batch's ``scores``, export its CSV files and return the stored scores.

    ``output/latest`` then contains ``probabilities`` and ``decisions/<policy>`` for this batch only.
    Part files read in filename order are sorted by ``row_no``, or by company ID if that column is absent.
    """
    with publish(output) as version_dir:
        scores_df = (version_dir / "scores").write_parquet(ranked_df)
        sorted_df = materialize(
            scores_df.orderBy(
                ROW_NO_COLUMN if ROW_NO_COLUMN in scores_df.columns else ID_COLUMN
            )
        )

        def build_decisions(policy: str) -> DataFrame:
            return decide(sorted_df, thresholds[policy]).select(ID_COLUMN, "pred_class")

        builders = {
            f"decisions/{name}": partial(build_decisions, policy)
            for name, policy in DECISION_FILES.items()
        }
        write_reports(
            {**builders, "probabilities": lambda: sorted_df.drop(ROW_NO_COLUMN)},
            version_dir / LATEST_FOLDER,
        )
        promote_latest(version_dir, output)
    return scores_df


def read_decisions(output: Location) -> DataFrame:
    """Read the latest decision files as plain CSV, adding ``policy`` and a 1-based row ``position``."""

    def read_policy_decisions(policy: str) -> DataFrame:
        path = (output / LATEST_FOLDER / "decisions" / policy).require().path
        decisions_df = output.spark.read.csv(
            path, f"{ID_COLUMN} bigint, pred_class string", header=True
        )
        numbered_df = add_file_order_row_number(decisions_df, "position")
        return numbered_df.select(
            F.lit(policy).alias("policy"), "position", *decisions_df.columns
        )

    policy_dfs = run_concurrently(
        output.spark,
        [partial(read_policy_decisions, policy) for policy in DECISION_FILES],
    )
    return reduce(DataFrame.union, policy_dfs)


def score_batch(bundle: Bundle, batch_df: DataFrame, output: Location) -> DataFrame:
    """Score and rank a batch, publish its decisions and return those for the default policy.

    Ranks are relative to the batch, so they are unreliable for small batches: a single firm always
    ranks highest. Use :meth:`Bundle.decide_each` for small batches and streams.
    """
    key_columns = [ROW_NO_COLUMN, ID_COLUMN]
    probabilities_df = materialize(bundle.score(batch_df, key_columns))
    ranked_df = with_rank_ensemble(
        probabilities_df, list(bundle.fitted.models), key_columns
    )
    scores_df = write_decisions(ranked_df, bundle.thresholds, output)
    return decide(scores_df, bundle.thresholds[DEFAULT_POLICY])


def score_file(
    scoring_file: Location,
    model_dir: Location,
    output: Location,
    multiline: bool = False,
) -> DataFrame:
    """Run :func:`score_batch` on a CSV file with a saved model bundle. Raises if either is missing."""
    batch_df = read_scoring_file(scoring_file, multiline)
    return score_batch(Bundle.load(model_dir), batch_df, output)
