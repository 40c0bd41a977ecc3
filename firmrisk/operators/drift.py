"""Measure per-feature drift between the training data and a scoring batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmrisk.functions.numeric import sql_double
from firmrisk.operators.encoding import MIN_CATEGORY_FIRMS
from firmrisk.operators.features import NUMERIC_FEATURES, build_model_features
from firmrisk.operators.frames import create_local_df
from firmrisk.operators.quantiles import order_statistics
from firmrisk.schema import CATEGORICAL_COLUMNS

BINS = 10
MIN_BIN_SHARE = 0.0001

_FLAGS = tuple(
    name for name in NUMERIC_FEATURES if name.endswith(("_le0", "_is_excellent"))
)
_SIDES = ("training", "batch")


def drift_report(training_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return each model feature's null counts in both tables and its population stability index (PSI).

    Numeric features are binned by training decile and flags by value. Categories with at least five
    training firms get their own bin, and the rest share one. Nulls form a separate bin. PSI is null
    if either table is empty; by convention, above 0.1 is moderate drift and above 0.25 is significant.
    """
    train_features = build_model_features(training_df, ())
    batch_features = build_model_features(batch_df, ())
    combined_df = train_features.withColumn("new", F.lit(False)).unionByName(
        batch_features.withColumn("new", F.lit(True))
    )
    count_exprs = [
        F.count_if(~F.col("new")).alias("training"),
        F.count_if("new").alias("batch"),
    ]

    def count_by_bin(bin_cols: Sequence[Column | str]) -> DataFrame:
        unpivoted_df = combined_df.select(
            "new", F.posexplode(F.array(*bin_cols)).alias("index", "bin")
        )
        return (
            unpivoted_df.groupBy("index", "bin")
            .agg(*count_exprs)
            .withColumn("missing", F.isnull("bin"))
        )

    numeric_counts_df = count_by_bin(_numeric_bins(train_features)).drop("bin")
    category_bin = F.when(F.col("training") >= MIN_CATEGORY_FIRMS, F.col("bin")).alias(
        "bin"
    )
    category_counts_df = (
        count_by_bin(CATEGORICAL_COLUMNS)
        .groupBy(
            (F.col("index") + len(NUMERIC_FEATURES)).alias("index"),
            "missing",
            category_bin,
        )
        .agg(*(F.sum(side).alias(side) for side in _SIDES))
        .drop("bin")
    )

    expected, actual = (
        _bin_share(side, df.count())
        for side, df in zip(_SIDES, (training_df, batch_df))
    )
    null_counts = {
        f"{side}_missing": F.sum(F.when(F.col("missing"), F.col(side)))
        for side in _SIDES
    }
    metrics_df = (
        numeric_counts_df.unionByName(category_counts_df)
        .groupBy("index")
        .agg(
            *(total.alias(name) for name, total in null_counts.items()),
            F.sum((actual - expected) * F.log(actual / expected)).alias(
                "stability_index"
            ),
        )
    )
    indexed_names = enumerate((*NUMERIC_FEATURES, *CATEGORICAL_COLUMNS))
    feature_names_df = create_local_df(
        training_df.sparkSession, indexed_names, "index int, feature string"
    )
    return (
        feature_names_df.join(metrics_df, "index", "left")
        .drop("index")
        .fillna(0, list(null_counts))
    )


def _numeric_bins(training_df: DataFrame) -> list[Column]:
    """Return each numeric feature's bin: the value for flags, otherwise the count of edges strictly below it."""
    continuous_features = [name for name in NUMERIC_FEATURES if name not in _FLAGS]
    bins = {name: F.col(name) for name in _FLAGS}
    for name, stats in order_statistics(
        training_df, continuous_features, lambda n, _: _bin_edge_ranks(n)
    ).items():
        edges = [
            sql_double(stats.values[rank]) for rank in _bin_edge_ranks(stats.count)
        ]
        bin_sql = " + ".join(["0", *(f"int({name} > {edge})" for edge in edges)])
        bins[name] = F.when(F.isnotnull(name), F.expr(bin_sql))
    return [bins[name] for name in NUMERIC_FEATURES]


def _bin_edge_ranks(count: int) -> list[int]:
    return [(step * count - 1) // BINS for step in range(1, BINS) if count]


def _bin_share(side: str, row_count: int) -> Column:
    return (
        F.greatest(F.col(side) / row_count, F.lit(MIN_BIN_SHARE))
        if row_count
        else F.lit(None).cast("double")
    )
