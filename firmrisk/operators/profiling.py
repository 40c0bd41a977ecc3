"""Profile the firm table: missing values, duplicates, distributions and column correlations."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from firmrisk.functions.numeric import indicator, conditional_share, signed_log1p
from firmrisk.operators.blocks import sample_covariance
from firmrisk.operators.frames import collect_bounded, create_local_df, name_at
from firmrisk.operators.quantiles import exact_quantiles
from firmrisk.operators.sketches import sketch_distinct, sketch_quantiles
from firmrisk.schema import (
    CATEGORICAL_COLUMNS,
    ID_COLUMN,
    LABEL_COLUMN,
    NUMERIC_COLUMNS,
    ROW_NO_COLUMN,
)

# Summary quantiles, keyed by output column name in thousandths (p500 is the median).
QUANTILES = {
    f"p{thousandths:03d}": thousandths / 1000
    for thousandths in (1, 10, 50, 100, 250, 500, 750, 900, 950, 990, 999)
}


def dataset_summary(firms: DataFrame) -> DataFrame:
    """Return a one-row summary: size, positive rate, duplicate IDs, duplicate rows and null count."""
    row_count = F.count("*")
    non_null_count = sum(F.count(name) for name in firms.columns)
    return firms.agg(
        row_count.alias("firms"),
        F.lit(len(firms.columns)).alias("column_count"),
        F.count_if(LABEL_COLUMN).alias("positives"),
        conditional_share(LABEL_COLUMN).alias("positive_rate"),
        (row_count * len(firms.columns) - non_null_count).alias("missing_cells"),
    ).select(
        "firms",
        "column_count",
        "positives",
        "positive_rate",
        (F.col("firms") - _count_distinct_rows(firms.select(ID_COLUMN))).alias(
            "duplicate_ids"
        ),
        (F.col("firms") - _count_distinct_rows(firms)).alias("duplicate_rows"),
        "missing_cells",
    )


def batch_summary(batch: DataFrame, firms: DataFrame) -> DataFrame:
    """Summarise a scoring batch in one row: duplicates, nulls and categories unseen in training."""
    unseen_counts = {}
    for name in CATEGORICAL_COLUMNS:
        category_counts = batch.filter(F.isnotnull(name)).groupBy(name).count()
        unseen = category_counts.join(firms.select(name).distinct(), name, "left_anti")
        unseen_counts[f"unseen_{name}"] = unseen.select(
            F.zeroifnull(F.sum("count"))
        ).scalar()
    has_nulls = F.greatest(*map(F.isnull, NUMERIC_COLUMNS))
    return batch.agg(
        F.count("*").alias("batch_rows"), F.count_if(has_nulls).alias("incomplete_rows")
    ).select(
        "batch_rows",
        (F.col("batch_rows") - _count_distinct_rows(batch.select(ID_COLUMN))).alias(
            "duplicate_ids"
        ),
        (F.col("batch_rows") - _count_distinct_rows(batch.drop(ROW_NO_COLUMN))).alias(
            "duplicate_rows"
        ),
        "incomplete_rows",
        *(count.alias(name) for name, count in unseen_counts.items()),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Compute exact null and distinct counts for every column; null counts as a distinct value.

    Multiple ``count_distinct`` calls in one aggregation would shuffle a full-width copy of each row
    per column. Instead, each value is unpivoted into a narrow row with one field per data type.
    """
    type_names = {StringType(): "string", DoubleType(): "double"}
    null_fields = {
        dtype: F.lit(None).cast(dtype).alias(dtype)
        for dtype in ("string", "double", "bigint")
    }
    structs = []
    for field in df.schema:
        dtype = type_names.get(field.dataType, "bigint")
        structs.append(
            F.struct(
                *{
                    **null_fields,
                    dtype: F.col(field.name).cast(dtype).alias(dtype),
                }.values()
            )
        )
    is_null = F.least(*map(F.isnull, null_fields))
    counts = (
        df.select(F.posexplode(F.array(*structs)).alias("index", "cell"))
        .select("index", "cell.*")
        .groupBy("index", *null_fields)
        .count()
        .groupBy("index")
        .agg(F.sum(F.col("count") * indicator(is_null)), F.count("*"))
    )
    counts_by_index = {
        row[0]: row[1:] for row in collect_bounded(counts, len(df.columns), "columns")
    }
    rows = [
        (name, *counts_by_index.get(index, (0, 0)))
        for index, name in enumerate(df.columns)
    ]
    rows.sort(key=lambda row: (-row[2], row[0]))
    return create_local_df(
        df.sparkSession,
        [(*row, position) for position, row in enumerate(rows, start=1)],
        "column_name string, missing bigint, distinct_values bigint, position int",
    )


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Compute exact null and approximate distinct counts in one scan, without shuffling values."""
    name = name_at(df.columns, "series").alias("column_name")
    return sketch_distinct(df, df.columns).select(name, "missing", "distinct_estimate")


def class_balance(firms: DataFrame) -> DataFrame:
    """Return each class's count and share, with two weighting schemes for class imbalance."""
    counts = dict(collect_bounded(firms.groupBy(LABEL_COLUMN).count(), 2, "classes"))
    total = sum(counts.values())
    rows = [
        (label, count, count / total, total / (2 * count), counts.get(False, 0) / count)
        for label, count in sorted(counts.items())
    ]
    return create_local_df(
        firms.sparkSession,
        rows,
        f"{LABEL_COLUMN} boolean, firms bigint, share double, balanced_weight double,"
        " positive_weight double",
    )


def numeric_summary(firms: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quantiles of each non-string column."""
    columns = [field.name for field in firms.schema if field.dataType != StringType()]
    numeric_df = firms.selectExpr(*(f"double({name}) AS {name}" for name in columns))
    moments = numeric_df.agg(
        *(F.array(F.avg(name), F.stddev_samp(name)) for name in columns)
    ).first()
    probabilities = {"min_value": 0.0, **QUANTILES, "max_value": 1.0}
    stats = exact_quantiles(numeric_df, columns, list(probabilities.values()))
    rows = [
        (
            name,
            stats[name].count,
            *mean_std,
            *map(stats[name].quantile, probabilities.values()),
        )
        for name, mean_std in zip(columns, moments)
    ]
    stat_fields = ", ".join(
        f"{name} double" for name in ("mean", "std", *probabilities)
    )
    return create_local_df(
        firms.sparkSession, rows, f"column_name string, n bigint, {stat_fields}"
    )


def approx_numeric_quantiles(
    firms: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Estimate summary quantiles in one scan, within the sketch's rank error; min and max are exact."""
    return sketch_quantiles(firms, columns, list(QUANTILES.values())).select(
        name_at(columns, "series").alias("column_name"),
        "n",
        F.col("low").alias("min_value"),
        *(
            F.get("quantiles", index).alias(name)
            for index, name in enumerate(QUANTILES)
        ),
        F.col("high").alias("max_value"),
    )


def feature_covariance(
    firms: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute pairwise sample covariance and correlation of signed-log columns over complete rows."""
    log_features = firms.dropna(subset=list(columns)).select(
        *(signed_log1p(c).alias(c) for c in columns)
    )
    count, _, matrix = sample_covariance(log_features, sorted(columns))
    rows = []
    for (i, col_a), (j, col_b) in combinations_with_replacement(
        enumerate(sorted(columns)), 2
    ):
        std_product = math.sqrt(matrix[i, i] * matrix[j, j])
        covariance = matrix[i, j] if count > 1 else None
        rows.append(
            (
                col_a,
                col_b,
                count,
                covariance,
                covariance / std_product if std_product else None,
            )
        )
    return create_local_df(
        firms.sparkSession,
        rows,
        "feature_a string, feature_b string, firms bigint, covariance double, correlation double",
    )


def _count_distinct_rows(df: DataFrame) -> Column:
    return df.distinct().select(F.count("*")).scalar()
