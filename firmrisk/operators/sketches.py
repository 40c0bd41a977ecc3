"""Approximate quantiles and distinct counts of many columns from a single scan.

Per-task sketches are merged in two stages, first by shard and then by column, so that no task
receives a sketch from every partition of a large table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARDS = 256

# The rank error is below 0.02% of the rows with 99% confidence; 0.05% is seven standard errors.
QUANTILE_SKETCH_SIZE = 16_384

# The theta sketch retains the 2**14 lowest hashes: counts are exact up to that, with 0.8% error above.
DISTINCT_SKETCH_BITS = 14


def sketch_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate ``quantiles`` per group and column index (``series``); null if there are no values.

    The accompanying ``n``, ``missing``, ``total``, ``low`` and ``high`` statistics are exact.
    """
    agg_templates = {
        "n": "count({})",
        "missing": "count_if({} IS NULL)",
        "total": "sum({})",
        "low": "min({})",
        "high": "max({})",
        "sketch": f"kll_sketch_agg_double({{}}, {QUANTILE_SKETCH_SIZE})",
    }
    shard_stats = _aggregate_by_shard(
        df, [f"double({name})" for name in columns], agg_templates, by
    )
    merged_sketch = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(probabilities))
    )
    return shard_stats.groupBy(*by, "series").agg(
        *(F.sum(name).alias(name) for name in ("n", "missing", "total")),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.when(F.sum("n") > 0, quantiles).alias("quantiles"),
    )


def sketch_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``missing`` count and a ``distinct_estimate`` per column index (``series``).

    Null has its own hash, so it counts as one distinct value. Row order does not affect the estimate.
    """
    agg_templates = {
        "missing": "count_if({} IS NULL)",
        "sketch": f"theta_sketch_agg(xxhash64({{}}), {DISTINCT_SKETCH_BITS})",
    }
    estimate = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", DISTINCT_SKETCH_BITS)
    )
    shard_stats = _aggregate_by_shard(df, columns, agg_templates, ()).groupBy("series")
    return shard_stats.agg(
        F.sum("missing").alias("missing"), estimate.alias("distinct_estimate")
    )


def _aggregate_by_shard(
    df: DataFrame,
    value_exprs: Sequence[str],
    agg_templates: dict[str, str],
    by: Sequence[str],
) -> DataFrame:
    """Apply SQL aggregate templates to each expression, giving a row per group, shard and ``series``."""
    struct_fields = [
        ", ".join(
            f"{template.format(expr)} AS {name}"
            for name, template in agg_templates.items()
        )
        for expr in value_exprs
    ]
    agg_array = F.array(
        *(F.expr(f"struct({fields})") for fields in struct_fields)
    ).alias("figures")
    sharded_df = df.withColumn("_shard", F.spark_partition_id() % SHARDS)
    shard_stats = sharded_df.groupBy(*by, "_shard").agg(agg_array).drop("_shard")
    if not by:
        # Add an aggregate over zero rows so that every column is reported even for an empty table.
        shard_stats = shard_stats.union(df.limit(0).agg(agg_array))
    exploded_df = shard_stats.select(
        *by, F.posexplode("figures").alias("series", "own")
    )
    return exploded_df.select(*by, "series", "own.*")
