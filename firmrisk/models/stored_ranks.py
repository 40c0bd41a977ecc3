"""Exact ranks of held-out scores, persisted once and reused to calibrate scoring batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmrisk.functions.numeric import build_in_filter
from firmrisk.operators import ranking
from firmrisk.operators.frames import Lookup, collect_bounded
from firmrisk.schema import ID_COLUMN, MODELS
from firmrisk.session import materialize
from firmrisk.sources.storage import (
    Location,
    get_current_version,
    publish,
    require_current_version,
)


@dataclass(frozen=True)
class StoredRanks:
    """A table of distinct scores with counts of lower and equal scores, sorted by bucket (``slice``).

    Every bucket except the first starts at a stored score, so a lookup only reads its own bucket.
    """

    table: Location
    cuts: dict[str, list[float]]
    scores: int

    @classmethod
    def of(
        cls, held_out_df: DataFrame, location: Location, models: Sequence[str] = MODELS
    ) -> StoredRanks:
        """Load the ranks at ``location``, first computing them from ``held_out_df`` if none exist."""
        if get_current_version(location) is None:
            split_points = ranking.sample_split_points(held_out_df, models)
            counts_df = ranking.value_counts(
                held_out_df, split_points, {"rows": F.lit(1)}
            )
            columns = ("slice", "series", "value", "rows_below", "rows_equal")
            score_count = sum(held_out_df.agg(*map(F.count, models)).first())
            with publish(location) as version_dir:
                (version_dir / "ranks").write_parquet(
                    counts_df.select(*columns).orderBy("slice")
                )
                (version_dir / "slices.json").write_json(
                    {"cuts": split_points, "scores": score_count}
                )
        version_dir = require_current_version(location)
        return cls(version_dir / "ranks", **(version_dir / "slices.json").read_json())

    def calibrate(self, batch_df: DataFrame) -> DataFrame:
        """Return each company's mean percentile rank among the stored scores, counting ties as half."""
        query_df = ranking.unpivot_with_buckets(batch_df, self.cuts, [ID_COLUMN])
        max_buckets = max(map(len, self.cuts.values())) + 1
        buckets = [
            row[0]
            for row in collect_bounded(
                query_df.select("slice").distinct(), max_buckets, "slices"
            )
        ]
        stored_df = batch_df.sparkSession.read.parquet(self.table.path).filter(
            build_in_filter("slice", buckets)
        )
        stored_rank = F.struct(
            F.col("value").alias("score"), "rows_below", "rows_equal"
        ).alias("known")
        combined_df = stored_df.select(
            "slice", "series", "value", stored_rank
        ).unionByName(query_df.drop(ID_COLUMN).distinct(), allowMissingColumns=True)
        score_window = Window.partitionBy("slice", "series").orderBy(
            "value", F.isnull("known")
        )
        filled_df = combined_df.withColumn(
            "floor", F.last("known", ignorenulls=True).over(score_window)
        )
        tie_weight = F.when(F.col("floor.score") == F.col("value"), 0.5).otherwise(1.0)
        rank = F.zeroifnull(
            F.col("floor.rows_below") + F.col("floor.rows_equal") * tie_weight
        )
        join_keys = ["series", "value"]
        ranks_df = materialize(
            filled_df.filter(F.isnull("known")).select(*join_keys, rank.alias("below"))
        )
        calibrated = F.try_divide(F.sum("below"), F.lit(self.scores)).alias(
            "calibrated"
        )
        return (
            Lookup(ranks_df, join_keys)
            .attach(query_df, join_keys, {"below": "below"})
            .groupBy(ID_COLUMN)
            .agg(calibrated)
        )
