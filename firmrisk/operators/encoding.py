"""Categorical encoders for province, sector and activity code.

Firms enter these values as free text, so cardinality can grow with the table. Fitted mappings are
therefore kept as DataFrames and joined through a size-checked :class:`Lookup`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmrisk.functions.numeric import numeric_array_literal
from firmrisk.operators.frames import Lookup, collect_bounded, name_at, with_row_number
from firmrisk.operators.risk import distress_counts
from firmrisk.schema import CATEGORICAL_COLUMNS, ID_COLUMN, LABEL_COLUMN
from firmrisk.session import materialize

MISSING = "MISSING"
MIN_CATEGORY_FIRMS = 5
PRIOR_FIRMS = 20

CATEGORY_KEY = ("feature", "category")


def category_text(name: str) -> Column:
    """Cast a categorical column to string; the activity code is an identifier, not a quantity."""
    return F.col(name).cast("string")


def filled_category(name: str) -> Column:
    """Cast a categorical column to string and replace nulls with the literal ``MISSING``."""
    return F.coalesce(category_text(name), F.lit(MISSING))


def stacked_categories() -> Column:
    """Explode a firm's null-filled categorical columns into ``index`` and ``category`` rows."""
    return F.posexplode(F.array(*map(filled_category, CATEGORICAL_COLUMNS))).alias(
        "index", "category"
    )


@dataclass(frozen=True)
class Vocabulary:
    """A one-hot vocabulary: ``table`` maps categories to slots, ``widths`` holds each feature's slot count."""

    table: DataFrame
    widths: tuple[int, ...]

    @classmethod
    def fit(cls, firms: DataFrame, min_firms: int = MIN_CATEGORY_FIRMS) -> Vocabulary:
        """Assign a slot to each frequent category; infrequent categories share one slot per feature."""
        grouped = firms.select(stacked_categories()).groupBy("index", "category")
        return cls.from_counts(grouped.agg(F.count("*").alias("firms")), min_firms)

    @classmethod
    def from_counts(
        cls, counts_df: DataFrame, min_firms: int = MIN_CATEGORY_FIRMS
    ) -> Vocabulary:
        """Fit from ``firms`` counts per feature ``index`` and ``category``, preserving extra columns."""
        counts_df = counts_df.withColumn("infrequent", F.col("firms") < min_firms)
        ordered_df = with_row_number(counts_df, ["index", "infrequent", "category"])
        stats_df = ordered_df.groupBy("index").agg(
            F.min("position"), F.count_if(~F.col("infrequent")), F.bool_or("infrequent")
        )
        widths, offsets, infrequent_slots = (
            [0] * len(CATEGORICAL_COLUMNS) for _ in range(3)
        )
        for index, min_position, num_frequent, has_infrequent in sorted(
            collect_bounded(stats_df, len(widths), "features")
        ):
            start = sum(widths)
            widths[index], offsets[index] = (
                num_frequent + has_infrequent,
                start - min_position,
            )
            infrequent_slots[index] = start + num_frequent
        slot = F.least(
            F.col("position")
            + F.get(numeric_array_literal(offsets, "bigint"), "index"),
            F.get(numeric_array_literal(infrequent_slots, "bigint"), "index"),
        )
        slots_df = ordered_df.select(
            name_at(CATEGORICAL_COLUMNS, "index").alias("feature"),
            "*",
            slot.cast("int").alias("slot"),
        )
        return cls(slots_df.drop("index", "position"), tuple(widths))

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``<feature>_slot``, the active one-hot index; null for categories unseen in training."""
        lookup = Lookup(self.table.select(*CATEGORY_KEY, "slot"), CATEGORY_KEY)
        for name in CATEGORICAL_COLUMNS:
            df = lookup.attach(
                df, [F.lit(name), filled_category(name)], {"slot": f"{name}_slot"}
            )
        return df


def fit_category_codes(firms: DataFrame) -> DataFrame:
    """Assign zero-based ordinal codes to each feature's non-null categories in lexicographic order."""
    exploded = F.posexplode(F.array(*map(category_text, CATEGORICAL_COLUMNS))).alias(
        "index", "category"
    )
    ordered_df = with_row_number(
        firms.select(exploded).dropna().distinct(), ["index", "category"]
    )
    min_positions = dict(
        collect_bounded(
            ordered_df.groupBy("index").min("position"),
            len(CATEGORICAL_COLUMNS),
            "features",
        )
    )
    offsets = numeric_array_literal(
        (min_positions.get(index, 0) for index in range(len(CATEGORICAL_COLUMNS))),
        "bigint",
    )
    return ordered_df.select(
        name_at(CATEGORICAL_COLUMNS, "index").alias("feature"),
        "category",
        (F.col("position") - F.get(offsets, "index")).cast("int").alias("code"),
    )


def with_category_codes(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add ``<feature>_code`` from :func:`fit_category_codes`; null for a null or unseen value."""
    lookup = Lookup(codes_df, CATEGORY_KEY)
    for name in CATEGORICAL_COLUMNS:
        df = lookup.attach(
            df, [F.lit(name), category_text(name)], {"code": f"{name}_code"}
        )
    return df


def smoothed_rate(distressed: Column, firms: Column, prior: Column | float) -> Column:
    """Return a category's distress rate, smoothed towards the prior with a pseudo-count of 20 firms."""
    return (distressed + PRIOR_FIRMS * prior) / (firms + PRIOR_FIRMS)


def target_encode_out_of_fold(
    firms: DataFrame,
    columns: Sequence[str] = ("sector", "province"),
    num_folds: int = 5,
) -> DataFrame:
    """Target-encode categories with their smoothed out-of-fold distress rate.

    Returns the company id, its ``fold`` (id modulo ``num_folds``), the out-of-fold ``prior`` and a
    ``<column>_encoding`` per column. Firms are counted once; out-of-fold counts are the totals minus
    the current fold's counts.
    """
    firms = firms.withColumn("fold", F.pmod(ID_COLUMN, num_folds).cast("int"))
    exploded = F.posexplode(F.array(*map(category_text, columns))).alias(
        "index", "category"
    )
    counts_df = materialize(
        distress_counts(
            firms.select("fold", LABEL_COLUMN, exploded), "index", "category", "fold"
        )
    )
    fold_counts_df = (
        counts_df.filter(F.col("index") == 0).groupBy("fold").sum("firms", "distressed")
    )
    fold_counts = {
        row[0]: row[1:] for row in collect_bounded(fold_counts_df, num_folds, "folds")
    }
    priors = (
        F.lit(_rate_excluding_fold(fold_counts, fold)).cast("double")
        for fold in range(num_folds)
    )
    prior = F.get(F.array(*priors), "fold")

    def sum_out_of_fold(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("index", "category")) - F.col(name)

    rate = smoothed_rate(sum_out_of_fold("distressed"), sum_out_of_fold("firms"), prior)
    join_keys = ["index", "category", "fold"]
    lookup = Lookup(
        materialize(counts_df.select(*join_keys, rate.alias("rate"))), join_keys
    )
    for index, name in enumerate(columns):
        key_exprs = [F.lit(index), category_text(name), "fold"]
        firms = lookup.attach(firms, key_exprs, {"rate": f"{name}_encoding"})
    return firms.select(
        ID_COLUMN, "fold", prior.alias("prior"), *(f"{c}_encoding" for c in columns)
    )


def fill_sector_from_ateco(firms: DataFrame) -> DataFrame:
    """Impute null sectors with the most frequent sector per activity code and record the ``source``."""
    sector_mode_df = (
        firms.dropna(subset=["ateco", "sector"])
        .groupBy("ateco", "sector")
        .count()
        .groupBy("ateco")
        .agg(F.min_by("sector", F.struct(-F.col("count"), "sector")).alias("sector"))
    )
    source = (
        F.when(F.isnotnull("sector"), "given")
        .when(F.isnotnull("usual"), "ateco")
        .otherwise("default")
    )
    return (
        Lookup(materialize(sector_mode_df), ["ateco"])
        .attach(firms, ["ateco"], {"sector": "usual"})
        .withColumns(
            {"source": source, "sector": F.coalesce("sector", "usual", F.lit(MISSING))}
        )
        .drop("usual")
    )


def _rate_excluding_fold(
    fold_counts: Mapping[int, tuple[int, int]], fold: int
) -> float | None:
    out_of_fold_counts = [
        counts for other_fold, counts in fold_counts.items() if other_fold != fold
    ]
    if not out_of_fold_counts:
        return None
    firms, distressed = map(sum, zip(*out_of_fold_counts))
    return distressed / firms
