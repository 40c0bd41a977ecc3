"""Mix sources to target weights using full epochs and Efraimidis-Spirakis weighted sampling.

Each source first contributes as many full epochs as fit its target. To fill the remaining budget, each
document gets an exponential sampling key divided by its quality, and documents are selected in ascending
key order until their sizes reach the budget. To avoid sorting a source in a single task, its keys are
bucketed into bounded slices, prefix sums locate the slice that exhausts the budget, and only that slice
is sorted. The result is one cutoff key per source, so the texts themselves need no shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from firmrisk.functions.numeric import (
    finite,
    numeric_array_literal,
    deterministic_uniform,
)
from firmrisk.llm.corpus import (
    DOC_ID,
    SYMBOL_PATTERN,
    TEXT,
    let,
    alias_columns,
    stored,
    text_or_empty,
    extract_words,
)
from firmrisk.operators.frames import Lookup, with_row_number

MAX_EPOCHS = 3
MIN_QUALITY = 1e-6
DOCUMENTS_PER_SLICE = 100_000

SourceWeights = Mapping[str | None, float] | Sequence[float]


def with_size_and_quality(docs: DataFrame) -> DataFrame:
    """Add ``size``, the word count of the full ``text``, and a cheap ``quality`` weight from 0 to 1.

    Quality is lexical diversity (Herdan's C, which is nearly independent of length), penalised for
    markup symbols. A text that is null or has no words gets size and quality 0.
    """

    def compute_metrics(words: Column) -> Column:
        size = F.size(words).cast("bigint")
        symbol_count = F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN))
        diversity = F.try_divide(
            F.log1p(F.size(F.array_distinct(words))), F.log1p(size)
        )
        quality = F.coalesce(
            diversity * F.try_divide(size, size + symbol_count), F.lit(0.0)
        )
        return F.struct(size.alias("size"), quality.alias("quality"))

    metrics_df = docs.withColumn("size", let(extract_words(), compute_metrics))
    return metrics_df.withColumns(
        {name: F.col("size")[name] for name in ("size", "quality")}
    )


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    volume: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    documents_per_slice: int = DOCUMENTS_PER_SLICE,
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, and the number of ``copies`` of each row in the mix.

    Requires ``doc_id``, ``source``, ``size`` and ``quality``. See :func:`compute_source_targets` for
    ``weights``, ``volume`` and ``max_epochs``. Documents are never split, so a source misses its target
    by at most half a document. The result is deterministic for a given seed, regardless of partitioning.

    A null source forms its own group, and a null size counts as 0. A null, non-finite or non-positive
    quality is treated as ``MIN_QUALITY``. Rows with the same id, size and quality share a sampling key
    and count as one document. Empty input gives empty output, and existing output columns are replaced.
    """
    output_columns = ("source_size", "target", "copies")
    size = F.zeroifnull("size").cast("bigint")
    sampling_columns = {
        "source": F.col("source").cast("string"),
        "size": size,
        "key": _log_sampling_key(seed),
    }
    keys_df = stored(docs.select(*alias_columns(sampling_columns)), "draws")
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    budgets_df = compute_source_targets(
        keys_df, weights, volume, max_epochs
    ).withColumns(
        {"epochs": epochs, "budget": F.col("target") - epochs * F.col("source_size")}
    )
    cutoffs_df = _compute_cutoffs(
        keys_df, budgets_df, documents_per_slice
    ).withColumnRenamed("source", "cut")
    plan_df = stored(
        budgets_df.join(cutoffs_df, F.equal_null("source", "cut"), "left").drop("cut"),
        "mix",
    )

    rows_df = docs.drop(*output_columns).select(
        F.struct("*").alias("row"), *alias_columns(sampling_columns)
    )
    joined_df = _join_source_columns(
        rows_df, plan_df, "source_size", "target", "epochs", "cutoff", "inclusive"
    )
    key, cutoff = F.col("key"), F.col("cutoff")
    extra_copy = F.when(
        (key < cutoff) | (key == cutoff) & F.col("inclusive"), 1
    ).otherwise(0)
    return joined_df.withColumn(
        "copies", (F.col("epochs") + extra_copy).cast("int")
    ).select("row.*", *output_columns)


def resample(docs: DataFrame, weights: SourceWeights, **options: float) -> DataFrame:
    """Return each row, unchanged, once per copy assigned by :func:`mix_sources`, sized by word count."""
    rows_df = docs.select(DOC_ID, "source", TEXT, F.struct("*").alias("document"))
    mixed_df = mix_sources(
        with_size_and_quality(rows_df).drop(TEXT), weights, **options
    )
    return mixed_df.select(
        "document", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("document.*")


def compute_source_targets(
    docs: DataFrame,
    weights: SourceWeights,
    volume: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Return one row per source with its ``documents``, ``source_size``, ``weight`` and ``target``.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence assigned round-robin
    to sources in code point order, nulls last. ``volume`` times the total size is allocated by weight.
    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed until
    no target exceeds its cap.
    """
    sizes_df = docs.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    sources_df = stored(_with_weights(sizes_df, weights), "sources")
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    # Water-filling: the size per unit of weight only increases as more sources reach their cap.
    size_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = cap <= weight * size_per_weight
        capped_count, remaining_size, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(volume)
            - F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources_df.withColumn(
                "target", F.least(cap, weight * size_per_weight)
            )
        size_per_weight = max(size_per_weight, remaining_size / uncapped_weight)
        prev_capped_count = capped_count


def _with_weights(sources_df: DataFrame, weights: SourceWeights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.equal_null("source", F.lit(name)), float(w))
            for name, w in weights.items()
        ]
        return sources_df.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    numbered_df = with_row_number(sources_df, [F.asc_nulls_last("source")], "turn")
    weight_index = ((F.col("turn") - 1) % len(weights)).cast("int")
    return numbered_df.withColumn(
        "weight", F.get(numeric_array_literal(weights), weight_index)
    ).drop("turn")


def _log_sampling_key(seed: int) -> Column:
    """Return ``log(exponential variate / quality)``, the sampling key in log space."""
    uniform = deterministic_uniform(F.struct(DOC_ID, "size", "quality"), seed)
    exponential = F.greatest(-F.log1p(-uniform), F.lit(2.0**-54))
    return F.log(exponential) - F.log(F.greatest(finite("quality"), F.lit(MIN_QUALITY)))


def _compute_cutoffs(
    keys_df: DataFrame, budgets_df: DataFrame, documents_per_slice: int
) -> DataFrame:
    """Return each source's cutoff key, inclusive if at least half of that document fits the budget."""
    # The density of log keys stays below 1/e for any quality distribution, bounding the rows per slice.
    slice_number = F.floor(F.col("key") * F.col("documents") / documents_per_slice)
    sliced_df = _join_source_columns(keys_df, budgets_df, "documents", "budget").filter(
        F.col("budget") > 0
    )
    sliced_df = sliced_df.withColumn(
        "slice", F.struct("source", slice_number.alias("number"))
    )
    total_size = F.sum("size").alias("size")

    slice_sizes_df = sliced_df.groupBy("slice", "budget").agg(total_size)
    cutoff_slice_df = _find_budget_boundary(
        slice_sizes_df, Window.partitionBy("slice.source").orderBy("slice.number")
    )
    candidates_df = sliced_df.drop("budget").join(cutoff_slice_df.drop("size"), "slice")
    key_sizes_df = candidates_df.groupBy("slice", "budget", "key").agg(total_size)
    return _find_budget_boundary(
        key_sizes_df, Window.partitionBy("slice").orderBy("key")
    ).select(
        "slice.source",
        F.col("key").alias("cutoff"),
        (2 * F.col("budget") >= F.col("size")).alias("inclusive"),
    )


def _find_budget_boundary(sizes_df: DataFrame, window_spec: WindowSpec) -> DataFrame:
    """Return the row where the cumulative size first exceeds the budget, with the budget left for it."""
    remaining_budget = F.col("budget") - (
        F.sum("size").over(window_spec) - F.col("size")
    )
    return sizes_df.withColumn("budget", remaining_budget).filter(
        "budget >= 0 AND budget < size"
    )


def _join_source_columns(
    df: DataFrame, sources_df: DataFrame, *columns: str
) -> DataFrame:
    """Join columns from a per-source lookup table, which is broadcast if small and salted otherwise."""
    return Lookup(sources_df, ["source"]).attach(
        df, ["source"], {name: name for name in columns}
    )
