"""Exact substring deduplication with sharded suffix arrays.

A *window* is a fixed-length byte substring at any offset of a text. A byte is repeated if a window
that covers it also occurs elsewhere. Comparing all pairs of shards would be quadratic, so
:mod:`firmrisk.llm.anchors` narrows the search to windows that can be equal:

1. Windows whose anchor occurs only once in the corpus cannot repeat. The others form *passages*,
   which are sharded so that passages with the same minimum anchor are mostly co-located.
2. Each shard builds a suffix array and a longest common prefix (LCP) array to find its local repeats.
3. For anchors that also occur in other shards, a shard emits its distinct windows in suffix order, and
   these sorted runs are merged by binary search. Windows of more frequent anchors are partitioned more
   finely by content, so the size of a merge stays bounded however common a passage is.

For word-level windows, the same search runs on texts encoded as one fixed-width code per word.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmrisk.llm import repeat_shards
from firmrisk.llm.anchors import AnchorRuns
from firmrisk.llm.corpus import (
    TEXT,
    WORD_PATTERN,
    let,
    map_texts,
    row_key_join_condition,
    alias_columns,
    row_key,
    stored,
    text_bytes,
    extract_words,
)
from firmrisk.llm.repeat_shards import CODE_BYTES, ROW_KEY_COLUMNS, WINDOWS_PER_CHUNK

WINDOW_BYTES = 400
WINDOW_WORDS = 50
SHARD_BYTES = 2**19
WINDOWS_PER_MERGE = 2**17
PASSAGES_PER_SHARD_KEY = 256

_SPANS_SCHEMA = "doc bigint, digest bigint, start bigint, end bigint"
_SPACED_WORD = rf"\s*+{WORD_PATTERN}\s*+"


def with_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    windows_per_merge: int = WINDOWS_PER_MERGE,
) -> DataFrame:
    """Add a ``repeats`` column with the maximal repeated byte spans (``start``, ``end``) of ``text``.

    Offsets are 0-based UTF-8 byte offsets. Every occurrence is marked, including overlapping ones
    within a text, and windows never cross documents. Null texts and texts shorter than a window have
    no repeats; long texts are not truncated. Duplicate rows count as repeats of each other, and ids may
    be null. All rows and columns are preserved, except that an existing ``repeats`` column is replaced.
    ``shard_bytes`` and ``windows_per_merge`` only limit memory use per task.
    """
    repeats_df = _find_repeats(
        _keyed_bytes(docs), window, shard_bytes, windows_per_merge
    )
    joined = _join_on_row_key(docs.drop("repeats"), repeats_df)
    return joined.select(
        "docs.*", F.coalesce("found.repeats", F.array()).alias("repeats")
    )


def remaining_bytes() -> Column:
    """Return the bytes of ``text`` outside its ``repeats``. Multi-byte characters may be split."""
    return let(text_bytes(), lambda data: _remove_spans(data, F.col("repeats"))).cast(
        "binary"
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove every character of ``text`` that overlaps a span found by :func:`with_repeats`.

    Documents whose entire text is removed are dropped. Documents without repeats are unchanged.
    """

    def remove_char_aligned_spans(spans: Column, data: Column) -> Column:
        def expand_span(span: Column) -> Column:
            start = _align_to_char_boundary(data, span.start, -1)
            end = _align_to_char_boundary(data, span.end, 1)
            return F.struct(start.alias("start"), end.alias("end"))

        return _remove_spans(data, F.transform(spans, expand_span))

    def strip_characters(text: Column, spans: Column) -> Column:
        return let(
            text_bytes(text), lambda data: remove_char_aligned_spans(spans, data)
        )

    return _strip_repeats(
        docs, _find_repeats(_keyed_bytes(docs), window), strip_characters
    )


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs at another position.

    Matching is independent of word length and spacing. Each word is removed with its trailing
    whitespace. Words are compared by 32-bit hash, so two different words collide with a probability of
    one in four billion. Nulls, duplicate rows, other columns and documents that are fully repeated or
    have no repeats are handled as in :func:`remove_repeats`.
    """

    def strip_words(text: Column, spans: Column) -> Column:
        def to_word_span(span: Column) -> Column:
            start = F.ceil(span.start / CODE_BYTES)
            end = F.floor(span.end / CODE_BYTES)
            return F.struct(start.alias("start"), end.alias("end"))

        def join_remaining_words(words: Column) -> Column:
            gaps = _slices_outside_spans(
                F.transform(spans, to_word_span), F.size(words), partial(F.slice, words)
            )
            return F.array_join(F.flatten(gaps), "")

        return let(extract_words(text, _SPACED_WORD), join_remaining_words)

    encoded = map_texts(_keyed_bytes(docs), repeat_shards.word_codes, "codes binary")
    repeats_df = _find_repeats(
        encoded.withColumnRenamed("codes", TEXT), window * CODE_BYTES
    )
    return _strip_repeats(docs, repeats_df, strip_words)


def _keyed_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(*alias_columns(row_key()), text_bytes().alias(TEXT))


def _strip_repeats(
    docs: DataFrame, repeats_df: DataFrame, strip_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Apply ``strip_fn(text, spans)`` to each text with repeats, dropping rows that become empty."""
    text = F.col(f"docs.{TEXT}")
    spans = F.col("found.repeats")
    stripped_text = F.when(spans.isNull(), text).otherwise(strip_fn(text, spans))
    retained = _join_on_row_key(docs, repeats_df).filter(
        spans.isNull() | (stripped_text != "")
    )
    return retained.select(
        F.struct("docs.*").withField(TEXT, stripped_text).alias("row")
    ).select("row.*")


def _find_repeats(
    texts: DataFrame,
    window: int,
    shard_bytes: int = SHARD_BYTES,
    windows_per_merge: int = WINDOWS_PER_MERGE,
) -> DataFrame:
    """Return the row key and ``repeats`` spans of each byte string that contains repeats."""
    if not 0 < window <= WINDOWS_PER_CHUNK:
        raise ValueError(f"A window has 1 to {WINDOWS_PER_CHUNK} bytes")
    passages = (
        _find_candidate_passages(texts, window)
        .repartition("home", "salt")
        .sortWithinPartitions("home", "salt")
    )
    shard_results = passages.mapInArrow(
        lambda batches: repeat_shards.search_shards(
            batches, window, shard_bytes, windows_per_merge
        ),
        f"{_SPANS_SCHEMA}, cell bigint, text binary, order binary",
    )
    shard_results = stored(shard_results, "shards")
    local_spans = shard_results.filter(F.isnull("cell")).select(
        *ROW_KEY_COLUMNS, "start", "end"
    )
    runs = (
        shard_results.filter(F.isnotnull("cell"))
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    cross_shard_spans = runs.mapInArrow(
        partial(repeat_shards.merge_shards, window=window), _SPANS_SCHEMA
    )
    return stored(
        _merge_overlapping_spans(local_spans.union(cross_shard_spans)), "repeats"
    )


def _join_on_row_key(docs: DataFrame, repeats_df: DataFrame) -> DataFrame:
    """Left-join the repeats, which are too large to broadcast; a shuffle hash join avoids sorting texts."""
    hinted = repeats_df.hint("shuffle_hash").alias("found")
    return docs.alias("docs").join(
        hinted, row_key_join_condition("docs", "found"), "left"
    )


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Return the passages whose windows may repeat, with their anchor runs and salted shard key."""
    run_arrays = texts.mapInArrow(
        partial(repeat_shards.list_anchors, window=window),
        "doc bigint, digest bigint, "
        + ", ".join(f"{x} array<bigint>" for x in AnchorRuns._fields),
    )
    runs = stored(run_arrays, "runs").select(
        *ROW_KEY_COLUMNS, F.inline(F.arrays_zip(*AnchorRuns._fields))
    )
    anchor_counts = runs.groupBy("anchor").agg(
        F.count("*").alias("all_runs"), F.sum("places").alias("places")
    )
    repeated_anchors = stored(anchor_counts.filter(F.col("places") > 1), "anchors")

    run = F.struct("first", "windows", "anchor", "all_runs", "places")
    candidate_runs = runs.drop("places").join(repeated_anchors, "anchor")
    runs_by_row = candidate_runs.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(run)).alias("runs")
    )
    joined = runs_by_row.hint("shuffle_hash").join(texts, ROW_KEY_COLUMNS)
    passages = joined.mapInArrow(
        partial(repeat_shards.cut_passages, window=window), joined.schema
    )

    min_anchor = F.array_min(F.arrays_zip("runs.anchor", "runs.all_runs"))
    salt = F.pmod("digest", F.ceil(min_anchor.all_runs / PASSAGES_PER_SHARD_KEY))
    return passages.withColumns({"home": min_anchor.anchor, "salt": salt})


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return one row of sorted spans per document."""
    window_spec = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.withColumn("apart", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("apart").over(window_spec))
        .groupBy(*ROW_KEY_COLUMNS, "stretch")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return merged.groupBy(*ROW_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("span")).alias("repeats")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the sorted spans into a string, which may not be valid UTF-8."""
    gaps = _slices_outside_spans(spans, F.length(data), partial(F.substring, data))
    return F.array_join(gaps.cast("array<string>"), "")


def _slices_outside_spans(
    spans: Column, size: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return the slices outside the sorted spans. ``slice_fn`` takes a 1-based position and a length."""
    starts = F.array_prepend(spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(spans["start"], size.cast("bigint"))
    return F.zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))


def _align_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the offset of the nearest UTF-8 character boundary in the given direction."""
    boundaries = []
    for step in range(3):
        byte = F.substring(data, offset + direction * step + 1, 1)
        boundaries.append(
            F.when(
                ~byte.between(F.lit(b"\x80"), F.lit(b"\xbf")), offset + direction * step
            )
        )
    return F.coalesce(*boundaries, offset + direction * 3)
