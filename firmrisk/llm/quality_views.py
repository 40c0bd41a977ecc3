"""Two separate feature views for quality classification: text content, and page metadata and layout."""

import math
import string
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmrisk.functions.numeric import numeric_array_literal
from firmrisk.llm.corpus import DOC_ID, TEXT, let, map_texts, text_bytes, text_or_empty
from firmrisk.llm.quality_rules import ALL_STOP_WORDS
from firmrisk.operators.blocks import pickle_module_by_value

CONTENT, PAGE = VIEWS = ("content", "page")

WORD_BUCKETS = 32
CATEGORY_BUCKETS = {"source": 32, "lang": 8}
# Knots for the piecewise linear encoding of log-transformed page metrics.
SIZE_KNOTS = range(0, 14, 2)
SPACING_KNOTS = [step / 8 for step in range(8, 24)]

_CHARACTER_CLASSES = (string.ascii_uppercase, string.digits, ".,;:", "!?", "#*$%&|<>")
_CHARACTER_CLASS_MASKS = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in _CHARACTER_CLASSES]
)
_STOP_WORDS = [word.encode() for word in ALL_STOP_WORDS]
_NUM_DIVERSITY_FEATURES = 5

VIEW_DIMENSIONS = {
    CONTENT: len(_CHARACTER_CLASSES) + _NUM_DIVERSITY_FEATURES + WORD_BUCKETS,
    PAGE: sum(CATEGORY_BUCKETS.values()) + 3 * len(SIZE_KNOTS) + len(SPACING_KNOTS),
}

pickle_module_by_value(__name__)


def build_feature_views(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and one feature array per view, with values from 0 to 1.

    ``content`` is derived from the characters and words of the text. ``page`` uses only ``source``,
    ``lang``, ``n_chars`` and layout: the line count and the mean distance between line breaks and
    between spaces. Null or missing metadata is encoded as a separate value.
    """

    def get_metadata_column(name: str, data_type: str) -> Column:
        return (F.col(name) if name in docs.columns else F.lit(None)).try_cast(
            data_type
        )

    text = text_or_empty()
    n_bytes = F.octet_length(text)
    n_lines, n_tokens = (
        n_bytes - F.octet_length(F.replace(text, F.lit(separator))) + 1
        for separator in "\n "
    )
    page_features = F.concat(
        *(
            _one_hot(get_metadata_column(name, "string"), n_buckets)
            for name, n_buckets in CATEGORY_BUCKETS.items()
        ),
        _piecewise_linear_features(
            F.greatest(get_metadata_column("n_chars", "bigint"), F.lit(0)), SIZE_KNOTS
        ),
        _piecewise_linear_features(n_lines, SIZE_KNOTS),
        _piecewise_linear_features(n_bytes / n_lines, SIZE_KNOTS),
        _piecewise_linear_features(n_bytes / n_tokens, SPACING_KNOTS),
    )
    page_df = docs.select(
        DOC_ID, page_features.cast("array<float>").alias(PAGE), text_bytes().alias(TEXT)
    )
    return map_texts(page_df, content_features, f"{CONTENT} array<float>")


def content_features(text: bytes) -> np.ndarray:
    """Return square roots of character class ratios, lexical diversity metrics and hashed term frequencies."""
    word_counts = Counter(text.lower().split())
    if not word_counts:
        return np.zeros(VIEW_DIMENSIONS[CONTENT], np.float32)
    counts = np.fromiter(word_counts.values(), float)
    n_words = counts.sum()
    buckets = np.fromiter(map(zlib.crc32, word_counts), np.int64) % WORD_BUCKETS
    char_ratios = (
        _CHARACTER_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text)
    )
    diversity_features = [
        sum(word_counts.get(word, 0) for word in _STOP_WORDS) / n_words,
        math.log1p(len(counts)) / math.log1p(n_words),
        (counts == 1).sum() / n_words,
        counts.max() / n_words,
        np.square(counts / n_words).sum(),
    ]
    hashed_frequencies = np.bincount(buckets, counts, WORD_BUCKETS) / n_words
    return np.sqrt(
        np.concatenate([char_ratios, diversity_features, hashed_frequencies]),
        dtype=np.float32,
    )


def _one_hot(value: Column, n_buckets: int) -> Column:
    indices = numeric_array_literal(range(n_buckets), "bigint")
    bucket_expr = F.pmod(F.xxhash64(value), n_buckets)
    return let(
        bucket_expr,
        lambda bucket: F.transform(
            indices, lambda index: (index == bucket).cast("double")
        ),
    )


def _piecewise_linear_features(metric: Column, knots: range | list[float]) -> Column:
    """Encode ``log(1 + metric)`` as linear ramps from 0 to 1 between evenly spaced knots."""

    def encode(value: Column) -> Column:
        def ramp(knot: Column) -> Column:
            return F.least(
                F.greatest((value - knot) / (knots[1] - knots[0]), F.lit(0.0)),
                F.lit(1.0),
            )

        return F.transform(numeric_array_literal(knots), ramp)

    return let(F.log1p(metric), encode)
