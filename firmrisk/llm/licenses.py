"""Licence detection by the Dice coefficient of word bigrams, using only built-in expressions.

A notice is usually a small part of a text, so the whole text and each of its paragraphs, lines and
sentences are compared with the templates. Two sets can reach a coefficient t only if their overlap,
and therefore each set, is at least t / (2 - t) times the size of either. This bound gives two lossless
filters on candidate templates: an overlap filter per text and a length filter per passage.
Other words in the same sentence would dilute a short notice's score, so each candidate template is
also compared with sliding windows of the same word count.
The templates are embedded in the query plan as literals, so no shuffle is needed.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmrisk.llm.corpus import (
    let,
    alias_columns,
    text_or_empty,
    word_ngrams,
    extract_words,
)
from firmrisk.llm.license_templates import LicenseTemplate, build_standard_templates
from firmrisk.operators.frames import create_local_df

MIN_DICE = 0.8

SENTENCE_BREAK = r"[.!?]\s"
# Delimiters for paragraphs, lines, sentences, and sentences within a line.
PASSAGE_BREAKS = (
    r"\n[^\p{L}\p{N}\n]*+\n",
    r"\n",
    SENTENCE_BREAK,
    rf"{SENTENCE_BREAK}|\n",
)

_ROUNDING_TOLERANCE = 1e-9
# A word and its trailing separators. Lowercasing "İ" adds a combining dot, which ends the word.
_SPACED_WORD = r"(?:[\p{L}\p{N}&&[^İ]]*+İ|[\p{L}\p{N}]++)[^\p{L}\p{N}]*+"


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add the licences detected in each document's full ``text``.

    ``license_matches`` lists every distinct passage scoring at least ``min_dice``, with its best
    template's ``license`` and ``category``, ``dice`` and the number of ``shared`` bigrams. The match
    with the most shared bigrams comes first and populates ``license``, ``license_category`` and ``dice``.
    Ties go to the higher coefficient and then to the licence id that sorts last.

    Sliding windows scoring at least ``min_dice`` are also listed, unless they overlap a better window
    or a full passage matches the same licence with at least as many shared bigrams.

    Unmatched texts, including null or empty ones, get an empty list and nulls. Rows are scanned
    independently, so duplicates get identical results and empty input gives empty output. Existing
    columns with the same names are overwritten.
    """
    templates = build_standard_templates() if templates is None else templates
    catalogue, vocabulary = _build_template_catalogue(docs.sparkSession, templates)
    min_ratio = min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE

    def find_candidates(known_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            min_overlap = min_ratio * F.size(template.bigrams)
            overlap = F.size(F.array_intersect(known_bigrams, template.bigrams))
            return (F.size(known_bigrams) >= min_overlap) & (overlap >= min_overlap)

        return F.filter(catalogue, has_min_overlap)

    def find_matches(candidates: Column) -> Column:
        def match_passage(passage: Column) -> Column:
            return let(
                bigrams(passage),
                lambda x: _best_template_match(passage, x, candidates, min_ratio),
            )

        passages = F.when(
            F.size(candidates) > 0, _split_passages(text_or_empty())
        ).otherwise(F.array())
        matches = F.filter(
            F.transform(passages, match_passage), lambda match: match.dice >= min_dice
        )
        windows = F.when(
            F.size(candidates) > 0,
            _window_matches(text_or_empty(), candidates, min_dice),
        )
        windows = _sort_by_evidence(windows.otherwise(F.array()))
        return F.sort_array(
            let(_sort_by_evidence(matches), lambda x: _merge_matches(x, windows)),
            asc=False,
        )

    known_bigrams = F.array_intersect(vocabulary, _extract_bigrams(text_or_empty()))
    scanned_df = docs.withColumn(
        "license_matches", let(let(known_bigrams, find_candidates), find_matches)
    )
    best_match = F.get("license_matches", 0)
    return scanned_df.withColumns(
        {
            "license": best_match.license,
            "license_category": best_match.category,
            "dice": best_match.dice,
        }
    )


def bigrams(text: Column) -> Column:
    """Return distinct word bigrams, ignoring case and punctuation and treating "licence" as "license"."""
    return F.array_distinct(_extract_bigrams(text))


def _extract_bigrams(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return let(
        extract_words(normalized, r"[\p{L}\p{N}]+"), lambda words: word_ngrams(words, 2)
    )


def _split_passages(text: Column) -> Column:
    parts = F.concat(
        F.array(text), *(F.split(text, separator) for separator in PASSAGE_BREAKS)
    )
    return F.array_distinct(
        F.transform(parts, lambda part: F.btrim(part, F.lit(" .\r\n")))
    )


def _best_template_match(
    passage: Column, passage_bigrams: Column, templates: Column, min_ratio: float
) -> Column:
    """Return the passage's best match among templates that pass the length filter, or null if none do."""

    def passes_length_filter(template: Column) -> Column:
        sizes = F.size(passage_bigrams), F.size(template.bigrams)
        return F.least(*sizes) >= min_ratio * F.greatest(*sizes)

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(passage_bigrams, template.bigrams))
        match = {
            "dice": 2 * overlap / (F.size(passage_bigrams) + F.size(template.bigrams)),
            "license": template.license,
            "category": template.category,
            "shared": overlap,
            "passage": passage,
        }
        return F.struct(*alias_columns(match))

    return F.array_max(
        F.transform(F.filter(templates, passes_length_filter), score_template)
    )


def _window_matches(text: Column, templates: Column, min_dice: float) -> Column:
    """Return the sliding windows that match a template, dropping any that overlap a better match."""

    def match_windows(tokens: Column) -> Column:
        return F.transform(
            tokens.pairs,
            lambda _, i: _best_window_match(tokens, i, templates, min_dice),
        )

    def suppress_overlaps(windows: Column) -> Column:
        max_length = F.array_max(templates.pairs)

        def is_local_max(window: Column) -> Column:
            nearby = F.slice(
                windows,
                F.greatest(window.start - max_length, F.lit(0)) + 1,
                2 * max_length,
            )
            return ~F.exists(
                F.array_compact(nearby),
                lambda other: (other.start < window.end)
                & (window.start < other.end)
                & (other > window),
            )

        return F.filter(F.array_compact(windows), is_local_max)

    tokens = F.struct(
        _extract_bigrams(text).alias("pairs"),
        extract_words(text, _SPACED_WORD).alias("words"),
    )
    return let(let(tokens, match_windows), suppress_overlaps)


def _best_window_match(
    tokens: Column, start: Column, templates: Column, min_dice: float
) -> Column:
    """Return the best match among windows at word index ``start``, or null if none reaches ``min_dice``."""

    def is_candidate(template: Column) -> Column:
        # Skip a window whose first bigram is not in the template, unless it is the last one:
        # the next window shares at least as many bigrams.
        last = F.greatest(F.size(tokens.pairs) - template.pairs, F.lit(0))
        return (start == last) | (start < last) & F.array_contains(
            template.bigrams, tokens.pairs[start]
        )

    def score_template(template: Column) -> Column:
        window_bigrams = F.array_distinct(
            F.slice(tokens.pairs, start + 1, template.pairs)
        )
        overlap = F.size(F.array_intersect(window_bigrams, template.bigrams))
        total_size = F.size(window_bigrams) + F.size(template.bigrams)
        window_text = F.array_join(
            F.slice(tokens.words, start + 1, template.pairs + 1), ""
        )
        passage = F.regexp_replace(
            window_text, r"(?<=[\p{L}\p{N}])[^\p{L}\p{N}]++\z", ""
        )
        # Penalize extra sentence breaks so that bigrams spanning sentences do not cause false positives.
        penalty = F.greatest(
            _count_sentence_breaks(passage) - template.breaks, F.lit(0)
        )
        # Inserted words can push a version number out of the window, so a longer window breaks ties.
        extended_bigrams = F.slice(tokens.pairs, start + 1, 2 * template.pairs)
        match = {
            "dice": 2 * overlap / total_size,
            "shared": overlap,
            "nearby": F.size(F.array_intersect(extended_bigrams, template.bigrams)),
            "license": template.license,
            "category": template.category,
            "start": start,
            "end": start + template.pairs,
            "passage": passage,
        }
        valid_match = F.when(
            2 * (overlap - penalty) / total_size >= min_dice,
            F.struct(*alias_columns(match)),
        )
        return F.when(match["dice"] >= min_dice, valid_match)

    return F.array_max(F.transform(F.filter(templates, is_candidate), score_template))


def _count_sentence_breaks(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SENTENCE_BREAK))


def _sort_by_evidence(matches: Column) -> Column:
    fields = ("shared", "dice", "license", "category", "passage")
    return F.transform(
        matches, lambda match: F.struct(*(match[x].alias(x) for x in fields))
    )


def _merge_matches(passage_matches: Column, window_matches: Column) -> Column:
    """Union passage matches with the window matches that add a new licence or share more bigrams."""

    def adds_evidence(window: Column) -> Column:
        same_license = F.filter(
            passage_matches, lambda match: match.license == window.license
        )
        return F.forall(same_license, lambda match: match.shared < window.shared)

    return F.array_union(passage_matches, F.filter(window_matches, adds_evidence))


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[Column, Column]:
    """Return two literal columns: the templates, normalized like the texts, and their bigram vocabulary."""
    templates_df = create_local_df(
        spark, templates, "license string, category string, text string"
    )
    normalized_df = templates_df.select(
        "license",
        "category",
        bigrams(text_or_empty()).alias("bigrams"),
        F.size(_extract_bigrams(text_or_empty())).alias("pairs"),
        _count_sentence_breaks(text_or_empty()).alias("breaks"),
    )
    entries = [row.asDict() for row in normalized_df.collect() if row.bigrams]
    vocabulary = sorted({bigram for entry in entries for bigram in entry["bigrams"]})
    return (
        F.from_json(
            F.lit(json.dumps(entries)), f"array<{normalized_df.schema.simpleString()}>"
        ),
        F.from_json(F.lit(json.dumps(vocabulary)), "array<string>"),
    )
