"""Heuristic quality filtering with threshold rules compiled into a single projection.

All rules use built-in row-level expressions, so the filter needs no shuffle or Python UDF.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmrisk.llm.corpus import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    let,
    alias_columns,
    text_or_empty,
    word_ngrams,
    extract_words,
)

# The most frequent function words of each language supported by the stop-word rule.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it not of on that the this to was with you",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
}
ALL_STOP_WORDS = sorted(
    {word for words in STOP_WORDS.values() for word in words.split()}
)
REPEAT_WINDOW_WORDS = 3

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on one of the :data:`COUNTS`, or on its ratio to another."""

    name: str
    count: str
    per: str | None = None
    least: float = 0.0
    most: float = float("inf")

    def broken(self, counts: Column) -> Column:
        """Return whether a struct of counts violates the bounds. An undefined ratio passes."""
        value = (
            F.try_divide(counts[self.count], counts[self.per])
            if self.per
            else counts[self.count]
        )
        return F.coalesce(~value.between(self.least, self.most), F.lit(False))


BASE_RULES = (
    QualityRule("length", "n_words", least=50),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=10),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.03),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def with_quality_verdict(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Add the :data:`COUNTS` of the full ``text``, ``failed_rules``, and ``kept`` (no rule failed).

    - ``word_chars`` counts code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    - Lines are split on line feeds and must contain a word; ``n_dup_lines`` counts repeats of earlier lines.
    - ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    - ``n_stop_words`` is null, and its rule passes, if a ``lang`` column names a language missing
      from :data:`STOP_WORDS`.

    Null text is treated as empty. Rows are evaluated independently, so duplicates get the same result
    and empty input gives empty output. Existing output columns are replaced.
    """
    evaluated_df = docs.withColumn("kept", _evaluate_rules(docs, rules))
    return evaluated_df.withColumns(
        {name: F.col("kept")[name] for name in (*COUNTS, "failed_rules", "kept")}
    )


def filter_by_rules(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, unchanged. See :func:`with_quality_verdict`."""
    return docs.filter(_evaluate_rules(docs, rules)["kept"])


def _evaluate_rules(docs: DataFrame, rules: Sequence[QualityRule]) -> Column:
    """Return a struct with a row's counts, ``failed_rules`` and ``kept`` flag."""

    def apply_rules(counts: Column) -> Column:
        rule_names = F.array(
            *(F.when(rule.broken(counts), rule.name) for rule in rules)
        )
        failed_rules = F.array_compact(rule_names.cast("array<string>"))
        count_columns = {name: counts[name].cast("bigint") for name in COUNTS}
        return F.struct(
            *alias_columns(
                {
                    **count_columns,
                    "failed_rules": failed_rules,
                    "kept": F.size(failed_rules) == 0,
                }
            )
        )

    language = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    lines_expr = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = let(
        extract_words(),
        lambda words: let(
            lines_expr, lambda lines: _compute_counts(words, lines, language)
        ),
    )
    return let(counts, apply_rules)


def _compute_counts(words: Column, lines: Column, language: Column) -> Column:
    stop_word_variants = [*ALL_STOP_WORDS, *map(str.capitalize, ALL_STOP_WORDS)]
    stop_word_count = F.size(
        F.filter(words, lambda word: word.isin(stop_word_variants))
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN)),
        "n_stop_words": F.when(
            language.isNull() | language.isin(*STOP_WORDS), stop_word_count
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        "n_repeat_words": let(
            word_ngrams(words, REPEAT_WINDOW_WORDS), _count_repeated_words
        ),
    }
    return F.struct(*alias_columns(counts))


def _ends_with_ellipsis(line: Column) -> Column:
    return F.endswith(F.rtrim(line), F.lit("...")) | F.endswith(
        F.rtrim(line), F.lit("…")
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams. Sorting makes duplicates adjacent."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, index - 1)
            next_ngram = F.get(sorted_ngrams, index + 1)
            return (ngram.words == prev_ngram.words) | (ngram.words == next_ngram.words)

        duplicates = F.filter(sorted_ngrams, is_duplicate)
        spans = F.transform(
            duplicates,
            lambda ngram: F.sequence(ngram.at, ngram.at + REPEAT_WINDOW_WORDS - 1),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    indexed_ngrams = F.transform(
        windows, lambda words, index: F.struct(words.alias("words"), index.alias("at"))
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(F.sort_array(indexed_ngrams), count_covered_words)
    )
