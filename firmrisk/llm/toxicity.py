"""Toxicity scoring based on the clauses matched by :mod:`firmrisk.llm.toxicity_grammar`.

Labels are used to learn additional corpus-specific insults (words and stems) and to calibrate the
weight of a text's matched clauses into a probability. A score depends only on the text.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmrisk.llm.components import find_connected_components
from firmrisk.llm.corpus import (
    DOC_ID,
    TEXT,
    map_texts,
    stored,
    text_bytes,
    sanitize_utf8,
)
from firmrisk.llm.learning import (
    MAX_LABELLED_ROWS,
    fit_logistic,
    clean_labels,
    sample_labels,
    log_odds,
    sigmoid,
)
from firmrisk.llm.simhash import MAX_DISTANCE, find_similar_fingerprints, fingerprint
from firmrisk.llm.toxicity_grammar import (
    STEM_LENGTHS,
    Grammar,
    get_lexicon_terms,
    tokenize,
)
from firmrisk.operators.blocks import pickle_module_by_value
from firmrisk.session import materialize

THRESHOLD = 0.7
# A learned insult needs this minimum count of toxic texts and this minimum lift over clean texts.
MIN_TOXIC_TEXTS = 3
MIN_LIFT = 25
# Under the prior, one targeted insult or threat is toxic; one untargeted, negated or quoted insult is not.
PRIOR_CALIBRATION = (-4.0, 4.0, 0.5)
PRIOR_STRENGTH = 1.0

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult weights and the logistic regression coefficients that map clauses to a score."""

    insults: Mapping[str, float] = field(default_factory=dict)
    calibration: tuple[float, ...] = PRIOR_CALIBRATION

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_LABELLED_ROWS,
        max_insults: int | None = None,
    ) -> "ToxicityModel":
        """Learn insults and calibration from at most ``max_rows`` texts with a ``toxic`` label.

        Texts are deduplicated by id, and exact or near duplicates with the same label count once. With
        few or no labels the model stays close to its prior. All qualifying insult terms are kept unless
        ``max_insults`` limits them to the most frequent ones.
        """
        sample = _sample_deduplicated(docs, labels, max_rows)
        insults = _learn_insults(sample, max_insults)
        rows = (
            _match_clauses(sample, insults).select("label", _build_features()).collect()
        )
        train_data = np.array(
            sorted([label, *features] for label, features in rows)
        ).reshape(-1, 3)
        weights = fit_logistic(
            train_data[:, 1:],
            train_data[:, 0],
            PRIOR_STRENGTH,
            np.array(PRIOR_CALIBRATION),
        )
        return cls(insults, tuple(weights.tolist()))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Score each full ``text`` from 0 to 1, without a shuffle.

        Every input row, including duplicates and null ids, yields ``doc_id``, ``score``, ``predicted``
        (1 if ``score >= threshold``), ``n_clauses`` matched and ``worst_clause`` (the first if tied).
        Texts without a match, including null and empty ones, get the baseline score. Other columns are
        ignored, and empty input returns no rows.
        """
        matched = _match_clauses(
            docs.select(DOC_ID, sanitize_utf8().alias(TEXT)), self.insults
        )
        score = sigmoid(log_odds(_build_features(), np.array(self.calibration)))
        return matched.withColumn("score", score).select(
            DOC_ID,
            "score",
            (F.col("score") >= threshold).cast("int").alias("predicted"),
            "found.n_clauses",
            "found.worst_clause",
        )


def _sample_deduplicated(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled texts, at most one per SimHash group and label.

    Duplicates would fill the sample and raise the threshold for learning an insult without adding
    evidence. Deduplication is per label, since adding one insult to a clean text can produce a toxic
    near duplicate. Texts are fingerprinted before the label join so that only sampled texts are shuffled.
    """
    texts = docs.select(DOC_ID, F.xxhash64(text_bytes()).alias("digest"), TEXT)
    fingerprints = map_texts(
        texts.withColumn(TEXT, text_bytes()), fingerprint, "fingerprint bigint"
    )
    deduplicated = fingerprints.groupBy(DOC_ID).agg(
        F.max(F.struct("digest", "fingerprint")).alias("own")
    )
    labelled = deduplicated.select(DOC_ID, "own.*").join(
        clean_labels(labels, "toxic"), DOC_ID
    )
    labelled = stored(labelled, "fingerprints")

    roots = find_connected_components(
        find_similar_fingerprints(labelled, MAX_DISTANCE)
    ).toDF("fingerprint", "root")
    groups = labelled.join(roots, "fingerprint", "left").groupBy(
        F.coalesce("root", "fingerprint"), F.col("label").alias("toxic")
    )
    representatives = groups.agg(F.min(F.struct(DOC_ID, "digest")).alias("leader"))
    representatives = stored(representatives.select("leader.*", "toxic"), "leaders")

    sampled_keys = representatives.join(
        sample_labels(representatives, "toxic", max_rows), DOC_ID
    )
    sample = texts.join(F.broadcast(sampled_keys), [DOC_ID, "digest"])
    return materialize(
        sample.groupBy(DOC_ID, "label").agg(F.max(sanitize_utf8()).alias(TEXT))
    )


def _match_clauses(texts: DataFrame, insults: Mapping[str, float]) -> DataFrame:
    """Summarize each text's matched clauses. ``tokens`` only scales ``weight`` and may be 0 if that is 0."""
    result_schema = "found struct<tokens: bigint, weight: double, n_clauses: bigint, worst_clause: string>"
    grammar = Grammar(insults)
    summarize = partial(_summarize_clauses, grammar=grammar)
    return map_texts(texts, summarize, result_schema, prepare=grammar.blank_harmless)


def _summarize_clauses(
    text: str, grammar: Grammar
) -> tuple[int, float, int, str | None]:
    tokens = tokenize(text)
    clauses = list(grammar.matches(tokens))
    if not clauses:
        return len(tokens), 0.0, 0, None
    _, start, end = max(clauses, key=lambda clause: clause[0])
    return (
        len(tokens),
        sum(clause[0] for clause in clauses),
        len(clauses),
        " ".join(tokens[start:end]),
    )


def _build_features() -> Column:
    """Build log-scaled features: total clause weight and weight per 100 tokens, smoothed for short texts."""
    weight = F.col("found.weight")
    return F.array(
        F.log1p(weight), F.log1p(100 * weight / (F.col("found.tokens") + 50))
    )


def _learn_insults(sample: DataFrame, limit: int | None) -> dict[str, float]:
    """Return terms strongly associated with toxic texts, weighted by their smoothed precision.

    Document frequency alone would accept every rare word of a toxic text with many near duplicates. A
    term must therefore also follow more distinct words than any vocabulary term would by chance.
    """
    is_toxic = F.col("label") == 1
    count_exprs = [
        F.count_if(is_toxic).alias("toxic"),
        F.count_if(~is_toxic).alias("clean"),
    ]
    num_toxic, num_clean = sample.agg(*count_exprs).first()
    if not num_toxic or not num_clean:
        return {}
    terms = map_texts(
        sample.select("label", TEXT), _distinct_terms, "terms array<string>"
    )
    term_counts = (
        terms.select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(*count_exprs)
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    frequent_terms = materialize(term_counts.filter(toxic + clean >= MIN_TOXIC_TEXTS))
    has_min_lift = toxic * num_clean >= MIN_LIFT * clean * num_toxic
    candidates = frequent_terms.filter((toxic >= MIN_TOXIC_TEXTS) & has_min_lift)

    contexts = map_texts(
        sample.filter(is_toxic).select(TEXT),
        _terms_in_context,
        "uses array<struct<term: string, after: string>>",
    )
    context_counts = (
        contexts.select(F.inline("uses"))
        .groupBy("term")
        .agg(F.count_distinct("after").alias("n"))
    )
    min_contexts = math.log(frequent_terms.count() + 1) / math.log1p(
        num_clean / num_toxic
    )
    insults = candidates.join(context_counts.filter(F.col("n") >= min_contexts), "term")
    if limit is not None:
        insults = insults.orderBy(toxic.desc(), "term").limit(limit)
    return dict(insults.select("term", toxic / (toxic + clean + 1)).collect())


def _distinct_terms(text: str) -> list[str]:
    words = set(tokenize(text))
    stems = {
        word[:length]
        for length in STEM_LENGTHS
        for word in words
        if length <= len(word)
    }
    return [*words, *(stem + "*" for stem in stems)]


def _terms_in_context(text: str) -> list[tuple[str, str]]:
    bigrams = set(pairwise(["", *tokenize(text)]))
    return [
        (term, prev_word)
        for prev_word, word in bigrams
        for term in get_lexicon_terms(word)
    ]
