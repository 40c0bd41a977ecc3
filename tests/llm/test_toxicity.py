"""Tests for grammar-based clause weights and the fitted model's detection of held-out toxic documents.

All abusive sentences are synthetic test data.
"""

import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmrisk.llm import queries, toxicity
from firmrisk.llm.learning import held_out
from firmrisk.llm.toxicity import ToxicityModel
from firmrisk.llm.toxicity_grammar import Grammar, tokenize
from firmrisk.operators.frames import create_local_df
from firmrisk.sources.tables import read_table
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    has_same_rows,
)
from tests.support import collect_column, roc_auc

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What a fine day, thank you.", []),
        ("A stupid mistake.", [1]),
        ("You are an idiot.", [3]),
        ("Idiot, you!", [3]),
        ("You’re a total idiot", [4.5]),
        ("You are not an idiot.", [0.3]),
        ("It is not late. You idiot.", [3]),
        ("She said you are an idiot.", [0.75]),
        ('The word "idiot" fits you, moron', [3.75]),
        ('"Idiot." You moron.', [0.25, 3]),
        ("I will kill you.", [4.5]),
        ("Ich werde dich töten.", [4.5]),
        ("Kill yourself", [4.5]),
        ("I will never hurt you.", [0.45]),
        ("I will kill the stuck process for you.", []),
        ("You zorblings", [1.5]),
    ],
)
def test_grammar_assigns_expected_clause_weights(text, weights):
    matches = Grammar({"zorbl*": 0.5}).matches(tokenize(text))
    assert [weight for weight, _, _ in matches] == pytest.approx(weights)


def test_tokenizes_only_texts_with_insults_or_violent_words(spark):
    texts = [
        generate_text(1, 500),
        "A foolproof skill, you zorb.",
        "",
        "You FOOL.",
        "Zorblings",
        "kill",
    ]
    matches = toxicity._match_clauses(make_documents(spark, texts), {"zorbl*": 0.5})
    assert collect_column(matches.select("doc_id", "found.*"), "tokens", "doc_id") == [
        0,
        0,
        0,
        3,
        1,
        1,
    ]


@pytest.mark.parametrize("filler", [0, 2500])
def test_prefilter_has_no_false_negatives(filler):
    insults = {
        "zorbl*": 0.5,
        "o'gre": 0.5,
        "ζορβος": 0.5,
        "зорб*": 0.5,
        "漢字": 0.5,
        "?": 0.5,
        "\n": 0.5,
    }
    grammar = Grammar(insults | {f"n{n:04d}*": 0.5 for n in range(filler)})
    words = "you IDIOT Zorblings O’GRE ΖΟΡΒΟΣ ЗОРБЫ 漢字 CRÉTIN ABRUTİ \u212aill n2499x".split()
    fragments = [*words, *" \n'’«—_é7.?\x00\xa0\u0301🙂"]
    rng = random.Random(filler)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(20_000)
    ]
    texts.insert(7, "calm " * 500_000 + "idiot")
    filtered_texts = [text.as_py() for text in grammar.blank_harmless(pa.array(texts))]
    for text, filtered_text in zip(texts, filtered_texts, strict=True):
        assert filtered_text == text or (
            filtered_text == "" and not any(grammar.matches(tokenize(text)))
        )


def test_held_out_texts_are_scored_but_not_fingerprinted(spark, tmp_path, monkeypatch):
    def fake_fingerprint(text):
        if text == b"held out":
            raise ValueError("This text can have no training label.")
        return len(text)

    ids = [None, *range(20), *range(10)]
    docs = make_documents(spark, [None] * len(ids), ids).withColumn(
        "text", F.when(held_out(), "held out")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    create_local_df(spark, [(n, 0) for n in ids], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    monkeypatch.setattr(toxicity, "fingerprint", fake_fingerprint)
    scored = queries.toxicity_scores(spark, str(tmp_path))
    assert has_same_rows(
        scored.select("doc_id", "n_clauses", "worst_clause"),
        [(n, 0, None) for n in ids],
    )
    assert not scored.where("held_out").isEmpty()


def test_uses_default_weights_without_labels(spark):
    texts = [
        "Fine. You are an idiot.",
        "You are not an idiot.",
        generate_text(1, 40_000) + ". I will kill you",
    ]
    docs = make_documents(spark, texts)
    scored = ToxicityModel.fit(docs, create_local_df(spark, [], LABEL_SCHEMA)).score(
        docs
    )
    assert collect_column(scored, "predicted", "doc_id") == [1, 0, 1]
    assert collect_column(scored, "worst_clause", "doc_id")[0] == "you are an idiot"


def test_learns_new_insults_but_ignores_other_words_in_duplicates(spark):
    def make_toxic_text(seed):
        return f"{generate_text(seed, 20)} zorbling {generate_text(-seed, 20)} zorblish"

    texts = [generate_text(seed, 40) for seed in range(300)] + [
        make_toxic_text(seed) for seed in range(300, 330)
    ]
    texts += [make_toxic_text(330)] * 10
    labels = create_local_df(
        spark, [(n, int(n >= 300)) for n in range(len(texts))], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(make_documents(spark, texts), labels)
    assert model.insults and all(term.startswith("zorb") for term in model.insults)
    unseen = make_documents(
        spark,
        [
            make_toxic_text(999),
            "zorbled zorbler",
            generate_text(330, 20),
            generate_text(998, 40),
        ],
    )
    assert collect_column(model.score(unseen), "predicted", "doc_id") == [1, 1, 0, 0]


@pytest.mark.parametrize(("ending", "max_rows"), [("", 312), (" reply {}", 1000)])
def test_heavily_duplicated_toxic_text_does_not_suppress_other_insults(
    spark, ending, max_rows
):
    def make_toxic_text(seed):
        return (
            f"{generate_text(seed, 20)} zorbling, you {generate_text(seed + 1000, 20)}"
        )

    texts = [generate_text(seed, 40) for seed in range(300)] + [
        make_toxic_text(seed) for seed in range(300, 311)
    ]
    texts += [
        f"You idiot. {generate_text(311, 3000)}{ending.format(n)}" for n in range(156)
    ]
    # One non-toxic occurrence gives the insult a finite lift, which duplicates would dilute.
    texts[0] += " zorbling"
    docs = make_documents(spark, texts)
    labels = create_local_df(
        spark, [(n, int(n >= 300)) for n in range(len(texts))], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(docs, labels, max_rows)
    unseen = make_documents(
        spark, [*map(make_toxic_text, range(500, 510)), generate_text(510, 40)]
    )
    assert collect_column(model.score(unseen), "predicted", "doc_id") == [1] * 10 + [0]
    assert model == ToxicityModel.fit(docs, labels.where(F.col("doc_id") <= 311))


@pytest.mark.parametrize(("options", "kept"), [({}, 5), ({"max_insults": 2}, 2)])
def test_rare_words_in_repeated_passage_do_not_displace_insults(spark, options, kept):
    passage = " ".join(f"{n:04x}" for n in range(21_000))
    texts = [generate_text(seed, 40) for seed in range(300)]
    texts += [f"{generate_text(seed, 20)} {seed} zorbling" for seed in range(300, 306)]
    texts += [passage + f" x{n}" * 1000 for n in range(8)]
    labels = create_local_df(
        spark, [(n, int(n >= 300)) for n in range(len(texts))], LABEL_SCHEMA
    )
    insults = ToxicityModel.fit(make_documents(spark, texts), labels, **options).insults
    assert len(insults) == kept and all(term.startswith("zorb") for term in insults)


def test_handles_edge_case_rows_and_labels_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    labels = create_local_df(
        spark, [(6, 1), (6, 0), (None, 1), (1, 0), (10, 0), (4, None)], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(docs, labels)
    scored = model.score(docs).select(
        "doc_id", F.col("score").between(0, 0.5), "predicted"
    )
    assert has_same_rows(
        scored, [(doc_id, True, 0) for doc_id, _ in make_edge_case_rows()]
    )
    assert model.score(make_documents(spark, [])).isEmpty()


def test_query_detects_held_out_toxic_documents_without_label_leakage(
    spark, data_dir, tmp_path
):
    scores = queries.toxicity_scores(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    labelled_scores = scores.join(labels, "doc_id").toPandas()
    assert labelled_scores.held_out.tolist() == [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in labelled_scores.doc_id
    ]
    holdout = labelled_scores[labelled_scores.held_out]
    assert roc_auc(holdout.toxic, holdout.score) > 0.85
    assert (holdout.predicted == holdout.toxic).mean() > 0.95

    flipped_label = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert has_same_rows(
        queries.toxicity_scores(spark, str(tmp_path)), scores.collect()
    )
