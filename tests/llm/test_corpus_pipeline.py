"""Tests for the corpus pipeline stages, run individually and in sequence."""

from collections import Counter
from hashlib import sha256

import corpus_pipeline
from firmrisk.llm.corpus import stored
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    public_encoder,
    has_same_rows,
)


def run_stages(spark, docs):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = stored(stage(spark, docs, ""), name)
        assert (
            docs.dtypes == input_docs.dtypes or stage is corpus_pipeline.encode_tokens
        )
        results.append(docs.collect())
    return results


def test_removes_low_quality_and_duplicate_content_and_keeps_clean_texts(spark):
    clean_texts = [generate_text(seed, 150) for seed in range(30)]
    passage = generate_text(100, 100)
    original = generate_text(101, 5000)
    injected_texts = [
        "too short",
        "buy now " * 100,
        clean_texts[0]
        .upper()
        .replace("É", "é")
        .replace("THE ", "the ")
        .replace("AND ", "and "),
        original,
        original + " thanks",
        f"{generate_text(102, 80)}1{passage}2",
        f"3{passage}4{generate_text(103, 80)}",
    ]
    filtered, deduplicated, trimmed, mixed, encoded = run_stages(
        spark, make_documents(spark, clean_texts + injected_texts)
    )
    assert {row.doc_id for row in filtered} == {*range(30), *range(32, 37)}
    assert {row.doc_id for row in deduplicated} == {*range(30), 33, 35, 36}
    expected_texts = dict(enumerate(clean_texts))
    # The adjacent digits make the passage's first and last words unique, so both are retained.
    first, *_, last = passage.split()
    expected_texts |= {
        33: original,
        35: f"{generate_text(102, 80)}1{first} {last}2",
        36: f"3{first} {last}4{generate_text(103, 80)}",
    }
    assert {row.doc_id: row.text for row in trimmed} == expected_texts
    assert all(row.n_chars == len(row.text) for row in trimmed)

    copy_counts = Counter(row.doc_id for row in mixed)
    assert (
        set(mixed) <= set(trimmed)
        and 1 < max(copy_counts.values()) <= 3
        and len(copy_counts) < len(trimmed)
    )
    assert Counter(row.doc_id for row in encoded) == copy_counts
    assert all(
        row.ids == public_encoder().encode_ordinary(expected_texts[row.doc_id])
        for row in encoded
    )


def test_removes_repeated_passage_of_51_short_words(spark):
    passage = " ".join(map(str, range(51)))
    docs = make_documents(
        spark,
        [
            f"{generate_text(n, 60)} {passage} {generate_text(n + 2, 60)}"
            for n in range(2)
        ],
    )
    trimmed = corpus_pipeline.cut_repeated_passages(spark, docs, "").select(
        "doc_id", "text"
    )
    assert dict(trimmed.collect()) == {
        n: f"{generate_text(n, 60)} {generate_text(n + 2, 60)}" for n in range(2)
    }


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    docs = make_edge_case_documents(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        assert result.dtypes == docs.dtypes
        assert {row[5:] for row in result.collect()} == {tuple(docs.columns[5:])}
    assert corpus_pipeline.encode_tokens(spark, docs, "").count() == docs.count()


def test_encode_tokens_round_trips_to_original_text(spark):
    encoded = corpus_pipeline.encode_tokens(spark, make_edge_case_documents(spark), "")
    digests = [
        (doc_id, sha256((text or "").encode()).hexdigest())
        for doc_id, text in make_edge_case_rows()
    ]
    assert has_same_rows(encoded.select("doc_id", "decoded_sha256"), digests)


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        encoded.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
        and encoded.isEmpty()
    )
