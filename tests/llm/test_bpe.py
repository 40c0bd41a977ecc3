"""Tests that byte-level BPE encoding matches tiktoken and decodes losslessly."""

import hashlib
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmrisk.llm import bpe, queries
from firmrisk.operators.frames import create_local_df
from firmrisk.sources.tables import read_table
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    public_encoder,
    has_same_rows,
)
from tests.support import physical_plan


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.load()


@settings(deadline=None)
@given(st.text("aabthené漢", min_size=1, max_size=40))
def test_merge_bytes_matches_tiktoken(tokenizer, word):
    assert bpe.merge_bytes(
        word.encode(), tokenizer.ranks
    ) == public_encoder().encode_ordinary(word)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, tokenizer):
    encoded = bpe.encode(make_edge_case_documents(spark), tokenizer)
    decoded = bpe.decode(encoded, tokenizer, keep=["doc_id", "ids"])
    expected = [
        (doc_id, public_encoder().encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    ]
    assert has_same_rows(decoded, expected)


def test_small_block_size_does_not_change_token_ids(spark, tokenizer):
    texts = [generate_text(seed % 90, seed % 30) for seed in range(300)]
    encoded = bpe.encode(
        make_documents(spark, texts).coalesce(2), tokenizer, positions_per_block=50
    )
    expected = enumerate(map(public_encoder().encode_ordinary, texts))
    assert has_same_rows(encoded.select("doc_id", "ids"), expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_and_null_input_round_trips(spark, tokenizer, texts):
    decoded = bpe.decode(bpe.encode(make_documents(spark, texts), tokenizer), tokenizer)
    assert has_same_rows(decoded, [(doc_id, b"") for doc_id in range(len(texts))])


def test_decode_replaces_unknown_ids_without_shuffle(spark, tokenizer):
    token_id = tokenizer.ranks[b"a"]
    encoded = create_local_df(
        spark,
        [(1, None), (2, [token_id, 10**6, None])],
        "doc_id bigint, ids array<int>",
    )
    decoded = bpe.decode(encoded, tokenizer)
    assert has_same_rows(decoded, [(1, b""), (2, "a��".encode())])
    assert "partitioning" not in physical_plan(decoded)


def test_load_rejects_rank_file_with_missing_bytes(tmp_path):
    (tmp_path / "few.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="256 single bytes"):
        bpe.Tokenizer.load("few.tiktoken", str(tmp_path))


def test_round_trip_query_returns_digests_for_every_document(spark, data_dir):
    expected = []
    for row in read_table(spark, data_dir, "documents").collect():
        ids = public_encoder().encode_ordinary(row.text)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        expected.append(
            (row.doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in payloads))
        )
    assert has_same_rows(queries.token_round_trip(spark, data_dir), expected)
