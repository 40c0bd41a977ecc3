"""Tests that source mixing meets per-source targets and selects documents in sampling key order."""

import math

import pytest
from pyspark.sql import functions as F

from firmrisk.llm import mixing, queries
from firmrisk.operators.frames import create_local_df
from firmrisk.sources.tables import read_table
from tests.llm.support import (
    make_documents,
    make_edge_case_documents,
    has_same_rows,
    reference_tokenize,
)
from tests.support import many_partitions

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, source string, size bigint, quality double"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"Z": 900, "a": 10, "b": 0, "é": 130, None: 160}
    docs = create_local_df(
        spark,
        [(1, source, size, 1.0) for source, size in sizes.items()],
        SIZED_DOCUMENT_SCHEMA,
    )
    targets = mixing.compute_source_targets(docs, [1, 2, 3]).select(
        "source", "weight", "target"
    )
    expected = [("Z", 1.0, 345.0), ("a", 2.0, 30.0), ("b", 3.0, 0.0), ("é", 1.0, 345.0)]
    assert has_same_rows(targets, [*expected, (None, 2.0, 480.0)])


def test_named_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    docs = create_local_df(
        spark,
        [(1, "a", 10, 1.0), (2, "b", 90, 1.0), (3, None, 5, 1.0)],
        SIZED_DOCUMENT_SCHEMA,
    )
    mixed = mixing.mix_sources(docs, {"a": 1, None: 1}, max_epochs=2)
    expected = [(1, 20.0, 2), (2, 0.0, 0), (3, 10.0, 2)]
    assert has_same_rows(mixed.select("doc_id", "target", "copies"), expected)


def test_sampling_is_quality_weighted_and_independent_of_slicing_and_partitioning(
    spark,
):
    rows = [
        (n, "hot" if n % 3 else f"s{n % 4}", 1 + n % 7, 0.9 if n % 5 else 0.1)
        for n in range(6000)
    ]
    docs = create_local_df(spark, rows, SIZED_DOCUMENT_SCHEMA)
    baseline = (
        mixing.mix_sources(docs, [1, 2, 3]).toPandas().set_index("doc_id").sort_index()
    )
    with many_partitions(spark):
        sliced = mixing.mix_sources(
            docs.repartition(5), [1, 2, 3], documents_per_slice=20
        ).toPandas()
    assert sliced.set_index("doc_id").sort_index().equals(baseline)

    for _, group in baseline.groupby("source"):
        target = group.target.iloc[0]
        epochs = group.target.iloc[0] // group["size"].sum()
        assert abs((group["size"] * group.copies).sum() - target) <= 3.5
        assert set(group.copies) <= {epochs, epochs + 1}
    # With exponential sampling keys, the log of the exclusion probability is proportional to quality.
    exclusion_rate = (
        1 - baseline[baseline.source == "hot"].groupby("quality").copies.mean()
    )
    assert 5 < math.log(exclusion_rate[0.9]) / math.log(exclusion_rate[0.1]) < 16


def test_handles_invalid_sizes_invalid_qualities_and_duplicate_rows(spark):
    qualities = [None, math.nan, math.inf, -1.0, 0.0, 1.0]
    rows = [(n, "a", 10, quality) for n, quality in enumerate(qualities)] + [
        (None, "a", None, 1.0)
    ]
    mixed = mixing.mix_sources(
        create_local_df(spark, rows + rows[5:6], SIZED_DOCUMENT_SCHEMA),
        [1],
        volume=2 / 7,
    )
    assert sorted(row.doc_id for row in mixed.where("copies * size > 0").collect()) == [
        5,
        5,
    ]


def test_resample_preserves_columns_and_values(spark):
    docs = make_edge_case_documents(spark)
    mixed = mixing.resample(docs, [1], volume=3.0)
    assert mixed.columns == docs.columns
    assert has_same_rows(mixed, docs.where(F.isnotnull("source")).collect() * 3)
    assert mixing.resample(make_documents(spark, []), [1]).isEmpty()


def test_query_meets_every_source_target(spark, data_dir):
    mixed = queries.source_mix(spark, data_dir).toPandas()
    texts = read_table(spark, data_dir, "documents").toPandas().set_index("doc_id").text
    assert mixed["size"].tolist() == [
        len(reference_tokenize(texts[doc_id])) for doc_id in mixed.doc_id
    ]
    assert (
        sorted(mixed.doc_id) == sorted(texts.index)
        and (mixed.taken <= 3 * mixed["size"]).all()
    )
    by_source = mixed.groupby("source")
    assert by_source.target.first().sum() == pytest.approx(mixed["size"].sum())
    assert (by_source.source_size.first() == by_source["size"].sum()).all()
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()
