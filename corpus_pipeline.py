"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes a session, the previous stage's output and the data directory. All stages except the
last preserve the input columns. IDs may be null or duplicated, null text is treated as empty, long
texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmrisk.llm import bpe, mixing, quality_rules, repeats, simhash
from firmrisk.llm.corpus import DOC_ID, TEXT, stored
from firmrisk.llm.queries import SOURCE_WEIGHTS
from firmrisk.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule. Empty documents fail the length rule."""
    return quality_rules.filter_by_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID from each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50+ words, drop documents left empty and recompute ``n_chars``."""
    deduplicated_df = repeats.remove_repeated_words(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length(TEXT).cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample with source weights cycling through 1, 2 and 3.

    A document can appear up to three times, and every copy keeps the original ID.
    """
    return mixing.resample(docs, SOURCE_WEIGHTS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with byte-level BPE and return ``doc_id``, ``n_tokens``, ``ids`` and ``decoded_sha256``."""
    tokenizer = bpe.Tokenizer.load()
    decoded_df = bpe.decode(
        bpe.encode(docs, tokenizer), tokenizer, keep=(DOC_ID, "ids")
    )
    return decoded_df.select(
        DOC_ID,
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
