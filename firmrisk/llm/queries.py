"""Predefined corpus queries, each taking a SparkSession and a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmrisk.llm import bpe, licenses, mixing, quality_rules, repeats, search, simhash
from firmrisk.llm.chat_layouts import with_canonical_turns
from firmrisk.llm.chat_template import (
    extract_masked_texts,
    parse_turns,
    with_formatted_chat,
)
from firmrisk.llm.corpus import DOC_ID, stored, text_bytes
from firmrisk.llm.learning import held_out
from firmrisk.llm.quality_classifier import score_quality
from firmrisk.llm.toxicity import ToxicityModel
from firmrisk.sources.tables import read_table

QUANTIZATION_SCALE = 64
QUERY_EVERY = 20
MATCHES_PER_QUERY = 20
SOURCE_WEIGHTS = (1, 2, 3)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer.load()
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"), tokenizer
    ).withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "ids_sha256": F.sha2("packed_ids", 256),
        }
    )
    summary_columns = [DOC_ID, "n_tokens", "ids_sha256"]
    decoded_df = bpe.decode(encoded_df, tokenizer, keep=summary_columns)
    return decoded_df.select(
        *summary_columns, F.sha2("decoded", 256).alias("decoded_sha256")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every twentieth embedding, by quantised inner product."""
    vectors_df = search.quantize(
        read_table(spark, data_dir, "embeddings"), QUANTIZATION_SCALE
    )
    queries_df = vectors_df.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return search.find_top_k_matches(queries_df, vectors_df, MATCHES_PER_QUERY)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 2)."""
    groups_df = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        DOC_ID, fingerprint_hex.alias("fingerprint"), "component_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    # Spark cannot push the label filter down past the Python step that fingerprints the texts.
    scored_df = ToxicityModel.fit(
        docs.filter(~held_out()), _read_training_labels(spark, data_dir)
    ).score(docs)
    return scored_df.select(
        DOC_ID, held_out().alias("held_out"), *scored_df.drop(DOC_ID).columns
    )


def chat_digests(records_df: DataFrame) -> DataFrame:
    """Format JSON chat records, then hash the turns and loss-span text parsed from the formatted output."""
    chats_df = with_formatted_chat(with_canonical_turns(records_df))
    formatted = F.col("formatted")
    lines = F.transform(
        parse_turns(formatted), lambda turn: F.concat_ws("\n", turn.role, turn.text)
    )
    loss_text = F.array_join(extract_masked_texts(formatted, F.col("loss_spans")), "")
    return chats_df.withColumns({"lines": lines, "loss": loss_text}).select(
        "conv_id",
        F.size("lines").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(F.array_append("lines", ""), "\n"), 256).alias(
            "turns_sha256"
        ),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 400-byte substrings, and hash the remainder."""
    repeats_df = repeats.with_repeats(read_table(spark, data_dir, "documents"))
    n_removed = F.aggregate(
        "repeats",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span.end - span.start,
    )
    return repeats_df.select(
        DOC_ID,
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2(repeats.remaining_bytes(), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    evaluated_df = quality_rules.with_quality_verdict(
        read_table(spark, data_dir, "documents")
    )
    base_rule_names = F.lit([rule.name for rule in quality_rules.BASE_RULES])
    return evaluated_df.select(
        DOC_ID,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence detected in each document, if any, with its category and matching passage."""
    licenses_df = licenses.with_licenses(read_table(spark, data_dir, "documents"))
    return licenses_df.select(
        DOC_ID,
        "license",
        "license_category",
        "dice",
        F.size(F.array_distinct("license_matches.license")).alias("n_licenses"),
        F.get("license_matches", 0).passage.alias("passage"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights 1, 2 and 3 assigned round-robin."""
    docs = mixing.with_size_and_quality(read_table(spark, data_dir, "documents"))
    sizes_df = stored(docs.select(DOC_ID, "source", "size", "quality"), "sizes")
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    mixed_df = mixing.mix_sources(sizes_df, SOURCE_WEIGHTS)
    return mixed_df.select(
        DOC_ID, "size", "source_size", "target", sampled_size, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, co-training without the held-out third's labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, _read_training_labels(spark, data_dir)).withColumn(
        "held_out", held_out()
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())
