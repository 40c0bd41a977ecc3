"""Near-duplicate detection with SimHash fingerprints and meet-in-the-middle Hamming ball hashing.

Two fingerprints within a given Hamming distance share a variant within half that distance of both.
Each fingerprint therefore emits all such variants, and a shuffle by variant finds every edge. Exact
duplicates share a fingerprint and are processed once. The number of fingerprints per variant is bounded
by the ball size (65 for a distance of 2), so groups do not grow with the corpus. An exact prefilter
drops fingerprints whose ball cannot intersect any other; it does not create edges itself.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmrisk.functions.numeric import numeric_array_literal
from firmrisk.llm.components import find_connected_components
from firmrisk.llm.corpus import (
    DOC_ID,
    TEXT,
    map_texts,
    alias_columns,
    row_key,
    stored,
    text_bytes,
)
from firmrisk.operators.blocks import pickle_module_by_value

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BITS = 64
SHINGLES_PER_PASS = 65_536

_SIGNED_BITS = [*(1 << bit for bit in range(BITS - 1)), -1 << BITS - 1]

pickle_module_by_value(__name__)


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Every input row, including duplicates, yields ``doc_id``, its row key, ``fingerprint`` (a signed
    bigint), ``component_id`` (the group's minimum id, null if all ids are null) and ``leads``, which is
    true for the row with that id. Null texts and texts without words have fingerprint zero and are
    linked normally. Texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(DOC_ID, *alias_columns(row_key()), text_bytes().alias(TEXT))
    hashed = map_texts(
        texts, partial(fingerprint, shingle_words=shingle_words), "fingerprint bigint"
    )
    fingerprints = stored(hashed, "fingerprints")
    roots = find_connected_components(
        find_similar_fingerprints(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    members = fingerprints.join(roots, "fingerprint", "left")
    members = stored(
        members.withColumn("root", F.coalesce("root", "fingerprint")), "members"
    )

    sort_key = F.struct(F.isnull(DOC_ID).alias("unnamed"), DOC_ID, "digest")
    representatives = stored(
        members.groupBy("root").agg(F.min(sort_key).alias("leader")), "leaders"
    )
    return members.join(representatives, "root").select(
        *fingerprints.columns,
        F.col(f"leader.{DOC_ID}").alias("component_id"),
        (sort_key == F.col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row, with the minimum id, per :func:`group_near_duplicates` group."""
    representatives = group_near_duplicates(docs, shingle_words, max_distance).filter(
        "leads"
    )
    key = row_key()
    keyed = docs.select(*alias_columns(key), F.struct("*").alias("row"))
    window_spec = Window.partitionBy(*key).orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated = keyed.withColumn("repeat", F.row_number().over(window_spec)).filter(
        F.col("repeat") == 1
    )
    return deduplicated.join(representatives, list(key), "left_semi").select("row.*")


def find_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return enough (``fingerprint``, ``hub``) edges within ``max_distance`` to connect all such pairs.

    Fingerprints that collide on a variant are paired only with the hub, the fingerprint nearest to that
    variant. If the variant is the midpoint of two fingerprints within the distance, the hub is within
    the distance of both. A ball has 65 variants up to a distance of 2, and 2,081 up to 4. The input is
    counted first, so materialize it to avoid recomputation.
    """
    radius = (max_distance + 1) // 2
    flip_masks = numeric_array_literal(_bit_masks(radius), "bigint")
    variants = (
        _drop_isolated_fingerprints(fingerprints, radius)
        .withColumn("flip", F.explode(flip_masks))
        .select(
            "fingerprint",
            F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("variant"),
        )
    )
    window_spec = Window.partitionBy("variant").orderBy(
        _hamming_distance("fingerprint", "variant"), "fingerprint"
    )
    hub = F.first("fingerprint").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidate_edges = variants.select("fingerprint", hub.alias("hub"))
    return candidate_edges.distinct().filter(
        _hamming_distance("fingerprint", "hub").between(1, max_distance)
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_PASS), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _drop_isolated_fingerprints(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Keep the distinct fingerprints that match another under at least one of the :func:`_block_masks`."""
    masks = numeric_array_literal(_block_masks(radius, fingerprints.count()), "bigint")
    window_spec = Window.partitionBy(F.col("fingerprint").bitwiseAND(F.col("mask")))
    return (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("mask", F.explode(masks))
        .withColumn("alike", F.count("*").over(window_spec))
        .filter(F.col("alike") > 1)
        .select("fingerprint")
        .distinct()
    )


def _block_masks(radius: int, num_rows: int) -> Iterator[int]:
    """Return bit masks such that two fingerprints with intersecting balls match under at least one.

    The bits are split into blocks. Two such fingerprints differ in at most ``2 * radius`` blocks, and
    there is one mask for each way to exclude that many. More blocks mean more masks but fewer false
    positives; the block count minimizes the estimated shuffle size for ``num_rows`` rows.
    """
    num_excluded = 2 * radius
    ball_size = sum(comb(BITS, num_bits) for num_bits in range(radius + 1))

    def estimate_rows_per_fingerprint(num_blocks: int) -> float:
        expected_collisions = num_rows / 2 ** (
            BITS * (num_blocks - num_excluded) / num_blocks
        )
        return comb(num_blocks, num_excluded) * (1 + expected_collisions * ball_size)

    num_blocks = min(
        range(num_excluded + 1, BITS + 1), key=estimate_rows_per_fingerprint
    )
    blocks = [sum(_SIGNED_BITS[offset::num_blocks]) for offset in range(num_blocks)]
    return map(sum, combinations(blocks, num_blocks - num_excluded))


def _hamming_distance(left_col: str, right_col: str) -> Column:
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))


def _bit_masks(max_bits: int) -> Iterator[int]:
    """Yield every signed 64-bit integer with at most ``max_bits`` bits set."""
    for num_bits in range(max_bits + 1):
        yield from map(sum, combinations(_SIGNED_BITS, num_bits))
