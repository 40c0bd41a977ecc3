"""Small synthetic corpora and brute-force reference implementations of the operators."""

import base64
import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache

import tiktoken
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmrisk.llm import bpe
from firmrisk.operators.frames import create_local_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names and aliases that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row doc docs digest found ids id block fingerprint root repeat repeats runs size quality key "
    "copies target kept n_words label score content page license dice document _key_0"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from random words and English stop words, deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "in", "is", "that", "with"])
        return "".join(rng.choices("bcdfglmnprstaeioué", k=rng.randint(3, 8)))

    return " ".join(generate_word() for _ in range(num_words))


def make_documents(
    spark: SparkSession, texts: Iterable, ids: Sequence | None = None
) -> DataFrame:
    """Create a documents DataFrame from ``texts``, numbered from 0 unless ``ids`` is given."""
    texts = list(texts)
    rows = [
        (
            doc_id,
            text,
            *(("en", f"s{index % 3}", len(text)) if text else (None, None, None)),
        )
        for index, (doc_id, text) in enumerate(zip(ids or range(len(texts)), texts))
    ]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (ID, text) pairs covering nulls, blanks, duplicates, unusual Unicode and very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "Two WORDS"),
        (6, generate_text(6, 120)),
        (6, generate_text(6, 120)),
        (6, generate_text(7, 120)),
        (None, generate_text(8, 120)),
        (None, None),
        (0, generate_text(8, 120)),
        (-9, "İ ẞ ǅ 漢字 🙂🙂 á b c\x00d\x1ce\x85f ٣٤ I'LL don't  \n\n x " * 9),
        (10, generate_text(10, 40_000)),
        (11, "a" * 70_000),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Load :func:`make_edge_case_rows` into several partitions, with a column per conflicting name."""
    ids, texts = zip(*make_edge_case_rows())
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    return make_documents(spark, texts, ids).repartition(3).withColumns(extra_columns)


def has_same_rows(result: DataFrame, expected: Iterable[Sequence]) -> bool:
    """Return whether ``result`` has exactly the expected rows, including duplicates, in any order."""
    return Counter(repr(tuple(row)) for row in result.collect()) == Counter(
        repr(tuple(row)) for row in expected
    )


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def public_encoder() -> tiktoken.Encoding:
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.MULTILINGUAL_RANKS), "rb"
    ) as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_simhash(text: str | None) -> int:
    """Compute the unsigned 64-bit SimHash fingerprint one bit at a time."""
    words = reference_tokenize(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_hamming_clusters(
    fingerprints: Sequence[int], max_distance: int
) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component, comparing all pairs."""
    cluster_ids: dict[int, int] = {}
    for root in range(len(fingerprints)):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in cluster_ids:
                cluster_ids[node] = root
                distances = (
                    ((fingerprints[node] ^ other) % 2**64).bit_count()
                    for other in fingerprints
                )
                frontier += [
                    index
                    for index, distance in enumerate(distances)
                    if distance <= max_distance
                ]
    return [cluster_ids[index] for index in range(len(fingerprints))]


def repeated_spans(
    texts: Sequence[str | None], window: int
) -> list[list[tuple[int, int]]]:
    """Find each text's maximal duplicated byte spans by counting every sliding window."""
    encoded_docs = [(text or "").encode() for text in texts]
    counts = Counter(
        doc[i : i + window]
        for doc in encoded_docs
        for i in range(len(doc) - window + 1)
    )
    spans = []
    for doc in encoded_docs:
        mask = bytearray(len(doc))
        for i in range(len(doc) - window + 1):
            if counts[doc[i : i + window]] > 1:
                mask[i : i + window] = b"\1" * window
        spans.append([match.span() for match in re.finditer(b"\1+", mask)])
    return spans


def unrepeated_words(texts: Sequence[str | None], window: int) -> list[list[str]]:
    """Return each text's words that are not covered by a duplicated n-gram of length ``window``."""
    tokenized_docs = [tuple(reference_tokenize(text)) for text in texts]
    counts = Counter(
        doc[i : i + window]
        for doc in tokenized_docs
        for i in range(len(doc) - window + 1)
    )
    remaining_words = []
    for doc in tokenized_docs:
        starts = [
            i for i in range(len(doc) - window + 1) if counts[doc[i : i + window]] > 1
        ]
        covered = {i for start in starts for i in range(start, start + window)}
        remaining_words.append([word for i, word in enumerate(doc) if i not in covered])
    return remaining_words


def split_around_spans(
    text: str | None, spans: Sequence[tuple[int, int]]
) -> list[bytes]:
    data = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), None]
    return [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
