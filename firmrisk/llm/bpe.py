"""Byte-level BPE that encodes each distinct word of the corpus once.

1. Texts are exploded into pre-tokens ("words") with their positions. Each task pre-aggregates these
   into dictionary-encoded blocks: a list of distinct words and the word index at each position.
2. The distinct words are hash-partitioned, so all requests for a word reach the single task that
   encodes it. Even a word as frequent as "the" costs only one request per block.
3. The token ids are joined back to the blocks and reassembled by position.

Words, positions and ids are shuffled as compressed buffers, since a row per pre-token would be
several times the size of the text.
"""

import base64
import heapq
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from firmrisk.llm.corpus import (
    DOC_ID,
    TEXT,
    get_shuffle_partitions,
    slice_batches,
    sanitize_utf8,
)
from firmrisk.operators.blocks import pickle_module_by_value

# Pre-tokenization pattern used with the public byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
MAX_RANK_FILE_BYTES = 32 * 2**20
POSITIONS_PER_BLOCK = 3_000_000

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class Tokenizer:
    """A mapping from token bytes to rank (also the token id), and the pre-tokenization pattern."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, name: str = MULTILINGUAL_RANKS, folder: str | None = None
    ) -> "Tokenizer":
        """Load a rank file from ``folder`` or ``$TOKENIZER_DIR``. It must be small enough to broadcast."""
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        if os.path.getsize(path) > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} has more than {MAX_RANK_FILE_BYTES} bytes")
        with open(path, "rb") as lines:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} does not rank all 256 single bytes")
        return cls(ranks)

    def token_table(self) -> pa.RecordBatch:
        """Return a lookup table with each token's ``id`` and its bytes as ``token``."""
        ids = pa.array(self.ranks.values(), pa.int32())
        return pa.record_batch({"id": ids, "token": list(self.ranks)})


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    keep: Sequence[str] = (DOC_ID,),
    positions_per_block: int = POSITIONS_PER_BLOCK,
) -> DataFrame:
    """Encode each ``text`` as token ids, without truncation or special tokens.

    Returns one row per input row, including duplicates and null ids: the ``keep`` columns, ``ids``, and
    ``packed_ids`` (the ids as little-endian unsigned 32-bit integers). Other columns are dropped.
    A null or empty text has no ids; texts and words may be of any length. The input is read twice,
    so materialize it first if it is nondeterministic.
    """
    spark = docs.sparkSession
    num_buckets = get_shuffle_partitions(spark)
    broadcast_ranks = spark.sparkContext.broadcast(tokenizer.ranks)
    # Sort within partitions so that both reads and any task retry produce the same blocks.
    texts = docs.select(F.struct(*keep).alias("row"), sanitize_utf8().alias(TEXT))
    texts = texts.sortWithinPartitions(F.xxhash64(TEXT))
    split = partial(
        _split_into_blocks, pattern=tokenizer.pattern, limit=positions_per_block
    )
    row_type = texts.schema["row"].dataType

    requests = texts.mapInArrow(
        lambda batches: (
            block.requests(num_buckets) for block in split(batches) if block.slots
        ),
        "block string, bucket int, lengths binary, words binary",
    )
    responses = requests.repartitionById(num_buckets, "bucket").mapInArrow(
        lambda batches: _encode_bucket(batches, broadcast_ranks.value),
        "block string, bucket int, lengths binary, ids binary",
    )
    layout_schema = StructType.fromDDL(
        "block string, buckets binary, positions binary, ends binary"
    )
    layouts = texts.mapInArrow(
        lambda batches: (block.layout(num_buckets) for block in split(batches)),
        layout_schema.add("rows", ArrayType(row_type)),
    )
    cogrouped = layouts.groupBy("block").cogroup(responses.groupBy("block"))
    schema = StructType.fromDDL("ids array<int>, packed_ids binary").add(
        "row", row_type
    )
    return cogrouped.applyInArrow(_reassemble_block, schema).select(
        "row.*", "ids", "packed_ids"
    )


def decode(
    encoded_df: DataFrame, tokenizer: Tokenizer, keep: Sequence[str] = (DOC_ID,)
) -> DataFrame:
    """Decode each row's ``ids`` into the binary column ``decoded`` by joining to the token table.

    Null or empty arrays decode to empty bytes, and a null or unknown id to U+FFFD. The broadcast hash
    join runs on whole Arrow columns, since a Spark row per token would cost as much as the encoding.
    """
    table = encoded_df.sparkSession.sparkContext.broadcast(tokenizer.token_table())
    ids_df = encoded_df.select(
        F.struct(*keep).alias("row"), F.coalesce("ids", F.array()).alias("ids")
    )
    decoded_df = ids_df.mapInArrow(
        lambda batches: (
            _join_tokens(batch, table.value) for batch in slice_batches(batches, 1000)
        ),
        StructType([ids_df.schema["row"]]).add("decoded", "binary"),
    )
    return decoded_df.select("row.*", "decoded")


def merge_bytes(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return a word's token ids by applying BPE merges, lowest rank first and leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Map each token's start offset to its end, and back. An end of 0 marks a token removed by a merge.
    end_of = list(range(1, size + 1))
    start_of = list(range(-1, size))
    pairs = [
        (get_rank(word[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    ]
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = end_of[start]
        if not 0 < middle < size or end_of[middle] != end:
            continue
        end_of[start], end_of[middle], start_of[end] = end, 0, start
        if start > 0 and (rank := get_rank(word[start_of[start] : end])) is not None:
            heapq.heappush(heap, (rank, start_of[start], end))
        if end < size and (rank := get_rank(word[start : end_of[end]])) is not None:
            heapq.heappush(heap, (rank, start, end_of[end]))
    return [ranks[word[start:end]] for start, end in enumerate(end_of) if end]


class _Block:
    """Consecutive rows of a task, dictionary-encoded as distinct words and a word index per position."""

    def __init__(self, serial: int):
        self.serial = serial
        self.rows: list[pa.Array] = []
        self.slots: dict[str, int] = defaultdict(count().__next__)
        self.positions = array("I")
        self.ends = [0]

    def add(self, batch: pa.RecordBatch, pattern: str) -> None:
        splitter = regex.compile(pattern)
        self.rows.append(batch["row"])
        for text in batch[TEXT]:
            words = splitter.findall(text.as_py(), concurrent=False)
            self.positions.fromlist(list(map(self.slots.__getitem__, words)))
            self.ends.append(len(self.positions))

    def name(self) -> str:
        """Return a unique block id, with a checksum of its words to detect changes between reads."""
        checksum = zlib.crc32("\0".join(self.slots).encode())
        return f"{TaskContext.get().partitionId()}-{self.serial}-{checksum}"

    def requests(self, num_buckets: int) -> pa.RecordBatch:
        """Return one request row per non-empty bucket, with the block's words that hash to it."""
        words, bucket_ids = self._bucketed_words(num_buckets)
        order = np.argsort(bucket_ids, kind="stable")
        used_buckets, starts = np.unique(bucket_ids[order], return_index=True)
        groups = [
            [words[slot] for slot in slots.tolist()]
            for slots in np.split(order, starts[1:])
        ]
        return pa.record_batch(
            {
                "block": [self.name()] * len(used_buckets),
                "bucket": used_buckets.astype(np.int32),
                "lengths": [_pack(list(map(len, group))) for group in groups],
                "words": [zstandard.compress(b"".join(group)) for group in groups],
            }
        )

    def layout(self, num_buckets: int) -> pa.RecordBatch:
        """Return one row with the metadata needed to reassemble the block's token ids."""
        rows = pa.concat_arrays(self.rows)
        return pa.record_batch(
            {
                "block": [self.name()],
                "buckets": [_pack(self._bucketed_words(num_buckets)[1])],
                "positions": [_pack(self.positions)],
                "ends": [_pack(self.ends)],
                "rows": pa.ListArray.from_arrays([0, len(rows)], rows),
            }
        )

    def _bucketed_words(self, num_buckets: int) -> tuple[list[bytes], np.ndarray]:
        words = list(map(str.encode, self.slots))
        return words, np.fromiter(map(zlib.crc32, words), np.uint32) % num_buckets


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], pattern: str, limit: int
) -> Iterator[_Block]:
    block = _Block(0)
    for batch in slice_batches(batches, 16):
        block.add(batch, pattern)
        if len(block.positions) + len(block.ends) > limit:
            yield block
            block = _Block(block.serial + 1)
    if block.rows:
        yield block


def _encode_bucket(
    requests: Iterator[pa.RecordBatch], ranks: Mapping[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Encode a bucket's requests as a stream, caching only its distinct words in memory."""
    encode_word = cache(partial(merge_bytes, ranks=ranks))
    for batch in slice_batches(requests, 64):
        lengths, ids = [], []
        for request in batch.to_pylist():
            words, offsets = zstandard.decompress(request["words"]), _unpack_offsets(
                [request["lengths"]]
            )
            encoded = [
                encode_word(words[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            lengths.append(_pack(list(map(len, encoded))))
            ids.append(_pack(list(chain.from_iterable(encoded))))
        yield pa.record_batch(
            {
                "block": batch["block"],
                "bucket": batch["bucket"],
                "lengths": lengths,
                "ids": ids,
            }
        )


def _reassemble_block(layout: pa.Table, responses: pa.Table) -> pa.Table:
    """Look up the token ids for each word position in a block and split them into the original rows."""
    columns = responses.sort_by("bucket").to_pydict()
    encoded = pa.ListArray.from_arrays(
        _unpack_offsets(columns["lengths"]), _unpack(columns["ids"])
    )
    bucket_ids, positions, ends = (
        _unpack(layout[name].to_pylist()) for name in ("buckets", "positions", "ends")
    )
    if len(encoded) != len(bucket_ids):
        raise ValueError(
            "The documents differed between two reads; store them before encoding"
        )
    ids_by_slot = encoded.take(np.argsort(np.argsort(bucket_ids, kind="stable")))
    ids_by_position = ids_by_slot.take(positions)
    ids = ids_by_position.values
    offsets = ids_by_position.offsets.to_numpy()[ends]
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(np.asarray(ids, "<i4"))]
    table = pa.table(
        {
            "ids": pa.ListArray.from_arrays(offsets, ids),
            "packed_ids": pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers),
            "row": layout["rows"][0].values,
        }
    )
    return pa.Table.from_batches(table.to_batches(500))


def _join_tokens(batch: pa.RecordBatch, token_table: pa.RecordBatch) -> pa.RecordBatch:
    """Left-join a batch's ids to the token table and split the token bytes at row boundaries."""
    indices = pc.index_in(batch["ids"].flatten(), token_table["id"])
    tokens = token_table["token"].take(indices).fill_null("�".encode())
    token_ends = np.append(0, np.cumsum(pc.binary_length(tokens)))
    offsets = token_ends[np.append(0, np.cumsum(batch["ids"].value_lengths()))].astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), tokens.buffers()[2]]
    decoded = pa.Array.from_buffers(pa.binary(), batch.num_rows, buffers)
    return pa.record_batch({"row": batch["row"], "decoded": decoded})


def _pack(values: Sequence[int]) -> bytes:
    """Compress 32-bit integers, split into byte planes so that small values take only a few bits."""
    return zstandard.compress(
        np.asarray(values, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _unpack(buffers: Sequence[bytes]) -> np.ndarray:
    """Decompress zero or more packed buffers and concatenate their integers."""
    planes = [
        np.frombuffer(zstandard.decompress(buf), np.uint8).reshape(4, -1)
        for buf in buffers
    ]
    return np.frombuffer(b"".join(plane.T.tobytes() for plane in planes), "<i4")


def _unpack_offsets(packed_lengths: Sequence[bytes]) -> np.ndarray:
    return np.append(0, np.cumsum(_unpack(packed_lengths)))
