"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are sparse vectors, both partitioned into blocks of bounded size. Each task takes
one block of each, builds an inverted index of the candidates, scatter-adds every query term's weighted
postings into dense score arrays and selects the top k. Spark then merges the per-block results.
Neither side is broadcast or collected.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from firmrisk.functions.numeric import finite
from firmrisk.operators.blocks import pickle_module_by_value
from firmrisk.operators.frames import choose_partition_count

CANDIDATES_PER_BLOCK = 32_768
QUERIES_PER_BLOCK = 16_384
MIN_CANDIDATES_PER_BLOCK = 1_000
QUERIES_PER_PASS = 64

_MAX_SCORE = 2**63 - 1
_MATCH_COLUMNS = ["query_id", "vec_id", "score"]

pickle_module_by_value(__name__)


def quantize(
    embeddings: DataFrame, scale: float, vector_col: str = "embedding"
) -> DataFrame:
    """Quantize to sparse rows (``vec_id``, ``terms``, ``weights``) of the non-zero ``floor(scale * x)``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped. Vectors may
    differ in length, since missing components are treated as zero.
    """
    is_invalid = F.exists(vector_col, lambda x: finite(x).isNull())
    quantized = embeddings.filter(F.isnotnull("vec_id") & ~is_invalid).select(
        F.col("vec_id").cast("bigint"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias(
            "levels"
        ),
    )
    terms = F.array_compact(
        F.transform("levels", lambda level, term: F.when(level != 0, term))
    )
    return quantized.select(
        "vec_id", terms.alias("terms"), F.array_remove("levels", 0).alias("weights")
    )


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    queries_per_block: int = QUERIES_PER_BLOCK,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output schema of :func:`quantize`; other columns are ignored. Self-matches are
    excluded, ties are broken by the smaller ``vec_id``, and candidates with no shared term are ranked
    with a score of zero. Rows are deduplicated by id, keeping the maximum (``terms``, ``weights``).
    Scores are clamped to the bigint range. The result is empty if either input is empty.
    """
    spark = queries.sparkSession
    query_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    candidate_blocks = choose_partition_count(
        spark, candidates.count(), MIN_CANDIDATES_PER_BLOCK, candidates_per_block
    )

    def replicate_to_tasks(
        df: DataFrame, num_replicas: int, task_id: Column
    ) -> GroupedData:
        deduplicated = df.groupBy("vec_id").agg(
            F.max(F.struct("terms", "weights")).alias("row")
        )
        replicated = deduplicated.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        tasks = replicated.select(task_id.cast("int").alias("task"), "vec_id", "row.*")
        return tasks.repartitionById(query_blocks * candidate_blocks, "task").groupBy(
            "task"
        )

    block_id = partial(F.pmod, F.xxhash64("vec_id"))
    replica = F.col("copy")
    query_groups = replicate_to_tasks(
        queries, candidate_blocks, block_id(query_blocks) * candidate_blocks + replica
    )
    candidate_groups = replicate_to_tasks(
        candidates,
        query_blocks,
        replica * candidate_blocks + block_id(candidate_blocks),
    )
    block_matches = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda left, right: _search_block(left, right, k),
        ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return block_matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class _Entries:
    """The non-zero entries of a block of sparse rows, sorted by term."""

    size: int
    terms: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "_Entries":
        terms, weights = (
            np.asarray(pc.list_flatten(block[name])) for name in ("terms", "weights")
        )
        rows = np.repeat(
            np.arange(block.num_rows), pc.list_value_length(block["terms"])
        )
        order = np.argsort(terms, kind="stable")
        return cls(block.num_rows, terms[order], rows[order], weights[order])

    def largest_norm(self) -> float:
        return math.sqrt(
            np.bincount(self.rows, np.square(self.weights, dtype=float)).max(initial=1)
        )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top matches in a candidate block for each query in a query block."""
    candidates = candidates.sort_by("vec_id")
    postings = _Entries.of(candidates)
    vec_ids = np.asarray(candidates["vec_id"])
    largest_norm = postings.largest_norm()
    matches = [np.empty((3, 0), np.int64)]
    for start in range(
        0, queries.num_rows if candidates.num_rows else 0, QUERIES_PER_PASS
    ):
        query_batch = queries.slice(start, QUERIES_PER_PASS)
        scores = _compute_inner_products(
            _Entries.of(query_batch), postings, largest_norm
        )
        # Select k + 1 because one of the matches may be the query itself.
        query_idx, candidate_idx = np.nonzero(_top_k_mask(scores, k + 1))
        query_ids = np.asarray(query_batch["vec_id"])
        batch_matches = np.stack(
            [
                query_ids[query_idx],
                vec_ids[candidate_idx],
                scores[query_idx, candidate_idx],
            ]
        )
        matches.append(batch_matches[:, batch_matches[0] != batch_matches[1]])
    return pa.table(list(np.hstack(matches)), _MATCH_COLUMNS)


def _compute_inner_products(
    queries: _Entries, postings: _Entries, largest_norm: float
) -> np.ndarray:
    """Compute the query-by-candidate score matrix with one scatter-add per distinct query term."""
    # No partial sum exceeds the product of the norms, so the narrowest dtype that holds it is exact.
    dtype = np.min_scalar_type(
        -math.ceil(1.001 * queries.largest_norm() * largest_norm)
    )
    terms, term_idx = np.unique(queries.terms, return_inverse=True)
    query_weights = np.zeros((len(terms), queries.size), dtype)
    query_weights[term_idx, queries.rows] = queries.weights
    starts, ends = (
        np.searchsorted(postings.terms, terms, side) for side in ("left", "right")
    )

    scores = np.zeros((postings.size, queries.size), dtype)
    for weights, term_slice in zip(query_weights, map(slice, starts, ends)):
        scores[postings.rows[term_slice]] += (
            postings.weights[term_slice, None].astype(dtype) * weights
        )
    if dtype == np.dtype(object):
        scores = scores.clip(-_MAX_SCORE - 1, _MAX_SCORE).astype(np.int64)
    return np.ascontiguousarray(scores.T)


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores without sorting, breaking ties by lowest index."""
    kth_idx = max(scores.shape[1] - k, 0)
    threshold = np.partition(scores, kth_idx, axis=1)[:, [kth_idx]]
    above = scores > threshold
    tied = scores == threshold
    remaining_slots = k - above.sum(axis=1, keepdims=True)
    return above | tied & (np.cumsum(tied, axis=1, dtype=np.int32) <= remaining_slots)
