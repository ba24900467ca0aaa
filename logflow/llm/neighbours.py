"""Exact nearest neighbours by inner product, using a block matrix join on int8-quantised vectors.

Each task holds one block of queries and one stripe of candidates. It multiplies their int8 codes
tile by tile, giving each pair an approximate score and an error bound. Only pairs that could still
be in the top k are rescored from the original vectors, and the per-stripe results are combined with
a heap merge. The bounds always hold, so no true neighbour is missed.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions.numbers import explode_numbers
from logflow.llm.batches import ship_library, sizes_to_offsets

_TILE_QUERIES, _TILE_CANDIDATES = 256, 4096
# Sums of this many products of int8 codes are exact in single precision, where BLAS is fastest.
_MAX_EXACT_TERMS = 1024
_RESCORE_BATCH_ELEMENTS = 1 << 21
# Allows for floating-point error in the bounds themselves, relative to the vector norms.
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    *,
    exclude_self: bool = True,
    block_numbers: int = 1 << 21,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` candidates with the largest inner product for each query.

    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, accumulated in double
    precision. Ties go to the smaller id. With ``exclude_self``, a query never matches its own id.
    Each task holds about ``block_numbers`` vector components from each side.

    Ids are integers. Rows are dropped if the id is null, or if the vector is null, all zeros or has
    a null or non-finite component. Rows are deduplicated by id, keeping the vector that sorts
    first. Only vectors of the same dimension are compared. Other columns are ignored, and the
    result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    ship_library(spark)
    queries, candidates = (
        _filter_valid_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    num_blocks = _block_count(queries, block_numbers)
    num_stripes = max(
        _block_count(candidates, block_numbers),
        2 * spark.sparkContext.defaultParallelism,
    )
    query_blocks = _deduplicate_by_id(queries).withColumn(
        "block", _hash_partition_id(num_blocks)
    )
    candidate_stripes = _deduplicate_by_id(candidates).withColumn(
        "stripe", _hash_partition_id(num_stripes)
    )
    group_keys = ["dimensions", "block", "stripe"]
    query_blocks = query_blocks.withColumn(
        "stripe", explode_numbers(range(num_stripes))
    ).groupBy(group_keys)
    candidate_stripes = candidate_stripes.withColumn(
        "block", explode_numbers(range(num_blocks))
    ).groupBy(group_keys)
    top_k_per_stripe = query_blocks.cogroup(candidate_stripes).applyInArrow(
        lambda query_table, candidate_table: _search_top_k(
            query_table, candidate_table, k, exclude_self
        ),
        "query_id long, ids array<long>, scores array<double>",
    )
    return (
        top_k_per_stripe.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            partial(_merge_top_k, k),
            "query_id long, rank int, vec_id long, score double",
        )
    )


@dataclass(frozen=True)
class Quantised:
    """Vectors approximated as ``scale * codes``, with their norms and quantisation error norms."""

    codes: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Quantise each row to the full int8 range."""
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * 127
        codes, scale = np.rint(scaled), max_abs / 127
        norm, error = (
            np.linalg.norm(x, axis=1) * scale for x in (scaled, scaled - codes)
        )
        return cls(
            codes.astype(np.int8), scale, norm, error + _ROUNDING_TOLERANCE * norm
        )

    def __getitem__(self, rows: slice) -> "Quantised":
        return Quantised(
            self.codes[rows], self.scale[rows], self.length[rows], self.error[rows]
        )

    def score_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the inner product of each pair of rows."""
        products = np.zeros((len(self.codes), len(other.codes)))
        for start in range(0, self.codes.shape[1], _MAX_EXACT_TERMS):
            a, b = (
                side.codes[:, start : start + _MAX_EXACT_TERMS]
                for side in (self, other)
            )
            products += a.astype(np.float32) @ b.astype(np.float32).T
        products *= self.scale[:, None]
        products *= other.scale
        # By Cauchy-Schwarz, applied to q.c - q'.c' = (q - q').c + q'.(c - c').
        norm_bounds = np.column_stack([self.error, self.length + self.error])
        margin = norm_bounds @ np.stack([other.length, other.error])
        return products - margin, products + margin


def _filter_valid_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    return vectors.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    deduplicated = vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    return deduplicated.withColumn("dimensions", F.size("vector"))


def _block_count(vectors: DataFrame, block_numbers: int) -> int:
    num_components = vectors.agg(F.sum(F.size("vector"))).first()[0] or 1
    return -(-num_components // block_numbers)


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_partitions)).cast("int")


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = rows["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return rows["id"].to_numpy(), values.reshape(len(rows), -1)


def _search_top_k(
    query_table: pa.Table, candidate_table: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return the top ``k`` candidates in one stripe for each query in one block."""
    query_ids, heaps = np.zeros(0, np.int64), []
    if len(query_table) and len(candidate_table):
        (query_ids, queries), (ids, vectors) = _to_ids_and_matrix(
            query_table
        ), _to_ids_and_matrix(candidate_table)
        quantised_vectors = Quantised.of(vectors)
        for start in range(0, len(queries), _TILE_QUERIES):
            tile = slice(start, start + _TILE_QUERIES)
            excluded_ids = query_ids[tile] if exclude_self else None
            heaps += _search_tiles(
                queries[tile], excluded_ids, ids, vectors, quantised_vectors, k
            )
    offsets = pa.array(sizes_to_offsets([len(heap) for heap in heaps]), pa.int32())
    matches = [entry for heap in heaps for entry in sorted(heap, reverse=True)]
    return pa.table(
        {
            "query_id": query_ids,
            "ids": pa.ListArray.from_arrays(
                offsets, pa.array([-i for _, i in matches], pa.int64())
            ),
            "scores": pa.ListArray.from_arrays(
                offsets, pa.array([s for s, _ in matches], pa.float64())
            ),
        }
    )


def _search_tiles(
    queries: np.ndarray,
    excluded_ids: np.ndarray | None,
    ids: np.ndarray,
    vectors: np.ndarray,
    quantised_vectors: Quantised,
    k: int,
) -> list[list[tuple[float, int]]]:
    """Return each query's top ``k`` as a min-heap of ``(score, -id)``, worst match at the root."""
    heaps = [[] for _ in queries]
    quantised_queries = Quantised.of(queries)
    for start in range(0, len(ids), _TILE_CANDIDATES):
        tile = slice(start, start + _TILE_CANDIDATES)
        lower, upper = quantised_queries.score_bounds(quantised_vectors[tile])
        eligible = (
            np.ones(lower.shape, bool)
            if excluded_ids is None
            else excluded_ids[:, None] != ids[tile]
        )
        lower[~eligible] = -np.inf
        thresholds = np.array(
            [heap[0][0] if len(heap) == k else -np.inf for heap in heaps]
        )
        if lower.shape[1] >= k:
            thresholds = np.maximum(thresholds, np.partition(lower, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(eligible & ~(upper < thresholds[:, None]))
        scores, match_ids = (
            _inner_products(queries, rows, vectors[tile], columns),
            ids[tile][columns],
        )
        order = np.lexsort((match_ids, -scores, rows))
        order = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        for row, score, match_id in zip(
            *(x[order].tolist() for x in (rows, scores, match_ids))
        ):
            push = heapq.heappush if len(heaps[row]) < k else heapq.heappushpop
            push(heaps[row], (score, -match_id))
    return heaps


def _inner_products(
    a: np.ndarray, rows: np.ndarray, b: np.ndarray, other_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products of row pairs, summing in order so that equal vectors tie exactly."""
    scores = np.empty(len(rows))
    batch_size = max(_RESCORE_BATCH_ELEMENTS // a.shape[1], 1)
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.cumsum(a[rows[batch]] * b[other_rows[batch]], axis=1)[:, -1]
    return scores


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted per-stripe lists into a global top ``k``. Input must be grouped by query."""
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "rank": pa.int32(),
            "vec_id": pa.int64(),
            "score": pa.float64(),
        }
    )
    stripe_results = (
        row for batch in batches for row in zip(*batch.to_pydict().values())
    )

    def iter_ranked_rows() -> Iterator[tuple]:
        for query_id, stripes in groupby(stripe_results, itemgetter(0)):
            top_k = []
            for _, ids, scores in stripes:
                top_k = list(
                    islice(heapq.merge(top_k, zip((-s for s in scores), ids)), k)
                )
            yield from ((query_id, rank, i, -s) for rank, (s, i) in enumerate(top_k, 1))

    rows = iter_ranked_rows()
    while batch_rows := list(islice(rows, 10_000)):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema)
