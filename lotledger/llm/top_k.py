"""Exact top-k maximum inner product search using Fagin's threshold algorithm."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from lotledger.llm.ragged import RaggedArray
from lotledger.llm.workers import Columns, map_groups


def quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantise each ``embedding`` with ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Embeddings that are null or contain a null, NaN or infinity are dropped.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: F.abs(x) < float("inf"))
    vector = transform(components, lambda x: floor(x * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. Each is hash-partitioned into blocks of
    about ``block_rows`` rows, and every pair of query and candidate blocks is searched separately.
    Nothing is broadcast, so both inputs can be arbitrarily large.

    Candidates with the query's own id are excluded, and ties go to the smaller ``vec_id``. Rows with
    a null id, vector or component are dropped, as are duplicate rows. Queries with the same id share
    one ranking. Shorter vectors are zero-padded. The job fails if scores could overflow.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _drop_incomplete_vectors(queries), _drop_incomplete_vectors(
        candidates
    )
    n_query_blocks, n_candidate_blocks = (
        max(-(-df.count() // block_rows), 1) for df in (queries, candidates)
    )
    query_df = queries.distinct().select(
        "*", lit(True), *_assign_blocks(n_query_blocks, n_candidate_blocks)
    )
    candidate_block, query_block = _assign_blocks(n_candidate_blocks, n_query_blocks)
    candidate_df = candidates.distinct().select(
        "*", lit(False), query_block, candidate_block
    )
    block_keys = ["query_block", "candidate_block"]
    combined = query_df.union(candidate_df).toDF(
        "vec_id", "vector", "is_query", *block_keys
    )

    schema = "query_id bigint, vec_id bigint, score bigint"
    local_top_k = map_groups(
        combined, block_keys, lambda batch: _search_cell(batch, k), schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


class SortedLists:
    """Row indices of a matrix, sorted by each dimension in both descending and ascending order."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        ascending = np.argsort(vectors.T, axis=1)
        self._lists = np.concatenate([ascending[:, ::-1], ascending])

    def search(
        self, query: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top-k row indices, their scores and the scan depth. Ties go to the lower index.

        Each list is scanned from the end that contributes most to the score, and every new row is
        scored in full. The last components read give an upper bound on the score of any unseen row,
        so the search stops once that bound falls below the kth best score. The depth doubles on each
        step, so the scan goes at most twice as deep as necessary.
        """
        dimensions = np.arange(len(query))
        list_indices = dimensions + len(query) * (query < 0)
        seen = excluded.copy()
        rows = scores = np.empty(0, np.int64)
        depth = 0
        while not seen.all():
            scanned = self._lists[list_indices, depth : max(2 * depth, k)]
            depth += scanned.shape[1]
            previously_seen = seen.copy()
            seen[scanned.ravel()] = True
            new_rows = np.flatnonzero(seen != previously_seen)
            rows = np.append(rows, new_rows)
            scores = np.append(scores, self._vectors[new_rows] @ query)
            rows, scores = _select_top_k(rows, scores, k)
            if (
                len(rows) == k
                and self._vectors[scanned[:, -1], dimensions] @ query < scores[-1]
            ):
                break
        return rows, scores, depth


def _drop_incomplete_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _assign_blocks(n_blocks: int, n_other_blocks: int) -> tuple[Column, Column]:
    """Return columns that hash a row to a block and replicate it to each block of the other input."""
    block_id = pmod(xxhash64("vec_id", "vector"), lit(n_blocks)).cast("int")
    return block_id, explode(sequence(lit(0), lit(n_other_blocks - 1)))


def _search_cell(batch: pa.RecordBatch, k: int) -> Columns:
    batch = batch.sort_by("vec_id")
    ids = batch["vec_id"].to_numpy()
    is_query = batch["is_query"].to_numpy(zero_copy_only=False)
    vectors = _to_padded_matrix(RaggedArray.of_lists(batch["vector"]))
    max_abs = [
        np.abs(vectors[mask], dtype=float).max(0, initial=0)
        for mask in (is_query, ~is_query)
    ]
    if np.dot(*max_abs) >= 2.0**63:
        raise OverflowError("the components are too large for 64-bit scores")

    index = SortedLists(vectors[~is_query])
    candidate_ids = ids[~is_query]
    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(ids[is_query], vectors[is_query]):
        rows, scores, _ = index.search(query, k, candidate_ids == query_id)
        results.append(
            np.stack([np.full(len(rows), query_id), candidate_ids[rows], scores])
        )
    return dict(zip(["query_id", "vec_id", "score"], np.concatenate(results, axis=1)))


def _to_padded_matrix(vectors: RaggedArray) -> np.ndarray:
    matrix = np.zeros((len(vectors), vectors.lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < vectors.lengths[:, None]] = vectors.values
    return matrix


def _select_top_k(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(rows) > k:
        meets_threshold = scores >= np.partition(scores, -k)[-k]
        rows = rows[meets_threshold]
        scores = scores[meets_threshold]
    order = np.lexsort((rows, -scores))[:k]
    return rows[order], scores[order]
