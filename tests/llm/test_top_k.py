"""Check the top-k threshold algorithm against brute-force scoring of all pairs."""

from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from lotledger.llm.queries import nearest_embeddings
from lotledger.llm.top_k import SortedLists, top_inner_products
from tests.support import assert_matches_statement, format_rows, rows_of

pytestmark = pytest.mark.concurrent


def make_vectors_df(spark, rows: list[tuple]):
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "vector": pa.array([vector for _, vector in rows], pa.list_(pa.int64())),
        **dict.fromkeys(
            ["score", "rank", "is_query"], pa.array(["mine"] * len(rows), pa.string())
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def test_top_k_matches_brute_force_with_multiple_blocks_and_ties(spark):
    matrix = np.random.default_rng(1).integers(-2, 3, size=(300, 4))
    matrix[::3], matrix[10] = matrix[0], 0
    rows = list(enumerate(matrix.tolist()))
    expected = []
    for query_id in range(0, 300, 5):
        ranked = sorted(
            (-int(matrix[query_id] @ matrix[n]), n) for n in range(300) if n != query_id
        )
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:7], 1)
        ]
    queries_df = make_vectors_df(spark, rows[::5] * 2)
    candidates_df = make_vectors_df(spark, rows + rows[:50])
    assert (
        rows_of(top_inner_products(queries_df, candidates_df, k=7, block_rows=25))
        == expected
    )


def test_search_terminates_early_with_exact_top_k():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, size=(20_000, 3))
    query = np.array([5, -3, 1])
    indices, _, depth = SortedLists(vectors).search(
        query, 10, np.zeros(len(vectors), bool)
    )
    assert (
        indices.tolist() == np.argsort(-(vectors @ query), kind="stable")[:10].tolist()
    )
    assert depth < len(vectors) / 10


def test_invalid_embeddings_are_excluded_and_components_round_down(spark, tmp_path):
    embeddings = {
        0: [1.0, -0.0001],
        1: [0.5, 1.0],
        2: [0.5],
        3: [],
        4: [inf, 0.0],
        100: None,
        200: [1.0, None],
        300: [nan, 1.0],
        None: [1.0, 1.0],
    }
    column = pa.array(embeddings.values(), pa.list_(pa.float32()))
    table = pa.table(
        {"vec_id": list(embeddings), "embedding": column, "vector": column}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result_df = nearest_embeddings(spark, str(tmp_path))
    assert format_rows(result_df) == ["0 1 2 524288", "0 2 1 523264", "0 3 3 0"]


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert top_inner_products(vectors_df, empty_df, 3).isEmpty()
    assert top_inner_products(empty_df, vectors_df, 3).isEmpty()


def test_score_overflow_raises_error(spark):
    overflow_df = make_vectors_df(spark, [(1, [2**32]), (2, [2**32])])
    with pytest.raises(PythonException, match="too large"):
        top_inner_products(overflow_df, overflow_df, 1).collect()


def test_nearest_embeddings_match_reference_sql(spark, sample_dirs):
    data_dir = sample_dirs["large"]
    result_df = nearest_embeddings(spark, data_dir)
    assert assert_matches_statement(result_df, data_dir, "llm/nearest_embeddings") > 0
