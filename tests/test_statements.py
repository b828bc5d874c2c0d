"""Test that each query with a reference SQL statement matches it and uses a scalable plan."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.catalogue import QUERIES, QUERIES_WITH_SQL
from tests.support import assert_matches_statement, plan_of

# Matches Cartesian products, nested loop joins and operators that serialize rows to Python.
SLOW_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture
def refusing_hazards(monkeypatch) -> None:
    """Fail any Parquet write, including checkpoints, whose plan contains a slow operator."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer: DataFrameWriter, path: str) -> None:
        assert not SLOW_OPERATOR_PATTERN.search(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)


@pytest.mark.concurrent("awkward")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(
    spark, awkward_dir, refusing_hazards, name
):
    result_df = QUERIES[name](spark, awkward_dir)
    num_compared = assert_matches_statement(result_df, awkward_dir, name)
    assert num_compared > 0
    assert not SLOW_OPERATOR_PATTERN.search(plan_of(result_df))


@pytest.mark.concurrent("sample")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, sample_dirs, name):
    data_dir = sample_dirs["medium"]
    assert_matches_statement(QUERIES[name](spark, data_dir), data_dir, name)
