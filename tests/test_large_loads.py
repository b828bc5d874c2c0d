"""A backlog of files is loaded without any single task holding all of its keys."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from lotledger import jobs
from lotledger.operators import dealing
from lotledger.operators.changes import first_per_key
from lotledger.operators.joins import BROADCAST_KEYS_CONF
from lotledger.plans.intake import get_skipped_lines, get_lines_to_insert
from lotledger.session import configured
from tests.support import (
    format_rows,
    plan_of,
    rows_of,
    read_output_table,
    upload,
    write_tables,
)
from tests.yard import SAMPLE_TABLES

ROWS_PER_TASK = 300

FILES = [
    upload(1, 1620, "clients", "new04,9", "new04,40", "kit03,9"),
    upload(2, 1620, "sheep", *(f"{lot_no},,,,,,,,,,," for lot_no in (260, 261, 261))),
]


@pytest.fixture
def backlog_dir(spark, tmp_path):
    with configured(spark, {BROADCAST_KEYS_CONF: "2"}):
        yield write_tables(tmp_path / "in", **SAMPLE_TABLES, upload_files=FILES)


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(dealing, "_ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(dealing, "_BUCKETS", 128)
    with configured(spark, {BROADCAST_KEYS_CONF: "2"}):
        yield


def make_staged_lines(spark, lot_no_expr: str) -> DataFrame:
    """Build 6,000 lines (60 files) in one partition, in reverse order; ``lot_no_expr`` is SQL over ``id``."""
    columns = (
        "id div 100 AS upload_id",
        "id % 100 AS line_no",
        f"{lot_no_expr} AS lot_no",
    )
    return spark.range(5999, -1, -1, 1).selectExpr(*columns)


def max_partition_rows(df: DataFrame) -> int:
    return max(count for _, count in rows_of(df.groupBy(spark_partition_id()).count()))


def sorts_without_shuffle(df: DataFrame) -> bool:
    """Return whether the plan sorts the source rows without shuffling them first."""
    return bool(re.search(r"Sort \[((?!Exchange).)*Range", plan_of(df), re.DOTALL))


def find_broadcast_joins(column: str, written_dfs: list) -> list[str]:
    plan_lines = (line for df in written_dfs for line in plan_of(df).splitlines())
    return [
        plan_line
        for plan_line in plan_lines
        if "BroadcastHashJoin" in plan_line and column in plan_line
    ]


def test_large_catalogue_load_does_not_broadcast_keys(
    spark, backlog_dir, out_dir, written
):
    inserted_df = jobs.load_presale_lots(spark, backlog_dir, out_dir=out_dir)
    assert not find_broadcast_joins("lot_no", written)
    assert format_rows(inserted_df.select("session_id", "lot_no")) == ["S1620 261"]
    skipped_df = read_output_table(spark, out_dir, "skipped_lot_lines")
    assert format_rows(skipped_df) == [
        "2 2 S1620 260 known_key",
        "2 4 S1620 261 repeated_key",
    ]


def test_large_intake_does_not_broadcast_lot_or_registration_keys(
    spark, backlog_dir, out_dir, written
):
    counts_df = jobs.sale_day_intake(spark, backlog_dir, out_dir=out_dir)
    assert not find_broadcast_joins("lot_no", written) + find_broadcast_joins(
        "client_no", written
    )
    assert format_rows(counts_df.filter("day_id = 1620")) == [
        "1620 known 2 2 3 0 0 1 2"
    ]


def test_single_partition_backlog_is_repartitioned_before_sorting(spark, small_tasks):
    lines_df = make_staged_lines(spark, "id % 4000")
    existing_keys_df = spark.range(500).toDF("lot_no")
    inserted_df = get_lines_to_insert(lines_df, existing_keys_df)
    for df in (inserted_df, get_skipped_lines(lines_df, inserted_df, ["lot_no"])):
        assert max_partition_rows(df) <= ROWS_PER_TASK
        assert not sorts_without_shuffle(df)


def test_no_task_sorts_all_lines_of_a_hot_key(spark, small_tasks, monkeypatch):
    max_partition_sizes = []

    def spy_first_per_key(df: DataFrame, *args) -> DataFrame:
        max_partition_sizes.append(max_partition_rows(df))
        return first_per_key(df, *args)

    monkeypatch.setattr(dealing, "first_per_key", spy_first_per_key)
    inserted_df = get_lines_to_insert(
        make_staged_lines(spark, "greatest(id, 5998)"), spark.range(9).toDF("lot_no")
    )
    assert format_rows(inserted_df) == ["5998 0 0", "5999 59 99"]
    assert max_partition_sizes and max(max_partition_sizes) <= 3 * ROWS_PER_TASK


@pytest.mark.parametrize(
    "lot_no", ["id % 4000", "if(id % 3 = 1, 777, id)", "if(id > 99, 7, id)"]
)
def test_duplicated_backlog_keeps_first_line_per_new_key(spark, small_tasks, lot_no):
    backlog_df = make_staged_lines(spark, lot_no)
    existing_keys_df = spark.range(500).toDF("lot_no")
    lines_df = backlog_df.union(backlog_df)
    first_line_by_key = {}
    expected_skipped = []
    for line in rows_of(lines_df):
        if line[2] < 500:
            expected_skipped.append((*line, "known_key"))
        elif first_line_by_key.setdefault(line[2], line) != line:
            expected_skipped.append((*line, "repeated_key"))

    inserted_df = get_lines_to_insert(lines_df, existing_keys_df)
    assert rows_of(inserted_df.select(*lines_df.columns)) == list(
        first_line_by_key.values()
    )
    assert (
        rows_of(get_skipped_lines(lines_df, inserted_df, ["lot_no"]))
        == expected_skipped
    )
