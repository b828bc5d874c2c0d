"""Tests for versioned tables, schema validation and checkpoint storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import count, length, lit

from lotledger.audits import lots_profile
from lotledger.operators.joins import BROADCAST_KEYS_CONF
from lotledger.session import configured
from lotledger.sources import tables
from lotledger.sources.books import LedgerTables, SchemaMismatch
from lotledger.sources.files import Location
from lotledger.sources.scratch import (
    LoopCheckpointer,
    checkpoint,
    releasing_checkpoints,
    get_checkpoint_dir,
)
from lotledger.sources.tables import TOMBSTONE_COLUMN, ConcurrentWrite, VersionedTable
from tests.support import (
    format_rows,
    plan_of,
    stopping_before_commit,
    read_output_table,
)


@pytest.fixture
def table(spark, out_dir):
    return VersionedTable(spark, f"{out_dir}/things")


@pytest.fixture
def things(spark):
    def make_df(*row_specs: str):
        values = ", ".join(f"({spec[0]}, '{spec[1:]}')" for spec in row_specs)
        return spark.sql(f"FROM VALUES {values} AS things (id, name) SELECT *")

    return make_df


def test_appends_accumulate_until_table_is_replaced(table, things):
    table.append(things("1a"))
    table.append(things("2b"), "second")
    assert format_rows(table.read()) == ["1 a", "2 b"]
    table.replace(things("3c"))
    assert format_rows(table.read()) == ["3 c"]
    assert format_rows(table.read(before="second")) == ["1 a"]


def test_append_is_idempotent_per_label(spark, table, things):
    table.append(things("1a"), "batch")
    reopened = VersionedTable(spark, table.path)
    assert format_rows(reopened.append(things("2b"), "batch")) == ["1 a"]
    assert format_rows(reopened.read()) == ["1 a"]


def test_upsert_replaces_all_rows_with_matching_keys(spark, out_dir, table, things):
    table.replace(things("1a", "1b", "2a", "3a"))
    table.upsert(things("1c", "2b"), ["id"])
    table.upsert(things("2c", "2d", "4a"), ["id"])
    assert format_rows(read_output_table(spark, out_dir, "things")) == [
        "1 c",
        "2 c",
        "2 d",
        "3 a",
        "4 a",
    ]


def test_large_upserts_are_read_with_bloom_filter(spark, table, things):
    table.replace(things("1a", "1A", "2a", "3a"))
    key = ["id", "upper(name)"]
    table.upsert(things("1a", "4a"), key)
    table.append(things("2A", "5a"))
    table.upsert(things("2a", "4A").withColumn(TOMBSTONE_COLUMN, lit(True)), key)
    with configured(spark, {BROADCAST_KEYS_CONF: "1"}):
        result_df = table.read()
    assert "bit_or" in plan_of(result_df)
    assert format_rows(result_df) == ["1 a", "3 a", "5 a"]


def test_upserts_are_compacted_at_increment_limit(table, things, monkeypatch):
    monkeypatch.setattr(tables, "MAX_INCREMENTS", 2)
    table.replace(things("1a", "2a"))
    for name in "bcd":
        table.upsert(things(f"2{name}"), ["id"], name)
    assert [version.kind for version in table.live_versions()] == ["full", "upsert"]
    assert format_rows(table.read()) == ["1 a", "2 d"]
    assert format_rows(table.read(before="d")) == ["1 a", "2 c"]


def test_small_increments_are_compacted_without_rewriting_large_base(
    spark, table, things, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_INCREMENTS", 3)
    table.replace(
        spark.range(5000).selectExpr("int(id) AS id", "md5(string(id)) AS name")
    )
    table.append(things("1a", "3a"))
    table.upsert(things("1x", "2x").withColumn(TOMBSTONE_COLUMN, lit(True)), ["id"])
    table.append(things("2b"))
    table.upsert(things("4c"), ["id"])
    assert [version.kind for version in table.live_versions()] == [
        "full",
        "folded",
        "upsert",
    ]
    changed_df = table.read().filter("id BETWEEN 1 AND 4").select("id", length("name"))
    assert format_rows(changed_df) == ["2 1", "3 1", "3 32", "4 1"]


def test_concurrent_write_is_rejected(spark, table, things):
    concurrent_writer = VersionedTable(spark, table.path)
    table.append(things("1a"))
    with pytest.raises(ConcurrentWrite):
        concurrent_writer.append(things("2b"))


def test_refresh_is_skipped_only_when_label_matches_latest_version(table, things):
    for label, row_spec in (("x", "1a"), ("x", "2b"), ("y", "3c"), ("x", "4d")):
        table.refresh(things(row_spec), label)
    assert len([*table.history()]) == 3
    assert format_rows(table.read()) == ["4 d"]


def test_uncommitted_write_is_invisible_and_can_be_retried(
    spark, out_dir, table, things
):
    table.replace(things("1a"))
    with stopping_before_commit("things"):
        table.replace(things("2b"), "next")
    assert format_rows(read_output_table(spark, out_dir, "things")) == ["1 a"]
    VersionedTable(spark, table.path).replace(things("2b"), "next")
    assert format_rows(read_output_table(spark, out_dir, "things")) == ["2 b"]


def test_write_is_not_committed_when_verification_fails(table, things):
    with pytest.raises(ValueError):
        table.replace(things("1a"), verify=Mock(side_effect=ValueError))
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize(
    ("spoil", "fault"),
    [
        (lambda lots: lots.drop("breed"), "breed is absent"),
        (lambda lots: lots.withColumn("pen", lit(1)), "pen is int, not absent"),
        (lambda lots: lots.withColumn("age", lit("two")), "age is string, not int"),
    ],
)
def test_schema_mismatch_is_rejected(spark, yard_dir, tmp_path, spoil, fault):
    spoil(LedgerTables(spark, yard_dir)["lots"]).write.parquet(
        f"{tmp_path}/lots.parquet"
    )
    with pytest.raises(SchemaMismatch, match=fault):
        lots_profile(spark, str(tmp_path))


def test_checkpoints_are_written_to_checkpoint_dir(spark):
    checkpoint_uri = Path(get_checkpoint_dir(spark)).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in checkpoint(spark.range(3)).inputFiles()
    )


def test_loop_checkpointer_deletes_previous_checkpoint_on_advance(spark):
    checkpointer = LoopCheckpointer()
    first_df, _ = checkpointer.advance(spark.range(3, numPartitions=1))
    (file,) = first_df.inputFiles()
    second_df, metrics = checkpointer.advance(
        first_df.filter("id > 0"), kept=count("*")
    )
    assert not Location(spark, file).exists()
    assert second_df.count() == metrics["kept"] == 2


def test_checkpoint_scope_deletes_only_its_own_checkpoints(spark):
    outer_df = checkpoint(spark.range(3, numPartitions=1))
    with releasing_checkpoints():
        (file,) = checkpoint(outer_df).inputFiles()
    assert not Location(spark, file).exists()
    assert outer_df.count() == 3


def test_temp_cleanup_rejects_user_supplied_directory(spark, tmp_path):
    with pytest.raises(PermissionError):
        Location(spark, str(tmp_path)).remove_temporary_folder()
    assert tmp_path.exists()


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
