"""Test merges, deletes and lookups on the lots table and its key-clustered copy."""

from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotledger import jobs
from lotledger.sources.typed_lots import parse_lot
from tests.support import (
    NOON,
    assert_matches_statement,
    change,
    format_rows,
    lot,
    stopping_before_commit,
    read_output_table,
    write_tables,
)


def test_merge_is_idempotent(spark, awkward_dir, out_dir):
    for job in (jobs.record_sale_results, jobs.apply_registration_changes):
        job(spark, awkward_dir, out_dir=out_dir)
        rerun_df = job(spark, awkward_dir, out_dir=out_dir)
        assert_matches_statement(rerun_df, awkward_dir, f"jobs/{job.__name__}")


def test_late_arriving_changes_do_not_override_newer_updates_or_deletes(
    spark, tmp_path, out_dir
):
    earlier = NOON - timedelta(hours=1)
    later = NOON + timedelta(hours=1)
    first_batch = [
        change(1, "update", lot("C1", 1, breed="Kept")),
        change(2, "delete", lot("C1", 2)),
        change(3, "insert", lot("C1", 3, breed="Replaced")),
    ]
    second_batch = [
        change(4, "update", lot("C1", 1, breed="Stale"), earlier),
        change(5, "insert", lot("C1", 2, breed="Stale"), earlier),
        change(6, "update", lot("C1", 3, breed="Newest"), later),
    ]
    for name, feed in (("first", first_batch), ("second", second_batch)):
        data_dir = write_tables(tmp_path / name, lot_changes=feed)
        lots_df = jobs.record_sale_results(spark, data_dir, out_dir=out_dir)
    assert format_rows(lots_df.select("lot_no", "breed")) == ["1 Kept", "3 Newest"]


def test_uncommitted_merge_preserves_previous_version(spark, awkward_dir, out_dir):
    jobs.withdraw_lot(
        spark, awkward_dir, out_dir=out_dir, session_id="C1619", lot_no=101
    )
    with stopping_before_commit("lots"):
        jobs.record_sale_results(spark, awkward_dir, out_dir=out_dir)
    assert_matches_statement(
        read_output_table(spark, out_dir, "lots"), awkward_dir, "jobs/withdraw_lot"
    )


def test_emptied_species_partition_is_removed_from_table_and_clustered_copy(
    spark, yard_dir, out_dir
):
    jobs.clustered_write(spark, yard_dir, out_dir=out_dir)
    remaining_df = jobs.delete_passed_in_lots(
        spark, yard_dir, out_dir=out_dir, condition="buyer_no = 65"
    )
    assert format_rows(remaining_df.select("lot_no")) == ["1", "101", "102", "889"]
    assert format_rows(jobs.clustered_write(spark, yard_dir, out_dir=out_dir)) == [
        "cattle C1618 1 1 1 2000.00",
        "cattle C1619 3 101 889 46401.24",
    ]


def test_clustered_files_are_sorted_with_disjoint_key_ranges(
    spark, awkward_dir, out_dir, many_partitions
):
    jobs.clustered_write(spark, awkward_dir, out_dir=out_dir)
    for species in ("cattle", "sheep"):
        tables = map(pq.read_table, Path(out_dir).rglob(f"species={species}/*.parquet"))
        keys = [
            list(zip(t["session_id"].to_pylist(), t["lot_no"].to_pylist()))
            for t in tables
        ]
        assert len(keys) > 1
        assert all(file_keys == sorted(file_keys) for file_keys in keys)
        assert all(
            prev_keys[-1] < next_keys[0]
            for prev_keys, next_keys in pairwise(sorted(keys))
        )


def test_lookup_reuses_clustered_copy_and_reads_one_file(
    spark, yard_dir, out_dir, many_partitions, capsys
):
    jobs.clustered_write(spark, yard_dir, out_dir=out_dir)
    files = list(Path(out_dir, "clustered_lots").rglob("*.parquet"))
    assert len(files) > 2
    for file in files:
        if 889 not in pq.read_table(file)["lot_no"].to_pylist():
            # Corrupt the file so the lookup fails unless it is skipped.
            file.write_bytes(bytes(file.stat().st_size))

    result_df = jobs.lot_lookup(
        spark, yard_dir, out_dir=out_dir, keys=[("c1619 ", "0889")]
    )
    assert format_rows(result_df.select("session_id", "lot_price")) == [
        "C1619 45400.74"
    ]
    assert len(list(Path(out_dir, "clustered_lots").iterdir())) == 1
    result_df.explain("formatted")
    assert "EqualTo(session_id,C1619), EqualTo(lot_no,889)" in capsys.readouterr().out


def test_lookup_reflects_single_row_changes_without_rewriting_files(
    spark, yard_dir, out_dir
):
    def get_file_mtimes() -> dict[Path, int]:
        return {
            file: file.stat().st_mtime_ns for file in Path(out_dir).rglob("*.parquet")
        }

    jobs.withdraw_lot(spark, yard_dir, out_dir=out_dir, session_id="C1618", lot_no=1)
    jobs.clustered_write(spark, yard_dir, out_dir=out_dir)
    initial_mtimes = get_file_mtimes()

    new_lot = parse_lot("s1620,261,1620,sheep,40,,,Dun,E,2,3,,,65,10.50,,")
    jobs.enter_lots(spark, yard_dir, out_dir=out_dir, lots=[new_lot])
    jobs.withdraw_lot(spark, yard_dir, out_dir=out_dir, session_id="C1619 ", lot_no=889)
    keys = [("C1618", "1"), ("C1619", "101"), ("C1619", "889"), ("S1620", "261")]
    result_df = jobs.lot_lookup(spark, yard_dir, out_dir=out_dir, keys=keys)
    assert format_rows(result_df.select("lot_no", "lot_price")) == [
        "101 1000.50",
        "261 31.50",
    ]

    assert initial_mtimes.items() <= get_file_mtimes().items()
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in get_file_mtimes().keys() - initial_mtimes
        )
        == 1
    )


@pytest.mark.parametrize(
    "keys", [[], [("C1619", "889.0")], [("C1619", "500"), ("X1", "1")]]
)
def test_lookup_returns_no_rows_for_unmatched_keys(spark, yard_dir, keys):
    assert jobs.lot_lookup(spark, yard_dir, keys=keys).isEmpty()
