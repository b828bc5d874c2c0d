"""Each delivered file and change is applied exactly once across any sequence of deliveries."""

import os
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from lotledger import jobs
from lotledger.operators.joins import BROADCAST_KEYS_CONF
from lotledger.session import configured
from tests.support import (
    AS_OF,
    NOON,
    change,
    format_rows,
    lot,
    plan_of,
    stopping_before_commit,
    read_output_table,
    upload,
    write_tables,
    write_file,
)
from tests.yard import SAMPLE_TABLES

NEW_REGISTRATION = {"day_id": 1620, "client_no": 9, "client_id": "new04"}
FILES = [
    upload(1, 1620, "clients", "new04,9"),
    upload(2, 1620, "sheep", "7,9,,,,,,,,,,", "?"),
]


@pytest.mark.concurrent
def test_loads_replacement_file_of_same_size(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "in", upload_files=None)
    part_file = tmp_path / "in/upload_files.parquet/part-0.parquet"
    sizes = set()
    for day_id in (1, 2):
        write_file(
            part_file, "upload_files", [upload(day_id, day_id, "clients", "gus01,5")]
        )
        os.utime(part_file.parent, (0, 0))
        sizes.add(part_file.stat().st_size)
        loaded_df = jobs.load_registrations(spark, data_dir, out_dir=out_dir)
    assert len(sizes) == 1
    assert format_rows(loaded_df) == ["1 5 GUS01 1", "2 5 GUS01 2"]


@pytest.mark.concurrent
def test_processed_files_are_not_reparsed_and_deleted_rows_stay_deleted(
    spark, tmp_path, out_dir
):
    first_delivery = {
        "upload_files": FILES,
        "lot_changes": [change(1, "delete", lot("S1620", 7))],
        "registration_changes": [change(1, "delete", NEW_REGISTRATION)],
    }
    second_delivery = {
        "upload_files": [
            *FILES,
            upload(3, 1620, "sheep", "7,,,,,,,,,,,", "8,,,,,,,,,,,"),
        ]
    }
    for name, delivery in (("first", first_delivery), ("second", second_delivery)):
        data_dir = write_tables(tmp_path / name, **SAMPLE_TABLES, **delivery)
        result_df = jobs.close_books(spark, data_dir, out_dir=out_dir, as_of=AS_OF)
    assert format_rows(result_df)[-1] == "NEW04 Noor - - 0"
    sheep_df = read_output_table(spark, out_dir, "lots").filter("species = 'sheep'")
    assert format_rows(sheep_df.select("lot_no")) == ["8", "260"]
    assert format_rows(
        read_output_table(spark, out_dir, "staged_lot_lines").select("upload_id")
    ) == ["3", "3"]


@pytest.mark.concurrent
def test_load_after_merge_preserves_upload_ids(spark, tmp_path, out_dir):
    update = change(1, "update", NEW_REGISTRATION | {"client_no": 40})
    data_dir = write_tables(
        tmp_path, **SAMPLE_TABLES, upload_files=FILES, registration_changes=[update]
    )
    jobs.load_registrations(spark, data_dir, out_dir=out_dir)
    merged_df = jobs.apply_registration_changes(spark, data_dir, out_dir=out_dir)
    loaded_df = jobs.load_registrations(spark, data_dir, out_dir=out_dir)
    assert (merged_df.columns[3:], loaded_df.columns[3:]) == (
        ["change_id"],
        ["upload_id"],
    )
    assert format_rows(loaded_df.filter("client_id = 'NEW04'")) == [
        "1620 9 NEW04 1",
        "1620 40 NEW04 -",
    ]


@pytest.mark.concurrent
def test_single_day_load_leaves_other_days_pending(spark, tmp_path, out_dir):
    files = [upload(day_id, day_id, "sheep", "7,,,,,,,,,,,") for day_id in (1, 2, 3)]
    load_lots = partial(
        jobs.load_presale_lots, spark, write_tables(tmp_path, upload_files=files)
    )
    assert format_rows(load_lots(out_dir=out_dir, day_id=2).select("session_id")) == [
        "S2"
    ]
    assert format_rows(load_lots(out_dir=out_dir).select("session_id")) == ["S1", "S3"]


@pytest.mark.concurrent
def test_logged_calls_load_only_requested_data_exactly_once(spark, tmp_path, out_dir):
    calls = [
        ("load_presale_lots", ["1620"]),
        ("load_presale_lots", ["16x0", "both"]),
        ("load_presale_lots", ["1620", "cattle"]),
        ("LOAD_PRESALE_LOTS", [" 01620 ", "Both "]),
        ("load_presale_lots", ["1620", "sheep"]),
        ("load_registrations", ["1619"]),
    ]
    events = [
        (event_id, NOON, "clerk", "execute", *call)
        for event_id, call in enumerate(calls)
    ]
    data_dir = write_tables(
        tmp_path, **SAMPLE_TABLES, upload_files=FILES, access_log=events * 2
    )
    assert format_rows(
        jobs.load_chosen_days(spark, data_dir, out_dir=out_dir).drop("routine")
    ) == [
        "0 1620 unknown_type 0 0 0",
        "1 - bad_day 0 0 0",
        "2 1620 ok 0 0 0",
        "3 1620 ok 0 0 1",
        "4 1620 ok 0 0 0",
        "5 1619 ok 0 0 0",
    ]
    single_day_df = jobs.load_chosen_days(
        spark, data_dir, out_dir=out_dir, day_id="1620"
    )
    assert format_rows(single_day_df) == ["0 load_registrations 1620 ok 1 0 0"]
    assert read_output_table(spark, out_dir, "lots").count() == 6


def test_large_feed_is_joined_to_applied_changes_once(
    spark, tmp_path, out_dir, written
):
    first_feed = [change(i, "update", lot("C1", i, lot_price="5.00")) for i in (1, 2)]
    late_change = change(3, "delete", lot("C1", 1), NOON - timedelta(hours=1))
    second_feed = [
        *first_feed,
        late_change,
        change(4, "update", lot("c1", 2, lot_price="6.00")),
    ]
    with configured(spark, {BROADCAST_KEYS_CONF: "3"}):
        for name, feed in (("first", first_feed), ("second", second_feed)):
            written.clear()
            data_dir = write_tables(tmp_path / name, lot_changes=feed)
            lots_df = jobs.record_sale_results(spark, data_dir, out_dir=out_dir)
    assert format_rows(lots_df.select("lot_no", "lot_price")) == ["1 5.00", "2 6.00"]
    assert [
        plan.count("Join") for plan in map(plan_of, written) if "max_by" in plan
    ] == [1]


def test_deliveries_resume_after_failure_and_rerun_is_idempotent(
    spark, tmp_path, out_dir
):
    cutoff = datetime(2020, 10, 1)
    hour = timedelta(hours=1)
    late_arrival = {"received_at": cutoff}
    feed = [
        change(1, "update", lot("S1620", 7, lot_price="5.00")),
        change(2, "update", lot("S1620", 7, lot_price="9.00"), NOON - hour)
        | late_arrival,
        change(3, "delete", lot("S1620", 260)) | late_arrival,
    ]
    data_dir = write_tables(
        tmp_path / "in", **SAMPLE_TABLES, upload_files=FILES, lot_changes=feed
    )
    run_job = partial(
        jobs.book_deliveries, spark, data_dir, out_dir=out_dir, cutoffs=[cutoff]
    )
    with stopping_before_commit("lots", "feeds"):
        run_job()
    expected = ["1 1620 3 3 2 2 1005.00", "2 1620 3 3 1 1 5.00"]
    assert format_rows(run_job().filter("day_id = 1620")) == expected

    files_before = set(Path(out_dir).rglob("*"))
    assert format_rows(run_job().filter("day_id = 1620")) == expected
    assert set(Path(out_dir).rglob("*")) == files_before
    assert format_rows(read_output_table(spark, out_dir, "rejected_lot_lines")) == [
        "2 3 sheep layout ?"
    ]
