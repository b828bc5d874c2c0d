"""Edge cases for each query, checked against hand-computed results."""

from datetime import date, timedelta

import pytest

from lotledger import audits, jobs, reports
from tests.support import (
    AS_OF,
    NOON,
    change,
    format_rows,
    lot,
    read_output_table,
    upload,
    write_tables,
)
from tests.yard import SAMPLE_TABLES

pytestmark = pytest.mark.concurrent

HOUR = timedelta(hours=1)


def test_derives_price_only_when_missing(spark, tmp_path, out_dir):
    single_animal = {"quantity": 1, "avg_weight": "0.50"}
    lots = [
        lot("C1", 1, quantity=1, unit_price="2.00"),
        lot("C1", 2, **single_animal, unit_price="0.01", passed_in=True),
        lot("C1", 3, **single_animal, unit_price="-0.01"),
        lot("c1", 4, lot_price="9.00"),
        lot("S1", 5, **single_animal, unit_price="9.00", lot_price="9.00"),
        lot("S1", 6, quantity=0, unit_price="9.00", lot_price="9.00"),
    ]
    report_df = jobs.derive_lot_prices(
        spark, write_tables(tmp_path, lots=lots), out_dir=out_dir
    )
    assert format_rows(report_df) == [
        "C1 1 - - unpriced",
        "C1 2 0.01 0.01 derived",
        "C1 3 -0.01 -0.01 derived",
        "S1 5 9.00 9.00 agrees",
        "S1 6 0.00 9.00 differs",
        "c1 4 - 9.00 unchecked",
    ]
    price_columns = ["lot_no", "lot_price"]
    assert format_rows(
        read_output_table(spark, out_dir, "lots")[price_columns]
    ) == format_rows(report_df[price_columns])


def test_corrections_report_null_to_zero_totals_but_not_restored_totals(
    spark, tmp_path
):
    feed = [
        change(
            1,
            "update",
            lot("C1618", 1, seller_no=57, buyer_no=56, lot_price="2000"),
            NOON,
        ),
        change(2, "delete", lot("C1618", 1), NOON - HOUR),
        change(
            3, "update", lot("C1619", 889, seller_no=57, buyer_no=56, lot_price="1")
        ),
        change(4, "delete", lot("C1619", 889)),
        change(
            5, "insert", lot("S1620", 9, buyer_no=40, quantity=0, unit_price="8.00")
        ),
    ]
    data_dir = write_tables(tmp_path, **SAMPLE_TABLES, lot_changes=feed * 2)
    assert format_rows(jobs.balances_after_corrections(spark, data_dir)) == [
        "GUS01 46400.74 1000.00 - 0.00",
        "MIA02 - - 49401.24 4000.50",
    ]


def test_legacy_attendance_counts_highest_updated_number_across_all_clients(
    spark, tmp_path
):
    def make_registration(day_id: int, client_no: int, client_id: str | None) -> dict:
        return {"day_id": day_id, "client_no": client_no, "client_id": client_id}

    feed = [
        change(1, "update", make_registration(1620, 40, "new04")),
        change(2, "update", make_registration(1619, 99, "new04")),
        change(3, "update", make_registration(1620, 40, None)),
        change(4, "update", make_registration(1618, 56, "mia02")),
        change(5, "insert", make_registration(1620, 57, "kit03")),
    ]
    data_dir = write_tables(tmp_path, **SAMPLE_TABLES, registration_changes=feed)
    assert format_rows(
        reports.attendance_refresh_literal(spark, data_dir, as_of=AS_OF)
    ) == [
        "GUS01 - 0",
        "KIT03 - 0",
        "MIA02 56 1",
        "NEW04 40 2",
    ]


def test_total_calls_are_evaluated_from_string_arguments(spark, tmp_path):
    cases = [
        ("SELLER_TOTAL", ["Both ", " 0000000040 "], "seller ok 2000.50"),
        ("buyer_total", ["sheep", "9999999999", "extra"], "buyer ok 0.00"),
        ("buyer_total", ["cattle", "00000000056"], "buyer bad_number -"),
        ("buyer_total", ["cattle", "+56"], "buyer bad_number -"),
        ("buyer_total", ["cattle"], "buyer bad_number -"),
        ("buyer_total", [" cattle", "x"], "buyer unknown_type -"),
        ("seller_total", None, "seller unknown_type -"),
    ]
    events = [(n, NOON, None, "execute", *call) for n, (*call, _) in enumerate(cases)]
    select_event = (9, NOON, "clerk", "SELECT", "seller_total", ["both", "40"])
    data_dir = write_tables(
        tmp_path, **SAMPLE_TABLES, access_log=[*events, *events, select_event]
    )
    expected = [f"{n} {result}" for n, (*_, result) in enumerate(cases)]
    assert format_rows(reports.answer_total_calls(spark, data_dir)) == expected


def test_one_year_before_leap_day_is_february_28(spark, tmp_path):
    dates = [
        "2019-02-27",
        "2019-02-28",
        "2020-02-29",
        "2020-02-29",
        "2021-02-28",
        "2021-03-01",
    ]
    days = [*enumerate(map(date.fromisoformat, dates)), (8, None)]
    registrations = [(day_id, 1, "x ") for day_id in range(10)] + [(0, 2, None)]
    data_dir = write_tables(tmp_path, sale_days=days, registrations=registrations)
    assert format_rows(reports.attendance_history(spark, data_dir)) == [
        "X 2019-02-27 1 -",
        "X 2019-02-28 2 1",
        "X 2020-02-29 3 366",
        "X 2021-02-28 3 365",
        "X 2021-03-01 2 1",
    ]


def test_resale_is_matched_to_mean_of_latest_strictly_earlier_purchases(
    spark, tmp_path
):
    def make_sale(
        session_id: str, lot_no: int, price: str, breed: str = "Dun", **parties: int
    ) -> dict:
        return lot(
            session_id, lot_no, breed=breed, unit_price=price, lot_price="1", **parties
        )

    lots = [
        make_sale("C1618", 1, "9.00", buyer_no=56),
        make_sale("C1619", 2, "1.00", buyer_no=56),
        make_sale("C1619", 3, "2.00", "dun ", buyer_no=56),
        make_sale("C1619", 4, "0.00", buyer_no=56),
        make_sale("C1619", 5, "3.00", seller_no=56),
        make_sale("C1620", 6, "4.00", seller_no=65),
        make_sale("C1620", 7, "4.00", "Roan", seller_no=65),
        make_sale("S1620", 8, "4.00", seller_no=65),
    ]
    matches_df = reports.resale_matches(
        spark, write_tables(tmp_path, **SAMPLE_TABLES | {"lots": lots})
    )
    assert format_rows(matches_df) == [
        "C1619 5 MIA02 DUN 2020-09-13 3.00 2019-09-27 9.0 352",
        "C1620 6 MIA02 DUN 2020-09-20 4.00 2020-09-13 1.5 7",
    ]


def test_lot_history_baseline_includes_all_stored_duplicates(spark, tmp_path):
    feed = [
        change(3, "update", lot("s1", 1, quantity=3, unit_price="4.00"), NOON - HOUR),
        change(1, "delete", lot("S1", 1, lot_price="99.00")),
        change(2, "insert", lot("S1", 1, buyer_no=7, lot_price="1.00")),
    ]
    duplicates = [lot("S1", 1, lot_price="5.00"), lot("s1 ", 1, lot_price="2.00")]
    history_df = audits.lot_history(
        spark, write_tables(tmp_path, lots=duplicates, lot_changes=feed * 2)
    )
    assert format_rows(history_df.drop("session_id", "lot_no")) == [
        "1 2 delete 2020-09-01 12:00:00 2020-09-01 12:00:00 - - -12.00",
        "2 3 insert 2020-09-01 12:00:00 - 7 1.00 1.00",
        "3 1 update 2020-09-01 11:00:00 2020-09-01 12:00:00 - 12.00 5.00",
    ]


def test_event_counts_towards_every_matching_grant(spark, tmp_path):
    # The accounts and grants are synthetic test data.
    grants = [
        ("ann", "ROLE", "desk", False),
        ("bob", "ROLE", "desk", False),
        ("ann", "all", "*", False),
        ("desk", "select", "Agents", False),
        ("desk", "SELECT", "agents", True),
        ("desk", "UPDATE", "agents", False),
    ]
    events = [
        (1, NOON, "ann", "Select", "AGENTS"),
        (2, NOON + HOUR, "bob", "SELECT", "agents"),
        (3, NOON + 2 * HOUR, "ann", "SELECT", None),
        (4, NOON + 3 * HOUR, "Bob", "UPDATE", "agents"),
    ]
    data_dir = write_tables(tmp_path, access_grants=grants, access_log=events * 2)
    assert format_rows(audits.grant_usage(spark, data_dir)) == [
        "ann ALL * 1 1 2020-09-01 12:00:00",
        "desk SELECT agents 2 2 2020-09-01 13:00:00",
        "desk UPDATE agents 0 0 -",
    ]


def test_lot_is_misplaced_only_if_session_exists(spark, tmp_path):
    lots = [
        lot("c1619 ", 1),
        lot("c1619", 2, day_id=1620),
        lot("S1620", 3, species="cattle"),
        lot("C7", 4, day_id=8),
    ]
    misplaced_df = audits.misplaced_lots(
        spark, write_tables(tmp_path, **SAMPLE_TABLES | {"lots": lots})
    )
    assert format_rows(misplaced_df.drop("lot_price")) == [
        "S1620 3 1620 cattle 1620 sheep",
        "c1619 2 1620 cattle 1619 cattle",
    ]


def test_double_registrations_ignore_null_client_ids(spark, tmp_path):
    registrations = [
        (1, 4, "mia02 "),
        (1, 9, "MIA02"),
        (2, 4, "MIA02"),
        (1, 5, None),
        (1, 6, None),
    ]
    duplicates_df = audits.double_registrations(
        spark, write_tables(tmp_path, registrations=registrations)
    )
    assert format_rows(duplicates_df) == ["1 MIA02 2 4 9"]


def test_unbooked_catalogue_results_include_unpriced_sales(spark, tmp_path):
    def make_line(
        lot_no: int, weight: str = "100", price: str = "2.00", passed_in: int = 0
    ) -> str:
        return f"{lot_no},40,,,Dun,S,2,3,{weight},,56,{price},{passed_in}"

    first_lines = [
        make_line(1),
        make_line(2, weight=""),
        make_line(3, passed_in=1),
        make_line(4),
        make_line(102),
        make_line(889),
    ]
    files = [
        upload(1, 1619, "cattle", *first_lines),
        upload(2, 1619, "cattle", make_line(4, price="")),
    ]
    data_dir = write_tables(tmp_path, **SAMPLE_TABLES, upload_files=files)
    unbooked_df = audits.unbooked_catalogue_results(spark, data_dir)
    assert format_rows(unbooked_df["lot_no", "lot_price"]) == [
        "1 600.00",
        "2 -",
        "102 600.00",
    ]
