"""Test stored balances and attendance: full and incremental updates, corrections and resets."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from lotledger import jobs
from tests.catalogue import QUERY_OPTIONS, RESET_NUMBERS
from tests.support import (
    AS_OF,
    change,
    format_rows,
    stopping_before_commit,
    read_output_table,
    write_tables,
)
from tests.yard import SAMPLE_TABLES, make_lot_insert


def test_client_totals_span_client_numbers_and_are_null_without_sales(spark, yard_dir):
    assert format_rows(jobs.client_balances(spark, yard_dir)) == [
        "GUS01 Gus 46400.74 -",
        "KIT03 Kit 3000.50 -",
        "MIA02 Mia - 49401.24",
        "NEW04 Noor - -",
    ]


def test_cattle_only_balances_exclude_sheep(spark, yard_dir, out_dir):
    totals_df = jobs.client_balances_literal(spark, yard_dir, out_dir=out_dir)
    assert format_rows(totals_df)[0] == "GUS01 45400.74 - 1000.00 -"
    balances_df = read_output_table(
        spark, out_dir, "cattle_registration_balances"
    ).filter("client_no = 40")
    assert format_rows(balances_df) == ["1619 40 KIT03 1000.50 -", "1620 40 GUS01 - -"]


@pytest.mark.parametrize("table", ["stored_balances", "stored_totals"])
def test_interrupted_batch_is_applied_exactly_once_without_source_lots(
    spark, tmp_path, out_dir, table
):
    first_dir = write_tables(
        tmp_path / "first", **SAMPLE_TABLES, lot_changes=[make_lot_insert(1, "0.06")]
    )
    with stopping_before_commit(table, "inserts"):
        jobs.balances_incremental(spark, first_dir, out_dir=out_dir)

    feed = [
        make_lot_insert(1, "0.06"),
        make_lot_insert(2, "0.20"),
        make_lot_insert(2, "0.20"),
    ]
    second_dir = write_tables(
        tmp_path / "second", **SAMPLE_TABLES | {"lots": None}, lot_changes=feed
    )
    for _ in range(2):
        assert format_rows(
            jobs.balances_incremental(spark, second_dir, out_dir=out_dir)
        ) == [
            "1619 56 MIA02 - 46401.50 - 49401.50",
            "1619 57 GUS01 45401.00 - 46401.00 -",
        ]


def test_insert_is_recorded_exactly_once_after_crash(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in", **SAMPLE_TABLES, lot_changes=[make_lot_insert(1, "5.00")]
    )
    with stopping_before_commit("stored_totals", "inserts"):
        jobs.record_inserted_sales(spark, data_dir, out_dir=out_dir, as_of=AS_OF)
    accounts_df = jobs.record_inserted_sales(
        spark, data_dir, out_dir=out_dir, as_of=AS_OF
    )
    assert format_rows(accounts_df) == [
        "GUS01 5.00 - 2",
        "KIT03 - - 0",
        "MIA02 - 5.00 2",
        "NEW04 - - 0",
    ]
    assert read_output_table(spark, out_dir, "lots").count() == 6
    balances_df = (
        read_output_table(spark, out_dir, "stored_balances")
        .filter("day_id = 1619")
        .drop("day_id")
    )
    assert format_rows(balances_df) == [
        "40 KIT03 - -",
        "56 MIA02 - 5.00",
        "57 GUS01 5.00 -",
    ]


def test_manually_entered_lot_is_priced_and_posted(spark, yard_dir, out_dir):
    lot_details = (
        "C1619",
        900,
        1619,
        "cattle",
        57,
        "P_Ann",
        "P_Ann",
        "Dun",
        "B",
        2,
        14,
    )
    sale_result = (Decimal("1023.00"), None, 56, Decimal("3.17"), None, None)
    jobs.record_inserted_sales(spark, yard_dir, out_dir=out_dir, as_of=AS_OF)
    jobs.enter_lots(
        spark, yard_dir, out_dir=out_dir, lots=[lot_details + sale_result], as_of=AS_OF
    )
    accounts_df = read_output_table(spark, out_dir, "stored_totals").drop("full_name")
    assert format_rows(accounts_df.filter("attended > 0")) == [
        "GUS01 45400.74 - 2",
        "MIA02 - 45400.74 2",
    ]


def test_resets_are_cumulative_and_uncommitted_reset_is_discarded(
    spark, yard_dir, out_dir
):
    jobs.reset_balances(spark, yard_dir, out_dir=out_dir, **RESET_NUMBERS)
    with stopping_before_commit("stored_balances"):
        jobs.reset_balances(
            spark, yard_dir, out_dir=out_dir, day_id=1619, client_nos=[40]
        )
    balances_df = jobs.reset_balances(
        spark, yard_dir, out_dir=out_dir, day_id=1618, client_nos=[57]
    )
    assert format_rows(balances_df.filter("day_id < 1620").drop("client_id")) == [
        "1618 56 - 2000.00 False",
        "1618 57 - - True",
        "1619 40 1000.50 - False",
        "1619 56 - - False",
        "1619 57 - - False",
    ]


def test_client_totals_are_reset_by_id(spark, yard_dir):
    totals_df = jobs.reset_client_totals(spark, yard_dir, client_ids=["gus01"]).drop(
        "full_name"
    )
    assert format_rows(totals_df)[:2] == ["GUS01 - - True", "KIT03 3000.50 - False"]


def test_attendance_as_of_defaults_to_current_time(spark, tmp_path):
    sale_days = [(1618, date(2019, 9, 27)), (1619, date.today() - timedelta(days=2))]
    data_dir = write_tables(tmp_path, **SAMPLE_TABLES | {"sale_days": sale_days})

    def get_attendance(**options) -> list[str]:
        return format_rows(jobs.attendance_trailing_year(spark, data_dir, **options))

    assert get_attendance() == ["GUS01 1", "KIT03 1", "MIA02 1", "NEW04 0"]
    assert get_attendance(as_of=datetime(2020, 9, 27)) == [
        "GUS01 0",
        "KIT03 1",
        "MIA02 1",
        "NEW04 0",
    ]


def test_attendance_refresh_recomputes_only_clients_affected_by_reassignment(
    spark, tmp_path, out_dir
):
    reassignment = change(
        1, "update", {"day_id": 1619, "client_no": 40, "client_id": "new04"}
    )
    data_dir = write_tables(
        tmp_path / "in", **SAMPLE_TABLES, registration_changes=[reassignment]
    )
    options = QUERY_OPTIONS["attendance_refresh"]
    for _ in range(2):
        assert format_rows(
            jobs.attendance_refresh(spark, data_dir, out_dir=out_dir, **options)
        ) == [
            "GUS01 0 False 0",
            "KIT03 1 True 0",
            "MIA02 1 False 1",
            "NEW04 0 True 1",
        ]
