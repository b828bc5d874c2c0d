"""Tests for opening sale days, loading files and closing the books, including failures and reruns."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest

from lotledger import jobs, reports
from lotledger.jobs.intake import INTAKE_TABLES
from tests.support import (
    AS_OF,
    NOON,
    assert_matches_statement,
    change,
    format_rows,
    lot,
    stopping_before_commit,
    read_output_table,
    upload,
    write_tables,
)
from tests.yard import SAMPLE_TABLES

close_books = partial(jobs.close_books, as_of=AS_OF)

SALE = {"seller_no": 1, "buyer_no": 2, "agent_id": "P_Ann", "auctioneer_id": "P_Ann"}

# The malformed lines are synthetic test data.
PENDING_TABLES = {
    "day_requests": [
        (1, 1621, date(2020, 9, 27), "Both ", NOON),
        (2, 1621, date(2020, 9, 28), "sheep", NOON),
        (3, 1620, None, "cattle", NOON),
        (4, 1622, None, "goat", NOON),
    ],
    "upload_files": [
        upload(1, 1621, "clients", "gus01,1", "kit03,1", "junk"),
        upload(2, 1620, "clients", "kit03,40"),
        upload(
            3,
            1621,
            "sheep",
            "1,1,p_ann,p_ann,Dun,E,2,10,90,2,95,0",
            "1,9,,,,,,,,,,",
            "junk",
        ),
        upload(4, 1619, "cattle", "889,,,,,,,,,,,,", "890,,,,,,,,400,,,,"),
    ],
    "registration_changes": [
        change(1, "insert", {"day_id": 1621, "client_no": 2, "client_id": "new04"})
    ],
    "lot_changes": [
        change(
            1,
            "update",
            lot("S1621", 1, breed="Dun", quantity=10, unit_price="95.50", **SALE),
        ),
        change(2, "delete", lot("C1619", 890)),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("pending"), **SAMPLE_TABLES, **PENDING_TABLES
    )


@pytest.fixture
def redelivered_dir(tmp_path) -> str:
    """Write the same input as a second delivery, which is processed as a separate run."""
    return write_tables(tmp_path / "again", **SAMPLE_TABLES, **PENDING_TABLES)


@pytest.mark.parametrize("next_input", ["data_dir", "redelivered_dir"])
def test_recovers_from_failure_between_session_and_day_commits(
    spark, data_dir, out_dir, request, next_input
):
    with stopping_before_commit("sale_days", "create_auction"):
        jobs.create_auction(spark, data_dir, out_dir=out_dir)
    assert read_output_table(spark, out_dir, "sale_sessions").count() == 8

    jobs.create_auction(spark, request.getfixturevalue(next_input), out_dir=out_dir)
    assert read_output_table(spark, out_dir, "sale_days").count() == 4
    assert format_rows(
        read_output_table(spark, out_dir, "sale_sessions").filter("day_id > 1620")
    ) == [
        "C1621 1621 cattle 12:00:00",
        "S1621 1621 sheep 12:00:00",
    ]
    rejected_df = read_output_table(spark, out_dir, "refused_requests").select(
        "request_id", "outcome"
    )
    assert format_rows(rejected_df) == ["2 duplicate", "3 exists", "4 unknown_type"]


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [(jobs.create_auction, "sale_sessions", 8), (jobs.load_presale_lots, "lots", 7)],
)
def test_resumed_run_skips_rows_inserted_by_another_run(
    spark, data_dir, redelivered_dir, out_dir, job, table, rows
):
    with stopping_before_commit(table, job.__name__):
        job(spark, data_dir, out_dir=out_dir)
    job(spark, redelivered_dir, out_dir=out_dir)
    job(spark, data_dir, out_dir=out_dir)
    assert read_output_table(spark, out_dir, table).count() == rows


@pytest.mark.concurrent
def test_manually_opened_day_persists_across_runs(spark, yard_dir, out_dir):
    def open_day(lot_type: str) -> list[str]:
        day = (date(2020, 9, 27), 1621, lot_type)
        days_df = jobs.open_sale_day(
            spark, yard_dir, out_dir=out_dir, days=[day], as_of=AS_OF
        )
        assert format_rows(days_df.filter("day_id = 1621")) == [
            "1621 2020-09-27 S1621 sheep 10:00:00"
        ]
        outcomes_df = read_output_table(spark, out_dir, "request_outcomes")
        return format_rows(
            outcomes_df.select("outcome", "cattle_session", "sheep_session")
        )

    assert open_day("SHEEP") == ["created - S1621"]
    assert open_day("cattle") == ["exists - -"]
    with pytest.raises(ValueError, match="unknown lot type"):
        open_day("goat")


@pytest.mark.concurrent
def test_every_client_line_is_inserted_rejected_or_skipped(spark, data_dir, out_dir):
    loaded_df = jobs.load_registrations(spark, data_dir, out_dir=out_dir)
    assert format_rows(loaded_df.filter("day_id >= 1620")) == [
        "1620 40 GUS01 -",
        "1620 65 mia02  -",
        "1621 1 GUS01 1",
    ]
    assert format_rows(read_output_table(spark, out_dir, "rejected_client_lines")) == [
        "1 4 clients layout junk"
    ]
    assert format_rows(read_output_table(spark, out_dir, "skipped_client_lines")) == [
        "1 3 1621 1 repeated_key",
        "2 2 1620 40 known_key",
    ]


@pytest.mark.concurrent
def test_later_catalogue_loads_insert_only_remaining_lots(spark, data_dir, out_dir):
    def load_lots(lot_type: str) -> list[str]:
        inserted_df = jobs.load_presale_lots(
            spark, data_dir, out_dir=out_dir, lot_type=lot_type
        )
        return format_rows(
            inserted_df.select(
                "session_id", "lot_no", "seller_no", "avg_weight", "buyer_no"
            )
        )

    assert load_lots("Sheep") == ["S1621 1 1 - -"]
    assert load_lots("both") == ["C1619 890 - - -"]
    assert format_rows(read_output_table(spark, out_dir, "lot_counts")) == [
        "cattle 4 5",
        "sheep 2 2",
    ]
    with pytest.raises(ValueError, match="unknown lot type"):
        load_lots("goat")


def test_intake_counts_match_single_run_after_repeated_failures(
    spark, awkward_dir, out_dir
):
    for table in ("sale_days", "registrations", "intake_counts"):
        with stopping_before_commit(table, "sale_day_intake"):
            jobs.sale_day_intake(spark, awkward_dir, out_dir=out_dir)
    counts_df = jobs.sale_day_intake(spark, awkward_dir, out_dir=out_dir)
    assert_matches_statement(counts_df, awkward_dir, "jobs/sale_day_intake")


def test_close_books_recovers_from_failure_at_every_stage_and_is_idempotent(
    spark, data_dir, out_dir
):
    failure_points = [
        ("sale_sessions", "intake"),
        ("lots", "intake"),
        ("registrations", "feeds"),
        ("sheep_sold_report", ""),
        ("stored_totals", ""),
    ]
    for table, stage in failure_points:
        with stopping_before_commit(table, stage):
            close_books(spark, data_dir, out_dir=out_dir)
    result_rows = format_rows(close_books(spark, data_dir, out_dir=out_dir))
    assert result_rows == [
        "GUS01 Gus 47355.74 - 3",
        "KIT03 Kit 3000.50 - 1",
        "MIA02 Mia - 49401.24 2",
        "NEW04 Noor - 955.00 1",
    ]

    expected_sheep_sold = [
        "Dun 10 955.00 Noor Gus Ann Ann",
        "Dun 10 1000.00 Mia Gus Ann Ann",
    ]
    assert (
        format_rows(read_output_table(spark, out_dir, "sheep_sold_report"))
        == expected_sheep_sold
    )
    assert format_rows(reports.sheep_sold_report(spark, out_dir)) == expected_sheep_sold

    files_before = set(Path(out_dir).rglob("*"))
    assert format_rows(close_books(spark, data_dir, out_dir=out_dir)) == result_rows
    assert set(Path(out_dir).rglob("*")) == files_before


@pytest.mark.concurrent
def test_next_close_needs_only_incremental_input(spark, data_dir, tmp_path, out_dir):
    close_books(spark, data_dir, out_dir=out_dir)
    next_delivery = SAMPLE_TABLES | dict.fromkeys(INTAKE_TABLES)
    next_delivery["lot_changes"] = [change(3, "delete", lot("S1621", 1))]
    result_df = close_books(
        spark, write_tables(tmp_path / "news", **next_delivery), out_dir=out_dir
    )
    assert format_rows(result_df)[::3] == ["GUS01 Gus 46400.74 - 3", "NEW04 Noor - - 1"]
