"""Jobs that share an output directory update the same ledger, regardless of run order."""

from decimal import Decimal
from functools import partial

import pytest

from lotledger import audits, jobs
from tests.catalogue import QUERY_OPTIONS, RESET_NUMBERS, TYPED_LOT
from tests.support import (
    AS_OF,
    format_rows,
    stopping_before_commit,
    read_output_table,
    write_tables,
)
from tests.yard import SAMPLE_TABLES, make_lot_insert

POSTING_JOBS = [
    jobs.balances_incremental,
    partial(jobs.record_inserted_sales, as_of=AS_OF),
]

EXPECTED_BALANCES = ["45405.74 -", "- 46406.24", "46405.74 -", "- 49406.24"]

# Aggregates from the source system: Kit's are correct, Gus's have drifted, and Mia's are missing.
STORED_AGGREGATES = {
    "stored_balances": [
        (1619, 40, "1000.50", None),
        (1619, 57, "7.00", "0.00"),
        (9, 9, "1", None),
    ],
    "stored_totals": [("kit03 ", "3000.50", None, 9), ("GUS01", "7.00", None, 9)],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    feed = [make_lot_insert(1, "5.00")] * 2
    return write_tables(
        tmp_path_factory.mktemp("ledger"),
        **SAMPLE_TABLES,
        **STORED_AGGREGATES,
        lot_changes=feed,
    )


def read_seller_and_buyer_balances(spark, out_dir: str) -> list[str]:
    """Return sold and bought amounts for GUS01 and MIA02: day 1619 first, then overall totals."""
    client_filter = "client_id IN ('GUS01', 'MIA02')"
    balances_df = read_output_table(spark, out_dir, "stored_balances").filter(
        f"day_id = 1619 AND {client_filter}"
    )
    totals_df = read_output_table(spark, out_dir, "stored_totals").filter(client_filter)
    return format_rows(balances_df["sold", "bought"]) + format_rows(
        totals_df["total_sold", "total_bought"]
    )


@pytest.mark.concurrent
def test_balances_reflect_only_lot_entered_after_reset(spark, yard_dir, out_dir):
    jobs.registration_balances(spark, yard_dir, out_dir=out_dir)
    jobs.reset_balances(spark, yard_dir, out_dir=out_dir, **RESET_NUMBERS)
    jobs.reset_client_totals(spark, yard_dir, out_dir=out_dir, **RESET_NUMBERS)
    jobs.withdraw_lot(spark, yard_dir, out_dir=out_dir, session_id="c1619", lot_no=889)
    for _ in range(2):
        lots_df = jobs.enter_lots(
            spark, yard_dir, out_dir=out_dir, lots=[TYPED_LOT], as_of=AS_OF
        )
    assert lots_df.count() == len(SAMPLE_TABLES["lots"])
    assert (
        read_seller_and_buyer_balances(spark, out_dir)
        == ["45400.74 -", "- 45400.74"] * 2
    )


@pytest.mark.parametrize("order", [POSTING_JOBS, POSTING_JOBS[::-1]])
@pytest.mark.concurrent
def test_sale_is_posted_once_regardless_of_job_order(spark, data_dir, out_dir, order):
    for job in order:
        job(spark, data_dir, out_dir=out_dir)
    assert read_seller_and_buyer_balances(spark, out_dir) == EXPECTED_BALANCES
    assert read_output_table(spark, out_dir, "lots").count() == 6


@pytest.mark.concurrent
def test_merged_insert_is_not_double_counted(spark, data_dir, out_dir):
    jobs.record_sale_results(spark, data_dir, out_dir=out_dir)
    jobs.balances_incremental(spark, data_dir, out_dir=out_dir)
    assert read_seller_and_buyer_balances(spark, out_dir) == EXPECTED_BALANCES


def test_recomputing_balances_after_failed_posting_loses_no_sales(
    spark, data_dir, out_dir
):
    with stopping_before_commit("lots", "inserts"):
        jobs.balances_incremental(spark, data_dir, out_dir=out_dir)
    jobs.client_balances(spark, data_dir, out_dir=out_dir)
    jobs.balances_incremental(spark, data_dir, out_dir=out_dir)
    assert read_seller_and_buyer_balances(spark, out_dir) == EXPECTED_BALANCES


@pytest.mark.concurrent
def test_postings_accumulate_from_reset_balances(spark, data_dir, out_dir):
    jobs.reset_balances(spark, data_dir, out_dir=out_dir, **RESET_NUMBERS)
    jobs.reset_client_totals(spark, data_dir, out_dir=out_dir, **RESET_NUMBERS)
    jobs.balances_incremental(spark, data_dir, out_dir=out_dir)
    assert read_seller_and_buyer_balances(spark, out_dir) == ["5.00 -", "- 5.00"] * 2


def test_correction_is_applied_once_despite_failures_and_reruns(
    spark, data_dir, out_dir
):
    run_job = partial(
        jobs.keep_ledger,
        spark,
        data_dir,
        out_dir=out_dir,
        **QUERY_OPTIONS["keep_ledger"],
    )
    for table, stage in [("stored_totals", "reset"), ("stored_balances", "entry")]:
        with stopping_before_commit(table, stage):
            run_job()
    for _ in range(2):
        assert format_rows(run_job()) == [
            "client - - GUS01 45400.74 - 2",
            "client - - KIT03 3000.50 - 9",
            "client - - MIA02 - 45400.74 2",
            "registration 9 9 - 1.00 - -",
            "registration 1619 40 - 1000.50 - -",
            "registration 1619 56 - - 45400.74 -",
            "registration 1619 57 - 45400.74 - -",
        ]
    assert read_output_table(spark, out_dir, "lots").count() == 6


@pytest.mark.parametrize(
    ("unfit", "fault"),
    [
        (TYPED_LOT[:-1], "17 values"),
        ((None, *TYPED_LOT[1:]), "session_id must be given"),
        ((*TYPED_LOT[:3], "goat", *TYPED_LOT[4:]), "species"),
        ((*TYPED_LOT[:-1], Decimal("0.001")), "lot_price does not fit"),
    ],
)
def test_rejects_invalid_manually_entered_lot(spark, yard_dir, unfit, fault):
    with pytest.raises(ValueError, match=fault):
        jobs.enter_lots(spark, yard_dir, lots=[unfit])


@pytest.mark.concurrent
def test_drift_distinguishes_null_from_zero_and_includes_unmatched_accounts(
    spark, data_dir
):
    drift_df = audits.balance_drift(spark, data_dir)
    assert format_rows(
        drift_df.filter("day_id IN (9, 1619) OR level = 'client'").drop("level")
    ) == [
        "9 9 - 1.00 - 1.00 - - 0.00",
        "1619 56 - - - 0.00 - 46401.24 -46401.24",
        "1619 57 - 7.00 45400.74 -45393.74 0.00 - 0.00",
        "- - GUS01 7.00 46400.74 -46393.74 - - 0.00",
        "- - MIA02 - - 0.00 - 49401.24 -49401.24",
    ]


def test_clients_with_transitively_similar_names_are_merged_once(
    spark, tmp_path, out_dir
):
    clients = [
        ("gus01", "Ann Lee"),
        ("Mia02", "ann  lea"),
        ("KIT03", "Ann Leah"),
        ("NEW04", None),
    ]
    data_dir = write_tables(
        tmp_path / "in", **SAMPLE_TABLES | STORED_AGGREGATES | {"yard_clients": clients}
    )
    merge_clients = partial(
        jobs.merge_duplicate_clients, spark, data_dir, out_dir=out_dir, as_of=AS_OF
    )
    with stopping_before_commit("registrations"):
        merge_clients()
    for _ in range(2):
        assert format_rows(merge_clients()) == [
            "GUS01 Ann Lee 3 7 3007.50 - 5",
            "NEW04 - 1 0 - - 0",
        ]
    assert format_rows(read_output_table(spark, out_dir, "client_merges")) == [
        "KIT03 GUS01",
        "MIA02 GUS01",
    ]
