"""Test reports and totals on datasets small enough to verify by hand."""

from collections import Counter
from datetime import datetime
from itertools import product

import pytest

from lotledger import audits, reports
from lotledger.cli import main
from lotledger.functions.ids import SPECIES
from tests.support import AS_OF, format_rows, rows_of, run_sql


def test_sold_reports_include_all_four_party_names(spark, yard_dir):
    assert format_rows(reports.cattle_sold_report(spark, yard_dir)) == [
        "Dun 1 1000.50 Mia Kit Ann Ann",
        "Dun 14 45400.74 Mia Gus Ann Ann",
    ]
    sheep_df = reports.sheep_sold_report(spark, yard_dir)
    assert format_rows(sheep_df) == ["Dun 10 1000.00 Mia Gus Ann Ann"]


def test_changing_year_replaces_view_without_affecting_previous_result(spark, yard_dir):
    default_year_df = reports.cattle_sold_report(spark, yard_dir)
    reports.cattle_sold_report(spark, yard_dir, year=2019)
    assert format_rows(spark.table("cattle_sold_report")) == [
        "Dun 2 2000.00 Mia Kit Ann Ann"
    ]
    assert default_year_df.count() == 2


def test_legacy_sold_report_repeats_buyer_as_seller(spark, yard_dir):
    report_df = reports.sold_reports_literal(spark, yard_dir)
    assert format_rows(report_df.select("buyer", "seller")) == ["Mia Mia"] * 3


def test_reported_and_excluded_counts_reconcile_with_sold_lots(spark, awkward_dir):
    reported_count = sum(
        report(spark, awkward_dir, year=year).count()
        for report in (reports.cattle_sold_report, reports.sheep_sold_report)
        for year in range(2018, 2022)
    )
    excluded_count = audits.sold_report_exclusions(spark, awkward_dir).count()
    sold_lots = run_sql(awkward_dir, "FROM lots WHERE lot_price IS NOT NULL")
    assert reported_count + excluded_count == sold_lots.num_rows


@pytest.mark.parametrize(
    ("total", "options", "expected"),
    [
        (reports.seller_total, {"number": "40", "lot_type": "BOTH"}, "40 both 2000.50"),
        (reports.buyer_total, {"lot_type": "both", "day_id": 1618}, "56 both 2000.00"),
        (reports.buyer_total, {"number": 65, "lot_type": "Cattle"}, "65 cattle 0.00"),
        (reports.buyer_total, {"number": 999, "lot_type": "sheep"}, "999 sheep 0.00"),
    ],
)
def test_total_for_single_buyer_or_seller(spark, yard_dir, total, options, expected):
    assert format_rows(total(spark, yard_dir, **options)) == [expected]


@pytest.mark.parametrize("options", [{"lot_type": "goat"}, {"number": "forty"}])
def test_seller_total_rejects_invalid_arguments(spark, yard_dir, options):
    with pytest.raises(ValueError):
        reports.seller_total(spark, yard_dir, **options)


def test_legacy_totals_are_rounded_and_require_both_species(spark, yard_dir):
    totals_df = reports.party_totals_literal(spark, yard_dir)
    both_species_df = totals_df.filter("role = 'seller' AND lot_type = 'both'")
    assert format_rows(both_species_df.select("party_no", "total")) == [
        "40 2001",
        "57 -",
    ]


def test_seller_pair_counts_match_cross_join(spark, awkward_dir):
    lots = rows_of(run_sql(awkward_dir, "SELECT species, seller_no FROM lots"))
    sellers = (
        [seller_no for species, seller_no in lots if species == target]
        for target in SPECIES
    )
    expected = Counter(
        seller_no for pair in product(*sellers) for seller_no in set(pair) - {None}
    )
    result_df = reports.seller_pair_count(spark, awkward_dir).select(
        "seller_no", "pairs"
    )
    assert dict(rows_of(result_df)) == expected


def test_recent_registrations_for_single_client(spark, yard_dir):
    def get_day_ids(**options) -> list[str]:
        recent_df = reports.recent_registrations(
            spark, yard_dir, client_id="kit03 ", **options
        )
        return format_rows(recent_df.select("day_id"))

    assert get_day_ids(as_of=AS_OF) == ["1619"]
    assert get_day_ids(as_of=datetime(2020, 9, 27)) == ["1618", "1619"]


@pytest.mark.parametrize(
    ("sql", "expected"),
    [
        ("SELECT count(1) FROM sheep_lots", ["1"]),
        ("SELECT seller FROM sheep_sold_report", ["Gus"]),
        (
            "SELECT session_id, lot_no FROM cattle_lots"
            " WHERE lot_price IS NOT NULL AND session_id = 'C1619'",
            ["C1619 101", "c1619 889"],
        ),
        (
            "SELECT count(*) FROM registrations JOIN yard_clients USING (client_id)"
            " WHERE client_id = 'MIA02'",
            ["3"],
        ),
    ],
)
def test_ad_hoc_sql_resolves_views_and_matches_ids_case_insensitively(
    spark, yard_dir, sql, expected
):
    assert format_rows(reports.ask_books(spark, yard_dir, sql=sql)) == expected


def test_cli_prints_result(spark, yard_dir, capsys):
    main(["seller_total", yard_dir, "--number", "40", "--lot-type", "both"])
    assert "2000.50" in capsys.readouterr().out


def test_cli_saves_result_as_parquet(spark, yard_dir, out_dir):
    main(["lot_lookup", yard_dir, "--keys", "c1619:889", "S1620:x", "--save", out_dir])
    assert format_rows(spark.read.parquet(out_dir).select("lot_price")) == ["45400.74"]
