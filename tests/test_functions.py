from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, lit

from lotledger.functions.dates import time_of_day, trailing_year
from lotledger.functions.ids import parse_lot_type, parse_number, normalise_key
from lotledger.functions.money import computed_price
from lotledger.sources.books import LedgerTables
from tests.support import format_rows, lot, write_tables


@pytest.mark.parametrize(
    ("as_of", "first"),
    [
        (datetime(2020, 9, 27, 10), date(2019, 9, 28)),
        (datetime(2020, 9, 27), date(2019, 9, 27)),
        (datetime(2020, 2, 29), date(2019, 2, 28)),
        (datetime(2021, 2, 28, 0, 0, 1), date(2020, 2, 29)),
    ],
)
def test_trailing_year_includes_year_ago_date_only_at_midnight(as_of, first):
    assert trailing_year(as_of) == (first, as_of.date())


@pytest.mark.parametrize(
    ("text", "number"),
    [
        ("101", 101),
        (" +007 ", 7),
        (-3, -3),
        ("0", 0),
        ("1.0", None),
        ("", None),
        ("9" * 19, None),
    ],
)
def test_parses_integer_arguments(text, number):
    assert parse_number(text) == number


def test_lot_types_ignore_case_and_trailing_spaces_only():
    assert parse_lot_type("SHEEP ") == "sheep"
    with pytest.raises(ValueError, match="unknown lot type"):
        parse_lot_type(" sheep")


def test_normalise_key_trims_only_trailing_spaces(spark):
    keys_df = spark.range(1).select(
        *(normalise_key(lit(text)) for text in ("évé  ", " a", "a\t"))
    )
    assert tuple(keys_df.first()) == ("ÉVÉ", " A", "A\t")


def test_time_of_day_is_unaffected_by_dst_transition(spark):
    dst_gap_timestamp = expr("TIMESTAMP_NTZ '2021-03-14 02:30:15.9'")
    assert (
        spark.range(1).select(time_of_day(dst_gap_timestamp)).first()[0] == "02:30:15"
    )


def test_prices_use_weight_for_cattle_only_and_round_half_away_from_zero(
    spark, tmp_path
):
    lots = [
        lot("C1", 1, quantity=14, avg_weight="1023.00", unit_price="3.17"),
        lot("C1", 2, quantity=1, avg_weight="0.50", unit_price="0.01"),
        lot("C1", 3, quantity=-1, avg_weight="0.50", unit_price="0.01"),
        lot("C1", 4, quantity=2, unit_price="3.00"),
        lot("S1", 5, quantity=2, avg_weight="50.00", unit_price="3.00"),
        lot("C1", 6, quantity=127, avg_weight="9999.99", unit_price="999999.99"),
    ]
    tables = LedgerTables(spark, write_tables(tmp_path, lots=lots))
    assert format_rows(tables["lots"].select("lot_no", computed_price())) == [
        "1 45400.74",
        "2 0.01",
        "3 -0.01",
        "4 -",
        "5 6.00",
        "6 1269998717300.01",
    ]
