"""Queries that run on a data directory, keyed by ``package/name``, and those with SQL versions."""

from datetime import date, datetime
from functools import partial
from importlib.resources import files

from lotledger import audits, jobs, models, reports, streaming
from lotledger.sources.typed_lots import parse_lot
from tests.support import AS_OF

RESET_NUMBERS = {"day_id": 1619, "client_nos": [56, 57]}
TYPED_LOT = parse_lot(
    "C1619,889,1619,cattle,57,P_Jan,P_Jan,Angus,B,2,14,1023.00,,56,3.17,,"
)

# The option values that the equivalent SQL statements assume.
QUERY_OPTIONS = {
    "attendance_refresh": {"stored_as_of": datetime(2020, 6, 30, 10), "as_of": AS_OF},
    "attendance_refresh_literal": {"as_of": AS_OF},
    "attendance_trailing_year": {"as_of": AS_OF},
    "book_deliveries": {"cutoffs": [datetime(2020, 10, 1), datetime(2021, 1, 1)]},
    "client_return_model": {"cutoff": AS_OF.date()},
    "close_books": {"as_of": AS_OF},
    "enter_lots": {"lots": [TYPED_LOT], "as_of": AS_OF},
    "keep_ledger": {
        **RESET_NUMBERS,
        "withdrawn": [("c1619", 889)],
        "entered": [TYPED_LOT],
        "as_of": AS_OF,
    },
    "lot_lookup": {"keys": [("C1619", "101"), ("S1620", "260")]},
    "merge_duplicate_clients": {"as_of": AS_OF},
    "open_sale_day": {
        "days": [(date(2020, 9, 27), 1621, "both"), (date(2020, 9, 27), 1600, "both")],
        "as_of": AS_OF,
    },
    "recent_registrations": {"as_of": AS_OF},
    "record_inserted_sales": {"as_of": AS_OF},
    "reset_balances": RESET_NUMBERS,
    "reset_client_totals": RESET_NUMBERS,
    "session_sold_lots": {"session_ids": ["C1619", "S1619"]},
    "stock_movement_trace": {"suspect_date": date(2020, 1, 1)},
    "stream_attendance": {"as_of": AS_OF},
    "withdraw_lot": {"session_id": "C1619", "lot_no": 101},
}

# These require a SQL statement or an inbox in addition to the data directory.
_NON_QUERY_NAMES = {"ask_books", "receive_files"}

QUERIES = {
    f"{package.__name__.rpartition('.')[2]}/{name}": partial(
        getattr(package, name), **QUERY_OPTIONS.get(name, {})
    )
    for package in (jobs, reports, audits, models, streaming)
    for name in package.__all__
    if name not in _NON_QUERY_NAMES
}

QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (files("lotledger") / f"{name.replace('/', '/sql/')}.sql").is_file()
]
