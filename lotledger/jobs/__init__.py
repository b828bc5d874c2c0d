"""Jobs that load, merge and correct the ledger tables and maintain derived aggregates.

Jobs write versioned tables to ``out_dir`` and never modify their input. Without ``out_dir``, a job
is a dry run whose tables exist only for the lifetime of the Spark application.
"""

from lotledger.jobs.attendance import attendance_refresh, attendance_trailing_year
from lotledger.jobs.balances import (
    balances_after_corrections,
    client_balances,
    client_balances_literal,
    registration_balances,
    reset_balances,
    reset_client_totals,
)
from lotledger.jobs.calls import load_chosen_days
from lotledger.jobs.closing import book_deliveries, close_books
from lotledger.jobs.corrections import (
    apply_registration_changes,
    delete_passed_in_lots,
    derive_lot_prices,
    record_sale_results,
    withdraw_lot,
)
from lotledger.jobs.intake import (
    create_auction,
    load_presale_lots,
    load_registrations,
    open_sale_day,
    sale_day_intake,
)
from lotledger.jobs.layout import clustered_write, lot_lookup
from lotledger.jobs.merging import merge_duplicate_clients
from lotledger.jobs.postings import (
    balances_incremental,
    enter_lots,
    keep_ledger,
    record_inserted_sales,
)
from lotledger.jobs.staging import (
    csv_bad_rows,
    csv_read_cattle_lots,
    csv_read_registrations,
    csv_read_sheep_lots,
    csv_read_sheep_lots_literal,
    csv_strict_load,
    receive_files,
)

__all__ = [
    "apply_registration_changes",
    "attendance_refresh",
    "attendance_trailing_year",
    "balances_after_corrections",
    "balances_incremental",
    "book_deliveries",
    "client_balances",
    "client_balances_literal",
    "close_books",
    "clustered_write",
    "create_auction",
    "csv_bad_rows",
    "csv_read_cattle_lots",
    "csv_read_registrations",
    "csv_read_sheep_lots",
    "csv_read_sheep_lots_literal",
    "csv_strict_load",
    "delete_passed_in_lots",
    "derive_lot_prices",
    "enter_lots",
    "keep_ledger",
    "load_chosen_days",
    "load_presale_lots",
    "load_registrations",
    "lot_lookup",
    "merge_duplicate_clients",
    "open_sale_day",
    "receive_files",
    "record_inserted_sales",
    "record_sale_results",
    "registration_balances",
    "reset_balances",
    "reset_client_totals",
    "sale_day_intake",
    "withdraw_lot",
]
