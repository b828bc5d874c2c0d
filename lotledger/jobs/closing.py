"""Close the books: process all pending input and publish the derived tables."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from lotledger.functions.ids import SPECIES
from lotledger.functions.money import coalesce_zero
from lotledger.jobs.corrections import book_lot_changes, book_registration_changes
from lotledger.jobs.intake import load_files, run_intake
from lotledger.jobs.ledger import Ledger
from lotledger.jobs.merging import exclude_merged_clients
from lotledger.period import resolve_as_of
from lotledger.plans.parties import read_registrations
from lotledger.plans.sold import build_sold_report
from lotledger.schemas import LEDGER_SCHEMAS, PENDING_SCHEMAS
from lotledger.session import run_concurrently
from lotledger.sources.books import LedgerTables, WritableLedgerTables
from lotledger.sources.scratch import create_scratch_dir

# No job inserts into these tables, so the input always has their latest state.
_DIMENSION_TABLES = ("yard_clients", "agents")

_DELIVERY_TABLES = ("upload_files", "registration_changes", "lot_changes")


def close_books(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    year: int | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Process requests, files and both change feeds, then publish balances, attendance and reports.

    Writes to ``out_dir`` a complete set of tables usable as input to any report, the recomputed
    ledger, and the year's two sold reports. ``as_of`` defaults to now and ``year`` to the year
    of ``as_of``. An interrupted run resumes at its first incomplete write.
    Returns each client's balances and attendance, which are written last.
    """
    books = WritableLedgerTables(spark, data_dir, out_dir)
    as_of = resolve_as_of(spark, as_of)
    books.check(*LEDGER_SCHEMAS, *PENDING_SCHEMAS)
    label = books.run_label("close_books", [*PENDING_SCHEMAS, *_DIMENSION_TABLES])

    run_intake(books, f"{label}-intake")
    run_concurrently(
        spark,
        partial(_merge_feeds, books, label),
        partial(_copy_dimension_tables, books),
    )
    ledger = Ledger(books)
    publish_reports = partial(_publish_reports, books, year or as_of.year)
    run_concurrently(spark, ledger.restate_registrations, publish_reports)
    return ledger.restate(as_of)


def book_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = (),
) -> DataFrame:
    """Process files and change feeds one delivery at a time, and return daily control totals.

    A delivery is the batch of unprocessed input received before a cutoff; the last has no cutoff.
    Each runs separately on the previous delivery's output, and its totals are computed from the
    written tables and stored in ``delivery_totals``. A delivery whose cutoff is already recorded
    there is closed, so late-arriving data goes into the last delivery.
    """
    out_dir = out_dir or create_scratch_dir(spark)
    totals = []
    for delivery_no, cutoff in enumerate([*sorted(cutoffs), None], 1):
        daily_totals = _process_delivery(
            WritableLedgerTables(spark, data_dir, out_dir), cutoff
        )
        totals.append(daily_totals.select(lit(delivery_no).alias("delivery"), "*"))
    return reduce(DataFrame.union, totals)


def _process_delivery(
    books: WritableLedgerTables, cutoff: datetime | None
) -> DataFrame:
    totals_table = books.output("delivery_totals")
    closed_label = books.run_label("closed", [], cutoff)
    if totals_table.has(closed_label):
        return totals_table.written(closed_label)
    if cutoff:
        is_before_cutoff = col("received_at") < lit(cutoff.isoformat()).cast(
            "timestamp_ntz"
        )
        books = books.with_tables(
            **{name: books[name].filter(is_before_cutoff) for name in _DELIVERY_TABLES}
        )
    label = books.run_label("delivery", _DELIVERY_TABLES, cutoff)
    load_files(books, f"{label}-intake")
    _merge_feeds(books, label)
    open_label = books.state_label("open", ["registrations", "lots"])
    return totals_table.replace(
        _compute_daily_totals(books), closed_label if cutoff else open_label
    )


def _merge_feeds(books: WritableLedgerTables, label: str) -> None:
    merge_funcs = (book_registration_changes, book_lot_changes)
    run_concurrently(
        books.spark, *(partial(merge, books, f"{label}-feeds") for merge in merge_funcs)
    )


def _copy_dimension_tables(books: WritableLedgerTables) -> None:
    label = books.run_label("directories", _DIMENSION_TABLES)
    yard_clients = exclude_merged_clients(books.delivered("yard_clients"), books)
    books.output("yard_clients").replace(yard_clients, label)
    books.output("agents").replace(books.delivered("agents"), label)


def _publish_reports(books: WritableLedgerTables, year: int) -> None:
    reports = {
        f"{species}_sold_report": build_sold_report(books, year, [species]).drop(
            "species"
        )
        for species in SPECIES
    }
    books.publish(books.state_label("reports", list(LEDGER_SCHEMAS), year), **reports)


def _compute_daily_totals(books: LedgerTables) -> DataFrame:
    """Return each day's turnover and its counts of registrations, clients, lots and sold lots."""
    registrations_by_day = read_registrations(books).groupBy("day_id")
    registration_totals = registrations_by_day.agg(
        count("*").alias("registrations"), count_distinct("client_id").alias("clients")
    )
    lots_by_day = books["lots"].groupBy("day_id")
    lot_totals = lots_by_day.agg(
        count("*").alias("lots"),
        count("lot_price").alias("lots_sold"),
        F.sum("lot_price").alias("turnover"),
    )
    daily_totals = registration_totals.join(lot_totals, "day_id", "full")
    return daily_totals.fillna(0).withColumn("turnover", coalesce_zero("turnover"))
