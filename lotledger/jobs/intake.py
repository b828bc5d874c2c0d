"""Create sale days and load their client files and catalogues.

Every write is tagged with the run label, so an interrupted run resumes at its first incomplete
write. Processed files are tracked and never read again.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, when

from lotledger.functions.ids import LOT_TYPES, SPECIES, parse_lot_type
from lotledger.jobs.corrections import get_recorded_changes
from lotledger.operators.changes import conform_to_schema
from lotledger.period import resolve_as_of
from lotledger.plans.intake import (
    build_new_days,
    build_new_sessions,
    get_skipped_lines,
    get_lines_to_insert,
    lot_keys,
    presale_lots,
    request_outcomes,
    with_session,
)
from lotledger.plans.parties import read_sessions
from lotledger.schemas import REGISTRATION_KEY, REGISTRATION_OUTPUT_SCHEMA
from lotledger.session import run_concurrently
from lotledger.sources.books import CountMismatch, WritableLedgerTables
from lotledger.sources.uploads import (
    LINE_KEY,
    get_invalid_lines,
    judge_lines,
    get_layouts,
    get_valid_lines,
)

INTAKE_INPUTS = ("day_requests", "upload_files")
INTAKE_TABLES = ("sale_days", "sale_sessions", "registrations", "lots")

_COUNTED_ENTRIES = ("registrations", *SPECIES)

# Metadata columns that identify an uploaded file without reading its contents.
_RECEIPT_COLUMNS = ["upload_id", "day_id", "kind", "file_name", "received_at"]


@dataclass(frozen=True)
class _LoadSpec:
    """Configuration for one upload type: its target table and how lines match existing rows."""

    name: str
    kinds: Sequence[str]
    table: str
    with_key: Callable[[DataFrame], DataFrame]
    stored_keys: Callable[[DataFrame], DataFrame]
    as_rows: Callable[[DataFrame], DataFrame]


_CLIENT_LOAD = _LoadSpec(
    name="client",
    kinds=["clients"],
    table="registrations",
    with_key=lambda lines: lines,
    stored_keys=lambda registrations: registrations.select(*REGISTRATION_KEY),
    as_rows=lambda lines: conform_to_schema(lines, REGISTRATION_OUTPUT_SCHEMA),
)
_CATALOGUE_LOAD = _LoadSpec(
    "lot", SPECIES, "lots", with_session, lot_keys, presale_lots
)


def create_auction(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Create the requested sale days, each with a cattle session, a sheep session or both.

    Appends to ``sale_days`` and ``sale_sessions``, writes ``refused_requests`` and returns the
    outcome of every request.
    """
    books = WritableLedgerTables(spark, data_dir, out_dir)
    return process_day_requests(
        books, books.run_label("create_auction", ["day_requests"])
    )


def open_sale_day(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[tuple[date, int, str]],
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Create sale days from (date, day ID, lot type) tuples, and return all days and sessions.

    The sessions start at ``as_of``, which defaults to now. Existing days are left unchanged.
    A day without sessions appears once, with null session columns.
    """
    days = [
        (sale_date, day_id, parse_lot_type(lot_type))
        for sale_date, day_id, lot_type in days
    ]
    requested_at = resolve_as_of(spark, as_of)
    requests = spark.createDataFrame(
        [(request_id, *day, requested_at) for request_id, day in enumerate(days)],
        "request_id long, sale_date date, day_id long, lot_type string, requested_at timestamp_ntz",
    )
    books = WritableLedgerTables(spark, data_dir, out_dir).with_tables(
        day_requests=requests
    )
    process_day_requests(books, books.run_label("open_sale_day", [], days))
    return books["sale_days"].join(read_sessions(books), "day_id", "left")


def load_registrations(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    day_id: int | None = None,
) -> DataFrame:
    """Append new registrations from the client files to ``registrations``, and return that table.

    With ``day_id``, only that day's files are loaded. ``upload_id`` identifies a row's source
    file. Also appends to ``rejected_client_lines`` and ``skipped_client_lines``.
    """
    books = _filter_upload_files(
        WritableLedgerTables(spark, data_dir, out_dir), ["clients"], day_id
    )
    register_clients(
        books, books.run_label("load_registrations", ["upload_files"], day_id)
    )
    return conform_to_schema(
        books.output("registrations").read(), REGISTRATION_OUTPUT_SCHEMA
    ).drop("change_id")


def load_presale_lots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    lot_type: str = "both",
    day_id: int | None = None,
) -> DataFrame:
    """Append new catalogue lots to ``lots`` without sale results, and return the inserted rows.

    With ``day_id``, only that day's files are loaded. Also appends to ``rejected_lot_lines`` and
    ``skipped_lot_lines``, and writes the before and after counts per species to ``lot_counts``.
    """
    species = LOT_TYPES[parse_lot_type(lot_type)]
    books = _filter_upload_files(
        WritableLedgerTables(spark, data_dir, out_dir), species, day_id
    )
    label = books.run_label("load_presale_lots", ["upload_files"], species, day_id)
    return _load_new_files(
        books,
        label,
        _CATALOGUE_LOAD,
        lambda inserted_lots: write_lot_counts(books, inserted_lots, label),
    )


def sale_day_intake(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Create the requested days, load all files, and return daily row counts before and after.

    The counts are computed from the written tables and stored in ``intake_counts``.
    """
    books = WritableLedgerTables(spark, data_dir, out_dir)
    books.check(*INTAKE_INPUTS, *INTAKE_TABLES)
    label = books.run_label("sale_day_intake", INTAKE_INPUTS)
    run_intake(books, label)
    return books.output("intake_counts").replace(
        _compute_daily_counts(books, label), label, verify=_check_no_row_loss
    )


def run_intake(books: WritableLedgerTables, label: str) -> None:
    """Process all requests and files, writing days and sessions before their dependent rows."""
    process_day_requests(books, label)
    load_files(books, label)


def load_files(books: WritableLedgerTables, label: str) -> list[DataFrame]:
    """Load all new files, and return the inserted registrations and lots."""
    tasks = (
        partial(loader, books, label) for loader in (register_clients, catalogue_lots)
    )
    return run_concurrently(books.spark, *tasks)


def process_day_requests(books: WritableLedgerTables, label: str) -> DataFrame:
    """Process the sale day requests and return their outcomes.

    The outcomes are written first, and sessions and days are derived from them. Days are written
    last: an existing day is never created again, so its sessions must already be stored.
    """
    decision_label = books.decision_label(label, "sale_sessions", "sale_days")
    outcomes, sale_days, sale_sessions = run_concurrently(
        books.spark,
        partial(
            books.output("request_outcomes").replace,
            request_outcomes(books),
            decision_label,
        ),
        partial(books.own_copy, "sale_days"),
        partial(books.own_copy, "sale_sessions"),
    )
    refused_outcomes = outcomes.filter(col("outcome") != "created").select(
        "request_id", "outcome"
    )
    refused_requests = books["day_requests"].join(refused_outcomes, "request_id")
    run_concurrently(
        books.spark,
        partial(
            books.output("refused_requests").replace, refused_requests, decision_label
        ),
        partial(sale_sessions.append, build_new_sessions(outcomes), label),
    )
    sale_days.append(build_new_days(outcomes), label)
    return outcomes


def register_clients(books: WritableLedgerTables, label: str) -> DataFrame:
    """Load the new client files and return the inserted registrations."""
    return _load_new_files(books, label, _CLIENT_LOAD)


def catalogue_lots(books: WritableLedgerTables, label: str) -> DataFrame:
    """Load the new catalogues and return the inserted lots."""
    return _load_new_files(books, label, _CATALOGUE_LOAD)


def get_blocked_lot_keys(books: WritableLedgerTables, lines: DataFrame) -> DataFrame:
    """Return lot keys that catalogues may not insert, for at least the sessions in ``lines``."""
    return _get_blocked_keys(books, _CATALOGUE_LOAD, lines)


def write_lot_counts(
    books: WritableLedgerTables, inserted_lots: DataFrame, label: str
) -> None:
    """Write ``lot_counts`` using a single scan of the written table and the inserted lots."""
    counts = _compare_row_counts(inserted_lots, books["lots"], "species")
    counts = counts.withColumn("before", col("after") - col("before"))
    books.output("lot_counts").replace(counts, label)


def _filter_upload_files(
    books: WritableLedgerTables, kinds: Sequence[str], day_id: int | None
) -> WritableLedgerTables:
    files = books["upload_files"].filter(col("kind").isin(*kinds))
    if day_id is not None:
        files = files.filter(col("day_id") == day_id)
    return books.with_tables(upload_files=files)


def _load_new_files(
    books: WritableLedgerTables,
    label: str,
    spec: _LoadSpec,
    on_inserted: Callable[[DataFrame], None] = lambda _: None,
) -> DataFrame:
    """Stage the lines of new files, and route each to the target, rejected or skipped table.

    ``on_inserted`` is called with the inserted rows once they are written.
    """
    processed_files = books.output(f"booked_{spec.name}_files")
    files = books["upload_files"].filter(col("kind").isin(*spec.kinds))
    if processed_files.exists(before=label):
        files = files.join(
            processed_files.read(before=label), _RECEIPT_COLUMNS, "left_anti"
        )
        min_upload_id = files.agg(F.min("upload_id")).first()[0]
        if min_upload_id is None:
            empty_df = books[spec.table].limit(0)
            on_inserted(empty_df)
            return empty_df
        # This predicate is pushed down to the scan, skipping the contents of most processed files.
        files = files.filter(col("upload_id") >= min_upload_id)

    def append_audit_lines(status: str, lines: DataFrame) -> None:
        audit_table = books.output(f"{status}_{spec.name}_lines")
        if audit_table.exists():
            lines = lines.join(audit_table.read(), LINE_KEY, "left_anti")
        audit_table.append(lines, label)

    classified_lines = spec.with_key(judge_lines(files, get_layouts(*spec.kinds)))
    decision_label = books.decision_label(label, f"booked_{spec.name}_files")
    write_staging = partial(
        books.output(f"staged_{spec.name}_lines").replace,
        classified_lines,
        decision_label,
    )
    target_table, staged_lines = run_concurrently(
        books.spark, partial(books.own_copy, spec.table), write_staging
    )

    valid_lines = get_valid_lines(staged_lines)
    blocked_keys = _get_blocked_keys(books, spec, staged_lines)
    inserted_rows, _ = run_concurrently(
        books.spark,
        partial(
            target_table.append,
            spec.as_rows(get_lines_to_insert(valid_lines, blocked_keys)),
            label,
        ),
        partial(append_audit_lines, "rejected", get_invalid_lines(staged_lines)),
    )
    run_concurrently(
        books.spark,
        partial(
            append_audit_lines,
            "skipped",
            get_skipped_lines(valid_lines, inserted_rows, blocked_keys.columns),
        ),
        partial(processed_files.append, files.select(*_RECEIPT_COLUMNS), label),
        partial(on_inserted, inserted_rows),
    )
    return inserted_rows


def _get_blocked_keys(
    books: WritableLedgerTables, spec: _LoadSpec, lines: DataFrame
) -> DataFrame:
    """Return stored keys that could match ``lines``, plus keys whose latest change is a delete."""
    blocked_keys = spec.stored_keys(books.near(spec.table, lines))
    if (change_log := get_recorded_changes(books, spec.table)).exists():
        deletes = change_log.read(near=lines).filter(col("op") == "delete")
        blocked_keys = blocked_keys.union(spec.stored_keys(deletes))
    return blocked_keys


def _compare_row_counts(before: DataFrame, after: DataFrame, *keys: str) -> DataFrame:
    """Count the rows per key in two snapshots of a table."""
    snapshots = before.select(*keys, lit(True).alias("is_before")).union(
        after.select(*keys, lit(False))
    )
    return snapshots.groupBy(*keys).agg(
        count_if("is_before").alias("before"),
        count_if(~col("is_before")).alias("after"),
    )


def _compute_daily_counts(books: WritableLedgerTables, label: str) -> DataFrame:
    def read_entries(before: str) -> DataFrame:
        """Union the intake tables as ``day_id`` and ``entry`` (table name, or species for lots)."""
        tables = (
            books.output(name)
            .read(before)
            .select(
                "day_id",
                (col("species") if name == "lots" else lit(name)).alias("entry"),
            )
            for name in INTAKE_TABLES
        )
        return reduce(DataFrame.union, tables)

    def count_rows(entry: str, state: str) -> Column:
        return F.sum(when(col("entry") == entry, col(state)).otherwise(0))

    day_state = (
        when(count_rows("sale_days", "before") > 0, "known")
        .when(count_rows("sale_days", "after") > 0, "created")
        .otherwise("missing")
    )
    counts = _compare_row_counts(
        read_entries(before=label), read_entries(before=""), "day_id", "entry"
    )
    return counts.groupBy("day_id").agg(
        day_state.alias("day_state"),
        count_rows("sale_sessions", "after").alias("sessions"),
        *(
            count_rows(entry, state).alias(f"{entry}_{state}")
            for entry in _COUNTED_ENTRIES
            for state in ("before", "after")
        ),
    )


def _check_no_row_loss(counts: DataFrame) -> None:
    count_deltas = (
        col(f"{entry}_after") - col(f"{entry}_before") for entry in _COUNTED_ENTRIES
    )
    if violation := counts.filter(least(*count_deltas) < 0).first():
        raise CountMismatch(
            f"day {violation.day_id} has fewer rows after the intake than before"
        )
