"""The two account tables shared by all jobs and streams that write to an output directory."""

import re
from collections.abc import Sequence
from datetime import datetime
from enum import StrEnum
from functools import partial
from math import inf
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from lotledger.functions.dates import trailing_year
from lotledger.functions.ids import normalise_key_columns
from lotledger.functions.money import add_amounts
from lotledger.jobs.journal import InsertJournal
from lotledger.operators.changes import conform_to_schema
from lotledger.operators.joins import join_aggregate, semi_join
from lotledger.plans.attendance import recount, with_attendance
from lotledger.plans.balances import (
    BALANCE_COLUMNS,
    TOTAL_COLUMNS,
    compute_client_balances,
    compute_registration_balances,
    compute_client_totals,
    build_postings,
    aggregate_by_client,
)
from lotledger.plans.parties import read_clients, read_registrations
from lotledger.schemas import REGISTRATION_KEY, REGISTRATION_SCHEMA, TABLE_SCHEMAS
from lotledger.session import run_concurrently
from lotledger.sources.books import LedgerTables, WritableLedgerTables
from lotledger.sources.tables import Version, VersionedTable

REGISTRATION_ACCOUNTS = REGISTRATION_SCHEMA | TABLE_SCHEMAS["stored_balances"]
CLIENT_ACCOUNTS = TABLE_SCHEMAS["yard_clients"] | TABLE_SCHEMAS["stored_totals"]

_CLIENT_KEY = ["client_id"]
_BASELINE_LABEL_PATTERN = re.compile(r"from-([a-z]+)-([0-9]+)")

# Label suffix for writes that recompute attendance for every client.
_COUNTED_SUFFIX = "-counted"


class OpeningBalanceMode(StrEnum):
    """How balances are initialised: from lot totals, from the office's stored balances, or as null.

    A blank ledger excludes lots stored before it was created. A streamed ledger receives all lots.
    """

    LOTS = "lots"
    STORED = "stored"
    BLANK = "blank"
    STREAMED = "streamed"


class _Baseline(NamedTuple):
    """The latest write that set all balances in a table, and the last journal batch it includes."""

    label: str
    opening: OpeningBalanceMode
    last_batch: int


class Ledger:
    """Manages ``stored_balances`` (per registration) and ``stored_totals`` (per client).

    Client accounts also track attendance. The first job that needs balances chooses the opening
    balance mode, and all later jobs build on those balances.
    """

    def __init__(self, tables: WritableLedgerTables):
        self._books = tables
        self._input = LedgerTables(tables.spark, tables.data_dir)
        self.journal = InsertJournal(tables)
        self.numbers = tables.output("stored_balances")
        self.people = tables.output("stored_totals")
        self._postings = tables.output("postings")

    def opening(self) -> OpeningBalanceMode | None:
        """Return the current opening balance mode, or None if the ledger is uninitialised."""
        baseline = _find_baseline(self.numbers) or _find_baseline(self.people)
        return baseline.opening if baseline else None

    def open(self, mode: OpeningBalanceMode) -> None:
        """Initialise any account table that has no baseline, reusing the other's mode if it has one.

        Opening a blank ledger in ``LOTS`` mode backfills the lots it is missing.
        """
        if (self.opening(), mode) != (
            OpeningBalanceMode.BLANK,
            OpeningBalanceMode.LOTS,
        ):
            mode = self.opening() or mode
        if mode is OpeningBalanceMode.LOTS:
            self._open_from_lots()
            return
        label = f"from-{mode}-0"
        if not _find_baseline(self.numbers):
            self.numbers.replace(self._opening_balances(mode), label)
        if not _find_baseline(self.people):
            self.people.replace(self._opening_totals(mode), label)

    def restate_registrations(self) -> DataFrame:
        """Recompute all registration balances from the lot table."""
        balances = compute_registration_balances(self._books["lots"], self._books)
        return self.numbers.refresh(balances, self._restatement_label())

    def restate_clients(self) -> DataFrame:
        """Recompute all client totals from the lot table, preserving attendance."""
        total_exprs = dict(zip(TOTAL_COLUMNS, map(col, BALANCE_COLUMNS)))
        totals = compute_client_totals(self._books["lots"], self._books, total_exprs)
        return self.people.refresh(
            self._with_kept_attendance(totals), self._restatement_label()
        )

    def restate(self, as_of: datetime) -> DataFrame:
        """Recompute all balances and attendance, and return the client accounts."""
        totals = compute_client_balances(self.restate_registrations(), self._books)
        period_label = self._books.state_label(
            "days", ["sale_days"], trailing_year(as_of)
        )
        label = f"{self._restatement_label()}-{period_label}{_COUNTED_SUFFIX}"
        return self.people.refresh(with_attendance(totals, self._books, as_of), label)

    def post(self, lots: DataFrame, label: str, batch_number: float = inf) -> None:
        """Post priced lots to both account tables, upserting only the affected accounts.

        Idempotent per label. Missing accounts are created. If the lots come from journal batch
        ``batch_number``, any table whose baseline already includes that batch is skipped.
        """
        amounts = self._amounts(lots, label)
        levels = [
            (self.numbers, amounts, REGISTRATION_KEY, BALANCE_COLUMNS),
            (
                self.people,
                aggregate_by_client(amounts, by=["full_name"]),
                _CLIENT_KEY,
                TOTAL_COLUMNS,
            ),
        ]
        pending = (
            level
            for level in levels
            if batch_number > _find_baseline(level[0]).last_batch
        )
        run_concurrently(
            self._books.spark,
            *(partial(_add_to_accounts, *level, label) for level in pending),
        )

    def receive_feed(self, label: str) -> None:
        """Journal new inserts from the feed and compute their postings. May run before ``open``."""
        if (lots := self.journal.record_feed(label)) is not None:
            self._amounts(lots, label)

    def post_journal(self) -> None:
        """Post all pending journal batches, including those any job left partially posted.

        Batches are written to the lot table first, so a restatement never loses a posted sale.
        """

        def is_posted(batch: Version) -> bool:
            tables = (self.numbers, self.people)
            return all(
                t.has(batch.label) or batch.number <= _find_baseline(t).last_batch
                for t in tables
            )

        self.journal.store_lots()
        for batch in self.journal.batches_after(is_posted):
            self.post(self.journal.lots(batch), batch.label, batch.number)

    def reset_registrations(self, condition: Column, label: str = "") -> None:
        """Reset both balances to null for registrations matching ``condition``."""
        cleared = self.numbers.read().filter(condition).drop(*BALANCE_COLUMNS)
        self.numbers.upsert(
            conform_to_schema(cleared, REGISTRATION_ACCOUNTS), REGISTRATION_KEY, label
        )

    def reset_clients(self, condition: Column, label: str = "") -> None:
        """Reset both totals to null for clients matching ``condition``."""
        cleared = self.people.read().filter(condition).drop(*TOTAL_COLUMNS)
        self.people.upsert(
            conform_to_schema(cleared, CLIENT_ACCOUNTS), _CLIENT_KEY, label
        )

    def has_attendance(self) -> bool:
        """Return whether attendance was computed for all clients or loaded from the office's data."""
        labels = (version.label for version in self.people.history())
        return any(
            label.endswith(_COUNTED_SUFFIX)
            or label == f"from-{OpeningBalanceMode.STORED}-0"
            for label in labels
        )

    def count_attendance(self, as_of: datetime, label: str = "") -> DataFrame:
        """Recompute attendance for all clients, preserving totals. Idempotent per label."""
        accounts = read_clients(self._books)
        if self.people.exists():
            accounts = accounts.join(
                self.people.read().drop("full_name"), _CLIENT_KEY, "full"
            )
        updated = with_attendance(accounts.drop("attended"), self._books, as_of)
        label = f"{label or uuid4().hex}{_COUNTED_SUFFIX}"
        return self.people.replace(conform_to_schema(updated, CLIENT_ACCOUNTS), label)

    def recount(
        self, clients: DataFrame, tables: LedgerTables, as_of: datetime, label: str
    ) -> DataFrame:
        """Recompute attendance for ``clients`` from ``tables``, and return their accounts."""
        accounts = semi_join(self.people.read(near=clients), clients, _CLIENT_KEY)
        return self.people.upsert(recount(accounts, tables, as_of), _CLIENT_KEY, label)

    def recount_parties(self, as_of: datetime) -> None:
        """Recompute attendance for buyers and sellers in journal batches not yet recounted."""
        for batch in self.journal.batches_after(
            lambda b: self.people.has(f"{b.label}-parties")
        ):
            parties = self._amounts(self.journal.lots(batch), batch.label)
            self.recount(parties, self._books, as_of, f"{batch.label}-parties")

    def move_attendance(self, deltas: DataFrame, label: str) -> None:
        """Increment each client's attendance by ``step``, ignoring clients without an account."""
        updated = self.people.read(near=deltas).join(deltas, _CLIENT_KEY)
        updated = updated.withColumn("attended", col("attended") + col("step")).drop(
            "step"
        )
        self.people.upsert(updated, _CLIENT_KEY, label)

    def balances(self) -> DataFrame:
        """Return registrations with a non-null balance, joined to their client's totals."""
        registrations = self.numbers.read().filter(
            coalesce(*BALANCE_COLUMNS).isNotNull()
        )
        joined = join_aggregate(registrations, self.people.read(), _CLIENT_KEY)
        return joined.select(*REGISTRATION_SCHEMA, *BALANCE_COLUMNS, *TOTAL_COLUMNS)

    def _amounts(self, lots: DataFrame, label: str) -> DataFrame:
        """Return per-registration deltas, computed once per label and persisted in ``postings``."""
        if self._postings.has(label):
            return self._postings.written(label)
        return self._postings.append(build_postings(lots, self._books), label)

    def _open_from_lots(self) -> None:
        def needs_backfill(table: VersionedTable) -> bool:
            return (
                not _find_baseline(table)
                or _find_baseline(table).opening is OpeningBalanceMode.BLANK
            )

        if needs_backfill(self.numbers):
            self.restate_registrations()
        if needs_backfill(self.people):
            label = _find_baseline(self.numbers).label
            totals = compute_client_balances(self.numbers.written(label), self._books)
            self.people.replace(self._with_kept_attendance(totals), label)

    def _opening_balances(self, mode: OpeningBalanceMode) -> DataFrame:
        accounts = read_registrations(self._books)
        if mode is OpeningBalanceMode.STORED:
            accounts = self._input["stored_balances"].join(
                accounts, REGISTRATION_KEY, "left"
            )
        return conform_to_schema(accounts, REGISTRATION_ACCOUNTS)

    def _opening_totals(self, mode: OpeningBalanceMode) -> DataFrame:
        if mode is not OpeningBalanceMode.STORED:
            return self._with_kept_attendance(read_clients(self._books))
        totals = normalise_key_columns(self._input["stored_totals"], "client_id")
        return conform_to_schema(
            totals.join(read_clients(self._books), _CLIENT_KEY, "left"), CLIENT_ACCOUNTS
        )

    def _with_kept_attendance(self, accounts: DataFrame) -> DataFrame:
        if self.people.exists():
            attendance = self.people.read().select("client_id", "attended")
            accounts = accounts.join(attendance, _CLIENT_KEY, "left")
        return conform_to_schema(accounts, CLIENT_ACCOUNTS).fillna({"attended": 0})

    def _restatement_label(self) -> str:
        prefix = f"from-{OpeningBalanceMode.LOTS}-{self.journal.last_stored()}"
        return self._books.state_label(
            prefix, ["lots", "registrations", "yard_clients"]
        )


def _find_baseline(table: VersionedTable) -> _Baseline | None:
    for version in table.history(labelled="from-"):
        mode, last_batch = _BASELINE_LABEL_PATTERN.match(version.label).groups()
        return _Baseline(version.label, OpeningBalanceMode(mode), int(last_batch))
    return None


def _add_to_accounts(
    table: VersionedTable,
    amounts: DataFrame,
    key: list[str],
    columns: Sequence[str],
    label: str,
) -> None:
    """Upsert accounts by ``key``, adding ``amounts`` to ``columns`` and preserving attendance."""
    stored = table.read(near=amounts)
    previous = stored.select(*key, struct("*").alias("earlier"))
    # A semi join lets Spark broadcast a small batch and avoid shuffling the stored table.
    affected = previous.join(amounts.select(*key), key, "left_semi")
    updates = {name: add_amounts(col(f"earlier.{name}"), col(name)) for name in columns}
    if "attended" in stored.columns:
        updates["attended"] = coalesce("earlier.attended", lit(0))
    table.upsert(
        amounts.join(affected, key, "left").withColumns(updates)[stored.columns],
        key,
        label,
    )
