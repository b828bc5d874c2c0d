"""Journal of lot inserts, written by every job that adds sold lots.

Each insert belongs to exactly one journal batch, and the lot table and the ledger consume the
journal batch by batch. No insert is applied twice, regardless of job order, failures or reruns.
"""

from collections.abc import Callable, Iterator
from itertools import takewhile

from pyspark.sql import DataFrame

from lotledger.operators.changes import conform_to_schema
from lotledger.plans.feeds import get_inserted_lots
from lotledger.schemas import LOTS
from lotledger.sources.books import WritableLedgerTables
from lotledger.sources.tables import COMPACTION_LABEL, Version

# Label prefix for batches that are written to the lot table by merging the whole feed.
_MERGED_PREFIX = "merged-"


class InsertJournal:
    """Manages ``booked_inserts``: priced lots and their ``change_id`` (null for manual entries)."""

    def __init__(self, books: WritableLedgerTables):
        self._books = books
        self._table = books.output("booked_inserts")

    def record(self, lots: DataFrame, label: str) -> DataFrame:
        """Append a batch of priced lots and return the written rows. Idempotent per label."""
        return self._table.append(
            conform_to_schema(lots, {"change_id": "bigint"} | LOTS), label
        )

    def record_feed(self, label: str, *, merged: bool = False) -> DataFrame | None:
        """Append the feed's unrecorded inserts, and return the new batch if there is one.

        If ``merged`` is true, the caller is responsible for writing them to the lot table.
        """
        label = f"{_MERGED_PREFIX}{label}" if merged else label
        inserts = get_inserted_lots(self._books["lot_changes"])
        if self._table.exists():
            inserts = inserts.join(self._table.read(), "change_id", "left_anti")
            if self._table.has(label) or inserts.isEmpty():
                return None
        return self.record(inserts.distinct(), label)

    def store_lots(self) -> None:
        """Append pending journal batches to the lot table."""
        for batch in self.batches_after(self._is_stored):
            self._books.own_copy("lots").append(
                self.lots(batch).select(*LOTS), batch.label
            )

    def last_stored(self) -> int:
        """Return the version number of the latest batch stored in the lot table, or 0 if none."""
        return next(
            (batch.number for batch in self._batches() if self._is_stored(batch)), 0
        )

    def batches_after(self, is_processed: Callable[[Version], bool]) -> list[Version]:
        """Return the batches after the latest processed batch, oldest first."""
        return list(takewhile(lambda batch: not is_processed(batch), self._batches()))[
            ::-1
        ]

    def lots(self, batch: Version) -> DataFrame:
        return self._table.written(batch.label)

    def _batches(self) -> Iterator[Version]:
        return (
            version
            for version in self._table.history()
            if version.label != COMPACTION_LABEL
        )

    def _is_stored(self, batch: Version) -> bool:
        return batch.label.startswith(_MERGED_PREFIX) or self._books.output("lots").has(
            batch.label
        )
