"""Read ledger tables from an input directory and write job output to a separate one."""

import hashlib
from collections.abc import Iterable, Sequence
from copy import copy
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from lotledger.schemas import STORED_LOT_KEY, TABLE_SCHEMAS, to_ddl
from lotledger.session import run_concurrently
from lotledger.sources.files import Location
from lotledger.sources.scratch import create_scratch_dir
from lotledger.sources.tables import COMPACTION_LABEL, Partitioning, VersionedTable

# Commit label for a table's initial load.
OPENING_LABEL = "opening"

# Tables that small batches do lookups against. Each maps to its partition key, used when the table
# is large, and the input table used to estimate its size.
_PARTITION_SPECS = {
    "lots": (STORED_LOT_KEY[0], "lots"),
    "registrations": ("day_id", "registrations"),
    "sale_days": ("day_id", "sale_days"),
    "yard_clients": ("upper(rtrim(client_id))", "yard_clients"),
    "stored_balances": ("day_id", "registrations"),
    "stored_totals": ("client_id", "yard_clients"),
    "last_changes_to_lots": ("session_id", "lot_changes"),
    "last_changes_to_registrations": ("day_id", "registration_changes"),
    "live_lot_states": ("session_id", "lot_changes"),
    "live_registration_changes": ("day_id", "registration_changes"),
    "live_visits": ("principal", "access_log"),
}


class SchemaMismatch(ValueError):
    """Raised when a table's columns or types differ from its declared schema."""


class CountMismatch(RuntimeError):
    """Raised when a job's output row counts don't reconcile with its input."""


class LedgerTables:
    """Lazy reader for the raw tables in ``data_dir``, using their declared schemas.

    Reads the versioned table ``<name>`` if a job has written one. Otherwise falls back to the
    source file or directory ``<name>.parquet``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._stand_ins: dict[str, DataFrame] = {}
        self._delivered: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.near(name, None)

    def near(self, name: str, batch: DataFrame | None) -> DataFrame:
        """Read a table, pruning to the partitions that match the batch's keys where possible."""
        if name in self._stand_ins:
            return self._stand_ins[name]
        if not (table := self.written(name)).exists():
            return self.delivered(name)
        return table.read(near=batch).select(*TABLE_SCHEMAS[name])

    def with_tables(self, **overrides: DataFrame) -> Self:
        """Return a copy in which the given DataFrames override stored tables of the same name."""
        ledger = copy(self)
        ledger._stand_ins = self._stand_ins | overrides
        return ledger

    def path(self, name: str) -> str:
        """Return the path of a table's source Parquet data."""
        return f"{self.data_dir}/{name}.parquet"

    def delivered(self, name: str) -> DataFrame:
        """Read a table's source files. They are listed once, so every use sees the same rows."""
        if name not in self._delivered:
            reader = self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
            self._delivered.setdefault(name, reader.parquet(self.path(name)))
        return self._delivered[name]

    def check(self, *names: str) -> None:
        """Raise ``SchemaMismatch`` unless the source files exactly match their declared schemas."""
        run_concurrently(self.spark, *(partial(self._check, name) for name in names))

    def written(self, name: str) -> VersionedTable:
        """Return the versioned table, which exists only if a job has written it."""
        return self._table(self.data_dir, name)

    def _table(self, base_dir: str, name: str) -> VersionedTable:
        partitioning = None
        if name in _PARTITION_SPECS:
            partition_key, sizing_table = _PARTITION_SPECS[name]
            partitioning = Partitioning(
                partition_key, partial(self._input_bytes, sizing_table)
            )
        return VersionedTable(self.spark, f"{base_dir}/{name}", partitioning)

    def _input_bytes(self, name: str) -> int:
        paths = (self.path(name), f"{self.data_dir}/{name}")
        return max(Location(self.spark, path).size() for path in paths)

    def _check(self, name: str) -> None:
        if self.written(name).exists():
            return
        source_df = self.spark.read.parquet(self.path(name), mergeSchema=True)
        expected = TABLE_SCHEMAS[name]
        actual = dict(source_df.dtypes)
        mismatches = [
            f"{column} is {actual.get(column, 'absent')}, not {expected.get(column, 'absent')}"
            for column in expected | actual
            if actual.get(column) != expected.get(column)
        ]
        if mismatches:
            raise SchemaMismatch(f"table {name}: {'; '.join(mismatches)}")


class WritableLedgerTables(LedgerTables):
    """Ledger tables that a job can update. Writes go to ``out_dir``, never to the input.

    Tables already in ``out_dir`` take precedence on read, so jobs that share the directory see each
    other's output. Without ``out_dir``, the job is a dry run in a scratch directory.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None):
        super().__init__(spark, data_dir)
        self.out_dir = out_dir or create_scratch_dir(spark)
        self._outputs: dict[str, VersionedTable] = {}

    def output(self, name: str) -> VersionedTable:
        """Return a table in the output directory. It may not exist yet."""
        if name not in self._outputs:
            self._outputs.setdefault(name, self._table(self.out_dir, name))
        return self._outputs[name]

    def has_written(self, label: str) -> bool:
        """Return whether any output table accessed so far has a commit with this label."""
        return any(table.has(label) for table in self._outputs.values())

    def own_copy(self, name: str) -> VersionedTable:
        """Return an output table, seeding it from the input once. Later runs only add to it."""
        table = self.output(name)
        if not table.exists():
            table.replace(self[name], OPENING_LABEL)
        return table

    def publish(self, label: str = "", /, **tables: DataFrame) -> dict[str, DataFrame]:
        """Refresh derived tables concurrently and return their stored contents by name."""
        writes = (
            partial(self.output(name).refresh, df, label) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def run_label(
        self, job: str, pending_tables: Iterable[str], *parameters: object
    ) -> str:
        """Build an idempotency label from the job's pending input files and parameters."""
        fingerprints = [
            Location(self.spark, self.path(name)).stamp() for name in pending_tables
        ]
        digest = hashlib.sha256(repr((fingerprints, parameters)).encode()).hexdigest()
        return f"{job}-{digest[:16]}"

    def state_label(self, job: str, tables: Sequence[str], *parameters: object) -> str:
        """Build a label for derived output that changes whenever an upstream table changes."""
        latest_versions = {name: self.written(name).newest() for name in tables}
        unversioned_tables = [name for name in tables if not latest_versions[name]]
        return self.run_label(job, unversioned_tables, latest_versions, *parameters)

    def decision_label(self, label: str, *tables: str) -> str:
        """Build a label for a run's planned changes to these tables.

        The run's own commits don't affect the label, so a resumed run applies its original plan.
        An intervening commit from another run changes the label, so the plan is recomputed.
        """
        latest_versions = []
        for name in tables:
            history = self.output(name).history(before=label)
            latest_versions.append(
                next(
                    (
                        commit.number
                        for commit in history
                        if commit.label not in (OPENING_LABEL, COMPACTION_LABEL)
                    ),
                    0,
                )
            )
        return f"{label}-after{sum(latest_versions)}"

    def written(self, name: str) -> VersionedTable:
        return (
            self.output(name) if self.output(name).exists() else super().written(name)
        )
