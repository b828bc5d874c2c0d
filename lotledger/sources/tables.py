"""Versioned tables that support safe updates on top of immutable Parquet files.

Each write goes to a new numbered directory and becomes visible only once its commit file exists.
Partial writes are therefore never read, and existing data is never overwritten or deleted.
A table supports only one writer at a time.
"""

import json
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract, xxhash64
from pyspark.sql.types import StructType

from lotledger.operators.changes import delete_where, is_true
from lotledger.operators.joins import (
    exceeds_broadcast_limit,
    max_broadcast_keys,
    anti_join,
)
from lotledger.session import defaulting
from lotledger.sources.files import Location

logger = logging.getLogger(__name__)

COMMIT_FILE = "_commit.json"

# After this many appends and upserts, they are compacted into one version with this label.
MAX_INCREMENTS = 16
COMPACTION_LABEL = "fold"

# An upsert row with this column set to true deletes the rows with its key and is not inserted.
TOMBSTONE_COLUMN = "_gone"

# Spark config key for the target partition size, and its default.
PARTITION_BYTES = "spark.lotledger.partitionBytes"
_DEFAULT_PARTITION_BYTES = 256 << 20
_MAX_PARTITIONS = 1 << 14

# A task writes up to this many partitions concurrently, which avoids a shuffle and a sort.
# With more partitions, the rows are rebalanced first to avoid small files.
_OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32

# Validates rows that are written but not yet committed, and raises to abort the commit.
Check = Callable[[DataFrame], None]

_VERSION_DIR_PATTERN = re.compile(r"([0-9]+)-(full|append|upsert|folded)-([^/]*)")


class ConcurrentWrite(RuntimeError):
    """Another job has written to a table since this one opened it."""


@dataclass(frozen=True, order=True)
class Version:
    """A single write: a ``full`` snapshot, an ``append``, or an ``upsert`` by key.

    A ``folded`` version compacts all appends and upserts since the last full snapshot.
    """

    number: int
    kind: str
    label: str

    @property
    def folder_name(self) -> str:
        return f"{self.number:06d}-{self.kind}-{self.label}"


@dataclass(frozen=True)
class Partitioning:
    """Hash partitioning for a large table: a SQL key expression and an initial size estimate."""

    key: str
    expected_bytes: Callable[[], int]

    def partition(self, num_partitions: int) -> Column:
        return pmod(xxhash64(F.expr(self.key)), lit(num_partitions))


@dataclass(frozen=True)
class _Commit:
    schema: StructType
    key: list[str]
    partitions: int = 1


class VersionedTable:
    """A table stored as a sequence of committed versions.

    A write may have a label that identifies its run or batch. A write whose label is already
    committed is skipped, which makes reruns idempotent. Every write returns the rows stored in
    its version.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ):
        self.spark = spark
        self.path = path
        self._partitioning = partitioning
        self._begun = self._list_versions()
        self._commits: dict[Version, _Commit | None] = {}
        self._many: dict[tuple[Version, ...], bool] = {}

    def exists(self, before: str = "") -> bool:
        return any(self.history(before))

    def has(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return self._labelled(label) is not None

    def history(self, before: str = "", labelled: str = "") -> Iterator[Version]:
        """Return the committed versions with the label prefix ``labelled``, newest first.

        If a version is labelled ``before``, only earlier versions are included.
        """
        cutoff = self._labelled(before)
        earlier = (
            version
            for version in self._begun[::-1]
            if cutoff is None or version < cutoff
        )
        return (v for v in earlier if v.label.startswith(labelled) and self._commit(v))

    def newest(self) -> Version | None:
        return next(self.history(), None)

    def live_versions(self, before: str = "") -> list[Version]:
        """Return the latest full snapshot and the increments to apply to it, oldest first."""
        live = []
        for version in self.history(before):
            if version.kind == "full":
                return [version, *live]
            if not live or live[0].kind != "folded":
                live.insert(0, version)
        return []

    def folder(self, version: Version) -> str:
        return f"{self.path}/{version.folder_name}"

    def read(self, before: str = "", near: DataFrame | None = None) -> DataFrame:
        """Read the current table, or its state prior to the version labelled ``before``.

        If ``near`` is given, prune the scan to the partitions that its rows hash to.
        """
        live = self.live_versions(before)
        if not live:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        base, *increments = live
        schema = self._commit(live[-1]).schema
        num_partitions = max(self._commit(version).partitions for version in live)
        if near is None or self._partitioning is None or num_partitions == 1:
            return self.replay(self._scan([base], schema), increments)
        partition_col = self._partitioning.partition(num_partitions)
        partition_ids = [
            row[0] for row in near.select(partition_col).distinct().collect()
        ]
        rows = self.replay(
            self._scan([base], schema, partition_ids), increments, partition_ids
        )
        return rows.filter(partition_col.isin(partition_ids))

    def read_or_empty(
        self, schema: StructType | str, before: str = "", near: DataFrame | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if nothing had been committed yet."""
        return self.read(before, near) if self.exists(before) else self._empty(schema)

    def replay(
        self,
        rows: DataFrame,
        increments: Sequence[Version],
        partition_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Apply the given appends and upserts to rows read from an earlier version."""
        if not increments:
            return rows
        key = self._key(increments)
        changes = self._net_changes(increments, rows.schema, partition_ids)
        if key:
            key_cols = [F.expr(expr) for expr in key]
            all_changes = self._flagged(increments, rows.schema, partition_ids)
            replaced_keys = all_changes.filter(is_true(F.col("_replaces"))).select(
                *key_cols
            )
            rows = anti_join(
                rows, key_cols, replaced_keys, many=self._replace_many(increments)
            )
        return rows.union(
            delete_where(changes, F.col(TOMBSTONE_COLUMN)).select(*rows.columns)
        )

    def written(self, label: str) -> DataFrame:
        """Return the rows stored in the version with this label."""
        version = self._labelled(label)
        if version is None:
            raise FileNotFoundError(f"{self.path} has no write labelled {label!r}")
        return self._scan([version], self._commit(version).schema)

    def replace(
        self, rows: DataFrame, label: str = "", *, verify: Check | None = None
    ) -> DataFrame:
        """Replace the table's contents with the given rows."""
        if self.has(label):
            return self.written(label)
        return self._write(rows, "full", label, verify=verify)

    def append(self, rows: DataFrame, label: str = "") -> DataFrame:
        """Append rows without modifying existing ones."""
        if self.has(label) or not self.exists():
            return self.replace(rows, label)
        self._fold_if_due()
        return self._write(rows, "append", label)

    def upsert(self, rows: DataFrame, key: Sequence[str], label: str = "") -> DataFrame:
        """Upsert rows, replacing all existing rows with the same key. Only ``rows`` are written.

        The key is a list of SQL expressions. An optional ``TOMBSTONE_COLUMN`` marks deletes.
        """
        if TOMBSTONE_COLUMN not in rows.columns:
            rows = rows.withColumn(TOMBSTONE_COLUMN, lit(False))
        if self.has(label) or not self.exists():
            return self.replace(
                delete_where(rows, F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN),
                label,
            )
        self._fold_if_due()
        return self._write(
            rows.withColumn("_replaces", lit(True)), "upsert", label, key=key
        )

    def refresh(
        self,
        rows: DataFrame,
        label: str,
        *,
        partition_by: Sequence[str] = (),
        verify: Check | None = None,
    ) -> DataFrame:
        """Replace a derived table, unless its latest version already has this label."""
        if label and self.exists() and self.newest().label == label:
            return self.written(label)
        return self._write(
            rows, "full", label, partition_by=partition_by, verify=verify
        )

    def _fold_if_due(self) -> None:
        """Compact the increments once they reach ``MAX_INCREMENTS``, to bound merge-on-read cost.

        The full table is rewritten only if the increments are large relative to the base snapshot.
        """
        base, *increments = self.live_versions()
        if len(increments) < MAX_INCREMENTS:
            return
        if 4 * self._bytes(increments) > self._bytes([base]):
            self._write(self.read(), "full", COMPACTION_LABEL)
        else:
            changes = self._net_changes(increments, self._commit(increments[-1]).schema)
            self._write(
                changes.drop("_version"),
                "folded",
                COMPACTION_LABEL,
                key=self._key(increments),
            )

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        label: str,
        *,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        verify: Check | None = None,
    ) -> DataFrame:
        if self._list_versions() != self._begun:
            raise ConcurrentWrite(f"another job is writing to {self.path}")
        commit = _Commit(
            rows.drop(TOMBSTONE_COLUMN, "_replaces").schema,
            list(key),
            self._partitions(kind),
        )
        version = Version(self._begun[-1].number + 1 if self._begun else 1, kind, label)
        self._commits[version] = None
        self._begun.append(version)
        writer_conf = nullcontext()
        if commit.partitions > 1:
            rows = rows.withColumn(
                "_partition", self._partitioning.partition(commit.partitions)
            )
            partition_by = ["_partition"]
            # Spark falls back to sorting as soon as a task reaches the limit, so set it one higher.
            writer_conf = defaulting(
                rows.sparkSession, _OPEN_FILES_CONF, str(_MAX_OPEN_FILES + 1)
            )
        if commit.partitions > _MAX_OPEN_FILES:
            rows = rows.hint("rebalance", "_partition")
        with writer_conf:
            rows.write.partitionBy(*partition_by).parquet(self.folder(version))
        written = self.spark.read.schema(commit.schema).parquet(self.folder(version))
        written = written.select(*commit.schema.names)
        if verify:
            verify(written)
        metadata = vars(commit) | {"schema": commit.schema.jsonValue()}
        self._commit_file(version).create_text(json.dumps(metadata))
        self._commits[version] = commit
        logger.info("committed %s", self.folder(version))
        return written

    def _partitions(self, kind: str) -> int:
        """Return a write's partition count: a power of two, so partitions nest across versions."""
        if self._partitioning is None or kind not in ("full", "folded"):
            return 1
        live = self.live_versions()
        if kind == "full":
            size_bytes = max(self._bytes(live), self._partitioning.expected_bytes())
        else:
            size_bytes = self._bytes(live[1:])
        target_bytes = int(
            self.spark.conf.get(PARTITION_BYTES, None) or _DEFAULT_PARTITION_BYTES
        )
        return min(1 << (size_bytes // target_bytes).bit_length(), _MAX_PARTITIONS)

    def _net_changes(
        self,
        increments: Sequence[Version],
        schema: StructType,
        partition_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        """Return the increments' rows and flags, excluding rows superseded by a later increment."""
        changes = self._flagged(increments, schema, partition_ids)
        if not (key := self._key(increments[1:])):
            return changes
        upsert_keys, same_key = _build_upsert_join(
            self._flagged(increments[1:], schema, partition_ids), key
        )
        if self._replace_many(increments[1:]):
            upsert_keys = upsert_keys.hint("merge")
        return changes.join(
            upsert_keys, [*same_key, F.col("_version") < F.col("_marked")], "left_anti"
        )

    def _replace_many(self, increments: Sequence[Version]) -> bool:
        """Return whether the increments replace too many keys to broadcast.

        The row count is skipped when their files are small enough.
        """
        upserts = tuple(version for version in increments if self._commit(version).key)
        if upserts not in self._many:
            is_small = self._bytes(upserts) <= max_broadcast_keys(self.spark)
            schema = self._commit(upserts[-1]).schema
            self._many[upserts] = not is_small and exceeds_broadcast_limit(
                self._scan(upserts, schema)
            )
        return self._many[upserts]

    def _flagged(
        self,
        increments: Sequence[Version],
        schema: StructType,
        partition_ids: Sequence[int] | None,
    ) -> DataFrame:
        """Read the increments' rows with their tombstone flag, upsert flag and version number."""
        change_schema = (
            StructType([*schema])
            .add(TOMBSTONE_COLUMN, "boolean")
            .add("_replaces", "boolean")
        )
        if not self._folders(increments, partition_ids):
            return self._empty(change_schema.add("_version", "long"))
        path_pattern = rf".*/{_VERSION_DIR_PATTERN.pattern}/"
        version = regexp_extract("_metadata.file_path", path_pattern, 1).cast("bigint")
        return self._scan(increments, change_schema, partition_ids).withColumn(
            "_version", version
        )

    def _scan(
        self,
        versions: Sequence[Version],
        schema: StructType,
        partition_ids: Sequence[int] | None = None,
    ) -> DataFrame:
        if not (folders := self._folders(versions, partition_ids)):
            return self._empty(schema)
        reader = self.spark.read.schema(schema)
        return reader.parquet(*folders, recursiveFileLookup=len(folders) > 1).select(
            *schema.names
        )

    def _folders(
        self, versions: Sequence[Version], partition_ids: Sequence[int] | None
    ) -> list[str]:
        folders = []
        for version in versions:
            folder, num_partitions = (
                self.folder(version),
                self._commit(version).partitions,
            )
            if partition_ids is None or num_partitions == 1:
                folders.append(folder)
                continue
            requested = {
                f"_partition={partition_id % num_partitions}"
                for partition_id in partition_ids
            }
            existing = requested.intersection(
                Location(self.spark, folder).child_names()
            )
            folders += [f"{folder}/{name}" for name in sorted(existing)]
        return folders

    def _list_versions(self) -> list[Version]:
        matches = map(
            _VERSION_DIR_PATTERN.fullmatch,
            Location(self.spark, self.path).child_names(),
        )
        return sorted(
            Version(int(match[1]), match[2], match[3]) for match in matches if match
        )

    def _labelled(self, label: str) -> Version | None:
        matching = (
            version for version in self._begun[::-1] if label and version.label == label
        )
        return next(filter(self._commit, matching), None)

    def _commit(self, version: Version) -> _Commit | None:
        """Lazily load and cache a version's commit metadata. Return None if it is uncommitted."""
        if version not in self._commits:
            file, commit = self._commit_file(version), None
            if file.exists():
                metadata = json.loads(file.read_text())
                commit = _Commit(
                    **metadata | {"schema": StructType.fromJson(metadata["schema"])}
                )
            self._commits[version] = commit
        return self._commits[version]

    def _commit_file(self, version: Version) -> Location:
        return Location(self.spark, f"{self.folder(version)}/{COMMIT_FILE}")

    def _key(self, versions: Sequence[Version]) -> list[str]:
        return next(
            filter(None, (self._commit(version).key for version in versions)), []
        )

    def _bytes(self, versions: Sequence[Version]) -> int:
        return sum(
            Location(self.spark, self.folder(version)).size() for version in versions
        )

    def _empty(self, schema: StructType | str) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)


def _build_upsert_join(
    changes: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, list[Column]]:
    """Return the upserted keys with their versions, and the conditions for joining to them."""
    key_cols = {f"_key{index}": F.expr(expr) for index, expr in enumerate(key)}
    upsert_keys = changes.filter(is_true(F.col("_replaces"))).select(
        F.col("_version").alias("_marked"),
        *(col.alias(name) for name, col in key_cols.items()),
    )
    return upsert_keys, [col == F.col(name) for name, col in key_cols.items()]
