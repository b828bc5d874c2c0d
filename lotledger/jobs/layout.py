"""Maintain a copy of the lot table clustered by key, for fast point lookups.

Rows are sorted by session and lot number, so each file holds one key range. Lookups prune files
using a small table of those ranges, and Parquet's own statistics skip pages within each file.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from lotledger.functions.ids import parse_number, normalise_key, normalise_key_columns
from lotledger.functions.money import sum_amounts
from lotledger.schemas import LOT_KEY
from lotledger.session import run_concurrently
from lotledger.sources.books import OPENING_LABEL, CountMismatch, WritableLedgerTables
from lotledger.sources.tables import Version


def clustered_write(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild ``clustered_lots``, partitioned by species and key-sorted; return session totals."""
    books = WritableLedgerTables(spark, data_dir, out_dir)
    lots, _ = _ensure_sorted_layout(books, [*_get_lot_states(books)][-1])
    return lots.groupBy("species", "session_id").agg(
        count("*").alias("lots"),
        F.min("lot_no").alias("first_lot"),
        F.max("lot_no").alias("last_lot"),
        sum_amounts("lot_price").alias("total_price"),
    )


def lot_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[tuple[str, str]],
    out_dir: str | None = None,
) -> DataFrame:
    """Look up lots in ``clustered_lots`` by session ID and lot number, both given as strings.

    Inserts, updates and deletes made since the layout in ``out_dir`` was written are replayed on
    read. The layout is built only if it is missing or the whole lot table was overwritten.
    """
    books = WritableLedgerTables(spark, data_dir, out_dir)
    snapshots = _get_lot_states(books)
    layout_version = books.output("clustered_lots").newest()
    label = (
        layout_version.label
        if layout_version and layout_version.label in snapshots
        else [*snapshots][-1]
    )
    lots, key_ranges = _ensure_sorted_layout(books, label)
    # Normalise only the arguments, not the columns, so the predicates below can be pushed down.
    lookup_keys = [
        (normalise_key(lit(session)), lit(parse_number(number)).cast("bigint"))
        for session, number in keys
    ]
    in_key_range = _any_of(
        struct(*key).between(col("first"), col("last")) for key in lookup_keys
    )
    # Each key falls within the range of at most one file per species.
    candidate_files = [
        row.file_name for row in key_ranges.filter(in_key_range).collect()
    ]
    session_id, lot_no = map(col, LOT_KEY)
    matches_key = _any_of(
        (session_id == session) & (lot_no == number) for session, number in lookup_keys
    )
    matched_lots = lots.filter(
        col("_metadata.file_name").isin(candidate_files) & matches_key
    )
    if not snapshots[label]:
        return matched_lots
    current_lots = books.written("lots").replay(matched_lots, snapshots[label])
    return normalise_key_columns(current_lots, "session_id").filter(matches_key)


def _get_lot_states(books: WritableLedgerTables) -> dict[str, list[Version]]:
    """Map the label of each snapshot that the lots can be rebuilt from to the versions after it.

    The current snapshot comes last.
    """
    table = books.written("lots")
    live_versions = table.live_versions()
    snapshots = {}
    if not live_versions or live_versions[0].label == OPENING_LABEL:
        snapshots[books.run_label("layout", ["lots"])] = live_versions[1:]
    for applied_count, version in enumerate(live_versions, 1):
        snapshots[books.run_label("layout", [], table.path, version)] = live_versions[
            applied_count:
        ]
    return snapshots


def _ensure_sorted_layout(
    books: WritableLedgerTables, label: str
) -> tuple[DataFrame, DataFrame]:
    """Return the clustered lots and per-file key ranges, writing them unless they have this label.

    Key ranges don't overlap within a species, so all duplicates of a lot are in the same file.
    """
    lots = books["lots"]

    def verify_row_count(written_lots: DataFrame) -> None:
        source_count, written_count = run_concurrently(
            books.spark, lots.count, written_lots.count
        )
        if written_count != source_count:
            raise CountMismatch(f"read {source_count} lots but wrote {written_count}")

    sort_columns = ["species", *LOT_KEY]
    partitioned_lots = normalise_key_columns(lots, "session_id").repartitionByRange(
        *sort_columns
    )
    clustered_lots = books.output("clustered_lots").refresh(
        partitioned_lots.sortWithinPartitions(*sort_columns),
        label,
        partition_by=["species"],
        verify=verify_row_count,
    )
    key = struct(*LOT_KEY)
    key_ranges = clustered_lots.groupBy("species", "_metadata.file_name").agg(
        F.min(key).alias("first"), F.max(key).alias("last")
    )
    return clustered_lots, books.output("clustered_lot_ranges").refresh(
        key_ranges, label
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
