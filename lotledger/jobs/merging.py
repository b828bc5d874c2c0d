"""Merge duplicate client records."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from lotledger.functions.ids import normalise_key
from lotledger.functions.money import sum_amounts
from lotledger.jobs.ledger import CLIENT_ACCOUNTS, Ledger, OpeningBalanceMode
from lotledger.operators.changes import update_where
from lotledger.operators.graphs import connected_components
from lotledger.operators.similarity import links_within_one_edit
from lotledger.period import resolve_as_of
from lotledger.plans.attendance import with_attendance
from lotledger.plans.balances import TOTAL_COLUMNS
from lotledger.plans.parties import (
    read_clients,
    get_normalized_names,
    read_registrations,
)
from lotledger.session import run_concurrently
from lotledger.sources.books import WritableLedgerTables
from lotledger.sources.scratch import checkpoint

_MERGES_SCHEMA = "absorbed_id string, survivor_id string"


def merge_duplicate_clients(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Merge clients linked transitively by exact or fuzzy name matches, keeping the smallest id.

    ``client_merges`` maps every id ever merged to its survivor. It is written first and drives the
    updates to clients, registrations and the ledger, so reruns are idempotent. Returns each
    survivor with its group's member count, registration count, totals and recomputed attendance.
    """
    books = WritableLedgerTables(spark, data_dir, out_dir)
    as_of = resolve_as_of(spark, as_of)
    ledger = Ledger(books)
    merges_table = books.output("client_merges")
    _, mapping = run_concurrently(
        spark,
        partial(ledger.open, OpeningBalanceMode.STORED),
        partial(_build_survivor_mapping, books),
    )
    ledger.post_journal()
    merges = merges_table.replace(mapping)

    books.output("yard_clients").replace(
        exclude_merged_clients(books["yard_clients"], books)
    )
    stored = books.written("registrations")
    registrations = stored.read() if stored.exists() else books["registrations"]
    run_concurrently(
        spark,
        partial(
            books.output("registrations").replace,
            _remap_to_survivors(registrations, merges),
        ),
        partial(
            ledger.numbers.replace, _remap_to_survivors(ledger.numbers.read(), merges)
        ),
    )
    by_survivor = _remap_to_survivors(ledger.people.read(), merges).groupBy("client_id")
    totals = by_survivor.agg(*(sum_amounts(name).alias(name) for name in TOTAL_COLUMNS))
    accounts = with_attendance(
        read_clients(books).join(totals, "client_id", "full"), books, as_of
    )
    return _summarise_merges(
        ledger.people.replace(accounts.select(*CLIENT_ACCOUNTS)), merges, books
    )


def exclude_merged_clients(
    yard_clients: DataFrame, books: WritableLedgerTables
) -> DataFrame:
    """Filter out clients that the ``client_merges`` output table maps to another client."""
    merges = books.output("client_merges").read_or_empty(_MERGES_SCHEMA)
    return yard_clients.join(
        merges, normalise_key("client_id") == col("absorbed_id"), "left_anti"
    )


def _build_survivor_mapping(books: WritableLedgerTables) -> DataFrame:
    """Map each duplicate id to its survivor, using current name matches and all previous merges."""
    previous_merges = books.output("client_merges").read_or_empty(_MERGES_SCHEMA)
    edges = checkpoint(
        links_within_one_edit(get_normalized_names(books)).union(previous_merges)
    )
    components = connected_components(edges).toDF("absorbed_id", "survivor_id")
    return components.filter(col("absorbed_id") != col("survivor_id"))


def _remap_to_survivors(df: DataFrame, merges: DataFrame) -> DataFrame:
    joined = df.join(merges, normalise_key("client_id") == col("absorbed_id"), "left")
    survivor_id = col("survivor_id")
    return update_where(joined, survivor_id.isNotNull(), {"client_id": survivor_id})[
        df.columns
    ]


def _summarise_merges(
    accounts: DataFrame, merges: DataFrame, books: WritableLedgerTables
) -> DataFrame:
    duplicate_counts = merges.groupBy(col("survivor_id").alias("client_id")).count()
    registration_counts = (
        read_registrations(books)
        .groupBy("client_id")
        .agg(count("*").alias("registrations"))
    )
    return (
        accounts.join(read_clients(books), "client_id", "left_semi")
        .join(duplicate_counts, "client_id", "left")
        .join(registration_counts, "client_id", "left")
        .fillna(0, ["count", "registrations"])
        .withColumn("members", col("count") + 1)
        .select(
            "client_id",
            "full_name",
            "members",
            "registrations",
            *TOTAL_COLUMNS,
            "attended",
        )
    )
