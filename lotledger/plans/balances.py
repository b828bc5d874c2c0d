"""Sold and bought balances per registration and per client.

A sale is posted to its seller and to its buyer independently. A balance is null until its first
posting. Registrations whose client is missing from the client table receive no postings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from lotledger.functions.ids import normalise_key_columns
from lotledger.functions.money import sum_amounts
from lotledger.operators.changes import conform_to_schema
from lotledger.plans.parties import (
    flag_known_registrations,
    read_clients,
    read_registrations,
)
from lotledger.schemas import MONEY, REGISTRATION_KEY
from lotledger.sources.books import LedgerTables

BALANCE_COLUMNS = ("sold", "bought")
TOTAL_COLUMNS = ("total_sold", "total_bought")

ACCOUNT_KEY = {
    "level": "string",
    "day_id": "bigint",
    "client_no": "bigint",
    "client_id": "string",
}


def aggregate_by_client_no(lots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate sold and bought amounts and lot counts per day, client number and ``by`` columns.

    Both sides are computed with one scan and one shuffle, before any join.
    """
    unpivoted = lots.filter(col("lot_price").isNotNull()).unpivot(
        ["day_id", "lot_price", *by], ["seller_no", "buyer_no"], "role", "client_no"
    )
    sold = when(col("role") == "seller_no", col("lot_price"))
    bought = when(col("role") == "buyer_no", col("lot_price"))
    return unpivoted.groupBy(*REGISTRATION_KEY, *by).agg(
        sum_amounts(sold).alias("sold"),
        sum_amounts(bought).alias("bought"),
        count(sold).alias("lots_sold"),
        count(bought).alias("lots_bought"),
    )


def build_postings(lots: DataFrame, tables: LedgerTables) -> DataFrame:
    """Return the balance deltas and ``client_id`` for each registration affected by ``lots``."""
    registrations = normalise_key_columns(
        tables.near("registrations", lots), "client_id"
    )
    deltas = aggregate_by_client_no(lots).join(registrations, REGISTRATION_KEY)
    clients = normalise_key_columns(tables.near("yard_clients", deltas), "client_id")
    return deltas.join(clients, "client_id").select(
        *REGISTRATION_KEY, *clients.columns, *BALANCE_COLUMNS
    )


def aggregate_by_client(
    by_registration: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Roll up registration amounts to ``total_sold`` and ``total_bought`` per client."""
    totals = (
        sum_amounts(side).alias(total)
        for side, total in zip(BALANCE_COLUMNS, TOTAL_COLUMNS)
    )
    return by_registration.groupBy("client_id", *by).agg(*totals)


def compute_registration_balances(lots: DataFrame, tables: LedgerTables) -> DataFrame:
    """Return every registration with its ``sold`` and ``bought`` balances."""
    joined = flag_known_registrations(tables).join(
        aggregate_by_client_no(lots), REGISTRATION_KEY, "left"
    )
    balances = (when(col("on_file"), col(side)).alias(side) for side in BALANCE_COLUMNS)
    return joined.select(*REGISTRATION_KEY, "client_id", *balances)


def compute_client_balances(
    by_registration: DataFrame, tables: LedgerTables
) -> DataFrame:
    """Return every known client with balances summed across their registrations."""
    return read_clients(tables).join(
        aggregate_by_client(by_registration), "client_id", "left"
    )


def compute_client_totals(
    lots: DataFrame,
    tables: LedgerTables,
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum the ``amounts`` expressions (over ``sold``, ``bought``, ``by``) for each known client."""
    by_registration = aggregate_by_client_no(lots, by).join(
        read_registrations(tables), REGISTRATION_KEY
    )
    sums = (sum_amounts(amount).alias(name) for name, amount in amounts.items())
    return read_clients(tables).join(
        by_registration.groupBy("client_id").agg(*sums), "client_id", "left"
    )


def union_account_levels(by_registration: DataFrame, by_client: DataFrame) -> DataFrame:
    """Union registration and client accounts, with nulls in columns that don't apply to a level."""
    schema = (
        ACCOUNT_KEY | dict.fromkeys(BALANCE_COLUMNS, MONEY) | {"attended": "bigint"}
    )
    registrations = by_registration.drop("client_id").withColumn(
        "level", lit("registration")
    )
    clients = normalise_key_columns(by_client, "client_id").withColumn(
        "level", lit("client")
    )
    clients = clients.withColumnsRenamed(dict(zip(TOTAL_COLUMNS, BALANCE_COLUMNS)))
    return conform_to_schema(registrations, schema).union(
        conform_to_schema(clients, schema)
    )
