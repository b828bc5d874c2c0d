"""Resolve client numbers to clients and sale days to dates.

A lot references its seller and buyer by client numbers that are only valid for that day, so they
must be resolved through the day's registrations. All ids returned by this module are normalised.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, lower, regexp_replace, trim

from lotledger.functions.ids import normalise_key_columns
from lotledger.functions.money import sum_amounts
from lotledger.sources.books import LedgerTables


def read_clients(tables: LedgerTables) -> DataFrame:
    return normalise_key_columns(tables["yard_clients"], "client_id")


def read_agents(tables: LedgerTables) -> DataFrame:
    return normalise_key_columns(tables["agents"], "agent_id")


def read_sessions(tables: LedgerTables) -> DataFrame:
    return normalise_key_columns(tables["sale_sessions"], "session_id")


def read_registrations(tables: LedgerTables) -> DataFrame:
    return normalise_key_columns(tables["registrations"], "client_id")


def get_known_registrations(tables: LedgerTables) -> DataFrame:
    """Return the registrations of known clients, with their ``full_name``."""
    return read_registrations(tables).join(read_clients(tables), "client_id")


def flag_known_registrations(tables: LedgerTables) -> DataFrame:
    """Return all registrations, with ``on_file`` true if the client is in the client table."""
    clients = read_clients(tables).select("client_id", lit(True).alias("on_file"))
    return (
        read_registrations(tables)
        .join(clients, "client_id", "left")
        .fillna({"on_file": False})
    )


def get_normalized_names(tables: LedgerTables) -> DataFrame:
    """Return non-empty client names as ``id`` and ``text``, lowercased and without extra spaces."""
    name = regexp_replace(trim(lower("full_name")), " +", " ")
    return (
        read_clients(tables)
        .select("client_id", name)
        .toDF("id", "text")
        .filter(col("text") != "")
    )


def get_attendances(tables: LedgerTables) -> DataFrame:
    """Return registrations with a non-null ``client_id``, known or not, and their ``sale_date``."""
    return with_sale_date(
        read_registrations(tables).filter(col("client_id").isNotNull()), tables
    )


def get_sold_lots(tables: LedgerTables) -> DataFrame:
    """Return lots with a non-null price, as stored. The passed-in flag is ignored."""
    return tables["lots"].filter(col("lot_price").isNotNull())


def get_unit_priced_lots(tables: LedgerTables) -> DataFrame:
    """Return dated lots with a positive unit price, booked or not, with ``breed`` normalised."""
    priced_lots = tables["lots"].filter(col("unit_price") > 0)
    return with_sale_date(normalise_key_columns(priced_lots, "breed"), tables)


def with_sale_date(
    df: DataFrame, tables: LedgerTables, how: str = "inner"
) -> DataFrame:
    """Add ``sale_date`` by joining on ``day_id``. By default, rows without a date are dropped."""
    return df.join(
        tables["sale_days"].filter(col("sale_date").isNotNull()), "day_id", how
    )


def with_party(
    df: DataFrame, tables: LedgerTables, role: str, how: str = "inner"
) -> DataFrame:
    """Add ``seller_id`` or ``buyer_id`` by looking up the role's client number for that day.

    The client need not exist in the client table. By default, unmatched rows are dropped.
    """
    registrations = read_registrations(tables).filter(col("client_id").isNotNull())
    return _join_by_role(df, registrations, role, how)


def with_party_and_date(df: DataFrame, tables: LedgerTables, role: str) -> DataFrame:
    """Add the role's client id and ``sale_date`` in one join, dropping rows that lack either."""
    return _join_by_role(df, get_attendances(tables), role, "inner")


def aggregate_trades(lots: DataFrame, tables: LedgerTables) -> DataFrame:
    """Aggregate daily ``lots`` and ``turnover`` per client number pair, excluding self-trades."""
    by_number_pair = lots.groupBy("day_id", "seller_no", "buyer_no").agg(
        count("*").alias("lots"), sum_amounts("lot_price").alias("turnover")
    )
    trades = with_party(with_party(by_number_pair, tables, "seller"), tables, "buyer")
    return trades.filter(col("seller_id") != col("buyer_id")).select(
        "day_id", "seller_id", "buyer_id", "lots", "turnover"
    )


def _join_by_role(
    df: DataFrame, registrations: DataFrame, role: str, how: str
) -> DataFrame:
    lookup = registrations.withColumnsRenamed(
        {"client_no": f"{role}_no", "client_id": f"{role}_id"}
    )
    return df.join(lookup, ["day_id", f"{role}_no"], how)
