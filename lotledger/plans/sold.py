"""The sold-lot report: a year's sales with buyer, seller, agent and auctioneer names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotledger.functions.dates import in_year
from lotledger.functions.ids import SPECIES, normalise_key_columns
from lotledger.plans.parties import (
    read_agents,
    get_known_registrations,
    read_sessions,
    get_sold_lots,
)
from lotledger.sources.books import LedgerTables

REPORT_COLUMNS = [
    "breed",
    "quantity",
    "lot_price",
    "buyer",
    "seller",
    "agent",
    "auctioneer",
]


def build_sold_report(
    tables: LedgerTables,
    year: int,
    species: Sequence[str] = SPECIES,
    *,
    seller_is_buyer: bool = False,
) -> DataFrame:
    """Return one row per lot sold in the year's sessions, with ``species`` as the first column.

    Lots with any unresolved party are dropped. ``seller_is_buyer`` copies the buyer into the
    seller column to match legacy reports.
    """
    days = tables["sale_days"].filter(in_year(col("sale_date"), year))
    sessions = read_sessions(tables).join(days, "day_id", "left_semi")
    lots = (
        normalise_key_columns(
            get_sold_lots(tables), "session_id", "agent_id", "auctioneer_id"
        )
        .filter(col("species").isin(*species))
        .join(sessions, ["session_id", "species"], "left_semi")
    )

    # Filter by year first and join agent names last to reduce shuffle size.
    client_names = get_known_registrations(tables).select(
        "day_id", "client_no", "full_name"
    )
    for role in ("buyer",) if seller_is_buyer else ("buyer", "seller"):
        lots = lots.join(
            client_names.toDF("day_id", f"{role}_no", role), ["day_id", f"{role}_no"]
        )
    if seller_is_buyer:
        lots = lots.withColumn("seller", col("buyer"))
    for role in ("agent", "auctioneer"):
        lots = lots.join(read_agents(tables).toDF(f"{role}_id", role), f"{role}_id")
    return lots.select("species", *REPORT_COLUMNS)
