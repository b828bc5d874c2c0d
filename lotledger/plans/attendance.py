"""Attendance: a client's registration count over the trailing year."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lotledger.functions.dates import trailing_year
from lotledger.operators.joins import semi_join
from lotledger.plans.parties import get_attendances, read_registrations
from lotledger.sources.books import LedgerTables


def get_recent_attendances(tables: LedgerTables, as_of: datetime) -> DataFrame:
    """Return the registrations in the trailing year ending at ``as_of``."""
    return get_attendances(tables).filter(
        col("sale_date").between(*trailing_year(as_of))
    )


def with_attendance(
    clients: DataFrame, tables: LedgerTables, as_of: datetime
) -> DataFrame:
    """Add an ``attended`` count to each client, defaulting to 0."""
    counts = get_recent_attendances(tables, as_of).groupBy("client_id").count()
    joined = clients.join(counts.toDF("client_id", "attended"), "client_id", "left")
    return joined.fillna({"attended": 0})


def recount(clients: DataFrame, tables: LedgerTables, as_of: datetime) -> DataFrame:
    """Recompute ``attended`` for a small set of clients, aggregating only their registrations."""
    registrations = semi_join(read_registrations(tables), clients, ["client_id"])
    return with_attendance(
        clients.drop("attended"), tables.with_tables(registrations=registrations), as_of
    )
