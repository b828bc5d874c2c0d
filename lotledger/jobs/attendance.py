"""Store attendance counts per client and refresh them incrementally from registration changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from lotledger.functions.dates import trailing_year
from lotledger.functions.ids import normalise_key_columns
from lotledger.jobs.ledger import Ledger
from lotledger.operators.joins import semi_join
from lotledger.period import resolve_as_of
from lotledger.plans.feeds import merged_registrations
from lotledger.plans.parties import read_registrations
from lotledger.schemas import REGISTRATION_KEY
from lotledger.sources.books import WritableLedgerTables


def attendance_trailing_year(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write each client's registration count for the trailing year to ``stored_totals``.

    The year ends at ``as_of``, which defaults to the current time.
    """
    ledger = Ledger(WritableLedgerTables(spark, data_dir, out_dir))
    return ledger.count_attendance(resolve_as_of(spark, as_of)).select(
        "client_id", "attended"
    )


def attendance_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    stored_as_of: datetime | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Recompute attendance only for clients affected by registration changes.

    If ``stored_totals`` has no counts yet, they are initialised as of ``stored_as_of``. A change
    affects both the client it references and the previous holder of the client number, even if it
    is a no-op. Run this before merging the changes into the registrations, because the merge
    overwrites the previous holder.
    """
    tables = WritableLedgerTables(spark, data_dir, out_dir)
    as_of = resolve_as_of(spark, as_of)
    ledger = Ledger(tables)
    if not ledger.has_attendance():
        ledger.count_attendance(stored_as_of or as_of)

    label = tables.run_label(
        "attendance_refresh", ["registration_changes"], trailing_year(as_of)
    )
    changes = normalise_key_columns(tables["registration_changes"], "client_id")
    previous_holders = semi_join(read_registrations(tables), changes, REGISTRATION_KEY)
    affected_clients = changes.select("client_id").union(
        previous_holders.select("client_id")
    )
    updated_tables = tables.with_tables(registrations=merged_registrations(tables))
    recomputed = ledger.recount(affected_clients, updated_tables, as_of, label).select(
        "client_id", "attended"
    )

    stored = ledger.people.read(before=label).select(
        "client_id", col("attended").alias("stored")
    )
    return stored.join(recomputed, "client_id", "left").select(
        *stored.columns,
        col("attended").isNotNull().alias("touched"),
        coalesce("attended", "stored").alias("attended"),
    )
