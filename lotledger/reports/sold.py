"""Sold lot reports, and temp views for querying the ledger with SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collate

from lotledger.functions.ids import SPECIES, matches_id
from lotledger.period import REPORT_YEAR
from lotledger.plans.parties import get_sold_lots
from lotledger.plans.sold import build_sold_report
from lotledger.schemas import LEDGER_SCHEMAS
from lotledger.sources.books import LedgerTables

# Ignores case and trailing spaces in comparisons without changing the stored values.
_ID_COLLATION = "UTF8_LCASE_RTRIM"
_TEXT_ID_COLUMNS = {"session_id", "client_id", "agent_id", "auctioneer_id"}


def cattle_sold_report(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the cattle lots sold in a year, with buyer, seller, agent and auctioneer names.

    Creates or replaces the temp view ``cattle_sold_report``.
    """
    return spark.table(
        _define_report_view(LedgerTables(spark, data_dir), "cattle", year)
    )


def sheep_sold_report(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the sheep lots sold in a year, with buyer, seller, agent and auctioneer names.

    Creates or replaces the temp view ``sheep_sold_report``.
    """
    return spark.table(
        _define_report_view(LedgerTables(spark, data_dir), "sheep", year)
    )


def sold_reports_literal(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return both sold reports in their legacy form, which lists the buyer as the seller too.

    Use this to reconcile against legacy printouts. It also keeps lots with an unmatched seller.
    """
    return build_sold_report(LedgerTables(spark, data_dir), year, seller_is_buyer=True)


def session_sold_lots(
    spark: SparkSession, data_dir: str, *, session_ids: Sequence[str]
) -> DataFrame:
    """Return the given sessions' raw sold lots, including unmatched ones, to validate a report."""
    return get_sold_lots(LedgerTables(spark, data_dir)).filter(
        matches_id("session_id", *session_ids)
    )


def ask_books(
    spark: SparkSession, data_dir: str, *, sql: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Run a SQL query against the ledger tables and views."""
    define_views(spark, data_dir, year=year)
    return spark.sql(sql)


def define_views(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> None:
    """Register the ledger tables as temp views whose string ids ignore case and trailing spaces.

    In addition to the six tables, this registers ``cattle_lots``, ``cattle_sessions``,
    ``cattle_sold_report`` and their sheep equivalents.
    """
    ledger = LedgerTables(spark, data_dir)
    for name, columns in LEDGER_SCHEMAS.items():
        collated_ids = {
            column: collate(column, _ID_COLLATION)
            for column in _TEXT_ID_COLUMNS & set(columns)
        }
        ledger[name].withColumns(collated_ids).createOrReplaceTempView(name)
    for species in SPECIES:
        for view, table in (("lots", "lots"), ("sessions", "sale_sessions")):
            species_df = spark.table(table).filter(col("species") == species)
            species_df.createOrReplaceTempView(f"{species}_{view}")
        _define_report_view(ledger, species, year)


def _define_report_view(ledger: LedgerTables, species: str, year: int) -> str:
    view_name = f"{species}_sold_report"
    build_sold_report(ledger, year, [species]).drop("species").createOrReplaceTempView(
        view_name
    )
    return view_name
