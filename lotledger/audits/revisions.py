"""Audit the changes introduced by corrections and re-uploaded files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, lit, struct, when

from lotledger.functions.ids import SPECIES, normalise_key_columns
from lotledger.functions.money import sum_amounts, coalesce_zero
from lotledger.operators.changes import CHANGE_ORDER
from lotledger.operators.joins import join_aggregate, semi_join
from lotledger.operators.ordered import add_lag_and_lead
from lotledger.period import REPORT_YEAR
from lotledger.plans.feeds import merged_lots, merged_registrations, price_lot_changes
from lotledger.plans.parties import get_sold_lots
from lotledger.plans.sold import build_sold_report
from lotledger.schemas import LOT_KEY, MONEY
from lotledger.sources.books import LedgerTables, WritableLedgerTables
from lotledger.sources.uploads import judge_lines, get_layouts, get_valid_lines

_CATALOGUE_FIELDS = (
    "seller_no",
    "agent_id",
    "auctioneer_id",
    "breed",
    "sex",
    "age",
    "quantity",
    "reserve",
)


def lot_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write ``lot_history``: each changed lot's versions, with validity range and price delta.

    The first version's delta is relative to the sum of all stored prices for the lot.
    """
    tables = WritableLedgerTables(spark, data_dir, out_dir)
    changes = price_lot_changes(tables["lot_changes"])
    deduplicated = changes.select(
        *LOT_KEY, *CHANGE_ORDER, "op", "buyer_no", "lot_price"
    ).distinct()
    versions = add_lag_and_lead(deduplicated, LOT_KEY, CHANGE_ORDER, ["lot_price"])
    stored = semi_join(
        normalise_key_columns(get_sold_lots(tables), "session_id"), changes, LOT_KEY
    )
    stored_prices = stored.groupBy(*LOT_KEY).agg(
        sum_amounts("lot_price").alias("stored_price")
    )

    is_first = col("position") == 1
    previous_price = when(is_first, col("stored_price")).otherwise(
        col("previous.lot_price")
    )
    history = join_aggregate(versions, stored_prices, LOT_KEY, "left").select(
        "change_id",
        *LOT_KEY,
        col("position").alias("version"),
        "op",
        col("changed_at").alias("valid_from"),
        col("next.changed_at").alias("valid_to"),
        "buyer_no",
        "lot_price",
        (coalesce_zero("lot_price") - coalesce_zero(previous_price))
        .cast(MONEY)
        .alias("price_delta"),
    )
    return tables.output("lot_history").replace(history)


def report_restatement(
    spark: SparkSession, data_dir: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """Return rows added to or removed from a year's sold reports by applying the change feeds."""
    tables = LedgerTables(spark, data_dir)
    corrected = tables.with_tables(
        lots=merged_lots(tables), registrations=merged_registrations(tables)
    )
    before = build_sold_report(tables, year)
    after = build_sold_report(corrected, year)
    is_before = col("is_before")
    return (
        before.withColumn("is_before", lit(True))
        .union(after.withColumn("is_before", lit(False)))
        .groupBy(*before.columns)
        .agg(
            count_if(is_before).alias("copies_before"),
            count_if(~is_before).alias("copies_after"),
        )
        .filter(col("copies_before") != col("copies_after"))
    )


def catalogue_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lots added, removed or changed between a session's first and last catalogue.

    Ingestion keeps only the first version of a lot, so these are the revisions it ignores.
    """
    files = LedgerTables(spark, data_dir)["upload_files"]
    session_keys = ["day_id", "kind"]
    revisions = (
        files.groupBy(*session_keys)
        .agg(F.min("upload_id").alias("earlier"), F.max("upload_id").alias("later"))
        .filter(col("earlier") < col("later"))
        .unpivot([], ["earlier", "later"], "edition", "upload_id")
    )
    revision_files = files.join(revisions, "upload_id", "left_semi")
    lines = get_valid_lines(judge_lines(revision_files, get_layouts(*SPECIES))).join(
        revisions, "upload_id"
    )

    entry = struct("line_no", *_CATALOGUE_FIELDS)
    first_entries = (
        F.min(when(col("edition") == edition, entry)).alias(edition)
        for edition in ("earlier", "later")
    )
    lots = lines.groupBy("day_id", col("kind").alias("species"), "lot_no").agg(
        *first_entries
    )

    earlier, later = col("earlier"), col("later")
    changed_fields = concat_ws(
        ",",
        *(
            when(~earlier[name].eqNullSafe(later[name]), name)
            for name in _CATALOGUE_FIELDS
        ),
    )
    change_type = (
        when(earlier.isNull(), "added")
        .when(later.isNull(), "removed")
        .when(changed_fields != "", "changed")
    )
    return lots.filter(change_type.isNotNull()).select(
        "day_id",
        "species",
        "lot_no",
        change_type.alias("change"),
        when(change_type == "changed", changed_fields).alias("fields"),
    )
