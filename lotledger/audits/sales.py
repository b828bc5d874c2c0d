"""Audit sales for missing references, unposted amounts, irregularities and price outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, greatest, lit, when, year

from lotledger.functions.ids import SPECIES, normalise_key, normalise_key_columns
from lotledger.functions.money import computed_price, sum_amounts, coalesce_zero
from lotledger.operators.changes import is_true, get_latest_per_key
from lotledger.operators.joins import join_aggregate, broadcast_if_small, semi_join
from lotledger.operators.medians import compute_medians
from lotledger.plans.balances import (
    ACCOUNT_KEY,
    BALANCE_COLUMNS,
    union_account_levels,
    build_postings,
    aggregate_by_client,
)
from lotledger.plans.intake import lot_keys, with_session
from lotledger.plans.parties import (
    read_agents,
    flag_known_registrations,
    read_sessions,
    get_sold_lots,
    get_unit_priced_lots,
    with_party,
    with_sale_date,
)
from lotledger.schemas import LOT_KEY, MONEY
from lotledger.sources.books import LedgerTables
from lotledger.sources.scratch import checkpoint
from lotledger.sources.uploads import (
    LINE_KEY,
    judge_lines,
    get_layouts,
    get_valid_lines,
)


def sold_report_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold lots missing from every year's sold report, with the first failed lookup."""
    tables = LedgerTables(spark, data_dir)
    sessions = with_sale_date(read_sessions(tables), tables, "left").select(
        col("session_id").alias("session_key"),
        "species",
        col("sale_date").isNotNull().alias("is_dated"),
    )
    lots = normalise_key_columns(get_sold_lots(tables), "agent_id", "auctioneer_id")
    lots = lots.withColumn("session_key", normalise_key("session_id"))
    lots = _add_party_on_file_flags(
        lots.join(sessions, ["session_key", "species"], "left"), tables
    )
    for role in ("agent", "auctioneer"):
        known_agents = read_agents(tables).select("agent_id", lit(True))
        lots = lots.join(
            known_agents.toDF(f"{role}_id", f"{role}_on_file"), f"{role}_id", "left"
        )

    reason = (
        when(col("is_dated").isNull(), "session")
        .when(~col("is_dated"), "day")
        .when(col("buyer_on_file").isNull(), "buyer_number")
        .when(~col("buyer_on_file"), "buyer_client")
        .when(col("seller_on_file").isNull(), "seller_number")
        .when(~col("seller_on_file"), "seller_client")
        .when(col("agent_on_file").isNull(), "agent")
        .when(col("auctioneer_on_file").isNull(), "auctioneer")
    )
    classified = lots.select(*LOT_KEY, "species", "lot_price", reason.alias("reason"))
    return classified.filter(col("reason").isNotNull())


def day_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's turnover with the amounts credited to sellers and charged to buyers."""
    tables = LedgerTables(spark, data_dir)
    totals_by_parties = (
        get_sold_lots(tables)
        .groupBy("day_id", "seller_no", "buyer_no")
        .agg(count("*").alias("lots"), sum_amounts("lot_price").alias("amount"))
    )
    has_seller = is_true(col("seller_on_file"))
    has_buyer = is_true(col("buyer_on_file"))
    credited = coalesce_zero(F.sum(when(has_seller, col("amount"))))
    charged = coalesce_zero(F.sum(when(has_buyer, col("amount"))))
    return (
        _add_party_on_file_flags(totals_by_parties, tables)
        .groupBy("day_id")
        .agg(
            sum_amounts("amount").alias("turnover"),
            credited.alias("credited"),
            charged.alias("charged"),
            (credited - charged).cast(MONEY).alias("difference"),
            F.sum(when(has_seller & has_buyer, 0).otherwise(col("lots"))).alias(
                "unposted_lots"
            ),
        )
    )


def irregular_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lots sold to their own seller, below reserve, while passed in, or without a buyer."""
    tables = LedgerTables(spark, data_dir)
    lots = with_party(
        with_party(get_sold_lots(tables), tables, "seller", "left"),
        tables,
        "buyer",
        "left",
    )
    same_number = col("seller_no") == col("buyer_no")
    flags = {
        "own_lot": same_number | (col("seller_id") == col("buyer_id")),
        "below_reserve": col("unit_price") < col("reserve"),
        "passed_in_sold": col("passed_in"),
        "no_buyer": col("buyer_no").isNull(),
    }
    flagged = lots.withColumns({name: is_true(flag) for name, flag in flags.items()})
    return flagged.filter(greatest(*flags)).select(*LOT_KEY, "lot_price", *flags)


def unbooked_catalogue_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales recorded in a lot's latest catalogue line that have no price in the ledger.

    Catalogue ingestion drops sale results, so these are lost unless entered manually. A line
    records a sale if it has a unit price and is not passed in. Its ``lot_price`` is null if a
    quantity or weight is missing.
    """
    tables = LedgerTables(spark, data_dir)
    lines = with_session(
        get_valid_lines(judge_lines(tables["upload_files"], get_layouts(*SPECIES)))
    )
    output_columns = [*LOT_KEY, *LINE_KEY, "buyer_no", "unit_price", "lot_price"]
    priced = lines.withColumn("lot_price", computed_price()).select(
        *output_columns, "passed_in"
    )
    is_sale = col("unit_price").isNotNull() & ~is_true(col("passed_in"))
    sales = checkpoint(
        get_latest_per_key(priced, LOT_KEY, LINE_KEY)
        .filter(is_sale)
        .select(*output_columns)
    )
    booked_keys = semi_join(lot_keys(get_sold_lots(tables)), sales, LOT_KEY).distinct()
    return sales.join(booked_keys, LOT_KEY, "left_anti")


def balance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose stored balances differ from those recomputed from the lots.

    The comparison distinguishes null from zero. Drift is stored minus recomputed, with null treated
    as zero. Accounts present on only one side are also compared.
    """
    tables = LedgerTables(spark, data_dir)
    postings = checkpoint(build_postings(tables["lots"], tables).drop("full_name"))
    states = {
        "stored": union_account_levels(
            tables["stored_balances"], tables["stored_totals"]
        ),
        "fresh": union_account_levels(postings, aggregate_by_client(postings)),
    }
    stored, recomputed = (
        df.withColumn("state", lit(state)) for state, df in states.items()
    )

    def aggregate_balance(state: str, column: str) -> Column:
        return F.max(when(col("state") == state, col(column))).alias(
            f"{state}_{column}"
        )

    agg_exprs = []
    for column in BALANCE_COLUMNS:
        actual, expected = (aggregate_balance(state, column) for state in states)
        agg_exprs += [
            actual,
            expected,
            coalesce_zero(coalesce_zero(actual) - coalesce_zero(expected)).alias(
                f"{column}_drift"
            ),
        ]
    comparison = stored.union(recomputed).groupBy(*ACCOUNT_KEY).agg(*agg_exprs)
    stored_values, recomputed_values = (
        array(*(f"{state}_{column}" for column in BALANCE_COLUMNS)) for state in states
    )
    return comparison.filter(stored_values != recomputed_values)


def price_outliers(spark: SparkSession, data_dir: str, *, factor: int = 3) -> DataFrame:
    """Return lots whose unit price is more than a given factor from the breed's annual median.

    Most outliers are misplaced decimal points. The median is exact, and the comparison uses
    decimal arithmetic.
    """
    group_keys = ["species", "breed", "sale_year"]
    lots = get_unit_priced_lots(LedgerTables(spark, data_dir)).filter(
        col("breed").isNotNull()
    )
    lots = lots.withColumn("sale_year", year("sale_date"))
    medians = broadcast_if_small(compute_medians(lots, group_keys, "unit_price"))
    price = col("unit_price")
    median = col("median")
    return (
        join_aggregate(lots, medians, group_keys)
        .filter((price > factor * median) | (factor * price < median))
        .select(
            *LOT_KEY, *group_keys, price, median.cast("double").alias("median_price")
        )
    )


def _add_party_on_file_flags(df: DataFrame, tables: LedgerTables) -> DataFrame:
    """Add ``buyer_on_file`` and ``seller_on_file``, null for unregistered client numbers."""
    registrations = flag_known_registrations(tables).select(
        "day_id", "client_no", "on_file"
    )
    for role in ("buyer", "seller"):
        join_keys = ["day_id", f"{role}_no"]
        df = df.join(
            registrations.toDF(*join_keys, f"{role}_on_file"), join_keys, "left"
        )
    return df
