"""Client transaction history: statements and resale matching."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff

from lotledger.functions.ids import normalise_key_columns
from lotledger.functions.money import coalesce_zero, safe_divide
from lotledger.operators.joins import join_latest_before
from lotledger.plans.balances import BALANCE_COLUMNS, aggregate_by_client_no
from lotledger.plans.parties import (
    get_attendances,
    read_clients,
    get_sold_lots,
    with_party_and_date,
)
from lotledger.schemas import LOT_KEY, MONEY, REGISTRATION_KEY
from lotledger.sources.books import LedgerTables


def client_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's sales and purchases by date, with a running net balance."""
    tables = LedgerTables(spark, data_dir)
    by_date = (
        aggregate_by_client_no(tables["lots"])
        .join(get_attendances(tables), REGISTRATION_KEY)
        .groupBy("client_id", "sale_date")
        .agg(
            *(F.sum(f"lots_{side}").alias(f"lots_{side}") for side in BALANCE_COLUMNS),
            *(coalesce_zero(F.sum(side)).alias(side) for side in BALANCE_COLUMNS),
        )
    )
    # There is one row per client and date, so even the busiest client's window partition is small.
    client_window = Window.partitionBy("client_id").orderBy("sale_date")
    balance = F.sum(col("sold") - col("bought")).over(client_window).cast(MONEY)
    known_client_totals = by_date.join(
        read_clients(tables).select("client_id"), "client_id"
    )
    return known_client_totals.withColumn("balance", balance)


def resale_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sale with the seller's most recent prior purchase of that breed.

    ``bought_price`` is the mean unit price of their purchases of that breed on the purchase date.
    """
    tables = LedgerTables(spark, data_dir)
    valid_lots = normalise_key_columns(
        get_sold_lots(tables), "session_id", "breed"
    ).filter(col("breed").isNotNull() & (col("unit_price") > 0))
    by_buyer_no = valid_lots.groupBy("day_id", "buyer_no", "species", "breed").agg(
        F.sum("unit_price").alias("prices"), count("*").alias("lots")
    )
    join_keys = ["client_id", "species", "breed"]
    purchases = (
        with_party_and_date(by_buyer_no, tables, "buyer")
        .withColumnsRenamed({"buyer_id": "client_id", "sale_date": "bought_on"})
        .groupBy(*join_keys, "bought_on")
        .agg(safe_divide(F.sum("prices"), F.sum("lots")).alias("bought_price"))
    )
    sales = (
        with_party_and_date(valid_lots, tables, "seller")
        .withColumnRenamed("seller_id", "client_id")
        .select(*join_keys, *LOT_KEY, "sale_date", "unit_price")
    )
    return join_latest_before(
        sales, purchases, join_keys, "sale_date", "bought_on"
    ).select(
        *LOT_KEY,
        "client_id",
        "breed",
        "sale_date",
        "unit_price",
        "bought_on",
        "bought_price",
        datediff("sale_date", "bought_on").alias("days_held"),
    )
