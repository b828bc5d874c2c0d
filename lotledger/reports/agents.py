"""Agent turnover rankings and sales ledgers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank, year

from lotledger.functions.ids import normalise_key, normalise_key_columns
from lotledger.functions.money import coalesce_zero
from lotledger.operators.ordered import add_running_totals
from lotledger.plans.parties import read_agents, get_sold_lots, with_sale_date
from lotledger.schemas import LOT_KEY, MONEY
from lotledger.sources.books import LedgerTables


def agent_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents by turnover in each year, as the seller's agent and as auctioneer."""
    tables = LedgerTables(spark, data_dir)
    role_columns = [col(f"{role}_id").alias(role) for role in ("agent", "auctioneer")]
    by_day = (
        tables["lots"]
        .unpivot(["day_id", "lot_price"], role_columns, "role", "as_typed")
        .groupBy("day_id", "role", "as_typed")
        .agg(
            count("*").alias("lots_offered"),
            count("lot_price").alias("lots_sold"),
            F.sum("lot_price").alias("turnover"),
        )
    )
    group_keys = ["sale_year", "role", "agent_id"]
    metrics = ["lots_offered", "lots_sold", "turnover"]
    by_year = (
        with_sale_date(by_day, tables)
        .withColumns(
            {"sale_year": year("sale_date"), "agent_id": normalise_key("as_typed")}
        )
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn("turnover", coalesce_zero("turnover"))
    )
    # Each window partition has at most one row per known agent, regardless of lot volume.
    rank_window = Window.partitionBy("sale_year", "role").orderBy(desc("turnover"))
    return by_year.join(read_agents(tables), "agent_id").select(
        *group_keys,
        "full_name",
        *metrics,
        rank().over(rank_window).cast("bigint").alias("place"),
    )


def agent_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's sold lots with a running total of ``lot_price`` in sale order.

    Duplicate rows for a lot tie on the sort key and get the same total.
    """
    tables = LedgerTables(spark, data_dir)
    order_columns = ["sale_date", *LOT_KEY]
    sales = normalise_key_columns(get_sold_lots(tables), "agent_id", "session_id")
    entries = with_sale_date(sales.filter(col("agent_id").isNotNull()), tables)
    ledger = add_running_totals(
        entries.select("agent_id", *order_columns, "lot_price"),
        ["agent_id"],
        order_columns,
        {"running_total": col("lot_price")},
    )
    return ledger.withColumn("running_total", col("running_total").cast(MONEY))
