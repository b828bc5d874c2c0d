"""Reports on the seller-buyer graph. Clients missing from the client table are included."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    struct,
)

from lotledger.functions.money import sum_amounts, safe_divide
from lotledger.operators.communities import find_communities
from lotledger.operators.graphs import (
    connected_components,
    earliest_arrivals,
    page_rank,
)
from lotledger.operators.joins import join_aggregate
from lotledger.plans.parties import (
    get_sold_lots,
    aggregate_trades,
    with_party,
    with_sale_date,
)
from lotledger.sources.books import LedgerTables
from lotledger.sources.scratch import checkpoint

_PAIR_KEY = ["seller_id", "buyer_id"]


def trading_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades per seller-buyer pair, with share of seller turnover and a mutual flag."""
    ledger = LedgerTables(spark, data_dir)
    pairs = checkpoint(
        aggregate_trades(get_sold_lots(ledger), ledger)
        .groupBy(*_PAIR_KEY)
        .agg(
            F.sum("lots").alias("lots"),
            count_distinct("day_id").alias("days_traded"),
            sum_amounts("turnover").alias("turnover"),
        )
    )
    seller_totals = pairs.groupBy("seller_id").agg(F.sum("turnover").alias("all_sales"))
    undirected_pair_window = Window.partitionBy(least(*_PAIR_KEY), greatest(*_PAIR_KEY))
    return join_aggregate(pairs, seller_totals, ["seller_id"]).select(
        *pairs.columns,
        safe_divide(col("turnover"), col("all_sales")).alias("seller_share"),
        (count("*").over(undirected_pair_window) == 2).alias("mutual"),
    )


def trading_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components, where an edge links two clients who have sold to each other."""
    ledger = LedgerTables(spark, data_dir)
    is_forward = col("seller_id") < col("buyer_id")
    mutual_edges = checkpoint(
        aggregate_trades(get_sold_lots(ledger), ledger)
        .groupBy(
            least(*_PAIR_KEY).alias("source"), greatest(*_PAIR_KEY).alias("target")
        )
        .agg((bool_or(is_forward) & bool_or(~is_forward)).alias("mutual"))
        .filter("mutual")
    )
    members = connected_components(mutual_edges).toDF("client_id", "ring_id")
    ring_sizes = members.groupBy("ring_id").agg(count("*").alias("ring_size"))
    endpoints = mutual_edges.select(
        explode(array("source", "target")).alias("client_id")
    )
    degrees = endpoints.groupBy("client_id").agg(count("*").alias("partners"))
    return join_aggregate(members, ring_sizes, ["ring_id"]).join(degrees, "client_id")


def trade_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Score clients with PageRank over seller-to-buyer edges weighted by turnover."""
    ledger = LedgerTables(spark, data_dir)
    trades = aggregate_trades(ledger["lots"].filter(col("lot_price") > 0), ledger)
    edges = (
        trades.groupBy(*_PAIR_KEY)
        .agg(sum_amounts("turnover"))
        .toDF("source", "target", "weight")
    )
    return page_rank(edges, iterations).toDF("client_id", "score")


def trading_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of clients who trade mostly with each other."""
    ledger = LedgerTables(spark, data_dir)
    edges = aggregate_trades(get_sold_lots(ledger), ledger).select(*_PAIR_KEY, "lots")
    communities = find_communities(edges.toDF("source", "target", "weight"))
    return communities.toDF("client_id", "lots", "community_id")


def stock_movement_trace(
    spark: SparkSession, data_dir: str, *, suspect_date: date
) -> DataFrame:
    """Trace the clients who may have received stock sold on ``suspect_date``.

    A lot is suspect if it was sold on that date, or if its seller bought a suspect lot of the same
    species strictly before the lot's sale date.
    """
    ledger = LedgerTables(spark, data_dir)
    candidate_lots = with_sale_date(get_sold_lots(ledger), ledger).filter(
        col("sale_date") >= suspect_date
    )
    lot_counts = candidate_lots.groupBy(
        "day_id", "sale_date", "species", "seller_no", "buyer_no"
    ).count()
    purchases = with_party(lot_counts, ledger, "buyer")
    movements = checkpoint(
        with_party(purchases, ledger, "seller", "left").select(
            struct("species", col("seller_id").alias("client_id")).alias("source"),
            struct("species", col("buyer_id").alias("client_id")).alias("target"),
            col("sale_date").alias("time"),
            "count",
        )
    )
    on_suspect_date = col("time") == suspect_date
    seed_nodes = (
        movements.filter(on_suspect_date)
        .select("target", "time")
        .toDF("node", "reached")
    )
    exposures = earliest_arrivals(movements, seed_nodes).toDF("source", "reached")
    return (
        join_aggregate(movements, exposures, ["source"], "left")
        .filter(on_suspect_date | (col("reached") < col("time")))
        .groupBy("target.species", "target.client_id")
        .agg(F.min("time").alias("exposed_on"), F.sum("count").alias("suspect_lots"))
    )
