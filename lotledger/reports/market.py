"""Market reports by session, breed and date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    lead,
    lit,
    row_number,
    sequence,
    trunc,
    unix_date,
    when,
    year,
)

from lotledger.functions.dates import month_index
from lotledger.functions.ids import normalise_key_columns
from lotledger.functions.money import (
    sum_amounts,
    coalesce_zero,
    safe_divide,
    billable_units,
)
from lotledger.operators.joins import join_aggregate
from lotledger.operators.medians import compute_medians_from_counts
from lotledger.plans.parties import (
    read_clients,
    read_sessions,
    get_sold_lots,
    with_party,
    with_sale_date,
)
from lotledger.sources.books import LedgerTables
from lotledger.sources.scratch import checkpoint

_ROLLUP_LEVELS = ["breed", "species", "year", "all"]


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lot counts, clearance rate and turnover per session, including those with no lots."""
    ledger = LedgerTables(spark, data_dir)
    is_sold = col("lot_price").isNotNull()
    count_exprs = {
        "lots_offered": count("*"),
        "lots_sold": count_if(is_sold),
        "lots_passed_in": count_if(~is_sold & col("passed_in")),
        "head_sold": F.sum(when(is_sold, col("quantity"))),
    }
    by_session = normalise_key_columns(ledger["lots"], "session_id").groupBy(
        "session_id"
    )
    totals = by_session.agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        sum_amounts("lot_price").alias("turnover"),
        F.max(when(is_sold, col("unit_price"))).alias("top_unit_price"),
    )
    return (
        with_sale_date(read_sessions(ledger), ledger, "left")
        .join(totals, "session_id", "left")
        .select(
            "session_id",
            "species",
            "sale_date",
            *(coalesce(name, lit(0)).alias(name) for name in count_exprs),
            coalesce_zero("turnover").alias("turnover"),
            (col("lots_sold") / col("lots_offered")).alias("clearance"),
            "top_unit_price",
        )
    )


def breed_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly volume and unit prices per breed, with the year-over-year price ratio.

    ``avg_price`` is weighted by head count. The median is exact and unweighted.
    """
    ledger = LedgerTables(spark, data_dir)
    valid_lots = normalise_key_columns(get_sold_lots(ledger), "breed").filter(
        col("breed").isNotNull() & (col("quantity") > 0) & (col("unit_price") > 0)
    )
    keys = ["species", "breed", "sale_month"]
    by_price = (
        with_sale_date(valid_lots, ledger)
        .withColumn("sale_month", trunc("sale_date", "month"))
        .groupBy(*keys, "unit_price")
        .agg(count("*").alias("count"), F.sum("quantity").alias("quantity"))
    )
    monthly = compute_medians_from_counts(
        by_price,
        keys,
        "unit_price",
        F.sum("count").alias("lots"),
        F.sum("quantity").alias("head"),
        safe_divide(
            F.sum(col("unit_price") * col("quantity")), F.sum("quantity")
        ).alias("avg_price"),
        F.min("unit_price").alias("low_price"),
        F.max("unit_price").alias("high_price"),
    )
    month_window = Window.partitionBy("species", "breed").orderBy(
        month_index("sale_month")
    )
    prior_year_price = F.max("avg_price").over(month_window.rangeBetween(-12, -12))
    return monthly.select(
        *keys,
        "lots",
        "head",
        "avg_price",
        col("median").cast("double").alias("median_price"),
        "low_price",
        "high_price",
        (col("avg_price") / prior_year_price).alias("year_ratio"),
    )


def price_indicator(spark: SparkSession, data_dir: str, *, days: int = 7) -> DataFrame:
    """Return a rolling average price by calendar date: per kg for cattle, per head for sheep."""
    ledger = LedgerTables(spark, data_dir)
    by_day = (
        get_sold_lots(ledger)
        .filter(billable_units() > 0)
        .groupBy("species", "day_id")
        .agg(
            count("*").alias("lots"),
            F.sum("lot_price").alias("turnover"),
            F.sum(billable_units()).alias("units"),
        )
    )
    metric_columns = ("lots", "turnover", "units")
    by_date = with_sale_date(by_day, ledger).groupBy("species", "sale_date")
    daily_totals = by_date.agg(*(F.sum(name).alias(name) for name in metric_columns))

    # Both windows have at most one row per date in each partition, regardless of lot volume.
    next_sale = lead("sale_date").over(
        Window.partitionBy("species").orderBy("sale_date")
    )
    date_spine = daily_totals.withColumn(
        "until", coalesce(next_sale - 1, "sale_date")
    ).withColumn("price_date", explode(sequence("sale_date", "until")))
    date_window = Window.partitionBy("species").orderBy(unix_date("price_date"))
    has_sales = col("price_date") == col("sale_date")
    lots, turnover, sold_units = (
        F.sum(when(has_sales, col(name))).over(date_window.rangeBetween(1 - days, 0))
        for name in metric_columns
    )
    return date_spine.select(
        "species",
        "price_date",
        coalesce(lots, lit(0)).alias("lots"),
        coalesce_zero(turnover).alias("turnover"),
        safe_divide(turnover, sold_units).alias("indicator"),
    )


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up turnover by year, species and breed, with exact distinct buyer counts."""
    ledger = LedgerTables(spark, data_dir)
    keys = ["sale_year", "species", "breed"]
    sum_exprs = [F.sum(name).alias(name) for name in ("lots", "head", "turnover")]
    by_buyer = (
        _aggregate_purchases(get_sold_lots(ledger), ledger, "left")
        .groupBy(*keys, "buyer_id")
        .agg(*sum_exprs)
    )

    # Keep buyer_id in every grouping set so that a plain count gives the distinct buyers per group.
    grouping_sets = [[*keys[:depth], "buyer_id"] for depth in range(len(keys) + 1)]
    level = get(lit(_ROLLUP_LEVELS), bit_count(grouping_id()))
    buyer_rollup = by_buyer.groupingSets(grouping_sets, *keys, "buyer_id").agg(
        level.alias("level"), *sum_exprs
    )
    grand_total = spark.range(1).select(lit("all").alias("level"))
    return (
        buyer_rollup.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("level", *keys)
        .agg(*sum_exprs, count("buyer_id").alias("buyers"))
        .fillna(0, ["lots", "head"])
        .withColumn("turnover", coalesce_zero("turnover"))
    )


def top_buyers_by_breed(
    spark: SparkSession, data_dir: str, *, places: int = 5
) -> DataFrame:
    """Return the top buyers per breed and year, with their share of the total spend."""
    ledger = LedgerTables(spark, data_dir)
    keys = ["sale_year", "species", "breed"]
    by_buyer = checkpoint(
        _aggregate_purchases(
            get_sold_lots(ledger).filter(col("breed").isNotNull()), ledger
        )
        .groupBy(*keys, col("buyer_id").alias("client_id"))
        .agg(F.sum("lots").alias("lots"), sum_amounts("turnover").alias("bought"))
        .join(read_clients(ledger), "client_id", "left_semi")
    )
    # Spark applies the top-N limit in each task before the shuffle, so no task gets a whole group.
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("bought"), "client_id")
    )
    top_buyers = by_buyer.withColumn("place", rank).filter(col("place") <= places)
    total_spend = by_buyer.groupBy(*keys).agg(F.sum("bought").alias("spent"))
    return join_aggregate(
        top_buyers.join(read_clients(ledger), "client_id"), total_spend, keys
    ).select(
        *keys,
        "place",
        "client_id",
        "full_name",
        "lots",
        "bought",
        safe_divide(col("bought"), col("spent")).alias("share"),
    )


def _aggregate_purchases(
    lots: DataFrame, ledger: LedgerTables, how: str = "inner"
) -> DataFrame:
    """Aggregate lots by day, buyer number, species and breed, adding the sale year and buyer id."""
    by_number = normalise_key_columns(lots, "breed").groupBy(
        "day_id", "buyer_no", "species", "breed"
    )
    totals = by_number.agg(
        count("*").alias("lots"),
        F.sum("quantity").alias("head"),
        sum_amounts("lot_price").alias("turnover"),
    )
    dated_totals = with_sale_date(totals, ledger).withColumn(
        "sale_year", year("sale_date")
    )
    return with_party(dated_totals, ledger, "buyer", how)
