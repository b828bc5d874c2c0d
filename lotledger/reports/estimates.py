"""Approximate metrics, using sketches where they are cheaper than exact aggregation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    col,
    count,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    trunc,
    xxhash64,
    year,
)

from lotledger.functions.ids import normalise_key_columns
from lotledger.plans.parties import (
    get_attendances,
    get_sold_lots,
    with_party,
    with_party_and_date,
)
from lotledger.sources.books import LedgerTables
from lotledger.sources.scratch import checkpoint

# 2**15 HLL registers give a standard error under 0.6% and near-exact results at low cardinality.
_SKETCH_BITS = 15

# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agent's distinct buyer count, per year and overall (period ``all``)."""
    tables = LedgerTables(spark, data_dir)
    sales = normalise_key_columns(get_sold_lots(tables), "agent_id").filter(
        col("agent_id").isNotNull()
    )
    by_buyer_no = sales.groupBy("day_id", "buyer_no", "agent_id").count()
    by_year = (
        with_party_and_date(by_buyer_no, tables, "buyer")
        .groupBy("agent_id", format_string("%04d", year("sale_date")).alias("year"))
        .agg(F.sum("count").alias("lots"), _build_hll_sketch("buyer_id"))
    )
    return (
        by_year.withColumn("period", explode(array("year", lit("all"))))
        .groupBy("agent_id", "period")
        .agg(F.sum("lots").alias("lots"), _estimate_distinct_count().alias("buyers"))
    )


def approx_active_clients(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Estimate each month's distinct attending clients over a trailing window of ``months``."""
    by_month = (
        get_attendances(LedgerTables(spark, data_dir))
        .groupBy(trunc("sale_date", "month").alias("month"))
        .agg(count("*").alias("registrations"), _build_hll_sketch("client_id"))
    )
    by_month = checkpoint(by_month)
    one_month = expr("INTERVAL 1 MONTH")
    window_end_months = sequence("month", add_months("month", months - 1), one_month)
    trailing = (
        by_month.withColumn("sale_month", explode(window_end_months))
        .groupBy("sale_month")
        .agg(
            F.sum("registrations").alias("registrations"),
            _estimate_distinct_count().alias("active_clients"),
        )
    )
    month_range = by_month.agg(
        sequence(F.min("month"), F.max("month"), one_month).alias("months")
    )
    calendar = month_range.select(explode("months").alias("sale_month"))
    return calendar.join(trailing, "sale_month", "left").fillna(0)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 unit price per breed, without interpolating between prices."""
    sales = normalise_key_columns(get_sold_lots(LedgerTables(spark, data_dir)), "breed")
    quantiles = percentile_approx(
        "unit_price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = (
        quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return (
        sales.filter(col("breed").isNotNull() & col("unit_price").isNotNull())
        .groupBy("species", "breed")
        .agg(count("*").alias("lots"), *quantile_columns)
    )


def approx_heavy_buyers(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.0015
) -> DataFrame:
    """Return the buyers who account for at least ``min_share`` of a species' lots.

    The counts happen to be exact. Pre-aggregating by buyer number before joining the registrations
    shuffles less data than joining every lot to build a frequent-items sketch.
    """
    tables = LedgerTables(spark, data_dir)
    by_buyer_no = get_sold_lots(tables).groupBy("day_id", "buyer_no", "species").count()
    by_buyer = checkpoint(
        with_party(by_buyer_no, tables, "buyer")
        .groupBy("species", col("buyer_id").alias("client_id"))
        .agg(F.sum("count").alias("lots"))
    )
    species_totals = broadcast(
        by_buyer.groupBy("species").agg(F.sum("lots").alias("all_lots"))
    )
    return (
        by_buyer.join(species_totals, "species")
        .filter(col("lots") >= min_share * col("all_lots"))
        .select("species", "client_id", "all_lots", "lots")
    )


def _build_hll_sketch(id_column: str) -> Column:
    """Build a mergeable HLL sketch of ids, hashed first because it ignores empty strings."""
    return hll_sketch_agg(xxhash64(id_column), _SKETCH_BITS).alias("sketch")


def _estimate_distinct_count() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))
