"""Totals by seller or buyer number.

Each number is aggregated across all days unless a day is specified, even though it may be assigned
to a different client each day. For per-client totals, see the client balances.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    lit,
    lower,
    substring_index,
    trim,
    upper,
    when,
)

from lotledger.functions.ids import (
    LOT_TYPES,
    SPECIES,
    normalise_lot_type,
    parse_lot_type,
    parse_number,
)
from lotledger.functions.money import add_amounts, sum_amounts, coalesce_zero
from lotledger.operators.joins import join_aggregate
from lotledger.sources.books import LedgerTables
from lotledger.sources.scratch import checkpoint

ROLES = ("seller", "buyer")


def seller_total(
    spark: SparkSession,
    data_dir: str,
    *,
    number: int | str | None = None,
    lot_type: str | None = None,
    day_id: int | None = None,
) -> DataFrame:
    """Return total sales per seller number for cattle, sheep and both combined.

    Each optional argument filters the result. A number with no priced lots has a total of 0.00.
    """
    return compute_party_totals(
        LedgerTables(spark, data_dir)["lots"], "seller", number, lot_type, day_id
    )


def buyer_total(
    spark: SparkSession,
    data_dir: str,
    *,
    number: int | str | None = None,
    lot_type: str | None = None,
    day_id: int | None = None,
) -> DataFrame:
    """Return total purchases per buyer number for cattle, sheep and both combined.

    Each optional argument filters the result. A number with no priced lots has a total of 0.00.
    """
    return compute_party_totals(
        LedgerTables(spark, data_dir)["lots"], "buyer", number, lot_type, day_id
    )


def party_totals_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legacy totals: rounded to integers, with ``both`` null unless both species traded."""
    sums = _aggregate_by_role(LedgerTables(spark, data_dir)["lots"])
    amounts = {"cattle": col("cattle"), "sheep": col("sheep")}
    amounts["both"] = col("cattle") + col("sheep")
    rounded = {name: F.round(amount).cast("bigint") for name, amount in amounts.items()}
    return _unpivot_by_lot_type(sums, ["role", "party_no"], rounded)


def answer_total_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged call for a total. Invalid arguments set ``status`` and don't raise."""
    ledger = LedgerTables(spark, data_dir)
    procedure = lower("object_name")
    number_arg = trim(get("args", 1))
    calls = (
        ledger["access_log"]
        .filter(upper("action_name") == "EXECUTE")
        .filter(procedure.isin([f"{role}_total" for role in ROLES]))
        .select(
            "event_id",
            substring_index(procedure, "_", 1).alias("role"),
            normalise_lot_type(get("args", 0)).alias("lot_type"),
            when(
                number_arg.rlike(r"\A[0-9]{1,10}\z"), number_arg.try_cast("bigint")
            ).alias("party_no"),
        )
        .distinct()
    )
    status = (
        when(col("lot_type").isNull(), "unknown_type")
        .when(col("party_no").isNull(), "bad_number")
        .otherwise("ok")
    )
    lot_type_cases = (
        when(col("lot_type") == name, total)
        for name, total in _exact_total_exprs().items()
    )
    total = when(status == "ok", coalesce(*lot_type_cases))
    joined = join_aggregate(
        calls, _aggregate_by_role(ledger["lots"]), ["role", "party_no"], "left"
    )
    return joined.select(
        "event_id", "role", status.alias("status"), total.alias("total")
    )


def seller_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each seller number, count the cattle-sheep lot pairs in which it owns at least one lot.

    The count is computed arithmetically to avoid a cross join: the seller's cattle lots pair with
    all sheep lots, and its sheep lots pair with all other cattle lots.
    """
    count_exprs = (
        count_if(col("species") == species).alias(species) for species in SPECIES
    )
    by_seller = checkpoint(
        LedgerTables(spark, data_dir)["lots"].groupBy("seller_no").agg(*count_exprs)
    )
    total_cattle, total_sheep = (
        by_seller.agg(F.sum(species)).scalar() for species in SPECIES
    )
    cattle, sheep = col("cattle"), col("sheep")
    return by_seller.filter(col("seller_no").isNotNull()).select(
        "seller_no",
        (cattle + sheep).alias("lots"),
        (cattle * total_sheep + sheep * (total_cattle - cattle)).alias("pairs"),
    )


def compute_party_totals(
    lots: DataFrame,
    role: str,
    number: int | str | None = None,
    lot_type: str | None = None,
    day_id: int | None = None,
) -> DataFrame:
    """Compute the ``total`` per lot type for every seller or buyer number, or only ``number``."""
    lot_types = list(LOT_TYPES) if lot_type is None else [parse_lot_type(lot_type)]
    party_column = f"{role}_no"
    if day_id is not None:
        lots = lots.filter(col("day_id") == day_id)
    if number is None:
        sums = (
            lots.filter(col(party_column).isNotNull())
            .groupBy(party_column)
            .agg(*_species_sum_exprs())
        )
    elif (party_no := parse_number(number)) is None:
        raise ValueError(f"{number!r} is not a {role} number")
    else:
        sums = lots.filter(col(party_column) == party_no).agg(*_species_sum_exprs())
        sums = sums.withColumn(party_column, lit(party_no).cast("bigint"))
    total_exprs = _exact_total_exprs()
    return _unpivot_by_lot_type(
        sums, [party_column], {name: total_exprs[name] for name in lot_types}
    )


def _species_sum_exprs() -> list[Column]:
    prices = {name: when(col("species") == name, col("lot_price")) for name in SPECIES}
    return [sum_amounts(price).alias(name) for name, price in prices.items()]


def _aggregate_by_role(lots: DataFrame) -> DataFrame:
    party_columns = [col(f"{role}_no").alias(role) for role in ROLES]
    return (
        lots.unpivot(["species", "lot_price"], party_columns, "role", "party_no")
        .filter(col("party_no").isNotNull())
        .groupBy("role", "party_no")
        .agg(*_species_sum_exprs())
    )


def _exact_total_exprs() -> dict[str, Column]:
    both = add_amounts(col("cattle"), col("sheep"))
    return {
        "cattle": coalesce_zero("cattle"),
        "sheep": coalesce_zero("sheep"),
        "both": coalesce_zero(both),
    }


def _unpivot_by_lot_type(
    sums: DataFrame, keys: list[str], total_exprs: Mapping[str, Column]
) -> DataFrame:
    total_columns = [expr.alias(name) for name, expr in total_exprs.items()]
    return sums.select(*keys, *total_columns).unpivot(
        keys, list(total_exprs), "lot_type", "total"
    )
