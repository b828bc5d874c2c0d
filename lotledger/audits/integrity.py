"""Data integrity checks: missing values, orphaned foreign keys, duplicates and sequence gaps."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    stack,
    when,
)

from lotledger.functions.ids import normalise_key, normalise_key_columns
from lotledger.functions.money import coalesce_zero
from lotledger.operators.ordered import add_lag_and_lead
from lotledger.operators.similarity import pairs_within_one_edit
from lotledger.plans.intake import lot_keys
from lotledger.plans.parties import (
    get_normalized_names,
    read_registrations,
    read_sessions,
)
from lotledger.schemas import LOT_KEY, LOTS
from lotledger.sources.books import LedgerTables

# Maps each table to its foreign key columns and the tables they reference.
_FOREIGN_KEYS = {
    "sale_sessions": {"day_id": "sale_days"},
    "registrations": {"day_id": "sale_days", "client_id": "yard_clients"},
    "lots": {
        "day_id": "sale_days",
        "session_id": "sale_sessions",
        "agent_id": "agents",
        "auctioneer_id": "agents",
        "seller_no": "registrations",
        "buyer_no": "registrations",
    },
}
_REFERENCED_COLUMNS = {
    "sale_days": "day_id",
    "sale_sessions": "session_id",
    "yard_clients": "client_id",
    "agents": "agent_id",
    "registrations": "client_no",
}


def lots_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts for each column of the lots table, by species.

    Fails if the table does not match the declared schema.
    """
    tables = LedgerTables(spark, data_dir)
    tables.check("lots")
    columns = [name for name in LOTS if name != "species"]
    as_strings = tables["lots"].select(
        "species", *(col(name).cast("string") for name in columns)
    )
    value_counts = (
        as_strings.unpivot("species", columns, "column_name", "value")
        .groupBy("species", "column_name", "value")
        .count()
    )
    return value_counts.groupBy("species", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(col("value").isNull(), col("count")).otherwise(0)).alias("nulls"),
        count("value").alias("distinct_values"),
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned references for each foreign key."""
    tables = LedgerTables(spark, data_dir)
    refs = reduce(
        DataFrame.union,
        (_unpivot_foreign_keys(tables, table) for table in _FOREIGN_KEYS),
    )
    targets = (
        tables[table].select(
            lit(table).alias("target"), _foreign_key_as_string(column).alias("value")
        )
        for table, column in _REFERENCED_COLUMNS.items()
    )
    target_keys = reduce(DataFrame.union, targets).withColumn("found", lit(True))
    joined = (
        refs.groupBy(*refs.columns)
        .count()
        .join(target_keys, ["target", "value"], "left")
    )

    fk_names = [
        f"{table}.{column}"
        for table, fk_columns in _FOREIGN_KEYS.items()
        for column in fk_columns
    ]
    all_foreign_keys = spark.range(1).select(explode(lit(fk_names)).alias("link"))
    is_orphan = col("value").isNotNull() & col("found").isNull()
    return (
        joined.unionByName(all_foreign_keys, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("count"))).alias("nulls"),
            F.sum(when(is_orphan, col("count"))).alias("orphans"),
            count_if(is_orphan).alias("missing_keys"),
        )
        .fillna(0)
    )


def misplaced_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lots whose day or species differs from their session's, even with valid foreign keys.

    Client numbers are looked up by the lot's own day, so a wrong day posts the sale to the wrong
    clients.
    """
    tables = LedgerTables(spark, data_dir)
    sessions = read_sessions(tables).select("session_id", "day_id", "species")
    lots = tables["lots"].select(*LOT_KEY, "lot_price", "day_id", "species")
    joined = lots.join(
        sessions.toDF("session_key", "session_day_id", "session_species"),
        normalise_key("session_id") == col("session_key"),
    )
    wrong_day = col("day_id") != col("session_day_id")
    wrong_species = col("species") != col("session_species")
    return joined.filter(wrong_day | wrong_species).drop("session_key")


def double_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients with multiple registrations on one day, each counted as an attendance."""
    return (
        read_registrations(LedgerTables(spark, data_dir))
        .filter(col("client_id").isNotNull())
        .groupBy("day_id", "client_id")
        .agg(
            count("*").alias("numbers"),
            F.min("client_no").alias("first_no"),
            F.max("client_no").alias("last_no"),
        )
        .filter(col("numbers") > 1)
    )


def duplicate_lot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate lot keys and the amount they add to balances beyond a single sale.

    ``versions`` is 1 for exact duplicates and greater than 1 when the rows conflict.
    """
    lots = normalise_key_columns(LedgerTables(spark, data_dir)["lots"], "session_id")
    price = col("lot_price")
    row_count = col("count")
    return (
        lots.groupBy(*LOTS)
        .count()
        .groupBy(*LOT_KEY)
        .agg(
            F.sum(row_count).alias("copies"),
            count("*").alias("versions"),
            F.sum(when(price.isNotNull(), row_count).otherwise(0)).alias(
                "priced_copies"
            ),
            coalesce_zero(F.sum(price * row_count) - F.max(price)).alias(
                "excess_price"
            ),
        )
        .filter(col("copies") > 1)
    )


def lot_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in each session's lot numbers, indicating lost rows or lots not yet entered."""
    distinct_keys = lot_keys(LedgerTables(spark, data_dir)["lots"]).distinct()
    lot_numbers = add_lag_and_lead(distinct_keys, ["session_id"], ["lot_no"])
    lot_no = col("lot_no")
    next_lot_no = col("next.lot_no")
    return lot_numbers.filter(next_lot_no - 1 > lot_no).select(
        "session_id",
        (lot_no + 1).alias("gap_start"),
        (next_lot_no - 1).alias("gap_end"),
        (next_lot_no - 1 - lot_no).alias("missing"),
    )


def duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return client pairs with names within edit distance 1, ignoring case and extra spaces."""
    pairs = pairs_within_one_edit(get_normalized_names(LedgerTables(spark, data_dir)))
    return pairs.toDF("client_a", "client_b", "distance")


def _unpivot_foreign_keys(tables: LedgerTables, table: str) -> DataFrame:
    """Unpivot to one row per input row and foreign key, so one scan covers all foreign keys."""
    foreign_keys = (
        (lit(f"{table}.{column}"), lit(target), _foreign_key_as_string(column))
        for column, target in _FOREIGN_KEYS[table].items()
    )
    stacked = stack(
        lit(len(_FOREIGN_KEYS[table])), *(expr for fk in foreign_keys for expr in fk)
    )
    return tables[table].select(stacked.alias("link", "target", "value"))


def _foreign_key_as_string(column: str) -> Column:
    """Cast a key to string so all key types share a column. Prefix client numbers with the day."""
    value = col(column).cast("string")
    if column.endswith("_no"):
        return concat(col("day_id").cast("string"), lit("/"), value)
    return normalise_key(value)
