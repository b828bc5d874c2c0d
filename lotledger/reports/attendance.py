"""Client attendance, retention and participation reports."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    day,
    lag,
    month,
    struct,
    trunc,
    when,
    year,
)

from lotledger.functions.dates import month_index, trailing_year
from lotledger.functions.ids import matches_id, normalise_key_columns
from lotledger.operators.joins import join_aggregate
from lotledger.operators.similarity import similar_sets
from lotledger.period import resolve_as_of
from lotledger.plans.attendance import get_recent_attendances
from lotledger.plans.feeds import merged_registrations
from lotledger.plans.parties import (
    get_attendances,
    read_clients,
    read_registrations,
    with_sale_date,
)
from lotledger.schemas import REGISTRATION_KEY, REGISTRATION_SCHEMA
from lotledger.sources.books import LedgerTables


def recent_registrations(
    spark: SparkSession,
    data_dir: str,
    *,
    client_id: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the registrations counted in trailing-year attendance, optionally for one client."""
    recent = get_recent_attendances(
        LedgerTables(spark, data_dir), resolve_as_of(spark, as_of)
    )
    if client_id is not None:
        recent = recent.filter(matches_id("client_id", client_id))
    return recent.select(*REGISTRATION_SCHEMA, "sale_date")


def attendance_refresh_literal(
    spark: SparkSession, data_dir: str, *, as_of: datetime | None = None
) -> DataFrame:
    """Reproduce legacy attendance, which is counted by client number and only after an update.

    A client's update with the highest registration key determines their number. All trailing-year
    registrations with that number are counted, including those of other clients.
    """
    tables = LedgerTables(spark, data_dir)
    client_numbers = (
        normalise_key_columns(tables["registration_changes"], "client_id")
        .filter(col("op") == "update")
        .groupBy("client_id")
        .agg(F.max(struct(*REGISTRATION_KEY)).client_no.alias("counted_no"))
    )
    counts_by_number = (
        with_sale_date(merged_registrations(tables), tables)
        .filter(col("sale_date").between(*trailing_year(resolve_as_of(spark, as_of))))
        .groupBy(col("client_no").alias("counted_no"))
        .agg(count("*").alias("attended"))
    )
    counts_by_client = join_aggregate(
        client_numbers, counts_by_number, ["counted_no"], "left"
    )
    all_clients = (
        read_clients(tables)
        .select("client_id")
        .join(counts_by_client, "client_id", "left")
    )
    return all_clients.fillna({"attended": 0})


def attendance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's trailing-year attendance as of every date they attended."""
    by_date = (
        get_attendances(LedgerTables(spark, data_dir))
        .groupBy("client_id", "sale_date")
        .count()
    )

    # Encode dates as yyyymmdd so that a one-year offset is 10000, regardless of leap years.
    month_and_day = month("sale_date") * 100 + day("sale_date")
    client_window = Window.partitionBy("client_id").orderBy("digits")
    attended = when(
        month_and_day == 229, F.sum("count").over(client_window.rangeBetween(-10001, 0))
    ).otherwise(F.sum("count").over(client_window.rangeBetween(-10000, 0)))
    return by_date.withColumn(
        "digits", year("sale_date") * 10000 + month_and_day
    ).select(
        "client_id",
        "sale_date",
        attended.alias("attended"),
        datediff("sale_date", lag("sale_date").over(client_window)).alias(
            "days_since_last"
        ),
    )


def attendance_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly client retention, with cohorts defined by first attendance quarter."""
    quarter = trunc("sale_date", "quarter").alias("quarter")
    quarters = (
        get_attendances(LedgerTables(spark, data_dir))
        .select("client_id", quarter)
        .distinct()
    )
    quarters_later = ((month_index("quarter") - month_index("cohort")) / 3).cast("int")
    return (
        quarters.withColumn(
            "cohort", F.min("quarter").over(Window.partitionBy("client_id"))
        )
        .groupBy("cohort", quarters_later.alias("quarters_later"))
        .agg(count("*").alias("active"))
        # All members are active in the cohort's first quarter, so the maximum is the cohort size.
        .withColumn("cohort_size", F.max("active").over(Window.partitionBy("cohort")))
        .withColumn("retention", col("active") / col("cohort_size"))
    )


def day_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's registrations that only offered stock, only bought, did both or neither."""
    tables = LedgerTables(spark, data_dir)
    buyer = when(col("lot_price").isNotNull(), col("buyer_no"))
    activity = (
        tables["lots"]
        .select("day_id", col("seller_no").alias("offered"), buyer.alias("bought"))
        .unpivot("day_id", ["offered", "bought"], "act", "client_no")
        .groupBy(*REGISTRATION_KEY)
        .agg(
            *(
                bool_or(col("act") == action).alias(action)
                for action in ("offered", "bought")
            )
        )
    )
    offered = col("offered")
    bought = col("bought")
    return (
        tables["registrations"]
        .join(activity, REGISTRATION_KEY, "left")
        .fillna(False)
        .groupBy("day_id")
        .agg(
            count("*").alias("registered"),
            count_if(offered & ~bought).alias("only_offered"),
            count_if(~offered & bought).alias("only_bought"),
            count_if(offered & bought).alias("did_both"),
            count_if(~offered & ~bought).alias("onlookers"),
        )
    )


def similar_attendance(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = 0.5,
    min_days: int = 5,
) -> DataFrame:
    """Find client pairs who attend mostly the same days, such as partners or duplicate clients.

    Uses exact Jaccard similarity over the days attended, so no qualifying pair is missed.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    days = (
        read_registrations(LedgerTables(spark, data_dir))
        .select("client_id", "day_id")
        .dropna()
    )
    threshold = Fraction(min_similarity).limit_denominator()
    pairs = similar_sets(days.toDF("id", "token"), threshold, min_days)
    return pairs.toDF("client_a", "client_b", "shared_days", "similarity")
