"""Replay the access log's calls to load a sale day's client files or catalogues."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lit,
    lower,
    regexp_extract,
    upper,
    when,
)

from lotledger.functions.ids import LOT_TYPES, SPECIES, normalise_lot_type
from lotledger.jobs.intake import write_lot_counts, load_files
from lotledger.sources.books import LedgerTables, WritableLedgerTables
from lotledger.sources.scratch import checkpoint

_CLIENT_ROUTINE = "load_registrations"
_CATALOGUE_ROUTINE = "load_presale_lots"

_FILES_KEY = ["day_id", "kind"]


def load_chosen_days(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    day_id: str | None = None,
    lot_type: str | None = None,
) -> DataFrame:
    """Load only the files requested by logged calls, and return a report row for each call.

    If ``day_id`` is given, runs a single call instead: for that day's ``lot_type`` catalogues, or
    its client files if ``lot_type`` is None. A call's ``status`` is ``bad_day``, ``unknown_type``
    or ``ok``. Files of different days or kinds have disjoint keys, so all calls run as one load.
    Inserted rows are attributed to the first call that requested their files.
    """
    books = WritableLedgerTables(spark, data_dir, out_dir)
    if day_id is None:
        events = _read_logged_calls(books)
        input_tables = ["upload_files", "access_log"]
    else:
        events = _build_single_call(spark, day_id, lot_type)
        input_tables = ["upload_files"]
    calls = checkpoint(_parse_calls(events).distinct())
    first_calls = (
        calls.select("event_id", "day_id", explode("kinds").alias("kind"))
        .groupBy(*_FILES_KEY)
        .agg(F.min("event_id").alias("event_id"))
    )
    requested_files = books["upload_files"].join(first_calls, _FILES_KEY, "left_semi")
    label = books.run_label("load_chosen_days", input_tables, day_id, lot_type)
    registrations, lots = load_files(
        books.with_tables(upload_files=requested_files), label
    )
    write_lot_counts(books, lots, label)

    inserted_rows = lots.select("day_id", "species").union(
        registrations.select("day_id", lit("clients"))
    )
    counts_by_kind = (
        inserted_rows.toDF(*_FILES_KEY)
        .groupBy(*_FILES_KEY)
        .count()
        .join(first_calls, _FILES_KEY)
    )
    counts_by_call = (
        counts_by_kind.groupBy("event_id")
        .pivot("kind", ["clients", *SPECIES])
        .sum("count")
    )
    count_columns = [f"{entity}_added" for entity in ("registrations", *SPECIES)]
    report = calls.drop("kinds").join(
        counts_by_call.toDF("event_id", *count_columns), "event_id", "left"
    )
    return report.fillna(0, count_columns)


def _read_logged_calls(books: LedgerTables) -> DataFrame:
    routine = lower("object_name").alias("routine")
    calls = books["access_log"].filter(upper("action_name") == "EXECUTE")
    load_calls = calls.filter(routine.isin(_CLIENT_ROUTINE, _CATALOGUE_ROUTINE))
    return load_calls.select("event_id", routine, "args")


def _build_single_call(
    spark: SparkSession, day_id: str, lot_type: str | None
) -> DataFrame:
    routine = _CLIENT_ROUTINE if lot_type is None else _CATALOGUE_ROUTINE
    call = spark.range(1).select("id", lit(routine), lit([str(day_id), lot_type]))
    return call.toDF("event_id", "routine", "args")


def _parse_calls(calls: DataFrame) -> DataFrame:
    """Parse each call into its ``day_id``, ``status`` and requested file ``kinds``."""
    day_id = regexp_extract(get("args", 0), r"\A *([0-9]{1,18}) *\z", 1).try_cast(
        "bigint"
    )
    kinds = when(col("routine") == _CLIENT_ROUTINE, lit(["clients"])).otherwise(
        _requested_species()
    )
    status = (
        when(day_id.isNull(), "bad_day")
        .when(kinds.isNull(), "unknown_type")
        .otherwise("ok")
    )
    return calls.select(
        "event_id",
        "routine",
        day_id.alias("day_id"),
        status.alias("status"),
        kinds.alias("kinds"),
    )


def _requested_species() -> Column:
    lot_type = normalise_lot_type(get("args", 1))
    return coalesce(
        *(
            when(lot_type == name, lit([*species]))
            for name, species in LOT_TYPES.items()
        )
    )
