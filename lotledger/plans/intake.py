"""Build ledger inserts from requests and uploaded lines, keeping the first record per new key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, when

from lotledger.functions.dates import time_of_day
from lotledger.functions.ids import (
    SPECIES,
    normalise_lot_type,
    session_id,
    normalise_key_columns,
)
from lotledger.operators.changes import conform_to_schema, first_per_key
from lotledger.operators.dealing import KeyPartitioner
from lotledger.operators.joins import (
    exceeds_broadcast_limit,
    join_aggregate,
    split_by_bloom_filter,
    semi_join,
)
from lotledger.plans.parties import read_sessions
from lotledger.schemas import LOT_KEY, LOTS
from lotledger.sources.books import LedgerTables
from lotledger.sources.uploads import LINE_KEY

# A catalogue may include these columns, but only the auction itself sets their values.
SALE_RESULT_COLUMNS = ("avg_weight", "buyer_no", "unit_price", "passed_in")


def request_outcomes(tables: LedgerTables) -> DataFrame:
    """Return each request to open a sale day with its ``outcome`` and the sessions it creates."""
    requests = tables["day_requests"].withColumn(
        "lot_type", normalise_lot_type("lot_type")
    )
    existing_days = tables["sale_days"].select("day_id", lit(True).alias("is_open"))

    valid_requests = requests.select("day_id", "request_id", "lot_type").dropna()
    first_requests = first_per_key(valid_requests, ["day_id"], ["request_id"])
    new_sessions = _get_new_session_ids(
        first_requests.join(existing_days, "day_id", "left_anti"), tables
    )

    outcome = (
        when(col("lot_type").isNull(), "unknown_type")
        .when(col("day_id").isNull(), "no_id")
        .when(col("is_open"), "exists")
        .when(col("is_granted"), "created")
        .otherwise("duplicate")
    )
    return (
        requests.join(existing_days, "day_id", "left")
        .join(new_sessions.withColumn("is_granted", lit(True)), "request_id", "left")
        .select(
            "request_id",
            "day_id",
            "sale_date",
            outcome.alias("outcome"),
            "cattle_session",
            "sheep_session",
            when(col("is_granted"), time_of_day("requested_at")).alias("start_time"),
        )
    )


def _get_new_session_ids(
    accepted_requests: DataFrame, tables: LedgerTables
) -> DataFrame:
    """Return the requested session ids that don't exist yet, for each accepted request."""
    existing_sessions = read_sessions(tables).select(
        "session_id", lit(True).alias("is_taken")
    )
    requested = (
        accepted_requests.withColumn("species", explode(lit(list(SPECIES))))
        .filter(col("lot_type").isin("both", col("species")))
        .withColumn("session_id", session_id(col("species"), col("day_id")))
        .join(existing_sessions, "session_id", "left")
    )
    new_id = when(col("is_taken").isNull(), col("session_id"))
    ids = {
        species: F.max(when(col("species") == species, new_id)) for species in SPECIES
    }
    return requested.groupBy("request_id").agg(
        *(ids[name].alias(f"{name}_session") for name in ids)
    )


def build_new_days(outcomes: DataFrame) -> DataFrame:
    """Build the ``sale_days`` rows to insert for accepted requests."""
    return outcomes.filter(col("outcome") == "created").select("day_id", "sale_date")


def build_new_sessions(outcomes: DataFrame) -> DataFrame:
    """Build the ``sale_sessions`` rows to insert for accepted requests."""
    session_columns = [col(f"{species}_session").alias(species) for species in SPECIES]
    return (
        outcomes.unpivot(
            ["day_id", "start_time"], session_columns, "species", "session_id"
        )
        .filter(col("session_id").isNotNull())
        .select("session_id", "day_id", "species", "start_time")
    )


def with_session(rows: DataFrame) -> DataFrame:
    """Add ``species`` and ``session_id`` to rows representing catalogue files or lines."""
    session = session_id(col("kind"), col("day_id"))
    return rows.withColumns({"species": col("kind"), "session_id": session})


def presale_lots(lines: DataFrame) -> DataFrame:
    """Conform catalogue lines to the lot schema, setting the sale result columns to null."""
    return conform_to_schema(lines.drop(*SALE_RESULT_COLUMNS), LOTS)


def lot_keys(lots: DataFrame) -> DataFrame:
    """Return the normalised key of each stored lot."""
    return normalise_key_columns(lots, "session_id").select(*LOT_KEY)


def get_lines_to_insert(lines: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the first line in the earliest file for each key that doesn't exist yet.

    Existing keys are pre-filtered to those in the uploaded files. A day's files are small enough
    to broadcast, while a larger backlog uses a Bloom filter of bounded size. Either way, the
    target table is scanned but not shuffled.
    """
    key_columns = existing_keys.columns
    if exceeds_broadcast_limit(lines):
        candidate_keys, _ = split_by_bloom_filter(
            existing_keys,
            [col(name) for name in key_columns],
            lines.select(*key_columns),
        )
        partitioner = KeyPartitioner(lines, key_columns)
        first_lines = partitioner.firsts(lines, LINE_KEY)
        keys_to_skip = partitioner.deal(candidate_keys.distinct()).hint("merge")
    else:
        first_lines = first_per_key(lines, key_columns, LINE_KEY)
        keys_to_skip = semi_join(existing_keys, lines, key_columns).distinct()
    return first_lines.join(keys_to_skip, key_columns, "left_anti")


def get_skipped_lines(
    lines: DataFrame, inserted: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return valid lines that were not inserted, with reason ``known_key`` or ``repeated_key``."""
    reason = when(col("winner").isNull(), "known_key").otherwise("repeated_key")
    return (
        _with_first_occurrence(
            lines.select(*LINE_KEY, *key_columns), inserted.select(*key_columns)
        )
        .filter(~col("winner").eqNullSafe(struct(*LINE_KEY)))
        .select(*LINE_KEY, *key_columns, reason.alias("reason"))
    )


def _with_first_occurrence(lines: DataFrame, inserted_keys: DataFrame) -> DataFrame:
    """Add ``winner``: the position of the key's first line, or null if the key wasn't inserted."""
    key_columns = inserted_keys.columns
    position = struct(*LINE_KEY)
    if not exceeds_broadcast_limit(lines):
        first_lines = lines.groupBy(*key_columns).agg(F.min(position).alias("winner"))
        return join_aggregate(
            lines,
            first_lines.join(inserted_keys, key_columns, "left_semi"),
            key_columns,
            "left",
        )
    partitioner = KeyPartitioner(lines, key_columns)
    first_lines = partitioner.firsts(lines, LINE_KEY).select(
        *key_columns, position.alias("winner")
    )
    # Keys are unique, so an inner join is safe. A semi join would be pushed below the aggregate.
    inserted_lines = first_lines.join(inserted_keys.hint("merge"), key_columns).hint(
        "merge"
    )
    if partitioner.has_hot_key:
        return join_aggregate(lines, inserted_lines, key_columns, "left")
    return partitioner.deal(lines).join(inserted_lines, key_columns, "left")
