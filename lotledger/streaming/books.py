"""Update the ledger tables as lots, registration changes and catalogues arrive."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lotledger.functions.ids import SPECIES, normalise_key_columns
from lotledger.jobs.intake import get_blocked_lot_keys
from lotledger.jobs.ledger import Ledger, OpeningBalanceMode
from lotledger.period import resolve_as_of
from lotledger.plans.attendance import get_recent_attendances
from lotledger.plans.feeds import last_registration_changes
from lotledger.plans.intake import get_lines_to_insert, presale_lots, with_session
from lotledger.schemas import REGISTRATION_KEY, REGISTRATION_SCHEMA
from lotledger.session import run_concurrently
from lotledger.sources.books import LedgerTables
from lotledger.sources.uploads import (
    get_invalid_lines,
    judge_lines,
    get_layouts,
    get_valid_lines,
)
from lotledger.streaming.runner import StreamJob

_INTAKE_METRICS = ("files", "valid_lines", "bad_lines", "lots_added")


def stream_balances(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Post sold lots to registrations and clients as they arrive, including late arrivals.

    Maintains ``stored_balances`` and ``stored_totals``, and returns the accounts with a posting.
    The stream delivers every lot, so a ledger that already has opening balances is rejected.
    """
    job = StreamJob("balances", spark, data_dir, out_dir, follow)
    ledger = Ledger(job.books)
    if ledger.opening() in (OpeningBalanceMode.LOTS, OpeningBalanceMode.STORED):
        raise ValueError(
            f"the ledger in {out_dir} holds the lots already: use a new output folder"
        )
    job.copy_for_lookups("registrations", "yard_clients")
    ledger.open(OpeningBalanceMode.STREAMED)
    job.for_each_batch(job.feed("lots"), ledger.post)
    return ledger.balances()


def stream_attendance(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow: bool = False,
    as_of: datetime | None = None,
) -> DataFrame:
    """Maintain attendance in ``stored_totals`` as registration changes arrive in any order.

    The one-year window ends at ``as_of`` (by default the stream's first start) and stays fixed for
    a given ``out_dir``. The streaming state holds the latest change per registration key, including
    deletes, so an older change that arrives late can't override it. Each batch decrements the count
    for a registration's previous client and increments it for the new one.
    """
    job = StreamJob("attendance", spark, data_dir, out_dir, follow)
    as_of = datetime.fromisoformat(
        job.setting("as_of", resolve_as_of(spark, as_of).isoformat())
    )
    ledger = Ledger(job.books)
    state_table = job.books.output("live_registration_changes")
    job.copy_for_lookups("registrations", "sale_days")
    ledger.count_attendance(as_of, "stream")

    def update_attendance(batch: DataFrame, label: str) -> None:
        prior_changes = state_table.read_or_empty(
            batch.schema, before=label, near=batch
        )
        ledger.move_attendance(
            _compute_attendance_deltas(batch, prior_changes, job.books, as_of), label
        )

    changes = last_registration_changes(job.feed("registration_changes"))
    job.maintain(state_table, changes, REGISTRATION_KEY, then=update_attendance)
    return ledger.people.read().select("client_id", "attended")


def stream_catalogue_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow: bool = False,
) -> DataFrame:
    """Ingest catalogues as they arrive, and return file, line and added-lot counts per session.

    Appends each new lot once to ``lots``, and each invalid line to ``live_rejected_lot_lines``.
    """
    job = StreamJob("catalogue_intake", spark, data_dir, out_dir, follow)
    lots = job.books.own_copy("lots")
    staged, rejected, metrics = (
        job.books.output(f"live_{name}")
        for name in ("staged_lot_lines", "rejected_lot_lines", "intake_counts")
    )

    def ingest_batch(files: DataFrame, label: str) -> None:
        parsed_lines = staged.append(
            with_session(judge_lines(files, get_layouts(*SPECIES))), label
        )
        new_lines = get_lines_to_insert(
            get_valid_lines(parsed_lines), get_blocked_lot_keys(job.books, parsed_lines)
        )
        added_lots, _ = run_concurrently(
            spark,
            partial(lots.append, presale_lots(new_lines), label),
            partial(rejected.append, get_invalid_lines(parsed_lines), label),
        )
        metrics.append(
            _compute_intake_metrics(with_session(files), parsed_lines, added_lots),
            label,
        )

    job.for_each_batch(
        job.feed("upload_files").filter(col("kind").isin(*SPECIES)), ingest_batch
    )
    counts = metrics.read_or_empty("session_id string, counted string, count bigint")
    return (
        counts.groupBy("session_id")
        .pivot("counted", [*_INTAKE_METRICS])
        .sum("count")
        .fillna(0)
    )


def _compute_attendance_deltas(
    batch: DataFrame, prior_changes: DataFrame, tables: LedgerTables, as_of: datetime
) -> DataFrame:
    """Return each client's attendance delta (``step``) for a batch, given the prior changes."""

    def get_active_registrations(changes: DataFrame) -> DataFrame:
        return changes.filter(col("op") != "delete").select(*REGISTRATION_SCHEMA)

    stored = normalise_key_columns(tables.near("registrations", batch), "client_id")
    stored, prior_changes = (
        df.join(batch, REGISTRATION_KEY, "left_semi") for df in (stored, prior_changes)
    )
    previous = stored.join(prior_changes, REGISTRATION_KEY, "left_anti").union(
        get_active_registrations(prior_changes)
    )
    deltas = previous.withColumn("step", lit(-1)).union(
        get_active_registrations(batch).select("*", lit(1))
    )
    batch_tables = tables.with_tables(
        registrations=deltas, sale_days=tables.near("sale_days", batch)
    )
    return (
        get_recent_attendances(batch_tables, as_of)
        .groupBy("client_id")
        .agg(F.sum("step").alias("step"))
    )


def _compute_intake_metrics(
    files: DataFrame, parsed_lines: DataFrame, added_lots: DataFrame
) -> DataFrame:
    metric_name = when(col("reason").isNull(), "valid_lines").otherwise("bad_lines")
    return (
        files.select("session_id", lit("files").alias("counted"))
        .union(parsed_lines.select("session_id", metric_name))
        .union(added_lots.select("session_id", lit("lots_added")))
        .groupBy("session_id", "counted")
        .count()
    )
