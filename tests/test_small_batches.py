"""Test partition pruning: a single-key micro-batch reads only the partitions for that key.

Each test runs a stream once, corrupts the files of all other partitions, and runs it again.
"""

from datetime import timedelta
from functools import partial
from itertools import count

import pytest

from lotledger import streaming
from lotledger.session import configured
from lotledger.sources.tables import TOMBSTONE_COLUMN, PARTITION_BYTES, VersionedTable
from tests.support import (
    AS_OF,
    NOON,
    change,
    format_rows,
    lot,
    corrupt_partitions_without,
    upload,
    write_tables,
    write_file,
)
from tests.yard import SAMPLE_TABLES


@pytest.fixture(autouse=True)
def tiny_partitions(spark):
    with configured(spark, {PARTITION_BYTES: "200"}):
        yield


@pytest.fixture
def deliver(spark, tmp_path, out_dir):
    """Return a helper that appends rows to a feed of the sample dataset and runs a stream."""
    file_ids = count()

    def write_and_run(stream, feed: str, *rows) -> None:
        if (file_id := next(file_ids)) == 0:
            write_tables(tmp_path / "in", **SAMPLE_TABLES | {feed: None})
        write_file(tmp_path / f"in/{feed}.parquet/{file_id}.parquet", feed, rows)
        stream(spark, str(tmp_path / "in"), out_dir=out_dir)

    return write_and_run


def read_latest_write(spark, out_dir: str, table_name: str, *columns: str) -> list[str]:
    """Return the formatted rows from the table's latest write, excluding tombstones."""
    table = VersionedTable(spark, f"{out_dir}/{table_name}")
    df = spark.read.parquet(table.folder(table.newest()))
    return format_rows(
        (
            df.filter(~df[TOMBSTONE_COLUMN]) if TOMBSTONE_COLUMN in df.columns else df
        ).select(*columns)
    )


def test_balances_read_only_affected_day_and_seller_partitions(spark, out_dir, deliver):
    run_batch = partial(deliver, streaming.stream_balances, "lots")
    run_batch(*SAMPLE_TABLES["lots"])
    for table in ("registrations", "stored_balances"):
        assert corrupt_partitions_without(out_dir, table, "day_id", 1620)
    for table in ("yard_clients", "stored_totals"):
        assert corrupt_partitions_without(out_dir, table, "client_id", "GUS01")
    run_batch(lot("S1620", 261, seller_no=40, lot_price="0.26"))
    assert read_latest_write(spark, out_dir, "stored_balances", "sold") == ["1000.26"]
    assert read_latest_write(spark, out_dir, "stored_totals", "total_sold") == [
        "46401.00"
    ]


def test_attendance_reads_only_affected_day_and_client_partitions(
    spark, out_dir, deliver
):
    def make_update(change_id: int, day_id: int, client_id: str) -> dict:
        registration = {"day_id": day_id, "client_no": 40, "client_id": client_id}
        return change(change_id, "update", registration)

    stream = partial(streaming.stream_attendance, as_of=AS_OF)
    deliver(
        stream,
        "registration_changes",
        make_update(1, 1619, "mia02"),
        make_update(2, 1620, "new04"),
    )
    for table in ("registrations", "sale_days", "live_registration_changes"):
        assert corrupt_partitions_without(out_dir, table, "day_id", 1620)
    assert corrupt_partitions_without(
        out_dir, "stored_totals", "client_id", "NEW04", "KIT03"
    )
    deliver(stream, "registration_changes", make_update(3, 1620, "kit03"))
    updated_totals = read_latest_write(
        spark, out_dir, "stored_totals", "client_id", "attended"
    )
    assert updated_totals == ["KIT03 1", "NEW04 0"]


def test_catalogue_intake_reads_only_affected_session_partitions(
    spark, out_dir, deliver
):
    run_batch = partial(deliver, streaming.stream_catalogue_intake, "upload_files")
    run_batch(upload(1, 1618, "sheep", "1,,,,,,,,,,,"))
    assert corrupt_partitions_without(out_dir, "lots", "session_id", "S1620")
    run_batch(upload(2, 1620, "sheep", "260,,,,,,,,,,,", "261,,,,,,,,,,,"))
    assert read_latest_write(spark, out_dir, "lots", "session_id", "lot_no") == [
        "S1620 261"
    ]


def test_sale_board_reads_only_affected_session_partitions(spark, out_dir, deliver):
    run_batch = partial(deliver, streaming.stream_sale_board, "lot_changes")
    run_batch(
        *(
            change(day, "insert", lot(f"C{day}", 1, lot_price="2.00"))
            for day in range(5)
        )
    )
    assert corrupt_partitions_without(out_dir, "live_lot_states", "session_id", "C3")
    run_batch(change(9, "insert", lot("c3", 2, lot_price="0.50")))
    assert read_latest_write(
        spark, out_dir, "live_sale_board", "session_id", "turnover"
    ) == ["C3 2.50"]


def test_account_visits_prune_by_account_and_rewrite_only_nearest_visit(
    spark, out_dir, deliver
):
    run_batch = partial(deliver, streaming.stream_account_visits, "access_log")
    run_batch(
        *(
            (n, NOON + timedelta(days=n // 5), f"clerk{n % 5}", "SELECT")
            for n in range(15)
        )
    )
    assert corrupt_partitions_without(out_dir, "live_visits", "principal", "clerk3")
    run_batch((99, NOON + timedelta(days=1, minutes=5), "clerk3", "UPDATE"))
    visits = read_latest_write(
        spark, out_dir, "live_visits", "principal", "ended_at", "events"
    )
    assert visits == ["clerk3 2020-09-02 12:05:00 2"]
