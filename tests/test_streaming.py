"""Streams give the batch answer whatever the order, the batches and the stops."""

from datetime import timedelta

import pytest

from lotledger import streaming
from lotledger.session import configured
from lotledger.sources.tables import VersionedTable
from tests.awkward import generate_edge_case_tables
from tests.catalogue import QUERIES
from tests.support import (
    NOON,
    assert_matches_statement,
    change,
    format_rows,
    lot,
    stopping_before_commit,
    read_output_table,
    write_tables,
    write_file,
)

# Each stream with its feeds, and the last table that a batch of it writes.
STREAMS = [
    (streaming.stream_balances, ["lots"], "stored_totals"),
    (streaming.stream_attendance, ["registration_changes"], "stored_totals"),
    (streaming.stream_catalogue_intake, ["upload_files"], "live_intake_counts"),
    (streaming.stream_sale_board, ["lot_changes"], "live_sale_board"),
    (streaming.stream_entry_rate, ["lot_changes"], "live_entry_rate"),
    (
        streaming.stream_walk_in_purchases,
        ["lot_changes", "registration_changes"],
        "live_walk_in_purchases",
    ),
    (streaming.stream_access_denials, ["access_log"], "live_access_denials"),
    (streaming.stream_account_visits, ["access_log"], "live_visits"),
]


@pytest.mark.parametrize(("stream", "feeds", "last_table"), STREAMS)
def test_a_stream_resumes_mid_batch_and_picks_up_later_files(
    spark, tmp_path, out_dir, stream, feeds, last_table
):
    tables = generate_edge_case_tables(seed=2)
    data_dir = write_tables(tmp_path / "in", **tables | dict.fromkeys(feeds))

    def land(part: int) -> None:
        for feed in feeds:
            write_file(
                tmp_path / f"in/{feed}.parquet/{part}.parquet",
                feed,
                tables[feed][part::3],
            )

    name = f"streaming/{stream.__name__}"
    land(0)
    land(1)
    with stopping_before_commit(last_table, "-1"):
        QUERIES[name](spark, data_dir, out_dir=out_dir)
    land(2)
    assert_matches_statement(
        QUERIES[name](spark, data_dir, out_dir=out_dir), data_dir, name
    )


def test_a_late_event_joins_two_written_visits(spark, tmp_path, out_dir):
    def visits_after(*minutes: int) -> list[str]:
        events = [
            (at, NOON + timedelta(minutes=at), "clerk", "update") for at in minutes
        ]
        write_file(
            tmp_path / f"access_log.parquet/{minutes[0]}.parquet", "access_log", events
        )
        streaming.stream_account_visits(spark, str(tmp_path), out_dir=out_dir)
        return format_rows(
            read_output_table(spark, out_dir, "live_visits").select(
                "ended_at", "writes"
            )
        )

    assert visits_after(0, 60) == ["2020-09-01 12:00:00 1", "2020-09-01 13:00:00 1"]
    assert visits_after(30, 60) == ["2020-09-01 13:00:00 3"]


def test_a_backfill_runs_in_several_batches_and_must_not_change(
    spark, tmp_path, out_dir
):
    changes = [change(number, "insert", lot("C1", number)) for number in range(9)]
    data_dir = write_tables(tmp_path / "in", lot_changes=changes)
    for _ in range(2):
        counts = streaming.stream_entry_rate(spark, data_dir, out_dir=out_dir)
        assert format_rows(counts) == ["C1 2020-09-01 12:00:00 9 0 0 0"]
        assert (
            len([*VersionedTable(spark, f"{out_dir}/live_entry_rate").history()]) == 3
        )

    write_tables(tmp_path / "in", lot_changes=changes[:1])
    with pytest.raises(ValueError, match="changed after its backfill began"):
        streaming.stream_entry_rate(spark, data_dir, out_dir=out_dir)


def test_walk_ins_keep_their_salts_when_the_cluster_changes(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in", lot_changes=None, registration_changes=None
    )
    walk_in = change(1, "insert", {"day_id": 1, "client_no": 7, "client_id": "new04"})
    write_file(
        tmp_path / "in/registration_changes.parquet/0",
        "registration_changes",
        [walk_in],
    )
    for start, partitions in enumerate(("2", "64")):
        purchases = [
            change(9 * start + n, "insert", lot("C1", n, buyer_no=7)) for n in range(9)
        ]
        write_file(
            tmp_path / f"in/lot_changes.parquet/{start}", "lot_changes", purchases
        )
        with configured(spark, {"spark.sql.shuffle.partitions": partitions}):
            pairs = streaming.stream_walk_in_purchases(spark, data_dir, out_dir=out_dir)
    assert pairs.count() == 18
    assert format_rows(
        read_output_table(spark, out_dir, "walk_in_purchases_salts")
    ) == ["2"]


def test_walk_ins_are_not_copied_to_every_partition(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "in", lot_changes=None, registration_changes=None
    )
    walk_in = change(1, "insert", {"day_id": 1, "client_no": 7, "client_id": "new04"})
    purchases = [change(n, "insert", lot("C1", n, buyer_no=7)) for n in range(30)]
    write_file(
        tmp_path / "in/registration_changes.parquet/0",
        "registration_changes",
        [walk_in],
    )
    write_file(tmp_path / "in/lot_changes.parquet/0", "lot_changes", purchases)
    with configured(spark, {"spark.sql.shuffle.partitions": "9"}):
        pairs = streaming.stream_walk_in_purchases(spark, data_dir, out_dir=out_dir)
    assert pairs.count() == 30
    assert format_rows(
        read_output_table(spark, out_dir, "walk_in_purchases_salts")
    ) == ["4"]


def test_tables_without_their_checkpoint_are_not_added_to(spark, yard_dir, out_dir):
    VersionedTable(spark, f"{out_dir}/live_entry_rate").replace(
        spark.range(1), "entry_rate-0"
    )
    with pytest.raises(FileNotFoundError, match="is lost"):
        streaming.stream_entry_rate(spark, yard_dir, out_dir=out_dir)


@pytest.mark.parametrize(("stream", "feeds"), [case[:2] for case in STREAMS])
def test_a_stream_with_no_files_yet_gives_no_rows(spark, tmp_path, stream, feeds):
    data_dir = write_tables(tmp_path, **dict.fromkeys(feeds))
    for feed in feeds:
        (tmp_path / f"{feed}.parquet").mkdir()
    assert_matches_statement(
        stream(spark, data_dir),
        write_tables(tmp_path / "empty"),
        f"streaming/{stream.__name__}",
    )
