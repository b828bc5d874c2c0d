"""Tests for ingesting uploaded files. The malformed lines are synthetic."""

import os
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from lotledger import jobs
from lotledger.functions.csv_fields import split_line
from lotledger.jobs import staging
from lotledger.sources.books import LedgerTables, CountMismatch
from lotledger.sources.uploads import LAYOUTS, judge_lines
from tests.support import (
    NOON,
    format_rows,
    rows_of,
    read_output_table,
    upload,
    write_tables,
)

CATTLE_LINE = "1,56,p_ann,P_Ann,Dun,S,2,14,400.00,2.50,57,3.17,0"
SHEEP = "1,56,p_ann,P_Ann,Dun,E,2,40,90.00,57,95.50,0"


def make_cattle_line(**overrides: str) -> str:
    fields = dict(zip(LAYOUTS["cattle"].names, CATTLE_LINE.split(",")))
    return ",".join((fields | overrides).values())


VALIDATION_CASES = [
    (CATTLE_LINE, None),
    (make_cattle_line(breed='"Dun, ""Poll"""'), None),
    (make_cattle_line(breed="🐄" * 20, seller_no="\\N", age=""), None),
    (
        make_cattle_line(
            avg_weight="heavy", buyer_no="32768", unit_price="1e3", passed_in="2"
        ),
        None,
    ),
    (make_cattle_line(unit_price='"' + 'x"" ' * 50_000 + '"'), None),
    (CATTLE_LINE + ",", "layout"),
    (SHEEP, "layout"),
    (" ", "layout"),
    (make_cattle_line(breed='"Dun'), "layout"),
    (make_cattle_line(breed='Dun "Poll"'), "layout"),
    (make_cattle_line(breed='"Dun" '), "layout"),
    (make_cattle_line(lot_no=""), "lot_no"),
    (make_cattle_line(lot_no="+1", seller_no="x"), "lot_no"),
    (make_cattle_line(seller_no="-1"), "seller_no"),
    (make_cattle_line(seller_no="5\t"), "seller_no"),
    (make_cattle_line(auctioneer_id="x" * 11), "auctioneer_id"),
    (make_cattle_line(quantity="128"), "quantity"),
    (make_cattle_line(reserve="999.995"), "reserve"),
    (make_cattle_line(reserve=".5"), "reserve"),
]


def test_rejection_reason_is_first_invalid_field(spark, tmp_path):
    file = upload(1, 7, "cattle", *(line for line, _ in VALIDATION_CASES))
    tables = LedgerTables(spark, write_tables(tmp_path, upload_files=[file]))
    validated_df = judge_lines(tables["upload_files"], LAYOUTS).select(
        "line_no", "reason"
    )
    assert rows_of(validated_df) == [
        (line_no, reason) for line_no, (_, reason) in enumerate(VALIDATION_CASES, 2)
    ]


def test_values_are_unquoted_trimmed_and_typed(spark, tmp_path):
    line = '00012, +56 ,"p_ann ",\\N,"Dun, ""Poll""",,-0,007,400.005,2.5,n/a,3,1'
    data_dir = write_tables(tmp_path, upload_files=[upload(1, 7, "cattle", line)])
    assert format_rows(jobs.csv_read_cattle_lots(spark, data_dir)) == [
        '1 2 7 12 56 P_ANN - Dun, "Poll" - 0 7 400.01 2.50 - 3.00 True'
    ]


def test_splits_on_lf_or_crlf_and_counts_empty_lines_in_line_numbers(spark, tmp_path):
    text = '\ufeffid,no\r\nab,1\r\n\r\n\n"cd",2\nef,3\r'
    data_dir = write_tables(
        tmp_path, upload_files=[(1, 7, "clients", "7Clients.csv", NOON, text)]
    )
    assert format_rows(jobs.csv_read_registrations(spark, data_dir)) == [
        "1 2 7 AB 1",
        '1 5 7 "CD" 2',
    ]
    assert format_rows(jobs.csv_bad_rows(spark, data_dir)) == [
        "1 6 clients client_no ef,3\r"
    ]


def test_line_count_mismatch_prevents_publishing(spark, tmp_path, out_dir, monkeypatch):
    def validate_and_drop_first_line(files, layouts):
        return judge_lines(files, layouts).filter("line_no > 2")

    monkeypatch.setattr(staging, "judge_lines", validate_and_drop_first_line)
    data_dir = write_tables(
        tmp_path / "in", upload_files=[upload(1, 7, "sheep", SHEEP, SHEEP, "?")]
    )
    with pytest.raises(CountMismatch, match="read 3 lines but wrote 2"):
        jobs.csv_bad_rows(spark, data_dir, out_dir=out_dir)
    for name in ("accepted_lines", "rejected_lines"):
        with pytest.raises(FileNotFoundError):
            read_output_table(spark, out_dir, name)


def test_wide_sheep_layout_requires_thirteen_fields_and_ignores_four(spark, tmp_path):
    wide_line = make_cattle_line(
        avg_weight="heavy", buyer_no="?", unit_price="?", passed_in="?"
    )
    lines = [
        SHEEP,
        wide_line,
        make_cattle_line(reserve="1000"),
        make_cattle_line(lot_no="123456"),
    ]
    files = [upload(1, 7, "sheep", *lines), upload(2, 7, "cattle", CATTLE_LINE)]
    result_df = jobs.csv_read_sheep_lots_literal(
        spark, write_tables(tmp_path, upload_files=files)
    )
    assert format_rows(result_df) == ["1 3 7 1 56 P_ANN P_ANN Dun S 2 14 2.50"]


def test_fail_policy_skips_entire_file_with_invalid_line(spark, tmp_path, out_dir):
    files = [
        upload(1, 7, "cattle", CATTLE_LINE, "junk"),
        upload(2, 7, "sheep", SHEEP, "junk"),
        upload(3, 8, "sheep", SHEEP),
    ]
    data_dir = write_tables(tmp_path / "in", upload_files=files)

    def stage_and_get_upload_ids(**policies: str) -> list[list[str]]:
        jobs.csv_strict_load(spark, data_dir, out_dir=out_dir, **policies)
        tables = (
            read_output_table(spark, out_dir, f"staged_{kind}")
            for kind in ("cattle", "sheep")
        )
        return [format_rows(table.select("upload_id")) for table in tables]

    assert stage_and_get_upload_ids() == [["1"], ["3"]]
    assert stage_and_get_upload_ids(cattle="fail", sheep="reject") == [[], ["2", "3"]]
    with pytest.raises(ValueError, match="error policy"):
        stage_and_get_upload_ids(sheep="ignore")


def test_inbox_files_get_ids_in_arrival_order_and_are_ingested_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    data_dir = write_tables(tmp_path / "in", upload_files=None)
    inbox.mkdir()

    def ingest_files(*names: str) -> list[str]:
        for mtime, name in enumerate(names):
            (inbox / name).write_text(f"header\n{SHEEP}\n")
            os.utime(inbox / name, (mtime, mtime))
        ingested_df = jobs.receive_files(spark, data_dir, inbox=str(inbox))
        return format_rows(ingested_df.select("upload_id", "day_id", "kind"))

    assert ingest_files("S7.csv", "notes.txt", "7Clients.csv") == [
        "1 7 sheep",
        "2 7 clients",
    ]
    assert ingest_files("c8.CSV") == ["3 8 cattle"]
    assert jobs.csv_read_sheep_lots(spark, data_dir).count() == 1


def _reference_split_line(line: str) -> list[str | None] | None:
    """Parse a CSV line character by character, returning None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif (character == '"') != (state == "closed"):
            return None
        else:
            fields[-1] += character
            state = "plain" if state in ("start", "plain") else "quoted"
    values = [field.strip(" ") for field in fields]
    return (
        None if state == "quoted" else [None if v in ("", "\\N") else v for v in values]
    )


def test_split_line_matches_reference_parser_on_all_short_lines(spark):
    tokens = ['"', ",", " ", "é", "\\N", "\r"]
    lines = [
        "".join(line) for size in range(1, 7) for line in product(tokens, repeat=size)
    ]
    parsed_df = spark.createDataFrame(pa.table({"line": lines})).withColumn(
        "values", split_line(col("line"), quoted=lit(True))
    )
    assert dict(rows_of(parsed_df)) == {
        line: _reference_split_line(line) for line in lines
    }
