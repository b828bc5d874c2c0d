"""Helpers for writing small test tables and comparing results with reference SQL."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from math import isclose
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from lotledger.schemas import TABLE_SCHEMAS
from lotledger.sources.files import Location
from lotledger.sources.tables import VersionedTable
from lotledger.statements import load_statement

NOON = datetime(2020, 9, 1, 12)
AS_OF = datetime(2020, 9, 27, 10)

_ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (5, 6, 8, 18)
    },
}


def write_file(path: Path, table: str, rows: Iterable[Mapping | Sequence]) -> None:
    """Write sequence or mapping rows to Parquet with the table's schema. Decimals may be strings."""
    schema = TABLE_SCHEMAS[table]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    arrays = {}
    for name, sql_type in schema.items():
        values = [row.get(name) for row in records]
        if sql_type.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
        arrays[name] = pa.array(values, _ARROW_TYPES[sql_type])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def write_tables(data_dir: Path, **tables: Iterable | None) -> str:
    """Write all tables to a directory. Unspecified tables are empty; pass None to skip one."""
    for name in TABLE_SCHEMAS:
        if (rows := tables.get(name, ())) is not None:
            write_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def lot(session_id: str, lot_no: int, **values: object) -> dict:
    """Build a lot row, deriving its day id and species from the session id."""
    species = "cattle" if session_id[0] in "Cc" else "sheep"
    key = {"session_id": session_id, "lot_no": lot_no, "day_id": int(session_id[1:])}
    return {**key, "species": species, **values}


def change(change_id: int, op: str, row: Mapping, timestamp: datetime = NOON) -> dict:
    """Build a row for the lot or registration change feed."""
    return {
        "change_id": change_id,
        "op": op,
        "changed_at": timestamp,
        "received_at": timestamp,
        **row,
    }


def upload(upload_id: int, day_id: int, kind: str, *lines: str) -> tuple:
    """Build an upload row whose CSV content is a header followed by the given lines."""
    return (
        upload_id,
        day_id,
        kind,
        f"{upload_id}.csv",
        NOON,
        "\n".join(["header", *lines]),
    )


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the result as sorted tuples, with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def format_rows(result: DataFrame) -> list[str]:
    """Format the sorted rows as space-separated strings, with a dash for null."""
    formatted_rows = (
        ("-" if value is None else str(value) for value in row)
        for row in rows_of(result)
    )
    return [" ".join(row) for row in formatted_rows]


def plan_of(result: DataFrame) -> str:
    """Return the physical plan: the final AQE plan if executed, otherwise the initial plan."""
    return result._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stopping_before_commit(table: str, label_part: str = "") -> Iterator[None]:
    """Make the enclosed job fail after writing a table's files but before committing them."""
    original_create_text = Location.create_text

    def create_text_or_crash(location: Location, text: str) -> None:
        *_, written_table, version, _ = location.path.split("/")
        if written_table == table and label_part in version:
            raise SimulatedCrash(location.path)
        original_create_text(location, text)

    with patch.object(Location, "create_text", create_text_or_crash):
        with pytest.raises((SimulatedCrash, StreamingQueryException), match=table):
            yield


def corrupt_partitions_without(
    out_dir: str, table: str, column: str, *values: object
) -> int:
    """Corrupt partitions containing none of the values so reads fail, and return their count."""
    corrupted_count = 0
    for partition in Path(out_dir, table).glob("*/_partition=*"):
        files = list(partition.glob("*.parquet"))
        column_values = {
            value for file in files for value in pq.read_table(file)[column].to_pylist()
        }
        if column_values.isdisjoint(values):
            corrupted_count += 1
            for file in files:
                file.write_bytes(bytes(file.stat().st_size))
    return corrupted_count


def read_output_table(spark, out_dir: Path | str, table_name: str) -> DataFrame:
    """Read the latest committed version of an output table with a fresh reader."""
    return VersionedTable(spark, f"{out_dir}/{table_name}").read()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                parquet_path = path / "*.parquet" if path.is_dir() else path
                conn.sql(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{parquet_path}')"
                )
        return conn.sql(sql).to_arrow_table()


def assert_matches_statement(
    result: DataFrame, data_dir: str, statement_name: str
) -> int:
    """Assert that columns, types and rows match the reference SQL, and return the row count."""
    actual = result.toArrow()
    expected = run_sql(data_dir, load_statement(statement_name))
    shape = _describe_table(actual)
    expected_shape = _describe_table(expected)
    assert shape == expected_shape, f"{shape} is not {expected_shape}"
    for row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    return actual.num_rows


def _describe_table(table: pa.Table) -> str:
    return f"{table.num_rows} rows of " + ", ".join(
        f"{f.name} {f.type}" for f in table.schema
    )


def _sort_key(value: object) -> tuple:
    return value is None, round(value, 6) if isinstance(value, float) else value


def _values_match(value: object, expected: object) -> bool:
    if isinstance(value, float) and isinstance(expected, float):
        return isclose(value, expected, rel_tol=1e-9, abs_tol=1e-12)
    return value == expected
