"""Parse and validate manually entered lots, given as values in the lots table's column order."""

import csv
import re
from collections.abc import Sequence
from decimal import Decimal
from typing import NewType

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotledger.functions.ids import SPECIES
from lotledger.schemas import LOTS

TypedLot = NewType("TypedLot", tuple)

_REQUIRED_COLUMNS = ("session_id", "lot_no", "day_id", "species")
_SMALL_INT_COLUMNS = ("age", "quantity")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "string": pa.string(),
}


def create_lots_df(spark: SparkSession, lots: Sequence[TypedLot]) -> DataFrame:
    """Build a DataFrame with the lots schema plus ``position``. Invalid lots raise ValueError."""
    for lot in lots:
        _check(lot)
    columns = {"position": pa.array(range(len(lots)), pa.int64())}
    for index, name in enumerate(LOTS):
        columns[name] = _to_arrow_array(name, [lot[index] for lot in lots])
    return spark.createDataFrame(pa.table(columns))


def parse_lot(line: str) -> TypedLot:
    """Parse a CSV line into a lot, treating empty fields as null."""
    fields = zip(next(csv.reader([line])), LOTS.values(), strict=True)
    values = (
        pa.scalar(text or None, pa.string()).cast(_to_arrow_type(sql_type))
        for text, sql_type in fields
    )
    return TypedLot(tuple(value.as_py() for value in values))


def _check(lot: TypedLot) -> None:
    if len(lot) != len(LOTS):
        raise ValueError(f"a lot has {len(LOTS)} values, not {len(lot)}")
    values = dict(zip(LOTS, lot))
    if missing := [name for name in _REQUIRED_COLUMNS if values[name] is None]:
        raise ValueError(f"{missing[0]} must be given")
    if values["species"] not in SPECIES:
        raise ValueError(f"species must be {' or '.join(SPECIES)}")
    for name in _SMALL_INT_COLUMNS:
        if values[name] is not None and values[name] not in range(-128, 128):
            raise ValueError(f"{name} must be a whole number from -128 to 127")


def _to_arrow_array(name: str, values: list) -> pa.Array:
    arrow_type = _to_arrow_type(LOTS[name])
    try:
        exact_values = [
            Decimal(str(value)) if isinstance(value, float) else value
            for value in values
        ]
        column = pa.array(exact_values, arrow_type)
    except (pa.ArrowException, OverflowError) as exc:
        raise ValueError(f"{name} does not fit {LOTS[name]}") from exc
    if column.to_pylist() != exact_values:
        raise ValueError(f"{name} does not fit {LOTS[name]}")
    return column


def _to_arrow_type(sql_type: str) -> pa.DataType:
    return _ARROW_TYPES.get(sql_type) or pa.decimal128(
        *map(int, re.findall("[0-9]+", sql_type))
    )
