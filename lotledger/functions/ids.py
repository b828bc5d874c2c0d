"""Normalise manually entered ids and lot types, which may have mixed case and trailing spaces."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, lit, lower, rtrim, substring, upper, when

SPECIES = ("cattle", "sheep")
LOT_TYPES = {"cattle": ("cattle",), "sheep": ("sheep",), "both": SPECIES}


def normalise_key(column: Column | str) -> Column:
    """Normalise an id or breed for comparison by trimming trailing spaces and upper-casing."""
    return upper(rtrim(column))


def normalise_key_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Apply ``normalise_key`` to the given columns."""
    return df.withColumns({name: normalise_key(name) for name in columns})


def matches_id(column: Column | str, *ids: str) -> Column:
    """Check whether the column matches any of the ids after normalising both sides."""
    return normalise_key(column).isin(*(normalise_key(lit(value)) for value in ids))


def session_id(species: Column, day_id: Column) -> Column:
    """Build a session id from the species initial and day id, such as ``C1619``."""
    return concat(upper(substring(species, 1, 1)), day_id.cast("string"))


def normalise_lot_type(column: Column | str) -> Column:
    """Return the normalised lot type, or null if it is unknown."""
    lot_type = lower(rtrim(column))
    return when(lot_type.isin(*LOT_TYPES), lot_type)


def parse_lot_type(text: str) -> str:
    """Parse a lot type argument. Unknown types raise ValueError rather than matching nothing."""
    lot_type = text.rstrip(" ").lower()
    if lot_type not in LOT_TYPES:
        raise ValueError(
            f"unknown lot type {text!r}: use one of {', '.join(LOT_TYPES)}"
        )
    return lot_type


def parse_number(text: int | str) -> int | None:
    """Parse a lot or client number argument, returning None if it is not a valid bigint."""
    match = re.fullmatch(r" *([+-]?)0*([0-9]{1,19}) *", str(text))
    if match is None:
        return None
    number = int(match[1] + match[2])
    return number if -(2**63) <= number < 2**63 else None
