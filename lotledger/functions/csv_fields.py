"""Split CSV lines into fields, then validate and convert the values.

Spark's CSV reader can't number lines, and it repairs malformed quotes instead of reporting them.
Each converter takes a string field and returns null if the value is invalid.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    upper,
    when,
)

Converter = Callable[[Column], Column]

NULL_MARKER = "\\N"

# Matches a comma and the next field. Possessive quantifiers avoid stack overflow on long lines.
_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"|([^",]*+))'


def split_line(line: Column, quoted: Column) -> Column:
    """Split a line into trimmed values (null if missing). Return null for malformed quoting."""
    prefixed_line = concat(lit(","), line)
    # Lines never contain a newline, so it is a safe delimiter once the quotes are removed.
    unquoted = replace(
        regexp_replace(prefixed_line, _FIELD_PATTERN, "\n$1$2"), lit('""'), lit('"')
    )
    fields = when(~quoted | ~line.contains('"'), split(line, ",")).when(
        prefixed_line.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"),
        split(substr(unquoted, lit(2)), "\n"),
    )
    return transform(fields, _trim_to_null)


def _trim_to_null(text: Column) -> Column:
    return when(~trim(text).isin("", NULL_MARKER), trim(text))


def text_converter(max_length: int) -> Converter:
    """Return a converter for strings of at most ``max_length`` characters."""
    return lambda text: when(length(text) <= max_length, text)


def id_converter(max_length: int) -> Converter:
    """Return a converter that accepts and upper-cases ids of at most ``max_length`` characters."""
    return lambda text: when(length(text) <= max_length, upper(text))


def digits_converter(max_digits: int) -> Converter:
    """Return a converter for unsigned integers of at most ``max_digits`` digits."""
    return lambda text: when(
        text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint")
    )


def integer_converter(min_value: int, max_value: int, sql_type: str) -> Converter:
    """Return a converter for optionally signed integers within an inclusive range."""

    def convert(text: Column) -> Column:
        number = text.try_cast("bigint")
        is_valid = text.rlike(r"\A[+-]?[0-9]++\z") & number.between(
            min_value, max_value
        )
        return when(is_valid, number).cast(sql_type)

    return convert


def decimal_converter(sql_type: str) -> Converter:
    """Return a converter for plain decimals that fit ``sql_type`` after rounding half up.

    The sign and fractional part are optional.
    """
    decimal_pattern = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"
    return lambda text: when(text.rlike(decimal_pattern), text.try_cast(sql_type))
