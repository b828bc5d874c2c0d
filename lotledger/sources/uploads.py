"""Layouts, parsing and line-level validation for uploaded CSV files."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    floor,
    get,
    inline,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_substr,
    struct,
    substring_index,
    when,
)

from lotledger.functions.csv_fields import (
    Converter,
    decimal_converter,
    digits_converter,
    id_converter,
    integer_converter,
    split_line,
    text_converter,
)

LINE_KEY = ["upload_id", "line_no"]

_LINES_PER_CHUNK = 1000


@dataclass(frozen=True)
class Field:
    """Parsing rules for a field. An invalid value rejects the line, unless the field is lenient."""

    convert: Converter
    required: bool = False
    lenient: bool = False


@dataclass(frozen=True)
class Layout:
    """The field order for one kind of file. None marks an ignored field."""

    positions: tuple[str | None, ...]
    quoted: bool = True

    @property
    def names(self) -> list[str]:
        return [name for name in self.positions if name]


# All supported fields, from left to right, with the constraints of the upload format.
FIELDS = {
    "client_id": Field(id_converter(5), required=True),
    "client_no": Field(integer_converter(0, 65535, "bigint"), required=True),
    "lot_no": Field(digits_converter(5), required=True),
    "seller_no": Field(integer_converter(0, 65535, "bigint")),
    "agent_id": Field(id_converter(10)),
    "auctioneer_id": Field(id_converter(10)),
    "breed": Field(text_converter(20)),
    "sex": Field(text_converter(1)),
    "age": Field(integer_converter(-128, 127, "int")),
    "quantity": Field(integer_converter(-128, 127, "int")),
    "avg_weight": Field(decimal_converter("decimal(6,2)"), lenient=True),
    "reserve": Field(decimal_converter("decimal(5,2)")),
    "buyer_no": Field(integer_converter(-32768, 32767, "bigint"), lenient=True),
    "unit_price": Field(decimal_converter("decimal(8,2)"), lenient=True),
    "passed_in": Field(integer_converter(0, 1, "boolean"), lenient=True),
}

_ENTRY_FIELDS = (
    "lot_no",
    "seller_no",
    "agent_id",
    "auctioneer_id",
    "breed",
    "sex",
    "age",
    "quantity",
)
_RESULT_FIELDS = ("buyer_no", "unit_price", "passed_in")

LAYOUTS = {
    "clients": Layout(("client_id", "client_no"), quoted=False),
    "cattle": Layout((*_ENTRY_FIELDS, "avg_weight", "reserve", *_RESULT_FIELDS)),
    "sheep": Layout((*_ENTRY_FIELDS, "reserve", *_RESULT_FIELDS)),
}

# Sheep files that use the cattle template. Only the catalogue entry fields are read.
WIDE_SHEEP_LAYOUT = Layout((*_ENTRY_FIELDS, None, "reserve", None, None, None))


def get_layouts(*kinds: str) -> dict[str, Layout]:
    """Return the default layouts for the given file kinds."""
    return {kind: LAYOUTS[kind] for kind in kinds}


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files in a folder as ``upload_files`` rows without an ``upload_id``.

    The day and kind come from the file name: ``1621Clients.csv``, ``C1621.csv`` or ``S1621.csv``.
    Files with other names are skipped.
    """
    file_name = substring_index("path", "/", -1)
    kind = (
        when(file_name.rlike(r"(?i)\A[0-9]{1,18}clients\.csv\z"), "clients")
        .when(file_name.rlike(r"(?i)\Ac[0-9]{1,18}\.csv\z"), "cattle")
        .when(file_name.rlike(r"(?i)\As[0-9]{1,18}\.csv\z"), "sheep")
    )
    files = spark.read.format("binaryFile").load(folder).filter(kind.isNotNull())
    return files.select(
        regexp_substr(file_name, lit("[0-9]+")).try_cast("bigint").alias("day_id"),
        kind.alias("kind"),
        file_name.alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        make_valid_utf8(col("content").cast("string")).alias("csv_text"),
    )


def explode_data_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per line, numbered from 1, then drop headers and empty lines."""
    lines = posexplode(F.split("csv_text", r"\r?\n")).alias("index", "line")
    return (
        files.select("upload_id", "day_id", "kind", lines)
        .filter((col("index") > 0) & (col("line") != ""))
        .withColumn("line_no", col("index").cast("bigint") + 1)
        .select(*LINE_KEY, "day_id", "kind", "line")
    )


def judge_lines(files: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Parse the data lines of the given file kinds into typed, validated columns in one pass.

    ``reason`` is null for a valid line. Otherwise it is ``layout`` if the quoting or field count is
    wrong, or the name of the leftmost invalid field. Invalid lines keep their raw text in ``line``.
    """
    used_names = set(chain.from_iterable(layout.names for layout in layouts.values()))
    fields = {name: field for name, field in FIELDS.items() if name in used_names}
    # Parsing a line costs far more than shuffling it, so spread large files across tasks first.
    lines = explode_data_lines(files.filter(col("kind").isin(*layouts)))
    lines = lines.repartition("upload_id", floor(col("line_no") / _LINES_PER_CHUNK))
    parsed = _extract_raw_fields(lines, layouts, [*fields]).withColumns(
        {name: field.convert(col(f"{name}_text")) for name, field in fields.items()}
    )
    field_errors = [
        when(_is_field_invalid(name, layouts), name)
        for name, field in fields.items()
        if not field.lenient
    ]
    reason = coalesce(when(~col("fits_layout"), "layout"), *field_errors)
    # The generator blocks predicate pushdown. Without it, Spark would inline the whole parsing
    # expression into a downstream filter on these columns, once per field the filter references.
    result_cols = inline(array(struct("reason", *fields)))
    validated = parsed.withColumn("reason", reason).select(
        *LINE_KEY, "day_id", "kind", "line", result_cols
    )
    return validated.withColumn("line", when(col("reason").isNotNull(), col("line")))


def get_valid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation, with their parsed values."""
    return parsed_lines.filter(col("reason").isNull()).drop("reason", "line")


def get_invalid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their location, rejection reason and raw text."""
    return parsed_lines.filter(col("reason").isNotNull()).select(
        *LINE_KEY, "kind", "reason", "line"
    )


def _extract_raw_fields(
    lines: DataFrame, layouts: Mapping[str, Layout], names: list[str]
) -> DataFrame:
    """Add ``fits_layout`` and, for each field, its trimmed text as ``<name>_text``."""
    quoted = _case_by_kind({kind: layout.quoted for kind, layout in layouts.items()})
    field_count = _case_by_kind(
        {kind: len(layout.positions) for kind, layout in layouts.items()}
    )
    text_cols = {}
    for name in names:
        positions = {
            kind: layouts[kind].positions.index(name)
            for kind in _get_kinds_with_field(name, layouts)
        }
        text_cols[f"{name}_text"] = get("fields", _case_by_kind(positions))
    split = lines.withColumn("fields", split_line(col("line"), quoted))
    return split.withColumns(
        {"fits_layout": array_size("fields").eqNullSafe(field_count), **text_cols}
    )


def _is_field_invalid(name: str, layouts: Mapping[str, Layout]) -> Column:
    if FIELDS[name].required:
        return col(name).isNull() & col("kind").isin(
            _get_kinds_with_field(name, layouts)
        )
    return col(name).isNull() & col(f"{name}_text").isNotNull()


def _get_kinds_with_field(name: str, layouts: Mapping[str, Layout]) -> list[str]:
    return [kind for kind, layout in layouts.items() if name in layout.positions]


def _case_by_kind(values: Mapping[str, object]) -> Column:
    return coalesce(
        *(when(col("kind") == kind, value) for kind, value in values.items())
    )
