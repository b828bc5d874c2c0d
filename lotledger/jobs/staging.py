"""Parse uploaded CSV files into typed staging rows and quarantine invalid lines."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from lotledger.operators.ordered import add_lag_and_lead
from lotledger.schemas import TABLE_SCHEMAS
from lotledger.session import run_concurrently
from lotledger.sources.books import LedgerTables, CountMismatch, WritableLedgerTables
from lotledger.sources.files import Location
from lotledger.sources.scratch import checkpoint, checkpoint_with_metrics
from lotledger.sources.uploads import (
    LAYOUTS,
    LINE_KEY,
    WIDE_SHEEP_LAYOUT,
    Layout,
    explode_data_lines,
    get_invalid_lines,
    judge_lines,
    read_upload_folder,
    get_valid_lines,
)

ERROR_POLICIES = ("reject", "fail")


def receive_files(spark: SparkSession, data_dir: str, *, inbox: str) -> DataFrame:
    """Ingest CSV files from ``inbox`` into ``upload_files`` and return the newly added files.

    This is the only job that writes to the input directory, where ``upload_files.parquet`` must be
    a directory or absent. Ids are assigned in modification time order. The inbox is not modified.
    """
    path = f"{data_dir}/upload_files.parquet"
    columns = TABLE_SCHEMAS["upload_files"]
    files = read_upload_folder(spark, inbox)
    last_id = 0
    if Location(spark, path).exists():
        existing_files = LedgerTables(spark, data_dir)["upload_files"]
        files = files.join(existing_files, ["file_name", "received_at"], "left_anti")
        last_id = existing_files.agg(F.max("upload_id")).first()[0] or 0

    sort_keys = ["received_at", "file_name"]
    positions = add_lag_and_lead(
        files.select(lit(0).alias("all"), *sort_keys), ["all"], sort_keys
    )
    uploads = files.join(positions, sort_keys).withColumn(
        "upload_id", last_id + col("position")
    )
    uploads.select(*columns).write.mode("append").parquet(path)
    return LedgerTables(spark, data_dir)["upload_files"].filter(
        col("upload_id") > last_id
    )


def csv_read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the client id and client number from each valid line of the client files."""
    return _read_valid_lines(
        LedgerTables(spark, data_dir), "clients", LAYOUTS["clients"]
    )


def csv_read_cattle_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of the cattle catalogues, including any sale results."""
    return _read_valid_lines(LedgerTables(spark, data_dir), "cattle", LAYOUTS["cattle"])


def csv_read_sheep_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid lines of the sheep catalogues, which have no weight field."""
    return _read_valid_lines(LedgerTables(spark, data_dir), "sheep", LAYOUTS["sheep"])


def csv_read_sheep_lots_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sheep catalogues that use the 13-field cattle layout, keeping nine fields."""
    return _read_valid_lines(LedgerTables(spark, data_dir), "sheep", WIDE_SHEEP_LAYOUT)


def csv_bad_rows(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine every invalid line with its location, raw text and first validation error.

    Writes ``accepted_lines`` and ``rejected_lines``. Neither is published unless their row counts
    add up to the number of input data lines.
    """
    tables = WritableLedgerTables(spark, data_dir, out_dir)
    files = tables["upload_files"]
    validated, counts = checkpoint_with_metrics(
        judge_lines(files, LAYOUTS),
        valid=count_if(isnull("reason")),
        invalid=count("reason"),
    )
    input_count = explode_data_lines(files).count()

    def verify_counts(written: DataFrame, other_count: int) -> None:
        if (output_count := written.count() + other_count) != input_count:
            raise CountMismatch(f"read {input_count} lines but wrote {output_count}")

    def publish(name: str, lines: DataFrame, other_count: int) -> DataFrame:
        return tables.output(name).replace(
            lines, verify=partial(verify_counts, other_count=other_count)
        )

    _, rejected = run_concurrently(
        spark,
        partial(
            publish, "accepted_lines", get_valid_lines(validated), counts["invalid"]
        ),
        partial(
            publish, "rejected_lines", get_invalid_lines(validated), counts["valid"]
        ),
    )
    return rejected


def csv_strict_load(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    clients: str = "reject",
    cattle: str = "reject",
    sheep: str = "fail",
) -> DataFrame:
    """Stage each kind of file under its own error policy, and return a per-file status report.

    ``reject`` skips invalid lines; ``fail`` skips the whole file if any line is invalid.
    Overwrites the ``staged_clients``, ``staged_cattle`` and ``staged_sheep`` tables.
    """
    policies = {"clients": clients, "cattle": cattle, "sheep": sheep}
    if unknown := set(policies.values()) - set(ERROR_POLICIES):
        raise ValueError(f"unknown error policy {sorted(unknown)}: use reject or fail")
    strict_kinds = [kind for kind, policy in policies.items() if policy == "fail"]

    tables = WritableLedgerTables(spark, data_dir, out_dir)
    files = tables["upload_files"]
    validated = checkpoint(judge_lines(files, LAYOUTS))
    report = tables.output("file_status").replace(
        _compute_file_status(files, validated, strict_kinds)
    )

    failed_files = report.filter(col("status") == "failed")
    staged = get_valid_lines(validated).join(failed_files, "upload_id", "left_anti")
    staging_tables = {
        f"staged_{kind}": staged.filter(col("kind") == kind).select(
            _staging_columns(layout)
        )
        for kind, layout in LAYOUTS.items()
    }
    tables.publish(**staging_tables)
    return report


def _read_valid_lines(tables: LedgerTables, kind: str, layout: Layout) -> DataFrame:
    validated = judge_lines(tables["upload_files"], {kind: layout})
    return get_valid_lines(validated).select(_staging_columns(layout))


def _staging_columns(layout: Layout) -> list[str]:
    return [*LINE_KEY, "day_id", *layout.names]


def _compute_file_status(
    files: DataFrame, validated: DataFrame, strict_kinds: list[str]
) -> DataFrame:
    counts = validated.groupBy("upload_id").agg(
        count("*").alias("data_lines"),
        count("reason").alias("bad_lines"),
        F.min(when(col("reason").isNotNull(), col("line_no"))).alias("first_bad_line"),
    )
    status = (
        when(col("data_lines") == 0, "empty")
        .when(col("bad_lines") == 0, "clean")
        .when(col("kind").isin(strict_kinds), "failed")
        .otherwise("partial")
    )
    staged_lines = when(status == "failed", 0).otherwise(
        col("data_lines") - col("bad_lines")
    )
    return (
        files.join(counts, "upload_id", "left")
        .fillna(0, ["data_lines", "bad_lines"])
        .select(
            "upload_id",
            "kind",
            status.alias("status"),
            "data_lines",
            "bad_lines",
            "first_bad_line",
            staged_lines.alias("staged_lines"),
        )
    )
