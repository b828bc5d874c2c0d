"""Shared streaming infrastructure: file sources, checkpointing and idempotent sinks."""

from collections.abc import Callable, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotledger.schemas import TABLE_SCHEMAS, to_ddl
from lotledger.session import (
    configured,
    is_local,
    get_shuffle_partitions,
    run_concurrently,
)
from lotledger.sources.books import OPENING_LABEL, WritableLedgerTables
from lotledger.sources.files import Location
from lotledger.sources.tables import VersionedTable

# Takes a micro-batch and its label. The label is stable when a batch is replayed after a restart.
BatchHandler = Callable[[DataFrame, str], object]

MIN_BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 2000

# Late data is never dropped, so there is no watermark and state must be able to outgrow the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config on start, so only one query may override it at a time.
_START_LOCK = Lock()


class StreamJob:
    """A streaming query whose checkpoint is stored with its tables in the output directory.

    The query processes all available files and stops, or waits for new ones if ``follow`` is set.
    Restarting with the same output directory resumes from the checkpoint.
    """

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        follow: bool,
    ):
        self.name = name
        self.books = WritableLedgerTables(spark, data_dir, out_dir)
        self._follow = follow

    def feed(self, table: str) -> DataFrame:
        """Read a table as a file stream using its declared schema.

        If ``<table>.parquet`` is a directory, it is read in place and may receive new files. A
        single file is treated as a backfill and split once into several files.
        """
        spark = self.books.spark
        schema = to_ddl(TABLE_SCHEMAS[table])
        path = self.books.path(table)
        if not Location(spark, path).is_folder():
            path = self._backfill_folder(table)
        num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
        batch_size = min(max(num_files // MIN_BACKLOG_BATCHES, 1), MAX_FILES_PER_BATCH)
        return spark.readStream.schema(schema).load(
            path, "parquet", maxFilesPerTrigger=batch_size
        )

    def copy_for_lookups(self, *tables: str) -> None:
        """Copy tables to the output directory once so per-batch lookups can prune partitions."""
        run_concurrently(
            self.books.spark, *(partial(self.books.own_copy, name) for name in tables)
        )

    def setting(self, name: str, initial_value: str) -> str:
        """Return a setting that the streaming state depends on, as persisted on the first run."""
        table = self.books.output(f"{self.name}_{name}")
        df = self.books.spark.range(1, numPartitions=1).select(
            lit(initial_value).alias(name)
        )
        return table.replace(df, OPENING_LABEL).first()[name]

    def for_each_batch(
        self, df: DataFrame, handler: BatchHandler, mode: str = "append"
    ) -> None:
        """Run the query, passing each micro-batch to the handler."""
        checkpoint = Location(
            self.books.spark, f"{self.books.out_dir}/checkpoints/{self.name}"
        )
        if self.books.has_written(f"{self.name}-0") and not checkpoint.exists():
            # Batch IDs would restart at 0, so new batches would be mistaken for committed ones.
            raise FileNotFoundError(
                f"{checkpoint.path} is lost: start afresh in a new output folder"
            )
        writer = df.writeStream.outputMode(mode).option(
            "checkpointLocation", checkpoint.path
        )
        with _START_LOCK, configured(
            self.books.spark, _get_state_defaults(self.books.spark)
        ):
            writer.foreachBatch(
                lambda batch, batch_id: handler(batch, f"{self.name}-{batch_id}")
            )
            query = (
                writer if self._follow else writer.trigger(availableNow=True)
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def maintain(
        self,
        table: VersionedTable,
        df: DataFrame,
        keys: Sequence[str] = (),
        then: BatchHandler | None = None,
    ) -> DataFrame:
        """Write a stateful query to a table and return the table's contents.

        Rows are upserted on ``keys`` if given, and appended otherwise. ``then`` is called with each
        batch as it was written, to update downstream tables.
        """

        def write_batch(batch: DataFrame, label: str) -> None:
            if table.has(label):
                # The batch is already committed, but state only advances if it is evaluated.
                batch.write.format("noop").mode("append").save()
            written_df = (
                table.upsert(batch, keys, label) if keys else table.append(batch, label)
            )
            if then:
                then(written_df, label)

        self.for_each_batch(df, write_batch, "update" if keys else "append")
        return table.read_or_empty(df.schema)

    def _backfill_folder(self, table: str) -> str:
        backfill_table = self.books.output(f"{self.name}_backfill_{table}")
        label = self.books.run_label("backfill", [table])
        if backfill_table.exists() and not backfill_table.has(label):
            raise ValueError(
                f"{table} changed after its backfill began; to stream new rows, deliver them "
                f"as new files in a folder {table}.parquet"
            )
        source_df = self.books.delivered(table)
        num_files = MIN_BACKLOG_BATCHES * max(source_df.rdd.getNumPartitions(), 1)
        backfill_table.replace(source_df.repartition(num_files), label)
        return backfill_table.folder(backfill_table.newest())


def get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions that a new stream would use."""
    default = _get_state_defaults(spark).get("spark.sql.shuffle.partitions")
    return int(default or get_shuffle_partitions(spark))


def _get_state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the state store settings that are not already set on the session."""
    settings = dict(_STATE_SETTINGS)
    if is_local(spark):
        # Each partition has its own state store; Spark's default of 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
