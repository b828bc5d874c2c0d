"""Helpers for running NumPy code on executors in size-bounded batches."""

import gc
import io
import zipfile
from collections.abc import Callable, Hashable, Iterator, Mapping
from functools import cache, wraps
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotledger.llm.ragged import iter_batch_slices
from lotledger.sources.files import Location
from lotledger.sources.scratch import create_scratch_dir

# Keep batches small: processing text takes tens of times its size in memory.
BATCH_BYTES = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Spark rejects a second file with the same name, so only one thread may ship the library.
_SHIP_LIBRARY_LOCK = Lock()

Columns = Mapping[str, object]
Model = TypeVar("Model")

_worker_cache: dict[Hashable, object] = {}


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    *,
    sized_by: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each non-empty batch to produce the columns of ``schema``.

    A batch holds about ``batch_bytes`` of the string or binary column ``sized_by``, which must not
    be null. An oversized value is never split, so its batch exceeds the limit.
    """

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches, sized_by, batch_bytes):
            yield pa.record_batch(dict(transform(batch)))

    prepare_workers(df.sparkSession)
    return df.mapInArrow(transform_partition, schema)


def iter_bounded_batches(
    batches: Iterator[pa.RecordBatch],
    sized_by: str | None,
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in batches sized as in ``map_batches``, then release unused memory."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[sized_by]).to_numpy() if sized_by else None
        for batch_slice in (
            iter_batch_slices(sizes, batch_bytes) if sized_by else [slice(None)]
        ):
            yield batch[batch_slice]
    _release_memory()


def map_groups(
    df: DataFrame,
    keys: list[str],
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Transform each group into the columns of ``schema``. The caller must bound the group size."""

    def transform_group(group: pa.Table) -> pa.Table:
        (batch,) = group.combine_chunks().to_batches()
        return pa.table(dict(transform(batch)))

    prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(transform_group, schema)


def resident(build: Callable[[Hashable], Model]) -> Callable[[Hashable], Model]:
    """Cache the result of ``build`` across a worker's tasks, evicting it when another model loads.

    Workers are reused across operators and would otherwise accumulate every operator's model.
    """

    @wraps(build)
    def get_or_build(definition: Hashable) -> Model:
        if (build, definition) not in _worker_cache:
            _worker_cache.clear()
            gc.collect()
            _worker_cache[build, definition] = build(definition)
            _release_memory()
        return _worker_cache[build, definition]

    return get_or_build


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and limit the size of Arrow batches sent to Python.

    By default, both the JVM and the Python worker buffer many times ``BATCH_BYTES``. A limit that
    is already set on the session is left unchanged.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES))
    with _SHIP_LIBRARY_LOCK:
        _ship_library(spark.sparkContext)


def _release_memory() -> None:
    """Return freed memory to the OS, since the Arrow and NumPy allocators otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@cache
def _ship_library(context: SparkContext) -> None:
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as writer:
        for name, source in _iter_module_files(files("lotledger"), "lotledger"):
            writer.writestr(name, source)
    spark = SparkSession.active()
    path = f"{create_scratch_dir(spark)}/lotledger-modules.zip"
    Location(spark, path).create_bytes(archive.getvalue())
    context.addPyFile(path)


def _iter_module_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
