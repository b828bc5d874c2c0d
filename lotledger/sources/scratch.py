"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lotledger.session import is_local
from lotledger.sources.files import Location

_CHECKPOINTS_TO_RELEASE: ContextVar[list[Location]] = ContextVar(
    "checkpoints to release"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir is None and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return checkpoint_dir or tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return _new_scratch_location(spark).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet on shared storage and read it back to truncate its lineage.

    Parquet supports pruning and gives accurate size statistics. ``DataFrame.checkpoint`` instead
    keeps the original plan's size estimate, which grows without bound across iterative joins.
    """
    return _materialize(rows, _new_scratch_location(rows.sparkSession), {})[0]


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and collect the named aggregate metrics in the same pass."""
    return _materialize(rows, _new_scratch_location(rows.sparkSession), metrics)


@contextmanager
def releasing_checkpoints() -> Iterator[None]:
    """On exit, delete the checkpoints that the current thread wrote inside the block."""
    locations: list[Location] = []
    token = _CHECKPOINTS_TO_RELEASE.set(locations)
    try:
        yield
    finally:
        _CHECKPOINTS_TO_RELEASE.reset(token)
        for location in locations:
            location.remove_temporary_folder()


class LoopCheckpointer:
    """Checkpoints a loop's state, retaining only the ``kept`` most recent checkpoints."""

    def __init__(self, kept: int = 1):
        self._kept = kept
        self._folders: list[Location] = []

    def advance(self, rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
        """Checkpoint the next iteration's state, as in ``checkpoint_with_metrics``."""
        self._folders.append(_new_scratch_location(rows.sparkSession))
        result = _materialize(rows, self._folders[-1], metrics)
        if len(self._folders) > self._kept:
            self._folders.pop(0).remove_temporary_folder()
        return result


def _new_scratch_location(spark: SparkSession) -> Location:
    location = Location(
        spark, f"{get_checkpoint_dir(spark)}/lotledger-{uuid.uuid4().hex}"
    )
    location.create_temporary_folder()
    return location


def _materialize(
    rows: DataFrame, location: Location, metrics: dict
) -> tuple[DataFrame, dict]:
    _CHECKPOINTS_TO_RELEASE.get([]).append(location)
    observation = Observation()
    path = f"{location.path}/rows"
    if metrics:
        rows = rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        )
    rows.write.parquet(path)
    checkpointed_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return checkpointed_df, observation.get if metrics else {}
