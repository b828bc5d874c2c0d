"""SparkSession setup, scoped config overrides and concurrent job execution."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    # Split skewed join partitions across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Local jobs are short, so fixed per-task and per-plan overhead dominates.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}

# Number of active ``defaulting`` blocks that use each (session, config key) override.
_OVERRIDE_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_OVERRIDE_LOCK = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    defaults = SETTINGS | (LOCAL_SETTINGS if _is_local_master(master or "") else {})
    builder = SparkSession.builder.appName("lotledger").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return _is_local_master(spark.sparkContext.master)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def defaulting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a default for an unset config key, and unset it once no thread is using it."""
    override_key = spark, name
    with _OVERRIDE_LOCK:
        uses_override = (
            override_key in _OVERRIDE_REF_COUNTS or spark.conf.get(name, None) is None
        )
        if uses_override:
            spark.conf.set(name, value)
            _OVERRIDE_REF_COUNTS[override_key] += 1
    try:
        yield
    finally:
        if uses_override:
            with _OVERRIDE_LOCK:
                _OVERRIDE_REF_COUNTS[override_key] -= 1
                if not _OVERRIDE_REF_COUNTS[override_key]:
                    del _OVERRIDE_REF_COUNTS[override_key]
                    spark.conf.unset(name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Returns results in input order. Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"
