"""Array expression helpers that have no Spark built-in equivalent."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    floor,
    lit,
    log2,
    sequence,
    size,
    split,
    transform,
    when,
)


def constant_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build a non-empty numeric array, sent as one string to avoid a JVM call per element."""
    return split(lit(",".join(map(str, numbers))), ",").cast(f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` function.

    Each pass doubles the stride. Appending to an accumulator array instead would be quadratic.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), floor(log2(size(array) + 1)))
        return aggregate(steps, array, scan_step)

    return let(values, scan)
