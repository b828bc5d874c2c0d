"""Default dates for reports and models."""

from datetime import date, datetime

from pyspark.sql import SparkSession

REPORT_YEAR = 2020

# Models are trained on sales before this date and applied to sales on or after it.
TRAINING_END = date(2020, 7, 1)


def resolve_as_of(spark: SparkSession, as_of: datetime | None) -> datetime:
    """Return ``as_of``, defaulting to the current timestamp in the Spark session time zone."""
    return as_of or spark.sql("SELECT localtimestamp()").first()[0]
