"""Price and amount expressions. Money is always decimal, so totals don't depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from lotledger.schemas import MONEY


def computed_price() -> Column:
    """Compute the lot price from the unit price: per kilogram for cattle, per head for sheep."""
    return F.round(billable_units() * col("unit_price"), 2).cast(MONEY)


def booked_price() -> Column:
    """Return the entered lot price, falling back to the computed price."""
    return coalesce("lot_price", computed_price())


def billable_units() -> Column:
    """Return a lot's billable units: total kilograms for cattle or head count for sheep."""
    units_per_head = when(col("species") == "cattle", col("avg_weight")).otherwise(1)
    return col("quantity") * units_per_head


def sum_amounts(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are none to distinguish no sales from zero."""
    return F.sum(amount).cast(MONEY)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0.00."""
    return coalesce(amount, lit(0)).cast(MONEY)


def add_amounts(balance: Column, amount: Column) -> Column:
    """Add an amount to a balance, ignoring nulls. A balance is null until its first posting."""
    return coalesce(balance + amount, balance, amount).cast(MONEY)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
