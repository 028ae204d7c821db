"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def sum_or_zero(column: ColumnOrName) -> Column:
    """Aggregate function: sum a column, returning 0 instead of null if it has no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Compute exact integer floor division. The divisor must be positive."""
    dividend = as_column(dividend)
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def ceil_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Compute exact integer ceiling division. The divisor must be positive."""
    return floor_div(as_column(dividend) + divisor - 1, divisor)
