"""Exact arithmetic on monetary amounts.

Amounts are stored as doubles, but floating-point sums depend on row order, which makes leaderboard
ties nondeterministic. All sums are therefore computed in whole cents and converted back at the end.
NaN and infinite amounts have null cents: they are included in row counts but not in sums.

A finite amount can overflow a decimal, so *cents* are a struct of two fields that are summed
separately: ``oversized``, a double in currency units for magnitudes of 10**26 or more, and
``exact``, a decimal for all other amounts. These structs can be grouped and sorted directly.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from assayline.functions.columns import ColumnOrName, as_column, sum_or_zero

# Below this magnitude, a double has enough precision to distinguish any two cent values.
_EXACT_AMOUNT_LIMIT = 1e13
_OVERSIZED_THRESHOLD = 1e26

CENTS_PARTS = ("oversized", "exact")


def is_finite(amount: ColumnOrName) -> Column:
    """Check whether an amount is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(amount) < math.inf


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to cents, rounding half up. Both fields are null if it is not finite."""
    amount = as_column(amount)
    scaled = F.rint(amount * 100)
    fits_decimal = F.abs(amount) < _OVERSIZED_THRESHOLD
    # Nearly all amounts are already whole cents and can skip the slow double-to-decimal cast.
    is_whole_cents = (F.abs(amount) < _EXACT_AMOUNT_LIMIT) & (scaled / 100 == amount)
    exact = (
        F.when(is_whole_cents, scaled.cast("long").cast("decimal(28,0)"))
        .when(
            fits_decimal, (amount.try_cast("decimal(28,2)") * 100).cast("decimal(28,0)")
        )
        .when(is_finite(amount), 0)
    )
    oversized = F.when(fits_decimal, 0.0).when(is_finite(amount), amount)
    return F.struct(oversized.alias("oversized"), exact.alias("exact"))


def apply_per_part(func: Callable[..., Column], *values: ColumnOrName) -> Column:
    """Apply a linear function, such as a sum or difference, to each field of cents structs."""
    values = list(map(as_column, values))
    return F.struct(
        *[func(*[value[part] for value in values]).alias(part) for part in CENTS_PARTS]
    )


def add_cents(values: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum cents structs as an aggregate, or over ``window`` if given. An empty sum is 0."""
    if window is None:
        return apply_per_part(sum_or_zero, values)
    return apply_per_part(
        lambda part: F.coalesce(F.sum(part).over(window), F.lit(0)), values
    )


def sum_cents(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate function: sum the finite amounts in cents, returning 0 if there are none."""
    return add_cents(
        cents(amount if where is None else F.when(where, as_column(amount)))
    )


def to_amount(total_cents: ColumnOrName) -> Column:
    """Convert a cents struct to a double in currency units."""
    total = as_column(total_cents)
    return total["oversized"] + total["exact"].cast("double") / 100


def mean_amount(total_cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the mean amount from ``total_cents`` and ``count``, or null if ``count`` is 0."""
    return F.try_divide(to_amount(total_cents), count)


def log_amount(amount: ColumnOrName) -> Column:
    """Return the natural logarithm of a finite, positive amount, or null otherwise."""
    return F.when(is_finite(amount) & (as_column(amount) > 0), F.log(amount))
