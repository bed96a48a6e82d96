"""Exact sums, means and rounding.

Money and durations are stored as decimals, so that totals do not depend on how rows are
partitioned and ties are resolved deterministically when rounding a mean.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelscope.functions.columns import ColumnLike, as_column

TWO_PLACES = "decimal(18,2)"


def from_hundredths(hundredths: Column) -> Column:
    """Convert an integer number of hundredths to a decimal with scale 2."""
    return (hundredths.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast(TWO_PLACES)


def total_money(amount: ColumnLike) -> Column:
    """Sum floating-point amounts as integer cents; null if there are no non-null values."""
    return from_hundredths(F.sum(F.rint(as_column(amount) * 100).cast("long")))


def weighted_count(weight: ColumnLike, condition: Column | None = None) -> Column:
    """Sum pre-aggregated row counts, optionally only for rows matching ``condition``."""
    row_count = (
        as_column(weight) if condition is None else F.when(condition, as_column(weight))
    )
    return F.coalesce(F.sum(row_count), F.lit(0))


def mean(value: ColumnLike) -> Column:
    """Return the unrounded mean as a double. ``avg`` would limit a decimal mean to six places."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def exact_ratio(numerator: ColumnLike, count: ColumnLike) -> Column:
    """Divide a total by a count as a scale-16 decimal for later rounding; null for a count of 0."""
    return F.try_divide(as_column(numerator).cast("decimal(26,4)"), count)


def rounded_mean(value: ColumnLike, scale: int) -> Column:
    """Return the exact mean, rounded half away from zero."""
    return F.round(exact_ratio(F.sum(value), F.count(value)), scale).cast("double")


def percent(part: ColumnLike, total: ColumnLike, scale: int) -> Column:
    """Return ``100 * part / total``, rounded half away from zero; null if ``total`` is 0."""
    return F.round(exact_ratio(as_column(part) * 100, total), scale).cast("double")


def round_half_even(value: ColumnLike, scale: int) -> Column:
    """Apply banker's rounding, casting to decimal first so float error does not affect ties."""
    return F.bround(as_column(value).cast("decimal(36,14)"), scale).cast("double")
