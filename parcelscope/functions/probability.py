"""Tail probabilities for significance tests, intended for small result sets.

Spark SQL has no special functions, but it ships with Apache Commons Math, which ``reflect`` can
call. This keeps evaluation lazy and avoids Python workers. Null arguments return null.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smaller probabilities are close to underflow and numerically unreliable, so they are set to 0.
MIN_PROBABILITY = 1e-300

# Below this r^2, the beta function's argument 1 - r^2 loses half of r's significant digits. A normal
# approximation (Wallace, 1959) then gives a more accurate Student's t tail, at any sample size.
MIN_SQUARE = 1e-8


def _call_special_function(class_name: str, method: str, *arguments: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    double_args = (argument.cast("double") for argument in arguments)
    return F.try_reflect(java_class, F.lit(method), *double_args).cast("double")


def _clamp_probability(value: Column) -> Column:
    return F.when(value < MIN_PROBABILITY, 0.0).when(value > 1, 1.0).otherwise(value)


def normal_tail(z: Column, sides: int = 1) -> Column:
    """Return P(Z > z) for a standard normal variable, multiplied by ``sides`` and capped at 1."""
    return _clamp_probability(
        _call_special_function("Erf", "erfc", z / math.sqrt(2)) * (sides / 2)
    )


def chi_square_tail(statistic: Column, degrees: Column) -> Column:
    """Return P(X > statistic) for a chi-square variable."""
    return _clamp_probability(
        _call_special_function("Gamma", "regularizedGammaQ", degrees / 2, statistic / 2)
    )


def correlation_tail(correlation: Column, degrees: Column) -> Column:
    """Return the two-sided t-test p-value of a correlation; 0 for a perfect correlation."""
    unexplained_variance = (1 - correlation) * (1 + correlation)
    p_value = _call_special_function(
        "Beta", "regularizedBeta", unexplained_variance, degrees / 2, F.lit(0.5)
    )
    r_squared = correlation * correlation
    z = F.sqrt(
        (0.5 - degrees - F.try_divide(F.lit(0.125), degrees)) * F.log1p(-r_squared)
    )
    return (
        F.when(unexplained_variance <= 0, 0.0)
        .when(r_squared < MIN_SQUARE, normal_tail(z, sides=2))
        .otherwise(_clamp_probability(p_value))
    )
