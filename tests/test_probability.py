import math

import pytest
from pyspark.sql import functions as F

from parcelscope.functions.probability import (
    chi_square_tail,
    correlation_tail,
    normal_tail,
)
from tests import brute_force
from tests.support import collect_single_row


@pytest.mark.parametrize(
    ("tail", "arguments", "expected"),
    [
        (normal_tail, [30.0], math.erfc(30 / math.sqrt(2)) / 2),
        (normal_tail, [37.3], 0.0),
        (normal_tail, [1e6], 0.0),
        (normal_tail, [-1e6], 1.0),
        (chi_square_tail, [1_300.0, 2], math.exp(-650)),
        (chi_square_tail, [1e13, 4], 0.0),
        (chi_square_tail, [1_000.0, 999], brute_force.chi_square_tail(1_000.0, 999)),
        (correlation_tail, [0.0, 10], 1.0),
        (correlation_tail, [9e-5, 1], 1 - 2 / math.pi * math.asin(9e-5)),
        (correlation_tail, [1.1e-4, 10**9], math.erfc(1.1e-4 * math.sqrt(10**9 / 2))),
        (
            correlation_tail,
            [0.02, 10**6],
            2 * brute_force.student_tail(20 / 0.9996**0.5, 10**6),
        ),
        (correlation_tail, [0.4, 10**12], 0.0),
        (correlation_tail, [2e-6, 10**12], math.erfc(2 / math.sqrt(2))),
        (correlation_tail, [-1e-9, 10**12], math.erfc(1e-3 / math.sqrt(2))),
    ],
)
def test_tail_accuracy_at_extreme_values_and_sample_sizes(
    spark, tail, arguments, expected
):
    (actual,) = collect_single_row(spark.range(1).select(tail(*map(F.lit, arguments))))
    assert actual == pytest.approx(expected, rel=1e-6, abs=0)
