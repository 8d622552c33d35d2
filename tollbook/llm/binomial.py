"""The exact binomial CDF as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    sqrt,
    when,
)

# Terms more than this multiple of sqrt(trials) from the mean sum to less than 1e-170 (Hoeffding's inequality).
_TRUNCATION_BOUND = 14
_MAX_EXACT_FACTORIAL = 20


def binomial_cdf(successes: Column, trials: Column, success_prob: float) -> Column:
    """Return the probability of at most ``successes`` in ``trials``.

    The result is at most ``alpha`` if and only if the Clopper-Pearson upper bound at confidence ``1 - alpha``
    is at most ``success_prob``.
    """
    mean = floor(trials * success_prob)
    radius = ceil(_TRUNCATION_BOUND * sqrt(trials))
    outcomes = sequence(
        greatest(lit(0), least(successes, mean) - radius),
        least(successes, mean + radius),
    )

    def pmf(k: Column) -> Column:
        log_coefficient = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return exp(
            log_coefficient
            + k * math.log(success_prob)
            + (trials - k) * math.log1p(-success_prob)
        )

    return aggregate(outcomes, lit(0.0), lambda acc, k: acc + pmf(k))


def _log_factorial(value: Column) -> Column:
    """Return log(value!). If the factorial overflows a bigint, use Stirling's series, accurate to double precision."""
    n = value.cast("double")
    series = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5) - 1 / (1680 * n**7)
    stirling = n * log(n) - n + log(2 * math.pi * n) / 2 + series
    return when(
        value <= _MAX_EXACT_FACTORIAL, log(factorial(value.cast("int")))
    ).otherwise(stirling)
