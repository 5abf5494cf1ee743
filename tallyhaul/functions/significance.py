"""Test statistics and two-sided p-values.

Spark SQL has no distribution functions. Tail probabilities use Craig's integral with built-in
expressions, which allow filter pushdown. For v degrees of freedom and s = t^2 / (v + t^2),

    p = (1 + t^2 / v)^(-v/2) * 2/pi * integral over u > 0 of (1 + s sinh(u)^2)^(-v/2) / cosh(u).

The integrand is smooth and positive, so a few dozen steps of the trapezoidal rule give twelve digits
of precision, even for the very small p-values that large customers produce.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    asinh,
    ceil,
    exp,
    expm1,
    least,
    lit,
    log1p,
    sequence,
    signum,
    sinh,
    sqrt,
    struct,
    transform,
    when,
)

# Truncate the integral once the integrand falls below exp(-_TAIL_CUTOFF).
_TAIL_CUTOFF = 32.0
_MAX_STEP = 0.15

# At this many degrees of freedom, Student's t equals the normal distribution in double precision.
_MAX_DEGREES_OF_FREEDOM = 1e20


def t_statistic(difference: Column, variance: Column) -> Column:
    """Divide a difference by its standard error.

    With zero variance, the result is a signed infinity, or null if the difference is also zero.
    """
    return when(variance > 0, difference / sqrt(variance)).when(
        difference != 0, signum(difference) * math.inf
    )


def paired_t_from_sums(
    num_pairs: Column, sum_diff: Column, sum_squares: Column
) -> Column:
    """Compute the paired t statistic from the sum and sum of squares of integer differences."""
    sum_diff = sum_diff.cast("double")
    return t_statistic(
        sum_diff, (num_pairs * sum_squares - sum_diff * sum_diff) / (num_pairs - 1)
    )


def student_p_value(t: Column, degrees_of_freedom: Column) -> Column:
    """Return the two-sided p-value of `t` under Student's t distribution, or null if `t` is null."""

    def integrate_tail(params: Column) -> Column:
        half_dof = params["half"]
        s = params["share"]
        step = params["step"]
        upper_limit = asinh(sqrt(expm1(_TAIL_CUTOFF / half_dof) / s))
        indices = sequence(
            lit(1), ceil(least(upper_limit, lit(_TAIL_CUTOFF)) / step).cast("int")
        )

        def add_term(acc: Column, sinh_squared: Column) -> Column:
            return acc + exp(-half_dof * log1p(s * sinh_squared)) / sqrt(
                1 + sinh_squared
            )

        sinh_squares = transform(indices, lambda i: sinh(i * step) ** 2)
        return aggregate(sinh_squares, lit(0.5), add_term) * step * (2 / math.pi)

    half_dof = degrees_of_freedom / 2.0
    ratio = t * t / degrees_of_freedom
    s = ratio / (1 + ratio)
    step = least(0.4 / sqrt(half_dof * s), lit(_MAX_STEP))
    params = struct(half_dof.alias("half"), s.alias("share"), step.alias("step"))
    p_value = (
        exp(-half_dof * log1p(ratio)) * transform(array(params), integrate_tail)[0]
    )
    return (
        when(ratio == 0, 1.0)
        .when(ratio == math.inf, 0.0)
        .when(ratio < math.inf, least(p_value, lit(1.0)))
    )


def normal_p_value(z: Column) -> Column:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    return student_p_value(z, lit(_MAX_DEGREES_OF_FREEDOM))
