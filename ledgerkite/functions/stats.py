"""Statistical column expressions: error function, normal and chi-square tails, safe ratios.

Spark SQL has no ``erfc`` or ``lgamma``, so the tails below are built from native column
expressions (``aggregate`` over a short ``sequence``) and stay inside whole-stage codegen; no
Python runs per row. Functions of parameters only (normal quantiles, required sample sizes) are
plain Python because they never touch data.
"""

from __future__ import annotations

import math
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms of the series and continued fraction for erfc; the relative error stays below 1e-13.
_ERFC_TERMS = 60
_SQRT_PI = math.sqrt(math.pi)


def _col(c: Column | str | float | int) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c) if isinstance(c, str) else F.lit(c)


def _erfc_nonnegative(z: Column) -> Column:
    """erfc(z) for z >= 0: Taylor series of erf below 2, Laplace continued fraction above."""
    z2 = z * z
    countdown = F.sequence(F.lit(_ERFC_TERMS), F.lit(1), F.lit(-1))
    # erf(z) = 2/sqrt(pi) z e^(-z^2) sum_n (2 z^2)^n / (1*3*...*(2n+1)), folded from the tail
    series = F.aggregate(countdown, F.lit(1.0), lambda acc, n: F.lit(1.0) + acc * F.lit(2.0) * z2 / (n * 2 + 1))
    small = F.lit(1.0) - F.lit(2.0 / _SQRT_PI) * z * F.exp(-z2) * series
    # erfc(z) = e^(-z^2)/sqrt(pi) / (z + (1/2)/(z + 1/(z + (3/2)/(z + ...))))
    fraction = F.aggregate(countdown, z, lambda acc, n: z + (n / F.lit(2.0)) / acc)
    large = F.exp(-z2) / (F.lit(_SQRT_PI) * fraction)
    return F.when(z < 2, small).otherwise(large)


def erfc(x: Column | str | float) -> Column:
    """Complementary error function of a double column."""
    x = _col(x).cast("double")
    pos = _erfc_nonnegative(F.abs(x))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x >= 0, pos).otherwise(F.lit(2.0) - pos)


def normal_cdf(x: Column | str | float) -> Column:
    """Standard normal distribution function."""
    return F.lit(0.5) * erfc(-_col(x).cast("double") / F.lit(math.sqrt(2.0)))


def chi2_upper_tail(x: Column | str | float, dof: Column | str | int) -> Column:
    """P(X >= x) for X chi-square with integer ``dof`` >= 1; null when either input is null.

    Even dof: e^-h sum_{i<dof/2} h^i / i!.  Odd dof: erfc(sqrt h) + sum_{i=1..(dof-1)/2}
    e^-h h^(i-1/2) / Gamma(i+1/2), with h = x/2. Terms are accumulated in log space so large
    statistics underflow cleanly to 0 instead of overflowing.
    """
    x = _col(x).cast("double")
    k = _col(dof).cast("int")
    h = x / 2
    log_h = F.log(h)
    even = (k % 2) == 0
    n_terms = F.when(even, F.floor(k / 2)).otherwise(F.floor((k - 1) / 2)).cast("int")
    first_log = F.when(even, -h).otherwise(-h + F.lit(0.5) * log_h - F.lit(math.log(_SQRT_PI / 2)))
    steps = F.when(n_terms >= 2, F.sequence(F.lit(2), n_terms)).otherwise(F.array().cast("array<int>"))
    start = F.struct(first_log.alias("lt"), F.when(n_terms >= 1, F.exp(first_log)).otherwise(F.lit(0.0)).alias("s"))

    def step(acc: Column, j: Column) -> Column:
        divisor = F.when(even, (j - 1).cast("double")).otherwise(j - F.lit(0.5))
        lt = acc["lt"] + log_h - F.log(divisor)
        return F.struct(lt.alias("lt"), (acc["s"] + F.exp(lt)).alias("s"))

    summed = F.aggregate(steps, start, step)["s"]
    base = F.when(even, F.lit(0.0)).otherwise(erfc(F.sqrt(h)))
    tail = F.least(F.greatest(base + summed, F.lit(0.0)), F.lit(1.0))
    return (
        F.when(x.isNull() | k.isNull() | (k < 1), F.lit(None).cast("double"))
        .when(x <= 0, F.lit(1.0))
        .otherwise(tail)
    )


def safe_ratio(numerator: Column | str, denominator: Column | str, scale: float = 1.0) -> Column:
    """numerator * scale / denominator as a double; null when the denominator is 0 or null."""
    num = _col(numerator).cast("double")
    if scale != 1.0:
        num = num * F.lit(float(scale))
    return F.try_divide(num, _col(denominator).cast("double"))


def round_to(c: Column | str, digits: int, half_even: bool = False) -> Column:
    """Round halves away from zero (SQL) or to even (pandas/numpy)."""
    return F.bround(_col(c), digits) if half_even else F.round(_col(c), digits)


# Parameter-only helpers (no data involved).


def normal_quantile(p: float) -> float:
    """Inverse of the standard normal distribution function."""
    return NormalDist().inv_cdf(p)


def one_dof_power(n: int, w: float, alpha: float) -> float:
    """Power of a 1-dof chi-square test to detect effect size ``w`` with ``n`` observations."""
    z = normal_quantile(1 - alpha / 2)
    nd = NormalDist()
    root = w * math.sqrt(n)
    return nd.cdf(root - z) + nd.cdf(-root - z)


def required_sample_size(w: float, alpha: float, power: float) -> int:
    """Smallest whole n whose one-dof power reaches ``power``.

    Starts from the closed-form approximation and walks to the exact boundary, since power is
    increasing in n.
    """
    z = normal_quantile(1 - alpha / 2)
    n = max(1, math.ceil(((z + normal_quantile(power)) / w) ** 2))
    while n > 1 and one_dof_power(n - 1, w, alpha) >= power:
        n -= 1
    while one_dof_power(n, w, alpha) < power:
        n += 1
    return n
