"""Statistical special functions as Spark column expressions.

p-values use the special functions of Apache Commons Math, which ships with
Spark, through the built-in ``reflect`` SQL function, so they run on the
executors without Python.  Callers guard arguments with ``when`` so the
functions only see finite values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL = "org.apache.commons.math3.special"


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(f"{_SPECIAL}.{cls}"), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the regularized incomplete beta function."""
    return _reflect("Beta", "regularizedBeta", x, a, b)


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Q(a, x), the upper regularized incomplete gamma function."""
    return _reflect("Gamma", "regularizedGammaQ", a, x)


def erfc(x: Column) -> Column:
    return _reflect("Erf", "erfc", x)


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom: I_x(df/2, 1/2), x = df/(df+t^2)."""
    return regularized_beta(df / (df + t * t), df / 2, F.lit(0.5))


def chi_square_sf(stat: Column, dof: Column) -> Column:
    """Survival function of the chi-square distribution."""
    return regularized_gamma_q(dof / 2, stat / 2)


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided p-value of a standard normal statistic: erfc(|z| / sqrt 2)."""
    return erfc(F.abs(z) / F.sqrt(F.lit(2.0)))


def kolmogorov_p(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sample Kolmogorov-Smirnov p-value, clamped to [0, 1].

    p = 2 * sum_{k>=1} (-1)^(k-1) exp(-2 k^2 lam^2) with lam^2 = D^2 nm/(n+m).
    That alternating series converges slowly for small lam, so there the
    equal theta-function form 1 - sqrt(2 pi)/lam * sum exp(-(2k-1)^2 pi^2/(8 lam^2)) is used.
    """
    lam2 = d * d * n * m / (n + m)
    ks = F.sequence(F.lit(1), F.lit(terms))
    alternating = F.aggregate(
        ks, F.lit(0.0), lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * lam2))
    theta = F.aggregate(
        ks, F.lit(0.0),
        lambda acc, k: acc + F.exp(-F.pow(2 * k - 1, 2) * F.lit(math.pi ** 2) / (8 * lam2)))
    small = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / F.sqrt(lam2) * theta
    p = (F.when(lam2 <= 0, F.lit(1.0))
         .when(lam2 < F.lit(1.18 ** 2), small)
         .otherwise(F.lit(2.0) * alternating))
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
